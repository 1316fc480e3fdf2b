"""SimHash groups, components and MinHash fingerprints against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from hopsale.llm import components, minhash, simhash
from tests.llm.conftest import ODD_TEXTS, documents, words


def components_of(nodes, linked):
    """Smallest reachable node of each, by repeated search."""
    root = {}
    for start in sorted(nodes):
        if start not in root:
            open_nodes = [start]
            while open_nodes:
                node = open_nodes.pop()
                if node not in root:
                    root[node] = start
                    open_nodes += [x for x in nodes if x not in root and linked(node, x)]
    return root


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    names = list(range(700))
    rng.shuffle(names)
    edges = [(names[a], names[b]) for a, b in edges]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()}
    met = {(a, b) for a, b in edges} | {(b, a) for a, b in edges}
    nodes = {x for a, b in edges if a != b for x in (a, b)}
    assert got == components_of(nodes, lambda a, b: (a, b) in met)
    assert components.connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_near_links_connect_exactly_what_is_near(spark, radius):
    rng = random.Random(radius)
    prints = [0, (1 << 64) - 1]
    for _ in range(60):
        prints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(6)):
            prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), radius)
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    expected = components_of(set(signed), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= radius)
    assert {p: got.get(p, p) for p in signed} == expected


def test_near_duplicate_groups(spark, odd_documents, no_documents):
    base = words(8, 800)
    texts = [base, base.upper(), base + " tail", words(9, 50), "", None] + ODD_TEXTS[3:]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == prints
    expected = components_of(set(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert expected[1] == 0 and expected[5] == 4
    assert simhash.near_duplicate_groups(odd_documents).count() == len(ODD_TEXTS)
    assert simhash.near_duplicate_groups(no_documents).count() == 0


def shingles(text):
    found = text.lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}


def test_minhash_estimates_the_share_of_common_shingles(spark):
    rng, pairs = random.Random(4), []
    for n in (30, 90, 400, 2000):
        for share in (0.0, 0.3, 0.6, 0.9, 1.0):
            a, b = words(rng.random(), n, 5000), words(rng.random(), n, 5000)
            cut = int(n * share)
            pairs.append((a, " ".join(a.split()[:cut] + b.split()[cut:])))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", minhash.likeness(minhash.minhash(F.col("a")), minhash.minhash(F.col("b"))).alias("like")).collect()
    errors = [r["like"] - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in rows]
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.03


def test_equal_texts_have_equal_fingerprints(odd_documents, no_documents):
    rows = odd_documents.select("text", minhash.as_text(minhash.minhash(F.col("text"))).alias("print")).collect()
    by_text = {}
    for r in rows:
        assert len(r["print"]) == minhash.BINS * minhash.LOW_BITS // 4
        assert by_text.setdefault((r.text or "").strip(), r["print"]) == r["print"]
    assert len(set(by_text.values())) == len(by_text)
    assert no_documents.select(minhash.minhash(F.col("text"))).count() == 0
