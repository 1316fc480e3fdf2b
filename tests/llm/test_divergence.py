"""The divergence audit against exact arithmetic in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hopsale.llm import divergence
from hopsale.llm.transducer import Transducer

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_transducer_gives_each_word_its_place():
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abcé\0") for _ in range(rng.randrange(8))).encode() for _ in range(3000)})
    transducer = Transducer(words)
    asked = pa.array([w.decode() for w in words] + ["zz", "abcabcabc", "é" * 9])
    assert transducer.ordinals(asked).tolist() == [*range(len(words)), -1, -1, -1]
    assert transducer.ordinals(asked[5:9]).tolist() == [5, 6, 7, 8]
    assert transducer.size == len(words) and len(transducer.ends) < len(words)
    assert Transducer([]).ordinals(asked[:2]).tolist() == [-1, -1]


def test_transducer_is_minimal():
    words = sorted(a + b for a in (b"in", b"out", b"up") for b in (b"ing", b"er", b"ers"))
    transducer = Transducer(words)
    ends = defaultdict(set)  # no two states may accept the same endings

    def endings(state):
        own = {""} if transducer.ends[state] else set()
        for key, target in zip(transducer.keys.tolist(), transducer.targets.tolist()):
            if key >> 8 == state:
                own |= {chr(key & 255) + rest for rest in endings(target)}
        ends[frozenset(own)].add(state)
        return own

    assert {w.encode() for w in endings(transducer.start)} == set(words)
    assert all(len(states) == 1 for states in ends.values())


def test_shares_of_huge_counts_are_exact():
    counts, total = np.array([[0, 10 ** 12, 8 * 10 ** 15 - 1]]), np.array([[8 * 10 ** 15]])
    assert divergence.shares(counts, total).tolist() == [[1 + 10 ** 9 * (c + 1) // total.item() for c in counts[0].tolist()]]


def plain_divergence(rows, least_docs, top):
    docs, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    found = []
    for lang in docs.keys():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        own = {s: share(n) for (of, s), n in used.items() if of == lang}
        q = share(sum((n for (of, _), n in used.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other) for other, r in own.items() if other != source]
            terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if used[lang, source][t] and p[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(order, 1)]
    return sorted(found)


@pytest.mark.parametrize("held_bytes", [divergence.HELD_BYTES, 700, 0])
def test_equals_exact_arithmetic(spark, held_bytes, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 50)
    monkeypatch.setattr(divergence, "CELLS", 64)
    rng = random.Random(7)
    words = [rng.choice(("The", "é", "ΑΣ", "x", "漢")) + chr(97 + i % 26) * (i % 5) + chr(65 + i // 26) for i in range(200)]
    rows = [(rng.choice((" ", "1", "\0", "_")).join(rng.choices(words[:rng.choice((5, 200))], k=rng.randrange(60))),
             rng.choice(("en", "fr", "", None)), rng.choice(("web", "news", "Books", None))) for _ in range(150)]
    rows += [("alone in its language", "xx", "a"), (None, "xx", "b"), (None, "yy", "a"), rows[0], rows[0]]
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, term int")
    got = divergence.source_divergence(documents.repartition(4), top=20, held_bytes=held_bytes)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 3, 20)


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(none).count() == 0
