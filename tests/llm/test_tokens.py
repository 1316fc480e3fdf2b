"""Token counts, files, byte BPE and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopsale.llm import byte_bpe, packing, pieces, token_counts, token_files
from tests.llm.conftest import ODD_TEXTS

NOISE = " \n\t ab.'s1\u00e9\u3000\x85\x1c\xa0\u00ab\u201c\u2028\u0301\U0001f389"


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def from_bytes(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer_dir, name, monkeypatch):
    path = os.path.join(tokenizer_dir, name)
    rng = random.Random(5)
    noise = ["".join(rng.choice(NOISE) for _ in range(rng.randrange(300))) for _ in range(200)]
    texts = ODD_TEXTS + noise
    library = Tokenizer.from_file(path)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for group, batch, kept in ((1 << 23, 1 << 16, 10 ** 6), (500, 40, 30)):
        monkeypatch.setattr(pieces, "GROUP_BYTES", group)
        monkeypatch.setattr(pieces.byte_balanced, "__defaults__", (batch,))
        monkeypatch.setattr(pieces, "KEPT_PIECES", kept)
        pieces.id_encoder.cache_clear()
        encoder = pieces.id_encoder(path)
        assert [from_bytes(x) for x in encoder(pa.array(texts)).to_pylist()] == expected
        assert [from_bytes(x) for x in encoder(pa.array(texts, pa.large_string())[5:]).to_pylist()] == expected[5:]
        assert len(encoder.known) <= kept + len(expected) and len(encoder(pa.array([], pa.string()))) == 0


def test_batches_are_balanced_by_bytes():
    rng = random.Random(1)
    texts = ["é" * rng.randrange(1, 50) for _ in range(500)] + ["x" * 5000] + ["y"] * 300
    batches = list(pieces.byte_balanced(texts, 1000))
    assert [t for b in batches for t in b] == texts and all(batches)
    assert all(sum(len(t.encode()) for t in b[:-1]) <= 1000 for b in batches) and len(batches) < 40


def test_token_counts(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    got = odd_documents.select("text", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert [r.n for r in got] == [len(library_ids(path, r.text)) for r in got]
    assert no_documents.select(token_counts.token_count(F.col("text"), path)).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = odd_documents.select("text", byte_bpe.encode_bytes(F.col("text"), path).alias("ids"))
    both = byte_bpe.round_trip(F.col("text"), path)
    for r in ids.withColumn("back", byte_bpe.decode_bytes(F.col("ids"), path)).withColumn("both", both).collect():
        assert (r.both.ids, r.both.decoded) == (r.ids, r.back)
        assert from_bytes(r.ids) == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_perfect_hash_gives_every_key_its_own_slot():
    for n in (1, 2, 10, 5000):
        keys = [f"key {i}".encode() for i in range(n)]
        perfect = byte_bpe.PerfectHash(keys)
        assert sorted(perfect.lookup(keys).tolist()) == list(range(n))
        assert (perfect.lookup(keys) == perfect.slots).all()
        assert 0 <= perfect.lookup([b"stranger"])[0] < n


def test_token_files_hold_all_documents_in_order(odd_documents, no_documents, tokenizer_dir, tmp_path, monkeypatch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    manifest = token_files.write_token_files(odd_documents, f"file://{tmp_path}/files", path, end_id=2, length=64)
    got = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    rows = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.key for r in got] == [r.doc_id for r in rows]
    assert sorted(from_bytes(r.ids) for r in got) == sorted(library_ids(path, r.text) + [2] for r in rows)
    start = 0
    for r in got:
        assert r.start == start
        start += len(r.ids) // 4
    stream = [i for r in got for i in from_bytes(r.ids)]
    read = []
    for row in sorted(manifest.collect(), key=lambda r: r.part):
        reader = token_files.open_token_file(row.file)
        n = sum(reader.get_batch(i).num_rows for i in range(reader.num_record_batches))
        assert n == -(-row.n_tokens // 64)
        for i in range(n):
            ids, mask = token_files.sequence(reader, i)
            assert len(ids) == len(mask) == 64
            read += ids[:mask.true_count].tolist()
    assert read == stream
    empty = token_files.write_token_files(no_documents, f"file://{tmp_path}/none", path, end_id=2)
    assert token_files.read_token_files(empty).count() == 0


def test_differencing_balances_windows():
    assert sorted(sum(s) for s in ([[8, 7, 6, 5, 4][i] for i in w] for w in packing.differencing([8, 7, 6, 5, 4], 2))) == [14, 16]
    rng = random.Random(2)
    sizes = [rng.randrange(1, 100) for _ in range(400)]
    sums = [sum(sizes[i] for i in w) for w in packing.differencing(sizes, 10)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= 3


def test_window_count_rises_when_capacity_is_exceeded():
    rng = random.Random(6)
    for sizes, fewest, windows in (([700, 700, 700], 3, 3), ([600, 600, 600], 2, 3), ([1024, 1, 1023], 2, 2),
                                   ([rng.randrange(1, 1025) for _ in range(90)], 0, None)):
        dealt = packing.pack_group(sizes, 1024)
        assert sorted(at for items in dealt for at in items) == list(range(len(sizes)))
        assert all(sum(sizes[at] for at in items) <= 1024 for items in dealt)
        assert -(-sum(sizes) // 1024) >= fewest and windows in (None, len(dealt))


@pytest.mark.parametrize("long_share", [0.0, 0.05, 0.4])
def test_short_documents_stay_whole_and_nothing_is_padded(long_share):
    rng = random.Random(7)
    sizes = [rng.randrange(1025, 5000) if rng.random() < long_share else rng.randrange(1, 1025) for _ in range(3000)]
    packer = packing.Packer(1024, 0)
    found = [piece for at, n in enumerate(sizes) for piece in packer.add((at,), n)] + list(packer.close())
    pieces, used = {}, {}
    for (at,), start, length, sequence, offset in found:
        pieces.setdefault(at, []).append((start, length))
        used[sequence] = used.get(sequence, 0) + length
    for at, n in enumerate(sizes):
        ends = [0] + [start + length for start, length in sorted(pieces[at])]
        assert [start for start, _ in sorted(pieces[at])] == ends[:-1] and ends[-1] == n
    assert sum(n < 1024 for n in used.values()) <= 10 and max(used.values()) == 1024
    short = [at for at, n in enumerate(sizes) if n <= 1024]
    assert sum(len(pieces[at]) > 1 for at in short) <= (0.15 if long_share < 0.4 else 0.02) * len(short)


@pytest.mark.parametrize("length", [1, 64, 1024])
def test_packing_places_each_id_once(odd_documents, tokenizer_dir, length):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = odd_documents.where("text is null or length(text) < 5000") if length == 1 else odd_documents
    got = packing.pack_documents(rows.withColumnRenamed("doc_id", "name"), path, 0, length, key="name").collect()
    sequences = {}
    for r in got:
        assert len(r.ids) == 4 * r.length and 0 < r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for cuts in sequences.values():
        size = 0
        for offset, n in sorted(cuts):
            assert offset == size
            size += n
        assert size == length or size & (size - 1) == 0 and size < length
    wanted = sorted((str(r.doc_id), i) for r in rows.collect() for i in library_ids(path, r.text) + [0])
    assert sorted((str(r.name), i) for r in got for i in from_bytes(r.ids)) == wanted


def test_packing_an_empty_table(no_documents, tokenizer_dir):
    assert packing.pack_documents(no_documents, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 0).count() == 0
