"""Classifiers on held-out labels, shards and nearest neighbours against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopsale.llm import jobs, neighbours, quality, sampling, sharding, toxicity
from tests.conftest import data_root
from tests.llm.conftest import documents, words


@pytest.mark.parametrize("job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")])
def test_scores_separate_held_out_labels(spark, job, label):
    folder = os.path.join(data_root(), "sf0.1")
    rows = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    scores = {y: np.array([r.score for r in rows if r[label] == y]) for y in (0, 1)}
    assert (scores[1][:, None] > scores[0]).mean() > 0.95
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.93


@pytest.mark.parametrize("fit, score, label", [(toxicity.fit_toxicity, toxicity.toxicity, "toxic"),
                                               (quality.fit_quality, quality.quality, "quality")])
def test_scores_of_odd_texts_and_missing_labels(spark, odd_documents, no_documents, fit, score, label):
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(60)] + [(None, 1, "x"), (61, None, "x")],
                                   f"doc_id bigint, {label} int, text string")
    texts = [("rude awful " if i % 2 else "kind good ") * 20 + words(i, 60) for i in range(60)]
    model = fit(documents(spark, texts + [None]), labels)
    rows = odd_documents.select("text", score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in rows)
    assert len({r.s for r in rows if not r.text}) == 1
    again = fit(documents(spark, texts + [None]), labels)
    assert all(np.array_equal(a, b) for a, b in zip(model, again))
    assert no_documents.select(score(F.col("text"), model)).count() == 0
    unlabelled = fit(no_documents, labels)
    assert {r.s for r in odd_documents.select(score(F.col("text"), unlabelled).alias("s")).collect()} == {0.5}


def test_samples_stay_bounded_when_ids_repeat(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(4, 0)] * 9, "doc_id bigint, toxic int")
    rows = documents(spark, [f"text {i}" for i in range(100)] + ["text again"] * 3000, [*range(100), *[i % 100 for i in range(3000)]])
    found = sampling.labelled_sample(rows, labels, "toxic", 10).collect()
    assert all(0 < sum(r.label == y for r in found) <= 10 for y in (0, 1))
    assert "text again" not in {r.text for r in found}  # of a repeated id, the smallest text counts


def test_too_few_examples_for_a_dictionary_leave_quality_undecided(spark):
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id bigint, quality int")
    assert quality.fit_quality(documents(spark, ["bad", "good"]), labels) == quality.UNDECIDED


@pytest.mark.parametrize("size", [1e-300, 1e-160, 1e150, 1e160])
def test_neighbours_of_very_large_and_small_vectors(spark, size):
    data = np.random.default_rng(2).normal(size=(80, 6))
    table = spark.createDataFrame([(i, (v * size).tolist()) for i, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table.where("vec_id = 0"), table, k=5).orderBy("rank").collect()
    with np.errstate(all="ignore"):
        scores = (data * data[0]).sum(axis=1) * size * size
    best = [i for i in np.lexsort((np.arange(80), -scores)) if i][:5]
    assert [r.vec_id for r in got] == best and np.allclose([r.score for r in got], scores[best], rtol=1e-9)


def test_shards_fit_their_limit_and_split_only_when_needed(spark, odd_documents, no_documents):
    rng, limit = random.Random(3), 20_000
    texts = ["x" * rng.randrange(1, 400) for _ in range(3000)] + ["same"] * 100
    ids = [7 if i % 3 == 0 else i for i in range(3000)] + [5000] * 100
    rows = sharding.assign_shards(documents(spark, texts, ids), limit).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in rows) == sorted((i, len(t)) for i, t in zip(ids, texts))
    sizes = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
        assert len(r.shard) == r.depth
    assert {r.shard: r.shard_bytes for r in rows} == sizes and max(sizes.values()) <= limit
    for shard in sizes:  # the parent of each shard was too large
        assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > limit
        assert not any(s != shard and s.startswith(shard) for s in sizes)
    whole = sharding.assign_shards(odd_documents, 1 << 30).collect()
    assert {r.shard for r in whole} == {""} and len(whole) == odd_documents.count()
    copies = sharding.assign_shards(documents(spark, ["copy"] * 50, [1] * 50), 10).collect()
    assert {(r.depth, r.shard_bytes) for r in copies} == {(64, 200)}
    assert sharding.assign_shards(no_documents, limit).count() == 0


def test_nearest_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 40)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 150)
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(600, 16)).astype(np.float32))}
    vectors |= {600 + i: vectors[3] for i in range(60)}  # ties
    odd = {700: None, 720: [0.0] * 16, 701: [float("nan")] + [1.0] * 15, 702: [None] + [1.0] * 15, 740: [float("inf")] * 16, 760: [],
           800: [1.0, 2.0], 801: [2.0, 1.0], 820: [5.0]}
    table = spark.createDataFrame(
        [(i, v, 1.0, 2) for i, v in (vectors | odd).items()] + [(None, [1.0] * 16, 1.0, 2), (5, vectors[5], 1.0, 2)],
        "vec_id bigint, embedding array<float>, score double, rank int")
    got = {}
    for r in neighbours.nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    keys, data = np.array(list(vectors)), np.array(list(vectors.values()))
    for q in [i for i in vectors if i % 20 == 0]:
        scores = (data * data[keys == q]).sum(axis=1)
        best = [i for i in np.lexsort((keys, -scores)) if keys[i] != q][:7]
        assert [(k, i) for k, i, _ in got[q]] == [(n + 1, keys[i]) for n, i in enumerate(best)]
        assert np.allclose([s for *_, s in got[q]], scores[best], rtol=1e-12)
    assert got[800] == [(1, 801, 4.0)]
    assert set(got) == {i for i in vectors if i % 20 == 0} | {800}
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
