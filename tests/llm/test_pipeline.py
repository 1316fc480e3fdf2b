"""The stages from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from hopsale.llm.jobs import table
from tests.conftest import data_root
from tests.llm.conftest import documents, words


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    for name, stage in corpus_pipeline.STAGES[:2]:
        label, good = ("quality", 1) if name == "quality" else ("toxic", 0)
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema
        rows = docs.join(labels, "doc_id").join(kept.selectExpr("doc_id", "1 as kept"), "doc_id", "left").selectExpr(
            f"{label} = {good} as clean", "kept is not null as kept").groupBy("clean", "kept").count().collect()
        n = {(r.clean, r.kept): r["count"] for r in rows}
        assert n[True, True] > 0.97 * (n[True, True] + n.get((True, False), 0))
        assert n[False, False] > 0.8 * (n[False, False] + n.get((False, True), 0))


def test_one_of_each_group_stays(spark):
    base = words(3, 900)
    texts = [words(1, 80), base, base + " end", base, words(2, 80), "", None, "alone"]
    docs = documents(spark, texts + ["unnamed", "unnamed"], [*range(8), None, None])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, i) for i in (0, 1, 4, 5, 7)] + [(True, 0)]


def test_the_whole_run(spark):
    folder = os.path.join(data_root(), "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert sizes and all(r[1] <= 1024 for r in sizes)
