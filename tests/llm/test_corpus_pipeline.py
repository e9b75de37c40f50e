"""The pipeline's stages on stored and on odd documents."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.sources.storage import cut_lineage
from tests.llm import plain


def test_every_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, cut_lineage(stage(spark, docs, small_dir))
        sizes.append(docs.count())
        if name == "copied passages":
            shorter = before.alias("b").join(docs.alias("a"), "doc_id").where("a.n_chars < b.n_chars")
            assert shorter.count() > 0
        if name != "packed sequences":
            assert docs.columns == columns
            assert docs.where("n_chars != char_length(text)").count() == 0
            assert docs.select("doc_id").distinct().count() == docs.count()
    assert sizes[1] < sizes[0]
    assert sizes[2] < sizes[1]
    assert sizes[3] == sizes[2]
    assert sizes[4] < sizes[3]
    assert docs.select("doc_id").distinct().count() == sizes[4]


def test_odd_documents_pass_every_stage(spark, small_dir):
    for rows in (plain.corpus(6), []):
        docs = plain.documents(spark, rows)
        for _, stage in corpus_pipeline.STAGES:
            docs = cut_lineage(stage(spark, docs, small_dir))
        assert (docs.count() > 0) == bool(rows)


def test_carried_rows_leave_their_text_out(spark):
    docs = plain.documents(spark, [(1, "one text"), (2, None)])
    carried = docs.select(corpus_pipeline._carried()).select("carried.*")
    assert carried.columns == docs.columns
    assert carried.where("text is not null").count() == 0
