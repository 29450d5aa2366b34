"""Stages of corpus preparation keep the columns they are given and stand odd tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settlekit.llm import language
from settlekit.sources.tables import read_table

CLASHING = {"score": 99.5, "spans": "kept", "_text_hash": 1, "_h": 2, "lang_pred": "x", "_row": 3}


@pytest.fixture(scope="module")
def with_more_columns(spark, sf):
    docs = read_table(spark, sf, "documents").withColumns({k: F.lit(v) for k, v in CLASHING.items()})
    odd = docs.limit(2).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    return docs.union(odd).union(docs.limit(3)).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns(spark, sf, with_more_columns, name, stage):
    kept = stage(spark, with_more_columns, sf)
    assert kept.columns == with_more_columns.columns
    others = ["doc_id", *CLASHING]
    assert kept.select(others).exceptAll(with_more_columns.select(others).union(with_more_columns.select(others))).count() == 0
    assert kept.count() > 100
    assert stage(spark, with_more_columns.limit(0), sf).count() == 0


def test_last_stage_packs_all(spark, sf, with_more_columns):
    packed = corpus_pipeline.packing(spark, with_more_columns, sf)
    assert packed.where("start = 0").count() == with_more_columns.count()
    assert corpus_pipeline.packing(spark, with_more_columns.limit(0), sf).count() == 0


def test_long_texts_are_labelled_like_short_ones(monkeypatch, spark, sf):
    docs = read_table(spark, sf, "documents")
    model = language.learn(docs)
    texts = [r.text for r in docs.select("text").limit(40).collect()]
    whole = language.label_texts(texts, model, 12.0)
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 100)
    assert language.label_texts(texts, model, 12.0)[::2] == whole[::2]
