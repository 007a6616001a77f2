"""The whole pipeline on the small tables and on rows with nulls and repeats."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_takes_effect(spark, data_root, size):
    root = f"{data_root}/{size}"
    raw = spark.read.parquet(f"{root}/documents.parquet")
    docs = raw
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == raw.columns, name
        assert docs.schema.simpleString() == raw.schema.simpleString()
    kept = docs.count()
    assert raw.count() * 0.5 < kept < raw.count()
    ids = corpus_pipeline.encode(spark, docs, root)
    assert ids.count() == kept and "ids" in ids.columns and "text" not in ids.columns
    assert docs.where("text rlike 'password=[a-z0-9]{8}'").count() == 0
