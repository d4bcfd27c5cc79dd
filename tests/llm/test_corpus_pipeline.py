"""The corpus pipeline: every stage on odd rows, and its decisions together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from fieldspark.llm.storage import stored, table


def test_stages_keep_columns_and_decide(spark, sf001):
    docs = table(spark, sf001, "documents")
    odd = docs.limit(3).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")
    now, sizes = docs.unionByName(odd), []
    for _, stage in corpus_pipeline.STAGES:
        now = stored(stage(spark, now, sf001), "test-stage")
        sizes.append(now.count())
        if len(sizes) < 5:
            assert now.columns == docs.columns
    assert docs.count() > sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 300
    assert now.where("not lossless or n_tokens < 50").count() == 0


def test_empty_table_passes_all_stages(spark, sf001):
    now = table(spark, sf001, "documents").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, sf001)
    assert now.count() == 0
