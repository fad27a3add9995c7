"""The corpus pipeline on a small data folder, with odd rows among its documents."""

from __future__ import annotations

import corpus_pipeline
from pagefold.llm.storage import saved


def test_stages_keep_columns_and_drop_only_what_they_should(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    odd = spark.createDataFrame(
        [(None, None, None, None, None), (10**9, "", "en", None, 0), (10**9 + 1, None, None, "new", None)], docs.schema
    )
    docs, counts = docs.union(odd), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, small), "test-stage")
        counts.append(docs.count())
        if name != "shards":
            assert docs.columns == columns
    assert 30 < counts[2] <= counts[1] <= counts[0] <= 63
    assert counts[4] == counts[3] > 0
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 3
