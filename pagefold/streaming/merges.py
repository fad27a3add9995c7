"""Batch upserts into keyed tables: latest responses and the page index.

Both merges are idempotent: applying a batch twice, or any batch already
applied, leaves the table as it was. They keep what they need to stay that
way (a ledger of request ids, a list of merged files) next to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.operators import dumps as D
from pagefold.streaming.store import KeyedStore, latest_per_key, path_exists

RESPONSE_KEYS = ["endpoint", "title"]


def merge_latest_responses(spark: SparkSession, responses: DataFrame, out: str, buckets: int = 16) -> None:
    """Upsert ``responses`` into the newest-response table at ``<out>/latest``.

    ``<out>/requests`` is an append-only ledger of requests partitioned by a
    hash bucket of the key; copies of a request collapse by ``request_id``
    when read, so ``fetches`` counts each request once however often it is
    merged. Only the keys in the batch are recomputed, from the ledger
    buckets they live in, and upserted into the versioned ``latest`` table.
    """
    bucket = F.pmod(F.hash("endpoint", "title"), F.lit(buckets)).alias("bucket")
    requests = responses.select("request_id", "endpoint", "title", "status", "fetched_at", bucket).checkpoint()
    requests.write.mode("append").partitionBy("bucket").parquet(f"{out}/requests")
    keys = requests.select(*RESPONSE_KEYS, "bucket").distinct()
    touched = [r[0] for r in keys.select("bucket").distinct().collect()]
    ledger = (
        spark.read.parquet(f"{out}/requests")
        .where(F.col("bucket").isin(touched))
        .join(keys, [*RESPONSE_KEYS, "bucket"], "left_semi")
        .dropDuplicates(["request_id"])
    )
    latest = ledger.groupBy(*RESPONSE_KEYS, "bucket").agg(
        F.max_by(F.struct("request_id", "status", "fetched_at"), F.struct("fetched_at", "request_id")).alias("_l"),
        F.count(F.lit(1)).alias("fetches"),
    )
    table = latest.select(*RESPONSE_KEYS, "_l.request_id", "_l.status", "_l.fetched_at", "fetches", "bucket")
    KeyedStore(spark, f"{out}/latest", RESPONSE_KEYS, "bucket").upsert(
        table, latest_per_key(RESPONSE_KEYS, ["fetches", "fetched_at", "request_id"])
    )


def read_latest_responses(spark: SparkSession, out: str) -> DataFrame:
    """Current newest-response table of :func:`merge_latest_responses`."""
    return KeyedStore(spark, f"{out}/latest", RESPONSE_KEYS, "bucket").table(
        "endpoint string, title string, request_id bigint, status int, fetched_at timestamp, fetches bigint"
    )


def merge_page_files(spark: SparkSession, records: DataFrame, out: str, buckets: int = 16) -> DataFrame:
    """Merge all files of ``records`` that were not merged before into the page index keyed by page id.

    The newest occurrence per id wins: greatest revision timestamp (string
    order, NULL lowest), then the later file, then the larger position. That
    rule does not depend on merge order, so all new files are merged in one
    pass, and merging one again is harmless. Their names are then recorded in
    ``<out>/merged``. Returns the index table.
    """
    merged_log = f"{out}/merged"
    files = records.select("file").distinct()
    if path_exists(spark, merged_log):
        done = spark.read.schema("file string").parquet(merged_log)
        files = files.join(done, "file", "left_anti")
    files = files.checkpoint()
    occ = D.page_index(records.join(files, "file", "left_semi")).where(F.col("id").isNotNull())
    rows = occ.select(
        "id",
        "title",
        "timestamp",
        "file",
        "pos",
        F.pmod(F.hash("id"), F.lit(buckets)).alias("bucket"),
    ).withColumn("_has_ts", F.col("timestamp").isNotNull())
    order = ["_has_ts", "timestamp", "file", "pos"]
    KeyedStore(spark, f"{out}/index", ["id"], "bucket").upsert(rows, latest_per_key(["id"], order))
    files.write.mode("append").parquet(merged_log)
    return read_page_index(spark, out)


def read_page_index(spark: SparkSession, out: str) -> DataFrame:
    """Current page index of :func:`merge_page_files`."""
    return KeyedStore(spark, f"{out}/index", ["id"], "bucket").table(
        "id bigint, title string, timestamp string, file string, pos bigint"
    )
