"""Chunk numbering reports and the re-chunking export of dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.operators import chunks as K
from pagefold.plans.dump_reports import PAGE_OCCURRENCES_SQL, with_ctes
from pagefold.session import run_folder
from pagefold.sources.dump import read_records


def chunk_assign_prefix(spark: SparkSession, root: str, max_bytes: int = K.DEFAULT_MAX_BYTES) -> DataFrame:
    """Each complete page's chunk from the byte total of the earlier pages of its file."""
    pages = K.page_sizes(read_records(spark, root))
    return K.assign_prefix(pages, max_bytes).select("file", "pos", "bytes", "bytes_before", "chunk")


def chunk_manifest_prefix(spark: SparkSession, root: str, max_bytes: int = K.DEFAULT_MAX_BYTES) -> DataFrame:
    """Pages and bytes per file and chunk under the byte-offset rule."""
    return K.manifest(chunk_assign_prefix(spark, root, max_bytes))


def chunk_assign_greedy(
    spark: SparkSession, root: str, max_bytes: int = K.DEFAULT_MAX_BYTES, block: int = K.DEFAULT_BLOCK
) -> DataFrame:
    """Each complete page's chunk under the rule that closes a chunk once it reaches the threshold."""
    pages = K.page_sizes(read_records(spark, root))
    return K.assign_greedy(pages, max_bytes, block).select("file", "pos", "bytes", "chunk")


def dump_rechunk_greedy(
    spark: SparkSession,
    root: str,
    max_bytes: int = K.DEFAULT_MAX_BYTES,
    out: str | None = None,
    block: int = K.DEFAULT_BLOCK,
) -> DataFrame:
    """Write every dump file as bzip2 chunks of whole pages and report the chunks written.

    The manifest is computed from the files read back, and the job fails if
    their page count differs from the number of complete pages.
    """
    out = out or run_folder(spark, "rechunk")
    pages = K.page_sizes(read_records(spark, root), keep_text=True)
    assigned = K.assign_greedy(pages.select("file", "pos", "bytes"), max_bytes, block)
    with_text = assigned.join(pages.select("file", "pos", "page_text"), ["file", "pos"])
    K.write_chunks(with_text, out)
    written = K.read_chunks(spark, out)
    keys = pages.select("file", K.file_key(F.col("file")).alias("file_key")).distinct()
    report = (
        written.groupBy("file_key", "chunk")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("bytes").cast("bigint").alias("bytes"))
        .join(keys, "file_key")
        .select("file", F.col("chunk").cast("int").alias("chunk"), "pages", "bytes")
    )
    total_written = written.count()
    total_pages = pages.count()
    if total_written != total_pages:
        raise RuntimeError(f"re-chunking wrote {total_written} pages of {total_pages}")
    return report


# ------------------------------------------------------------ reference SQL
# ``{max_bytes}`` is filled in with the threshold (see ``with_threshold``).

PAGE_SIZES_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + """,
sizes AS (SELECT file, pos, CAST(octet_length(encode(page_text)) AS BIGINT) AS bytes FROM occ)
"""

CHUNK_ASSIGN_PREFIX_SQL = PAGE_SIZES_SQL + """
SELECT file, pos, bytes, bytes_before, bytes_before // {max_bytes} + 1 AS chunk
FROM (SELECT *, CAST(coalesce(sum(bytes) OVER (PARTITION BY file ORDER BY pos
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bytes_before FROM sizes)
"""

CHUNK_MANIFEST_PREFIX_SQL = PAGE_SIZES_SQL + """
SELECT file, chunk, count(*) AS pages, CAST(sum(bytes) AS BIGINT) AS bytes
FROM (SELECT file, bytes, coalesce(sum(bytes) OVER (PARTITION BY file ORDER BY pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // {max_bytes} + 1 AS chunk FROM sizes)
GROUP BY file, chunk
"""

CHUNK_ASSIGN_GREEDY_SQL = PAGE_SIZES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
ordered AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY pos) AS n FROM sizes),
walk(file, n, pos, bytes, chunk, total) AS (
  SELECT file, n, pos, bytes, 1, bytes FROM ordered WHERE n = 1
  UNION ALL
  SELECT o.file, o.n, o.pos, o.bytes,
         CASE WHEN w.total >= {max_bytes} THEN w.chunk + 1 ELSE w.chunk END,
         CASE WHEN w.total >= {max_bytes} THEN o.bytes ELSE w.total + o.bytes END
  FROM walk w JOIN ordered o ON o.file = w.file AND o.n = w.n + 1
)
SELECT file, pos, bytes, CAST(chunk AS BIGINT) AS chunk FROM walk
"""

DUMP_RECHUNK_GREEDY_SQL = "SELECT file, CAST(chunk AS INTEGER) AS chunk, count(*) AS pages, CAST(sum(bytes) AS BIGINT) AS bytes FROM ({greedy}) g GROUP BY file, chunk"


def with_threshold(sql: str, max_bytes: int = K.DEFAULT_MAX_BYTES) -> str:
    """Reference SQL with the chunk threshold filled in."""
    if "{greedy}" in sql:
        sql = sql.replace("{greedy}", CHUNK_ASSIGN_GREEDY_SQL)
    return sql.replace("{max_bytes}", str(int(max_bytes)))
