"""Dump sources: compressed XML dump files, the stored record table, title files.

:func:`read_dump_files` turns a glob of (bzip2) XML dump files into the record
table ``(file, pos, page_xml)``. It reads with the text source split at
page ends, which splits a compressed file across tasks; the XML file source
would read each file in one task and loses pages of chunks without a root
element. Positions are numbered without one task per file: record counts per
input split are summed into split offsets over the small table of splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagefold.sources.tables import read_table

PAGE_END = "</page>"

#: Files are split before the last character of a page end. It then opens the next
#: piece, which shows that the page before was complete even at the end of a file.
SEPARATOR = PAGE_END[:-1]


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The stored dump record table of a data folder."""
    return read_table(spark, root, "dump_pages", "file", "pos", "page_xml")


def number_records(raw: DataFrame) -> DataFrame:
    """Records ``(file, pos, page_xml)`` from text split at ``SEPARATOR``.

    ``raw`` has ``file``, ``block_start`` (the input split), ``seq`` (a
    ``monotonically_increasing_id`` taken right at the scan, so it follows file
    order within a split) and ``value``. Record counts per split become split
    offsets over the small table of splits, so no file is numbered in one task.
    Each record ends with ``</page>`` except the last one of a file, which is
    kept as it is: the trailer after the last page, or a page cut off by a
    truncated file. Nothing is left after a file that ends at ``</page>``.
    """
    splits = raw.groupBy("file", "block_start").agg(F.min("seq").alias("seq0"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn(
        "last_pos", F.sum("n").over(Window.partitionBy("file")) - 1
    )
    numbered = raw.join(splits, ["file", "block_start"]).select(
        "file",
        (F.col("offset") + F.col("seq") - F.col("seq0")).alias("pos"),
        F.regexp_replace("value", "^>", "").alias("value"),
        "last_pos",
    )
    closed = F.when(F.col("pos") == F.col("last_pos"), F.col("value")).otherwise(
        F.concat(F.col("value"), F.lit(PAGE_END))
    )
    return numbered.where("pos < last_pos OR value != ''").select("file", "pos", closed.alias("page_xml"))


def with_scan_columns(lines: DataFrame) -> DataFrame:
    """File path, input split and scan order of lines read by the text source."""
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value"),
    )


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Records ``(file, pos, page_xml)`` of the dump files at ``path`` (a folder or glob).

    Fails with Spark's path error if ``path`` does not exist.
    """
    lines = spark.read.option("lineSep", SEPARATOR).text(path)
    return number_records(with_scan_columns(lines))


def read_title_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines of title files ``(file, line_no, line)``."""
    return read_table(spark, root, "title_lines", "file", "line_no", "line")


def read_title_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text title files, one title per line, as a ``title`` column."""
    return spark.read.text(path).toDF("title")
