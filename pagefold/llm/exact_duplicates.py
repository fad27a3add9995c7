"""Exact duplicates by content-defined chunk recipes, in DataFrame functions only.

Texts are cut where their content says so, and each chunk is known by a short
identifier. A document's recipe is the list of its chunks' identifiers; equal
recipes mean equal texts. Only identifiers are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefold.llm.storage import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A chunk ends after the first full stop or line end from 1,000 characters on, or at 8,000.
CHUNK = r"(?s).{1000,7999}?[.\n]|.{1,8000}"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, all else unchanged. Plain ``lower`` does that for texts without other letters."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _described(docs: DataFrame) -> DataFrame:
    """Per row: a digest of the normalised text, and its chunks' 64-bit hashes and digests."""
    text = F.col("_text")
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    described = F.transform(
        chunks, lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest"))
    )
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), lower_ascii(F.coalesce("text", F.lit(""))).alias("_text")
    ).select("doc_id", F.sha2(text, 256).alias("text_sha256"), described.alias("chunks"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Rows are equal when their texts are after lower-casing A-Z; a NULL text
    counts as empty. Of equal rows the one with the largest id is kept.

    A chunk's identifier is its 64-bit hash, verified against the chunks'
    digests: chunks that share a hash but differ get different numbers beside
    it. A row without text has an empty recipe. Rows with one id and text are all kept or all not. A row with a NULL id
    is kept only if no equal row has one. An empty table gives an empty result.
    """
    rows = saved(_described(docs).withColumn("row", F.monotonically_increasing_id()), "chunked")
    chunks = rows.select("row", F.posexplode("chunks").alias("place", "c")).select("row", "place", "c.*")
    same_hash = Window.partitionBy("hash").orderBy("digest")
    identifiers = chunks.select("hash", "digest").distinct().withColumn("number", F.row_number().over(same_hash))
    recipes = (
        chunks.join(identifiers, ["hash", "digest"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "hash", "number"))).alias("recipe"))
    )
    listed = rows.drop("chunks").join(recipes, "row", "left").withColumn("recipe", F.coalesce("recipe", F.array()))
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
