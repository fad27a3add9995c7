"""Each operator applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.llm.decontamination import leaked_items
from pagefold.llm.exact_duplicates import exact_duplicates
from pagefold.llm.html_text import extract_text
from pagefold.llm.licenses import license_notices
from pagefold.llm.mixing import repetitions
from pagefold.llm.near_duplicates import Linking, near_duplicates
from pagefold.llm.repeated_spans import remove_repeated_spans
from pagefold.llm.toxicity import fit_chain, score
from pagefold.llm.url_rules import judge_urls
from pagefold.llm.web_archives import read_archives, write_archives
from pagefold.session import run_folder


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies: word pairs, 80 percent in common, smallest id kept."""
    return near_duplicates(_documents(spark, sf_dir), Linking(shingle_words=2))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probabilities by a chain fitted on the labelled ones, and whether it is toxic."""
    docs = _documents(spark, sf_dir)
    return score(docs, fit_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return leaked_items(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are equal but for case, and which of them stays."""
    return exact_duplicates(_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes of every document."""
    return repetitions(_documents(spark, sf_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


#: Allowed and blocked parts of the crawl.
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow, also through aliases."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), CRAWL_RULES)


def license_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of all documents, with the family of each."""
    return license_notices(_documents(spark, sf_dir))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier one has."""
    return remove_repeated_spans(_documents(spark, sf_dir)).drop("kept")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawled pages written as web archives and read back: which records hold a payload, which refer to one."""
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder, date="2024-12-01T00:00:00Z")

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, "^urn:page:(.+)", 1).try_cast("bigint").alias(record_id)

    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"), "url"
    )
