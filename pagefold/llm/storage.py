"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagefold.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, and read back.

    Cuts the lineage: later stages read the files, which outlive any executor.
    The folder is new for every call.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
