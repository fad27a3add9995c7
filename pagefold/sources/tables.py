"""Reading the named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Readers select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagefold.session import run_folder


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` below ``root``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, job: str, out: str | None = None) -> DataFrame:
    """``df`` written as Parquet to ``out``, or below the shared checkpoint folder, and read back.

    Later steps read the files, so neither a second use nor a lost executor
    repeats the work before them.
    """
    path = out or run_folder(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
