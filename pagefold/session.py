"""Session settings and shared storage locations.

Jobs never pick a machine-local folder for intermediate or output data. They
write below the folder the cluster names in ``spark.checkpoint.dir`` (shared
storage every executor can reach), or below a folder the caller passes in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC for date arithmetic, adaptive execution for
# runtime re-planning (partition coalescing, skew splits, broadcast conversion
# only after the real size of a side is known).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not guess a local path.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` if none is set.

    Meant for tests and local runs; on a cluster the setting is already there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/pagefold/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``pagefold`` importable in Python workers (for Arrow UDF stages).

    Zips the package's source once per session and hands the archive to
    ``addPyFile``; Spark's file server then ships it from the driver to every
    executor. The archive is a build artifact of the driver process, not data,
    so it is made next to the driver rather than in shared storage.
    """
    import os
    import tempfile
    import zipfile

    import pagefold

    conf_key = "pagefold.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(pagefold.__file__))
    folder = tempfile.mkdtemp(prefix="pagefold-lib-")
    archive = os.path.join(folder, "pagefold.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")
