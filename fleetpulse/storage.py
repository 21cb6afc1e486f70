"""Where jobs put intermediate and output data.

Scratch data goes under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, Hadoop-compatible path) or, where that is
unset, under the session's warehouse; never in a machine-local temporary folder. Each run takes a new, uniquely named
subfolder, so concurrent or repeated runs never touch each other's files.

Lasting tables (facts, quarantine, reports) are written by :func:`write_version`
and read by :func:`read_version`.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; without one, a folder inside the session's warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the configured folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path (not yet created) for one run's scratch output."""
    return f"{checkpoint_root(spark)}/fleetpulse/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the scratch folder: computed once, and not again after a lost executor."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -- tables that are written again ------------------------------------------------
# ``rows`` holds ordinary Parquet rows with a ``version`` column; ``versions`` is a small table of the dates that each
# version covers. The newest version of a date counts.
LOG_COLUMNS = "date date, whole boolean, partition string, columns string, version string"


def write_version(rows: DataFrame, path: str, partition: str | None = None, dates: DataFrame | None = None) -> str:
    """Write ``rows`` to the table at ``path`` in place of what it held, and return the name of this version.

    With ``dates`` (one column), exactly those dates of the date column ``partition`` are replaced; dates without
    rows become empty and all others keep their rows. Without ``dates`` the whole table is. Rows need a non-null
    ``partition``.

    Nothing is deleted or moved: rows count once their version is listed, so a job that stops halfway leaves the table
    as it was. Large dates are written by several tasks, small ones share a task.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    version = f"v{time.time_ns() // 1000:017d}_{uuid.uuid4().hex[:8]}"
    folder = f"{path}/rows/version={version}"
    listed = spark.range(1).select(F.lit(None).cast("date").alias("date"))
    if partition is None:
        rows.write.parquet(folder)
    else:
        kept = rows if dates is None else rows.join(dates.toDF(partition), partition, "left_semi")
        kept.select(rows.columns).hint("rebalance", F.col(partition)).write.partitionBy(partition).parquet(folder)
        listed = listed.union((spark.read.schema(rows.schema).parquet(folder).select(partition) if dates is None else dates).distinct())
    about = {"whole": F.lit(dates is None), "partition": F.lit(partition).cast("string"), "columns": F.lit(rows.schema.json())}
    listed.withColumns(about).coalesce(1).write.parquet(f"{path}/versions/version={version}")
    return version


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_COLUMNS).parquet(f"{path.rstrip('/')}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_dates(spark: SparkSession, path: str) -> DataFrame | None:
    """Per ``date`` that the table at ``path`` covers its newest ``version``; None before the first one."""
    versions = _versions(spark, path)
    return versions and versions.where("date is not null").groupBy("date").agg(F.max("version").alias("version"))


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of the table at ``path``, or None before it was first written."""
    versions = _versions(spark, path)
    if versions is None:
        return None
    whole = F.max(F.when(F.col("whole"), F.col("version")))
    last = versions.agg(F.coalesce(whole, F.lit("")).alias("base"), F.max(F.struct("version", "partition", "columns")).alias("newest")).first()
    schema = StructType.fromJson(json.loads(last["newest"]["columns"]))
    rows = spark.read.schema(StructType([*schema, StructField("version", StringType())])).parquet(f"{path.rstrip('/')}/rows")
    rows = rows.where(F.col("version") >= last["base"])
    if (partition := last["newest"]["partition"]) is not None:
        current = committed_dates(spark, path).withColumnRenamed("date", partition)
        rows = rows.join(current, [partition, "version"], "left_semi")
    return rows.select(*schema.names)
