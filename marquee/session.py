"""Session helpers: shared checkpoint folder and scratch locations.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster it must be shared storage (HDFS, S3,
...); it is read from the session and never replaced when set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making the SparkContext use it.

    Order: the SparkContext's current checkpoint directory, then the
    ``spark.checkpoint.dir`` setting. Only a local-mode session with neither
    gets a fresh temporary folder; a cluster session without the setting is
    an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="marquee-checkpoints-")
        sc.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example an HDFS or object-store folder)"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Spark's Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


SHUFFLING_NODES = ("Aggregate", "Join", "Window", "Repartition", "Deduplicate", "Sort", "Expand", "Generate")


def has_shuffles(df) -> bool:
    """Whether the optimised plan of ``df`` contains shuffling operators, so
    that recomputing it (rather than reading a checkpoint) would be costly."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        node = line.lstrip(" :+-!")
        if node.startswith(SHUFFLING_NODES):
            return True
    return False


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to a fresh folder on shared storage and read it back.

    Unlike ``checkpoint()`` this keeps the rows compressed by column, and the
    shuffle files behind them are freed as soon as they are written.
    """
    spark = df.sparkSession
    path, setting = scratch_path(spark, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)
