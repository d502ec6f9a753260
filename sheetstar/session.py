"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_scan(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    Large inputs already come in many splits and are returned unchanged, so
    no shuffle is added at scale. A small file with a single row group would
    otherwise run every later step in one task; it is hash-partitioned on
    ``key`` (or round-robin) across the default parallelism instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)


def read_spread(spark: SparkSession, data_dir: str, name: str, key: str | None = None) -> DataFrame:
    """read_table followed by spread_scan."""
    return spread_scan(read_table(spark, data_dir, name), key)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or stage tables write
    below this folder, which every executor can reach. Nothing is written to
    machine-local temporary folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/sheetstar/{purpose}/{uuid.uuid4().hex}"


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored at ``path``, unless an earlier run has already finished storing it there."""
    spark = df.sparkSession
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
