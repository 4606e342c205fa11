"""Session helpers: building a session and finding the shared output folder.

Jobs that write side outputs (manifests, CSVs, exported datasets, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. When that is unset they use the session's
configured warehouse folder (``spark.sql.warehouse.dir``), the other shared
location a cluster names. The library never invents a temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "boxset", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce and skewed join
    partitions are split at run time. Arrow batches to Python are capped at
    256 rows, because rows carrying picture bytes are large. The UI is off:
    jobs are batch runs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # rows per Arrow batch sent to Python: picture bytes make rows large
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: set it to a folder on shared storage "
            "so that jobs can write their outputs and checkpoints there")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/boxset/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of the dataset folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stage(df, name: str):
    """Write an intermediate result once to the shared folder and read it
    back, cutting its lineage.

    Used where a plan reuses an expensive intermediate several times (each
    reuse would otherwise recompute it) and where recomputing it after an
    executor loss would be costly."""
    spark = df.sparkSession
    path = new_output_dir(spark, f"stage/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)
