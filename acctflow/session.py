"""Session helpers: time zone, working folders and a local session for tests and tools."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All event times of the domain are UTC; day and month grouping must not drift.

    Also sets how repeated keys in payloads are read, how long lists prune files, how large compiled
    methods get, how tables are compressed and when shuffle files are removed."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A payload that repeats a key is valid JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Lists of days and buckets prune Parquet files one by one, not by their least and greatest value.
    spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", "256")
    # The JVM only interprets methods beyond this size; Spark then generates several smaller ones.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    # Ids are random hexadecimal digits, which the default codec leaves at full length.
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    # Shuffle files go with the query that wrote them, not when the driver next collects its garbage.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it, so every executor
    and a restarted driver see the same files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/acctflow-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` and return it as written.

    The table goes below ``out_dir``, where it must not exist yet, or below a fresh folder.
    """
    path = f"{out_dir or new_work_dir(df.sparkSession, 'tables')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "acctflow") -> SparkSession:
    """A local session configured like the cluster jobs (UTC, AQE, Arrow), for tests and tools."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ensure_utc(spark)
    return spark


#: Folders that are removed when the current block of temporary_rows ends.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_rows(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`materialize` stores within the block when the block ends.

    For jobs that have written their results by then.
    """
    folders: list[str] = []
    outer = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for jobs where several branches read the same costly input.

    The rows go to the shared checkpoint folder as a table, so the result survives the loss of
    any executor, takes a fraction of the space of checkpointed rows, and is read by column.
    """
    folder = new_work_dir(df.sparkSession, "rows")
    if (folders := _temporary.get()) is not None:
        folders.append(folder)
    return written(df, "rows", folder)


def prepare_session(spark: SparkSession) -> None:
    """Settings every job expects: UTC session time, and a checkpoint folder when the
    session has none (local runs; clusters name their shared folder themselves)."""
    ensure_utc(spark)
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
