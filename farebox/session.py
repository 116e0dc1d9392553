"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# For so long plain SQL may go on with a table's old file listing after files were added.
LISTING_SECONDS = 60


def build_session(master: str | None = None, app_name: str = "farebox", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are handled as ``timestamp_ntz`` throughout, but the session
    zone is pinned to UTC so that any zoned value prints the same everywhere.
    Adaptive execution stays on so that shuffles coalesce and skewed joins split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.metadataCacheTTLSeconds", str(LISTING_SECONDS))
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Tables, lakes, models and stream checkpoints written by the jobs go below
    it, so every executor can reach them and they survive the loss of any one
    machine.  The setting is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/farebox-runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared root when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/farebox-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame over it.

    Used where a plan would otherwise be recomputed from its sources by
    several later actions (for example a fitted model's training rows).
    A reliable checkpoint survives executor loss, unlike a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder, and read from there.

    As :func:`cut_lineage`, but the planner then knows the table's real size and reads only the columns in use.  Loops need this: a
    checkpoint keeps the size that was estimated for its plan, and estimates of joins multiply with each pass.
    """
    path = new_run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder below the shared root that is removed when the block ends, also by an error."""
    folder = new_run_dir(spark, job)
    try:
        yield folder
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to the shared folder for the length of a block, for input that is costly to read again.

    Nothing is held on the executors, so losing one costs no second reading of the source.
    """
    with temporary_dir(df.sparkSession, "kept") as folder:
        df.write.parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
