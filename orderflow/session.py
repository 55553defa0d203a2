"""Session helpers: a configured SparkSession, checkpoint and output folders.

Library functions never invent storage locations on a cluster.  Checkpoints go
to the folder the cluster names in ``spark.checkpoint.dir``; published tables
and reports go to a folder the caller passes or names in ``orderflow.output.dir``,
else to a new folder in the warehouse (``spark.sql.warehouse.dir``), which all
executors share.  Only a session whose tasks run in one process (tests, a laptop)
falls back to a fresh temporary folder when nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "orderflow.output.dir"


def build_session(app_name: str = "orderflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """SparkSession with the settings the backlog jobs are written for.

    AQE re-plans joins at runtime (broadcast only after measuring a side, and
    split skewed partitions such as one container holding many lines).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Checkpoint files of a frame are removed once the frame is garbage
        # collected, so repeated jobs do not fill the shared checkpoint folder.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Whether all tasks run in this process; ``local-cluster`` starts executors of their own."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session, set from ``spark.checkpoint.dir``.

    A cluster must name a shared folder; in local mode an unset folder is
    replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="orderflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block remove their shuffle files when they end."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def stored_rows(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, computed once for several readers within this block.

    They lie in a new folder beside the checkpoints, which goes when the block ends.
    Unlike a checkpoint they are compressed, and each reader reads only its columns.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder for published tables: the argument, else ``orderflow.output.dir``.

    If neither is given, every call names a new folder, on a cluster in its warehouse.
    """
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return f"{warehouse}/orderflow-output-{uuid.uuid4().hex}"
    return tempfile.mkdtemp(prefix="orderflow-output-")
