"""Session helpers: building a session for local runs and locating the shared work folder."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "flatscope") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed ones; Arrow
    batches are kept small because a stored result page is tens of kilobytes.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config(STATE_STORE, ROCKSDB)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream progress.

    It is the cluster's ``spark.checkpoint.dir``. A session without that
    setting uses a folder in its warehouse (``spark.sql.warehouse.dir``),
    which every executor reaches as well.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/flatscope-work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


class shuffle_partitions:
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n`` (None leaves it), then restore it.

    A streaming query fixes its number of state partitions from this setting
    when it first starts, so a stream sized for its data is started inside it.
    """

    def __init__(self, spark: SparkSession, n: int | None):
        self.spark = spark
        self.n = n
        self.before = None

    def __enter__(self):
        if self.n is not None:
            self.before = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(self.n))
        return self

    def __exit__(self, *exc):
        if self.n is not None:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.before)
        return False


@contextlib.contextmanager
def state_on_disk(spark: SparkSession):
    """Streams that first start in this block keep their state in RocksDB, on disk instead of in the executors' heap."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
