"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Keep small shuffles spread over the cores: several stages after a
    # shuffle are CPU-heavy per row (dummy locations, pixels, the walk).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "fleetveil",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume.

    All event times are UTC, so the session zone is pinned to UTC.  On a
    cluster leave ``master`` unset and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # Local mode runs every task inside the driver JVM.
            settings["spark.driver.memory"] = "8g"
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables go below it, so they
    survive the loss of any executor.  The setting must name storage every
    node can reach; it is never replaced by a machine-local folder here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


#: State that is kept by key on disk and saved as changes.
_KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_partitions(spark: SparkSession) -> dict[str, str]:
    """At most as many shuffle partitions as the cluster has cores.

    A stream never merges small partitions, as other jobs do, so each costs a
    task, and a store of its own if there is state, in every stage of every
    micro-batch.
    """
    name = "spark.sql.shuffle.partitions"
    return {name: str(min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism))}


def stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside are split to suit the cluster.

    A stream copies the settings when it starts, so the session's own are put
    back at once.
    """
    return _settings(spark, stream_partitions(spark))


def keyed_state(spark: SparkSession) -> AbstractContextManager[None]:
    """``stream_settings``, with the state store that stateful processors need."""
    return _settings(spark, {**stream_partitions(spark), **_KEYED_STATE})


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetveil`` importable by the session's Python workers.

    Arrow-batched steps (the speed walk, frame techniques) run library code
    on the workers.  On a cluster, install the package on the nodes or pass
    it with ``--py-files``; this helper does the latter for a session that
    is already running, by zipping the package once per session.
    """
    import os
    import tempfile
    import zipfile

    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="fleetveil-pkg-")
    path = os.path.join(out_dir, "fleetveil.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, arc)
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)


def stage_folder(spark: SparkSession) -> str:
    """A new folder below the shared checkpoint folder, for this run only.

    The file system removes it when the application ends.
    """
    import uuid

    path = f"{shared_checkpoint_dir(spark)}/fleetveil-stages/{uuid.uuid4().hex}"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(place)
    store.deleteOnExit(place)
    return path


def materialize(df, **options):
    """Cut the plan at a stage boundary and return the stored result.

    The rows are written once below ``spark.checkpoint.dir`` (shared storage)
    and read back, so a lost executor never forces a recomputation from the
    raw logs, and later stages plan against a plain table scan.  ``options``
    are those of the parquet writer.
    """
    path = f"{stage_folder(df.sparkSession)}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_images(df):
    """``materialize`` for rows that hold images, which can be large.

    A reader holds thousands of rows of a row group at once; here they are few,
    both in what is read and in the groups that are written.
    """
    with _settings(df.sparkSession, {"spark.sql.parquet.columnarReaderBatchSize": "16"}):
        return materialize(df, **{"parquet.block.size": str(4 << 20)})
