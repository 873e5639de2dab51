"""SparkSession setup and the shared directory for intermediate job results."""

import pickle
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quoteloom.folders import Folder

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Streams run the same plans in every micro-batch; keep all their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied unless overridden by the cluster configuration or the caller.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Otherwise even a small cached DataFrame is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "quoteloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on its time zone or ANSI mode."""
    conf = {**_STARTUP_CONF, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if key not in conf and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if not (spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()):
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
    return (spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()).rstrip(
        "/"
    )


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory so they survive executor loss.

    Parquet allows column pruning and gives the optimizer size statistics. The files are
    removed when the application ends.
    """
    spark = rows.sparkSession
    folder = Folder(spark, get_shared_dir(spark)).scratch(
        f"checkpoint-{uuid.uuid4().hex}"
    )
    folder.discard_at_exit()
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across multiple writes and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, including its class if that is pickled by value."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    """Wrapper that unpickles to its value. Broadcasts do not use cloudpickle by default."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
