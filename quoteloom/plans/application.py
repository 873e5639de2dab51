"""The market application: bar ingestion, tick indexing and the weekly batch in one Spark session."""

import threading
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quoteloom.deployment import Deployment
from quoteloom.folders import Folder
from quoteloom.plans.previews import ShowCallback, show_report, show_store
from quoteloom.plans.weekly import run_weekly_batch
from quoteloom.schemas import HISTORICAL, REALTIME
from quoteloom.sinks.documents import RANKED_BARS, TICK_DELIVERIES
from quoteloom.sinks.index import DocumentSpec
from quoteloom.streaming.landing import LANDING_INTERVAL, start_landing
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW, TRIGGER_NO_DELAY
from quoteloom.streaming.tick_index import (
    start_distinct_tick_index,
    start_tick_index,
    wait_for_trading_hours,
)


class JobFailed(RuntimeError):
    """One of the application's jobs failed; the others have been stopped."""


def run_application(
    deployment: Deployment,
    as_of: date | None = None,
    drain: bool = False,
    hold_until_open: bool = False,
    show: ShowCallback = lambda title, rows: None,
) -> None:
    """Run both streams concurrently, and the weekly batch once bar ingestion has caught up.

    With `drain`, the streams stop after processing the available messages; otherwise they keep
    running. If any job fails, the others are stopped and `JobFailed` is raised. A later run resumes
    from the checkpoints. `show` receives a sample of the store at startup, and the weekly batch's
    row counts and ranked bars before indexing.
    """
    _create_directories(deployment)
    show_store(deployment.store, show)
    streams = _StreamManager()

    def run_historical_pipeline() -> None:
        if streams.finish(start_bar_ingestion(deployment, TRIGGER_AVAILABLE_NOW)):
            preview = partial(show_report, show=show)
            run_weekly_batch(
                deployment.store, deployment.index, deployment.reports, as_of, preview
            )
            if not drain:
                streams.finish(start_bar_ingestion(deployment))

    def run_realtime_pipeline() -> None:
        if not hold_until_open or wait_for_trading_hours(streams.stopping):
            streams.finish(
                start_tick_indexing(
                    deployment, TRIGGER_AVAILABLE_NOW if drain else TRIGGER_NO_DELAY
                )
            )

    pipelines = {
        HISTORICAL.name: run_historical_pipeline,
        REALTIME.name: run_realtime_pipeline,
    }
    inherit_session = inheritable_thread_target(deployment.spark)
    with ThreadPoolExecutor(len(pipelines)) as pool:
        futures = {
            pool.submit(inherit_session(pipeline)): name
            for name, pipeline in pipelines.items()
        }
        try:
            done, _ = wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            streams.stop()
    for future in done:
        if error := future.exception():
            raise JobFailed(f"the {futures[future]} path failed: {error}") from error


def start_bar_ingestion(
    deployment: Deployment, interval: str | None = LANDING_INTERVAL
) -> StreamingQuery:
    """Start ingesting the deployment's historical topic into its store."""
    topic = deployment.topic(HISTORICAL)
    checkpoint = deployment.progress("landing")
    return start_landing(
        topic, deployment.store, deployment.quarantine, checkpoint, interval
    )


def start_tick_indexing(
    deployment: Deployment,
    interval: str | None = TRIGGER_NO_DELAY,
    *,
    distinct: bool = False,
    hold_until_open: bool = False,
) -> StreamingQuery:
    """Start streaming the deployment's realtime topic to its index.

    Writes one document per delivered record or, with `distinct`, one per unique tick. With
    `hold_until_open`, blocks until trading hours before starting.
    """
    if hold_until_open:
        wait_for_trading_hours()
    topic = deployment.topic(REALTIME)
    if distinct:
        return start_distinct_tick_index(
            topic, deployment.index, deployment.progress("distinct"), interval
        )
    return start_tick_index(
        topic, deployment.index, deployment.progress("ticks"), interval
    )


def count_sink_rows(deployment: Deployment) -> DataFrame:
    """Count the rows per ticker in the store and in both indexes.

    A search cluster is not queried. Each of its indexes is reported as one row with a null ticker
    and the number of documents accepted from this application.
    """

    def count_by_ticker(target: str, df: DataFrame) -> DataFrame:
        counts = df.filter(col("ticker").isNotNull()).groupBy("ticker").count()
        return counts.select(lit(target), "*").toDF("target", "ticker", "row_count")

    def count_documents(spec: DocumentSpec) -> DataFrame:
        if deployment.cluster is None:
            return count_by_ticker(
                spec.index, deployment.index_folder.read(spec, "ticker")
            )
        total_row = (spec.index, None, deployment.cluster.accepted[spec.index])
        return deployment.spark.range(1).select(*map(lit, total_row))

    store_counts = count_by_ticker("store", deployment.store.read())
    return store_counts.union(count_documents(RANKED_BARS)).union(
        count_documents(TICK_DELIVERIES)
    )


def _create_directories(deployment: Deployment) -> None:
    store = deployment.store
    checkpoints = (deployment.progress(job) for job in ("landing", "ticks"))
    for path in (
        store.folder.path,
        deployment.quarantine.folder.path,
        deployment.reports,
        *checkpoints,
    ):
        Folder(deployment.spark, path).create()


class _StreamManager:
    """Tracks a run's streaming queries so all can be stopped, including any still starting."""

    def __init__(self) -> None:
        self.stopping = threading.Event()
        self._queries: list[StreamingQuery] = []

    def finish(self, query: StreamingQuery) -> bool:
        """Wait for the query to terminate and return whether the run should continue."""
        self._queries.append(query)
        if self.stopping.is_set():
            query.stop()
        query.awaitTermination()
        return not self.stopping.is_set()

    def stop(self) -> None:
        self.stopping.set()
        for query in self._queries:
            query.stop()
