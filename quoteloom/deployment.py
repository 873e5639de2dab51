"""Deployment configuration: topics, storage paths and the search index."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from quoteloom.schemas import FEEDS, REJECTED_MESSAGE_SCHEMA, Feed
from quoteloom.session import new_workspace_path
from quoteloom.sinks.index import ClusterIndex, FolderIndex, SearchIndex
from quoteloom.sinks.snapshot import SnapshotStore
from quoteloom.sinks.store import BarStore
from quoteloom.sinks.tables import SegmentedTable
from quoteloom.sources.topics import FolderTopic, Topic, get_captured_topic


@dataclass(frozen=True)
class Deployment:
    """Sources and sinks shared by the jobs. Each defaults to a folder under `home`.

    `topics` maps feed names to topics, such as `KafkaTopic`s; `cluster` is a search cluster.
    `files_per_batch` limits how many files a stream reads from a folder topic per micro-batch.
    """

    spark: SparkSession
    home: str
    topics: Mapping[str, Topic] = field(default_factory=dict)
    cluster: ClusterIndex | None = None
    store_format: str = "json"
    files_per_batch: int | None = None

    def topic(self, feed: Feed) -> Topic:
        path = f"{self.home}/topics/{feed.topic}"
        return self.topics.get(feed.name) or FolderTopic(
            self.spark, path, self.files_per_batch
        )

    def progress(self, job_name: str) -> str:
        """Return a stream's checkpoint path. Keep or delete it together with the job's outputs."""
        return f"{self.home}/progress/{job_name}"

    def table(self, name: str) -> str:
        return f"{self.home}/tables/{name}"

    @property
    def snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.home}/snapshots")

    @property
    def store(self) -> BarStore:
        return BarStore(self.spark, f"{self.home}/store", self.store_format)

    @property
    def quarantine(self) -> SegmentedTable:
        """Raw messages rejected during ingestion, each with its rejection reason."""
        return SegmentedTable(
            self.spark, f"{self.home}/quarantine", REJECTED_MESSAGE_SCHEMA
        )

    @property
    def reports(self) -> str:
        return f"{self.home}/reports"

    @property
    def index_folder(self) -> FolderIndex:
        return FolderIndex(self.spark, f"{self.home}/index", compression="gzip")

    @property
    def index(self) -> SearchIndex:
        return self.cluster or self.index_folder


def create_deployment(spark: SparkSession) -> Deployment:
    """Create an empty deployment in a new workspace."""
    return Deployment(spark, new_workspace_path(spark, "site"))


def create_replay_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    """Create a deployment in a new workspace that replays the topics captured in `data_dir`."""
    topics = {feed.name: get_captured_topic(spark, data_dir, feed) for feed in FEEDS}
    return replace(create_deployment(spark), topics=topics)
