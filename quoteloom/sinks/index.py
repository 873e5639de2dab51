"""Search index sinks that use the Elasticsearch and OpenSearch bulk API.

Document ids are derived from the data, so retried tasks, replayed batches and reruns
overwrite documents instead of duplicating them. Executors send their own partitions.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    size,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quoteloom.folders import Folder
from quoteloom.functions import json_text
from quoteloom.operators.dedup import last_per_key
from quoteloom.schemas import STRING, build_schema
from quoteloom.session import checkpointed
from quoteloom.sinks.bulk_client import Transport, send_bulk
from quoteloom.sinks.tables import SEGMENT, dynamic_overwrite_writer
from quoteloom.sources.tables import no_rows

# A few megabytes per request.
DOCUMENTS_PER_REQUEST = 10_000

# Starts every action's metadata. No document has this field, and quotes in strings are escaped.
_ACTION_METADATA_PREFIX = '{"_index":'
_WRITE_SCHEMA = pa.schema({SEGMENT: pa.string(), "written": pa.int64()})


@dataclass(frozen=True)
class DocumentSpec:
    """A row-to-document mapping: the target index, the columns to keep and the document id."""

    index: str
    schema: StructType
    document_id: Callable[[], Column]
    keep_nulls: bool = False

    def bulk_pairs(self, df: DataFrame) -> DataFrame:
        """Build one `pair` per row: the action and document lines, separated by a newline."""
        document = json_text.to_json(
            json_text.to_json_struct(self.schema.names), self.keep_nulls
        )
        return df.select(
            concat(self._action("index"), lit("\n"), document).alias("pair")
        )

    def bulk_deletions(self, df: DataFrame) -> DataFrame:
        """Build a delete `action` line for each row's document."""
        return df.select(self._action("delete").alias("action"))

    def parsed(self, document: Column) -> Column:
        """Parse a JSON document into a struct with this spec's schema."""
        return from_json(document, json_text.to_json_schema(self.schema)).cast(
            self.schema
        )

    def _action(self, op_type: str) -> Column:
        metadata = struct(
            lit(self.index).alias("_index"), self.document_id().alias("_id")
        )
        return to_json(struct(metadata.alias(op_type)))


class SearchIndex(Protocol):
    def write(self, spec: DocumentSpec, df: DataFrame, segment: str) -> None:
        """Index one document per row. `segment` identifies the write and is stable on reruns."""

    def delete(self, spec: DocumentSpec, df: DataFrame, segment: str) -> None:
        """Delete each row's document, if it exists."""


class ClusterIndex:
    """A search cluster accessed through a transport such as `bulk_client.http_transport`.

    `accepted` counts the documents from successful writes, per index.
    """

    def __init__(
        self, transport: Transport, documents_per_request: int = DOCUMENTS_PER_REQUEST
    ):
        self.accepted: Counter[str] = Counter()
        self._transport = transport
        self._documents_per_request = documents_per_request

    def write(self, spec: DocumentSpec, df: DataFrame, segment: str) -> None:
        self.accepted[spec.index] += self._send(spec.bulk_pairs(df))

    def delete(self, spec: DocumentSpec, df: DataFrame, segment: str) -> None:
        self._send(spec.bulk_deletions(df))

    def _send(self, actions: DataFrame) -> int:
        transport = self._transport
        chunk_size = self._documents_per_request

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    send_bulk(
                        transport, batch.column(0).slice(start, chunk_size).to_pylist()
                    )
                yield pa.record_batch({"sent": [batch.num_rows]})

        return (
            actions.mapInArrow(send_partition, "sent long")
            .select(F.sum("sent"))
            .first()[0]
            or 0
        )


class FolderIndex:
    """File-backed indexes under `<index>/segment=<name>/`, with one complete bulk request per file.

    The files can be posted to a cluster unchanged. As in a cluster, the last write or delete of an
    id wins; sequence numbers are recorded in `<index>/_writes`. With `compression` set to "gzip"
    the files are much smaller and must be posted with `Content-Encoding: gzip`. An index may mix
    compressed and uncompressed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        documents_per_request: int = DOCUMENTS_PER_REQUEST,
        compression: str = "none",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._documents_per_request = documents_per_request
        self._compression = compression

    def write(self, spec: DocumentSpec, df: DataFrame, segment: str) -> None:
        self._file(spec.index, spec.bulk_pairs(df), segment)

    def delete(self, spec: DocumentSpec, df: DataFrame, segment: str) -> None:
        self._file(spec.index, spec.bulk_deletions(df), segment)

    def entries(self, index: str) -> DataFrame:
        """Return the current `doc_id`, `index_name` and `document` JSON for each id in an index.

        Most ids are written once. Duplicates are found by shuffling id hashes, and only those
        entries are deduplicated. That step uses the full id, so hash collisions are harmless.
        """
        folder = self._folder / index
        if not any(name.startswith(f"{SEGMENT}=") for name in folder.names()):
            return no_rows(
                self._spark,
                build_schema(doc_id=STRING, index_name=STRING, document=STRING),
            )
        reader = self._spark.read.schema(
            build_schema(value=STRING, **{SEGMENT: STRING})
        )
        entries = _parse_bulk_actions(
            reader.text(folder.path, lineSep=_ACTION_METADATA_PREFIX)
        )
        entries = entries.withColumn("id_hash", xxhash64("doc_id"))
        duplicate_hashes = checkpointed(
            entries.groupBy("id_hash").count().filter("count > 1").drop("count")
        )
        if not duplicate_hashes.isEmpty():
            latest = self._last_written(
                index, entries.join(duplicate_hashes, "id_hash", "left_semi")
            )
            entries = entries.join(
                duplicate_hashes, "id_hash", "left_anti"
            ).unionByName(latest)
        return entries.filter(col("document").isNotNull()).drop("id_hash", SEGMENT)

    def documents(self, spec: DocumentSpec) -> DataFrame:
        """Return an index's documents as rows with their `doc_id`. Missing fields are null."""
        row = spec.parsed(col("document")).alias("row")
        return self.entries(spec.index).select("doc_id", row).select("doc_id", "row.*")

    def read(self, spec: DocumentSpec, *columns: str) -> DataFrame:
        """Read an index's `documents` without their ids, selecting only `columns` if given."""
        if columns:
            spec = replace(
                spec, schema=StructType([spec.schema[name] for name in columns])
            )
        return self.documents(spec).drop("doc_id")

    def _file(self, index: str, actions: DataFrame, segment: str) -> None:
        writer = dynamic_overwrite_writer(
            actions.withColumn(SEGMENT, lit(segment)), SEGMENT
        )
        writer.option("maxRecordsPerFile", self._documents_per_request)
        writer.text((self._folder / index).path, self._compression)
        seq_no = max(self._write_numbers(index).values(), default=0) + 1
        (self._folder / index / "_writes").mark(f"{seq_no:012d}-{segment}")

    def _last_written(self, index: str, entries: DataFrame) -> DataFrame:
        seq_nos = self._write_numbers(index)
        writes = pa.table([list(seq_nos), list(seq_nos.values())], schema=_WRITE_SCHEMA)
        sequenced_df = entries.join(
            self._spark.createDataFrame(writes), SEGMENT, "left"
        )
        return last_per_key(sequenced_df, ["doc_id"], ["written", SEGMENT]).drop(
            "written"
        )

    def _write_numbers(self, index: str) -> dict[str, int]:
        """Return the sequence number of each segment's latest write."""
        markers = (
            name.split("-", 1)
            for name in sorted((self._folder / index / "_writes").names())
        )
        return {segment: int(seq_no) for seq_no, segment in markers if seq_no.isdigit()}


def _parse_bulk_actions(fragments: DataFrame) -> DataFrame:
    """Parse bulk requests split on `_ACTION_METADATA_PREFIX`. Deletes have a null `document`.

    A fragment's last line is the start of the next action, or empty at the end of a file.
    """
    lines = split("value", "\n")
    metadata = from_json(
        concat(lit(_ACTION_METADATA_PREFIX), lines[0]), "_index string, _id string"
    )
    return fragments.filter(col("value").contains("\n")).select(
        metadata["_id"].alias("doc_id"),
        metadata["_index"].alias("index_name"),
        when(size(lines) > 2, lines[1]).alias("document"),
        SEGMENT,
    )
