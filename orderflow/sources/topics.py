"""Kafka and file-backed message topics behind a common interface that returns ``MESSAGE_SCHEMA`` rows."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderflow.schemas import INT, LONG, MESSAGE_SCHEMA
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import create_scratch_folder

# Repeated JSON keys make messages compress well. Gzip is not splittable, so files are kept small.
_PUBLISH_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "200000"}


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each row's ``msg_value``, which must be a single line of text, as one message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector, which receives ``options``."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._messages(self.spark.read)

    def read_stream(self) -> DataFrame:
        return self._messages(self.spark.readStream)

    def publish(self, messages_df: DataFrame) -> None:
        writer = messages_df.select(col("msg_value").alias("value")).write
        writer.format("kafka").options(**self._settings(topic=self.name)).save()

    def latest_offsets(self) -> str:
        """Return each partition's end offset as JSON. Starts a stream at ``latest`` to avoid reading messages."""
        probe_df = replace(
            self, options={**self.options, "startingOffsets": "latest"}
        ).read_stream()
        checkpoint = create_scratch_folder(self.spark, "offsets")
        query = probe_df.writeStream.trigger(availableNow=True).start(
            format="noop", checkpointLocation=checkpoint.uri
        )
        query.awaitTermination()
        checkpoint.remove_temporary()
        return json.dumps(
            json.loads(query.lastProgress.json)["sources"][0]["endOffset"]
        )

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _messages(self, reader) -> DataFrame:
        # Without a record limit, each of the few Kafka partitions would be read and parsed by a single task.
        options = self._settings(
            subscribe=self.name,
            startingOffsets="earliest",
            maxRecordsPerPartition="1000000",
        )
        records_df = reader.format("kafka").options(**options).load()
        return records_df.select("timestamp", "partition", "offset", "value").toDF(
            *MESSAGE_SCHEMA.names
        )


@dataclass(frozen=True)
class JsonLinesTopic:
    """A folder of UTF-8 text files with one message per line.

    Messages have no partition or offset, and their timestamp is the file modification time. Reads accept both
    plain and compressed files. Writes produce small gzip files, unless ``options`` overrides ``compression``
    or ``maxRecordsPerFile``.
    """

    folder: Folder
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._messages(self.folder.spark.read)

    def read_stream(self) -> DataFrame:
        return self._messages(self.folder.spark.readStream)

    def publish(self, messages_df: DataFrame) -> None:
        options = {
            name: self.options.get(name, default)
            for name, default in _PUBLISH_WRITE_OPTIONS.items()
        }
        writer = messages_df.select(col("msg_value").cast("string")).write
        writer.mode("append").options(**options).text(self.folder.uri)

    def _messages(self, reader) -> DataFrame:
        lines_df = reader.options(**self.options).text(self.folder.uri)
        return lines_df.select(
            col("_metadata.file_modification_time").alias("msg_time"),
            lit(None).cast(INT).alias("msg_partition"),
            lit(None).cast(LONG).alias("msg_offset"),
            col("value").cast("binary").alias("msg_value"),
        )


@dataclass(frozen=True)
class ArchivedTopic:
    """A Parquet file or folder of archived broker messages with their partition, offset and timestamp."""

    folder: Folder
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._messages(self.folder.spark.read)

    def read_stream(self) -> DataFrame:
        return self._messages(self.folder.spark.readStream)

    def publish(self, messages_df: DataFrame) -> None:
        raise ValueError(
            "an archive is read-only, because only a broker can assign offsets"
        )

    def _messages(self, reader) -> DataFrame:
        file_reader = reader.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup="true", **self.options
        )
        # The streaming file source accepts a single file only as a glob pattern.
        parent, slash, name = self.folder.uri.rpartition("/")
        return file_reader.parquet(
            f"{parent}{slash}{{{name}}}" if self.folder.is_file() else self.folder.uri
        )


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at ``kafka:<servers>/<name>``, ``jsonl:<folder>`` or ``archive:<folder>``."""
    scheme, _, location = address.partition(":")
    servers, _, name = location.rpartition("/")
    if scheme == "kafka" and servers and name:
        return KafkaTopic(spark, servers, name, options or {})
    if scheme == "jsonl" and location:
        return JsonLinesTopic(Folder(spark, location), options or {})
    if scheme == "archive" and location:
        return ArchivedTopic(Folder(spark, location), options or {})
    raise ValueError(
        f"expected kafka:<servers>/<name>, jsonl:<folder> or archive:<folder>, not {address!r}"
    )
