import gzip
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from orderflow.layers.bronze import parse_messages
from orderflow.layers.events import publish_events
from orderflow.schemas import EVENT_SCHEMA, LONG, MESSAGE_SCHEMA, STRING, build_schema
from orderflow.session import default_settings
from orderflow.sources.batch_table import Batch, BatchTable
from orderflow.sources.scratch import materialize, release, create_scratch_folder
from orderflow.sources.tables import create_local_df
from orderflow.sources.topics import JsonLinesTopic, KafkaTopic, open_topic
from orderflow.sources.versioned import (
    ConcurrentCommitError,
    TableSpec,
    VersionedTables,
)
from tests.rows import BASE_TIME, make_event, send, table, values

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)
FIRST_BATCH = Batch("run", 0)


@pytest.fixture
def pairs(spark):
    return lambda **rows: create_local_df(spark, rows.items(), KEY_VALUE_SCHEMA)


@pytest.fixture
def tables(folder):
    return VersionedTables(
        folder,
        {"a": TableSpec(KEY_VALUE_SCHEMA, ["key"]), "b": TableSpec(KEY_VALUE_SCHEMA)},
        max_deltas=2,
    )


def test_retried_batch_preserves_original_rows_and_file_names(folder, pairs):
    table = BatchTable(folder, KEY_VALUE_SCHEMA)
    table.append(pairs(x=1), FIRST_BATCH)
    files = table.read_files().inputFiles()
    table.append(pairs(x=2), FIRST_BATCH)
    assert values(table.read()) == [("x", 1, "run", 0)]
    assert table.read_files().inputFiles() == files


def test_empty_and_uncommitted_batches_are_not_visible(folder, pairs):
    table = BatchTable(folder, KEY_VALUE_SCHEMA)
    table.append(pairs(), FIRST_BATCH)
    assert folder.names() == []
    table.write_aside(pairs(x=1), Batch("run", 1))
    assert table.batches() == values(table.read()) == values(table.read_files()) == []


def test_interrupted_batch_commit_is_hidden_and_completes_on_retry(folder, pairs):
    table = BatchTable(folder, KEY_VALUE_SCHEMA)
    df = pairs(x=1, y=2).repartitionByRange(2, "key")
    table.write_aside(df, FIRST_BATCH)
    target = Path((folder / "run_id=run" / "batch_id=0").create().uri)
    staged_file, _ = Path(folder.uri).glob("_attempt-*/**/*.parquet")
    staged_file.rename(target / staged_file.name)
    assert table.batches() == []
    table.append(df, FIRST_BATCH)
    assert values(table.read(), "key") == ["x", "y"]


def test_upserts_keep_one_row_per_key_and_compact_deltas(tables, pairs):
    tables.commit(replace={"a": pairs(x=1, y=1), "b": pairs(kept=1)})
    original = tables.snapshot()
    tables.commit(upsert={"a": pairs(y=2, z=2)})
    tables.commit(upsert={"a": pairs(z=None)})
    assert values(tables.read("a")) == [("x", 1), ("y", 2), ("z", None)]
    assert tables.superseded() == []
    tables.commit(upsert={"a": pairs(x=4)})
    assert values(tables.read("a")) == [("x", 4), ("y", 2), ("z", None)]
    assert [Path(uri).name.lstrip("0") for uri in tables.superseded()] == [
        "1.full",
        "2.delta",
        "3.delta",
        "2",
        "3",
    ]
    assert values(original.read("a")) == [("x", 1), ("y", 1)]
    assert values(tables.read("b")) == [("kept", 1)]


def test_failed_commit_never_becomes_visible(spark, tables, pairs):
    failing_df = spark.range(1).selectExpr(
        "'x' AS key", "raise_error('disk full') AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        tables.commit(upsert={"a": pairs(lost=1)}, replace={"b": failing_df})
    tables.commit(upsert={"a": pairs(x=1)})
    assert values(tables.read("a")) == [("x", 1)]


def test_commit_from_stale_snapshot_is_rejected(tables, pairs):
    stale = tables.snapshot()
    tables.commit(upsert={"a": pairs(x=1)})
    with pytest.raises(ConcurrentCommitError):
        tables.commit(upsert={"a": pairs(x=2)}, based_on=stale)
    assert values(tables.read("a")) == [("x", 1)]


def test_release_deletes_only_scratch_tables(spark, folder):
    spark.range(3).write.parquet(folder.uri)
    source_df = spark.read.parquet(folder.uri)
    scratch_df = materialize(source_df)
    [file, *_] = scratch_df.inputFiles()
    release(source_df, scratch_df)
    assert folder.exists() and not Path(file.removeprefix("file://")).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "table")


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_kafka_topic_is_read_from_earliest_offset(spark):
    records = create_local_df(spark, [(BASE_TIME, 3, 17, b"{}")], MESSAGE_SCHEMA).toDF(
        "timestamp", "partition", "offset", "value"
    )
    session = MagicMock()
    options = session.readStream.format.return_value.options
    options.return_value.load.return_value = records.select(*reversed(records.columns))
    messages = open_topic(
        session, "kafka:one:9092,two:9092/orders", {"minPartitions": "64"}
    ).read_stream()
    session.readStream.format.assert_called_once_with("kafka")
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
        "minPartitions": "64",
    }
    assert values(messages, *MESSAGE_SCHEMA.names) == [(BASE_TIME, 3, 17, b"{}")]


def test_messages_are_published_to_configured_topic(spark):
    messages = MagicMock()
    KafkaTopic(spark, "one:9092", "orders").publish(messages)
    options = messages.select.return_value.write.format.return_value.options
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "orders",
    }
    options.return_value.save.assert_called_once()


def test_published_files_are_gzip_compressed(spark, folder):
    events = table(
        spark,
        EVENT_SCHEMA,
        *(make_event(f"e{i}", order_id=f"o{i // 4}") for i in range(2000)),
    )
    topic = JsonLinesTopic(folder)
    publish_events(events, topic)
    messages = values(topic.read(), "msg_value")
    files = [file.read_bytes() for file in Path(folder.uri).glob("part-*")]
    assert 5 * sum(map(len, files)) < sum(map(len, messages))
    assert (
        sorted(line for file in files for line in gzip.decompress(file).splitlines())
        == messages
    )
    assert values(parse_messages(topic.read()), *EVENT_SCHEMA.names) == values(events)


def test_large_partition_is_published_as_multiple_files(spark, folder):
    topic = JsonLinesTopic(folder)
    topic.publish(spark.range(450_000, numPartitions=1).toDF("msg_value"))
    assert (len(topic.read().inputFiles()), topic.read().count()) == (3, 450_000)


def test_topic_reads_mixed_plain_and_compressed_files(spark, folder):
    send(folder, make_event("sent"))
    publish_events(
        table(spark, EVENT_SCHEMA, make_event("plain")),
        JsonLinesTopic(folder, {"compression": "none"}),
    )
    publish_events(
        table(spark, EVENT_SCHEMA, make_event("zipped")), JsonLinesTopic(folder)
    )
    assert {file.suffix for file in Path(folder.uri).glob("part-*")} == {".txt", ".gz"}
    assert values(parse_messages(JsonLinesTopic(folder).read()), "event_id") == [
        "plain",
        "sent",
        "zipped",
    ]


@pytest.mark.parametrize(
    "address", ["orders", "kafka:one:9092", "jsonl:", "ftp:somewhere"]
)
def test_invalid_topic_address_is_rejected(spark, address):
    with pytest.raises(ValueError, match="expected kafka"):
        open_topic(spark, address)
