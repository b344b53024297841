from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from holdfast.operators.frames import collect_bounded, from_records
from holdfast.schema import INT, STRING, TIMESTAMP, record
from holdfast.session import run_concurrently
from holdfast.sources import tables
from holdfast.sources.scratch import get_checkpoint_folder, materialize, scratch_scope
from holdfast.sources.tables import VersionedTable
from holdfast.sources.topics import FolderTopic, from_kafka, open_topic, to_kafka
from tests.support import parse_utc

SCHEMA = record(name=STRING, time=TIMESTAMP, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, "time", key=["name"])


def rows(spark, time="2024-01-15", **values):
    records = [
        {"name": name, "time": parse_utc(time), "value": value}
        for name, value in values.items()
    ]
    return from_records(spark, records, SCHEMA)


def collect_sorted_rows(df):
    return sorted(df.select("name", "value").collect())


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_upserts_accumulate_and_replace_overwrites(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_CHANGE_SETS", 2)
    assert collect_sorted_rows(table.read()) == []
    table.replace(rows(spark, a=1, b=1), {"reached": 5})
    first_version_df = table.read()
    for version, name in enumerate("bcdbc", 2):
        table.upsert(rows(spark, **{name: version}))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 5), ("c", 6), ("d", 4)]
    assert (table.version(), table.notes()) == (6, {"reached": 5})
    table.replace(rows(spark, time=None, z=9))
    assert collect_sorted_rows(table.read()) == [("z", 9)]
    assert collect_sorted_rows(first_version_df) == [("a", 1), ("b", 1)]


def test_large_change_sets_are_compacted_into_full_version(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MIN_FOLDED_BYTES", 0)
    table.replace(rows(spark, a=1, b=1), {"reached": 5})
    table.upsert(rows(spark, b=2, c=2))
    table.upsert(rows(spark, c=3))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert all("3-full-" in str(file) for file in get_input_files(table.read()))
    assert table.notes() == {"reached": 5}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, a=1))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("made-up failure").cast("int"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(rows(spark, a=2))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_read_since_filters_on_upserted_timestamps(spark, table):
    table.replace(
        rows(spark, a=1, b=1).unionByName(rows(spark, "2024-03-01", c=1, d=1))
    )
    table.upsert(rows(spark, "2024-03-02", a=2).unionByName(rows(spark, c=2)))
    assert collect_sorted_rows(table.read(since=parse_utc("2024-03-01"))) == [
        ("a", 2),
        ("d", 1),
    ]


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    outer_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_files = get_input_files(materialize(spark.range(3)))
        inner_files += run_concurrently(
            spark, [lambda: get_input_files(materialize(spark.range(3)))], 1
        )[0]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in outer_files + inner_files
    )
    assert all(file.exists() for file in outer_files)
    assert not any(file.exists() for file in inner_files)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_unconfigured_session(master):
        checkpoint_dirs = [None]
        spark_context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=spark_context)

    assert Path(get_checkpoint_folder(make_unconfigured_session("local[2]"))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_unconfigured_session("yarn"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_kafka_uri_parsing_options_and_column_mapping(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/events", {"maxOffsetsPerTrigger": "500"}
    )
    assert topic.consumer_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topic.producer_options().items()
        >= {"topic": "events", "kafka.acks": "all"}.items()
    )
    assert (
        "maxOffsetsPerTrigger"
        in open_topic(spark, "kafka://one:9092/a").consumer_options()
    )
    assert isinstance(open_topic(spark, "s3a://bucket/events"), FolderTopic)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")

    kafka_df = spark.sql(
        "SELECT X'01' key, X'02' value, 't' topic, 3 partition, 4L offset, now() timestamp"
    )
    assert from_kafka(kafka_df).first()[:2] == (4, 3)
    assert to_kafka(from_kafka(kafka_df)).first().asDict() == {
        "key": b"\x01",
        "value": b"\x02",
    }
