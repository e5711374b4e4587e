"""Tests for tables, versioned storage, the folder and Kafka log backends, and the workspace."""

import datetime
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests import samples
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.samples import minutes_after_start
from tidemark import schemas
from tidemark.frames import create_small_df
from tidemark.sources import files, keyed, log, versions, workspace
from tidemark.sources.keyed import InsertOnceTable, UpsertTable
from tidemark.sources.partitions import read_partitions, replace_partitions
from tidemark.sources.segments import AppendTable


def _pairs(spark, *rows):
    return create_small_df(spark, rows, "key string, value int").coalesce(1)


def _make_timestamped_df(spark, *rows):
    return create_small_df(spark, rows, "key int, time timestamp").coalesce(2)


def test_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), _pairs(spark).schema)
    assert table.read().isEmpty()
    for name, value in (("first", 1), ("second", 2), ("second", 2)):
        table.append(_pairs(spark, (name, value)), name)
    assert_rows_equal(table.read(), [("first", 1), ("second", 2)])
    assert_rows_equal(table.read(after=1), [("second", 2)])


def test_failed_append_leaves_no_files(spark, tmp_path):
    df = spark.range(0, 4, 1, 4).withColumn(
        "id", when(col("id") < 3, col("id")).otherwise(raise_error("no"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        AppendTable(spark, str(tmp_path), df.schema).append(df)
    assert files.names(spark, str(tmp_path)) == []


def _make_totals_df(spark, *rows, day: int = 0):
    timestamped_rows = [
        (key, minutes_after_start(1440 * day), value) for key, value in rows
    ]
    return create_small_df(
        spark, timestamped_rows, "key string, time timestamp, value bigint"
    ).coalesce(1)


def _make_totals_table(spark, folder, **options) -> UpsertTable:
    return UpsertTable(
        spark,
        str(folder),
        _make_totals_df(spark).schema,
        ["key", "time"],
        "time",
        **options,
    )


def test_upsert_keeps_latest_value_per_key(spark, tmp_path):
    table = _make_totals_table(spark, tmp_path)
    table.upsert(_make_totals_df(spark, ("a", 1), ("b", 1), (None, 1)))
    for _ in range(2):
        table.upsert(_make_totals_df(spark, ("b", None), (None, 0), ("c", 2)))
    assert_rows_equal(
        table.read().drop("time"), [("a", 1), ("b", None), ("c", 2), (None, 0)]
    )


def test_sum_merge_is_idempotent_across_snapshots(spark, tmp_path):
    table = _make_totals_table(
        spark, tmp_path, merges={"value": "sum"}, compact_after=2
    )
    for value in (10, 1, 1, 100, 100):
        table.upsert(_make_totals_df(spark, ("a", value)), name=f"part-{value}")
    assert_rows_equal(table.read().drop("time"), [("a", 111)])
    assert_rows_equal(spark.sql(table.as_sql()).drop("time"), [("a", 111)])


def test_retry_completes_upsert_interrupted_between_daily_partitions(spark, tmp_path):
    table = _make_totals_table(spark, tmp_path, merges={"value": "sum"})
    changes_df = _make_totals_df(spark, ("a", 1)).union(
        _make_totals_df(spark, ("a", 2), day=1)
    )
    side_effects = [mock.DEFAULT, ConnectionError]
    with mock.patch.object(
        files, "move", wraps=files.move, side_effect=side_effects
    ), pytest.raises(ConnectionError):
        table.upsert(changes_df, "batch")
    table.upsert(changes_df, "batch")
    assert_rows_equal(table.read().select("value"), [(1,), (2,)])


def test_compaction_preserves_rows_and_deletes_only_files_from_this_process(
    spark, tmp_path
):
    partition_dir = tmp_path / "2025-03-29"
    _make_totals_df(spark, ("old", 0)).write.parquet(
        str(partition_dir / "0000000001-changes-1-of-an-earlier-run")
    )
    table = _make_totals_table(spark, tmp_path, compact_after=2)
    for value in range(5):
        table.upsert(
            _make_totals_df(spark, ("running", value), (f"once {value}", value))
        )
    expected = [
        ("old", 0),
        ("running", 4),
        *((f"once {value}", value) for value in range(5)),
    ]
    assert_rows_equal(table.read().drop("time"), expected)
    assert all(
        "snapshot" in Path(path).parent.name for path in table.read().inputFiles()
    )
    assert [int(name[:10]) for name in files.names(spark, str(partition_dir))] == [
        1,
        6,
        7,
        8,
        9,
    ]


def test_many_writes_keep_listings_bounded_and_other_partitions_unchanged(
    spark, tmp_path
):
    append_table = AppendTable(
        spark, f"{tmp_path}/appended", _make_totals_df(spark).schema
    )
    totals_table = _make_totals_table(
        spark, tmp_path / "totals", merges={"value": "sum"}, compact_after=10
    )
    totals_table.upsert(_make_totals_df(spark, ("quiet", 1), day=-1))
    previous_day_files = sorted(tmp_path.glob("totals/2025-03-28/*/*"))
    list_names = files.names
    listings = []

    def record_listing(*args) -> list[str]:
        listings.append(list_names(*args))
        return listings[-1]

    changes_df = _make_totals_df(spark, ("busy", 1))
    with mock.patch.object(files, "names", record_listing):
        for batch_id in range(50):
            append_table.append(changes_df, f"batch-{batch_id}")
            totals_table.upsert(changes_df, f"batch-{batch_id}")
    assert max(map(len, listings)) <= 22 and append_table.position() == 50
    assert (
        previous_day_files
        and sorted(tmp_path.glob("totals/2025-03-28/*/*")) == previous_day_files
    )
    assert_rows_equal(totals_table.read().drop("time"), [("busy", 50), ("quiet", 1)])


def test_insert_deduplicates_keys_regardless_of_lateness(spark, tmp_path):
    table = InsertOnceTable(
        spark, str(tmp_path), _make_timestamped_df(spark).schema, ["key"], "time"
    )
    early, later, next_day, far_past = enumerate(
        [
            minutes_after_start(0),
            minutes_after_start(1),
            minutes_after_start(1440),
            datetime.datetime(900, 1, 1),
        ]
    )
    for batch in (
        [early, early, far_past],
        [],
        [next_day],
        [early, later, next_day, far_past],
        [later],
    ):
        table.insert(_make_timestamped_df(spark, *batch))
    assert_rows_equal(table.read(), [early, later, next_day, far_past])
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "0900-01-01T00",
        "2025-03-29T08",
        "2025-03-30T08",
    ]


def test_redelivery_reads_only_matching_hourly_partitions(spark, tmp_path):
    table = InsertOnceTable(
        spark, str(tmp_path), _make_timestamped_df(spark).schema, ["key"], "time"
    )
    rows = [(hour, minutes_after_start(60 * hour)) for hour in range(10)]
    table.insert(_make_timestamped_df(spark, *rows))
    with mock.patch.object(keyed, "read_folders", wraps=keyed.read_folders) as read_spy:
        table.insert(_make_timestamped_df(spark, rows[0], rows[-1]))
    assert sorted(Path(folder).name for folder in read_spy.call_args.args[1]) == [
        "2025-03-29T08",
        "2025-03-29T17",
    ]
    assert_rows_equal(table.read(), rows)


def test_retry_completes_insert_interrupted_between_hourly_partitions(spark, tmp_path):
    rows = [(1, minutes_after_start(0)), (2, minutes_after_start(1440))]
    table = InsertOnceTable(
        spark, str(tmp_path), _make_timestamped_df(spark).schema, ["key"], "time"
    )
    side_effects = [mock.DEFAULT, ConnectionError]
    with mock.patch.object(
        files, "move", wraps=files.move, side_effect=side_effects
    ), pytest.raises(ConnectionError):
        table.insert(_make_timestamped_df(spark, *rows))
    assert_rows_equal(table.read(), rows[:1])
    table.insert(_make_timestamped_df(spark, *rows))
    assert_rows_equal(table.read(), rows)


def test_resolve_version_defaults_to_latest_complete_version(spark, tmp_path):
    def make_writer(text: str | None):
        return lambda path: files.write_text(spark, f"{path}/note", text)

    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.resolve_version(spark, folder)
    assert [
        versions.save(spark, folder, make_writer(text)) for text in ("old", "new")
    ] == [1, 2]
    with pytest.raises(AttributeError):
        versions.save(spark, folder, make_writer(None))
    paths = (
        versions.resolve_version(spark, folder, version)[1] for version in (None, 1)
    )
    assert [files.read_text(spark, f"{path}/note") for path in paths] == ["new", "old"]


def test_partitions_are_replaced_without_deleting_files(spark, tmp_path):
    folder = str(tmp_path)
    schema = _pairs(spark).schema
    assert read_partitions(spark, folder, schema).isEmpty()
    replace_partitions(
        _pairs(spark, ("old", 1), ("old", 2), ("old", 3)), folder, "value"
    )
    before_df = read_partitions(spark, folder, schema)
    replace_partitions(
        _pairs(spark, ("new", 2), ("new", 4)), folder, "value", rebuilt=[2, 3]
    )
    after_df = read_partitions(spark, folder, schema)
    assert_rows_equal(after_df, [("old", 1), ("new", 2), ("new", 4)])
    assert_rows_equal(before_df, [("old", 1), ("old", 2), ("old", 3)])
    assert re.findall(
        r"PartitionFilters: .*value#\d+ = (\d)",
        get_physical_plan(after_df.filter("value = 2")),
    ) == ["2"]


def test_move_does_not_overwrite_and_remove_skips_unowned_paths(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(OSError, match="Could not move"):
        files.move(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    files.remove_if_owned(spark, f"{tmp_path}/a")
    assert files.names(spark, str(tmp_path)) == ["a", "b"]


def test_cluster_workspace_uses_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert workspace.shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)


def test_kafka_subscription_options(spark):
    broker = log.open_log(spark, "kafka://one.invalid:9092,two.invalid:9092")
    assert broker.subscription(["a", "b"], log.EARLIEST) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError, match="start position"):
        broker.subscription(None, "middle")


def test_kafka_columns_round_trip_through_log_schema(spark):
    row = samples.make_log_row(7, "value")
    kafka_df = samples.make_df(spark, "log_records", [row]).toDF(*log.KAFKA_COLUMNS)
    log_df = log.from_kafka(kafka_df)
    assert log_df.schema == schemas.LOG
    assert_rows_equal(
        log.to_kafka(log_df).select("key", "value", "topic"),
        [(b"census", b"value", row["topic"])],
    )
