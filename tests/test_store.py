"""Tests that store jobs rewrite only the affected data and are safe to rerun at any point."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import (
    utc_datetime,
    make_envelope,
    create_df,
    make_message,
    make_reading,
)
from thermotide.jobs import lifecycle, migration, upserts
from thermotide.jobs.quarantine import split_messages
from thermotide.jobs.reports import (
    run_device_reports,
    run_sql_reports,
    run_text_time_reports,
    run_text_time_sql_reports,
)
from thermotide.operators.messages import valid_messages
from thermotide.schemas import (
    LEGACY_READING_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    WRITE_LOG_SCHEMA,
)
from thermotide.scratch import new_scratch_path
from thermotide.sources.files import HadoopFileSystem, write_atomic_if_absent
from thermotide.sources.folder_table import PartitionedTable
from thermotide.sources.store import ReadingsTable, open_file_store

DAY = date(2018, 6, 5)
STORED_READINGS = [
    make_reading("a", day, utc_datetime(f"2018-06-0{day}")) for day in (4, 5, 6)
]


@pytest.fixture
def store(spark, tmp_path):
    table = open_file_store(spark, f"{tmp_path}/store")
    table.create(create_df(spark, STORED_READINGS, READING_SCHEMA))
    return table


def list_files_by_day(path: str) -> dict[int, set[str]]:
    partition_dirs = Path(path).glob("utc_day=*")
    return {
        int(d.name[-2:]): {file.name for file in d.rglob("*.parquet")}
        for d in partition_dirs
    }


def corrupt_partition(store, day: str) -> None:
    """Corrupt a day's Parquet file so that any read of the partition fails."""
    (part_file,) = Path(store.path).glob(f"utc_day={day}/*/*.parquet")
    part_file.write_bytes(b"unreadable")


def upsert_reading(
    spark, store, offset: int, temperature: int | None, device_id: str = "a"
) -> None:
    messages = create_df(
        spark,
        [make_message(offset, make_envelope(device_id, temperature, utc_datetime()))],
        MESSAGE_SCHEMA,
    )
    store.upsert(valid_messages(messages))


def test_reports_match_hand_computed_results(spark, tmp_path):
    rows = [
        ("a", 10, utc_datetime("2018-06-05 00:00:00.100")),
        ("a", 20, utc_datetime("2018-06-05 00:00:00.900")),
        ("a", 130, utc_datetime("2018-06-05 23:59:59.999")),
        ("a", 0, utc_datetime("2018-06-06 00:00:00.000")),
        ("b", None, utc_datetime("2018-06-05 12:00:00.000")),
        ("c", 46, utc_datetime("2018-06-04 09:00:00.500")),
    ]
    messages = create_df(
        spark,
        [make_message(n, make_envelope(*row)) for n, row in enumerate(rows)],
        MESSAGE_SCHEMA,
    )
    open_file_store(spark, str(tmp_path)).upsert(valid_messages(messages))
    table = ReadingsTable("parquet", str(tmp_path))

    reports = run_device_reports(spark, table, DAY).separately()
    assert_rows_equal(
        reports["extremes"], [("a", 130, 0), ("b", None, None), ("c", 46, 46)]
    )
    assert_rows_equal(reports["counts"], [("a", 3), ("b", 0), ("c", 1)])
    assert_rows_equal(
        reports["day_extremes"], [("a", DAY, 130, 20), ("b", DAY, None, None)]
    )

    sql_reports = run_sql_reports(spark, table, DAY, view="by_hand")
    assert_rows_equal(sql_reports.maximums, [("a", 130), ("b", None), ("c", 46)])
    assert_rows_equal(sql_reports.counts, collect_rows(reports["counts"]))
    assert_rows_equal(sql_reports.day_readings, collect_rows(table.read(spark, DAY)))
    assert spark.table("by_hand").count() == 5


@pytest.mark.parametrize("format", ["orc", "json"])
def test_non_parquet_upsert_keeps_latest_record_across_batches(spark, tmp_path, format):
    table = ReadingsTable(format, f"{tmp_path}/store")
    for device_id, offsets in {
        "corrected": (1, 2),
        "reversed": (2, 1),
        "repeated": (2, 2),
    }.items():
        for offset in offsets:
            upsert_reading(
                spark, table.sink(spark), offset, {1: 120, 2: 20}[offset], device_id
            )
    assert_rows_equal(
        table.read(spark).drop("device_id"),
        [make_reading("", 20, utc_datetime())[1:]] * 3,
    )


def test_rejects_targets_without_upsert_support(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot keep"):
        ReadingsTable("csv", f"{tmp_path}/store").sink(spark)
    create_df(spark, STORED_READINGS, READING_SCHEMA).write.parquet(f"{tmp_path}/flat")
    with pytest.raises(ValueError, match="another layout"):
        open_file_store(spark, f"{tmp_path}/flat")


@pytest.mark.parametrize("format", ["orc", "json", "csv"])
def test_reads_non_parquet_table_with_column_mapping(spark, tmp_path, format):
    column_mapping = {"device_id": "deviceId", "reading_time": "time"}
    path = f"{tmp_path}/copy"
    create_df(spark, STORED_READINGS, READING_SCHEMA).withColumnsRenamed(
        column_mapping
    ).write.save(path, format, header=True)
    assert_rows_equal(
        ReadingsTable(format, path, {"header": "true"}, column_mapping).read(spark),
        STORED_READINGS,
    )
    with pytest.raises(ValueError, match="device_id"):
        ReadingsTable(format, path).read(spark)


@pytest.mark.parametrize("format", ["json", "csv"])
def test_text_time_reports_filter_by_literal_date(spark, tmp_path, format):
    day_rows = [("a", 2**40, 1.0, 2.0, "2018-06-05 23:00:00-08:00")]
    day_rows.append(("a", None, 1.0, 2.0, "2018-06-05"))
    other_times = [
        "2018-06-06 01:00:00+05:45",
        "2018-06-055",
        "2018-02-30 00:00:00Z",
        "unknown",
    ]
    rows = day_rows + [("a", 1, 1.0, 2.0, text) for text in other_times]
    create_df(spark, rows, LEGACY_READING_SCHEMA).write.save(
        f"{tmp_path}/old", format, header=True
    )
    table = ReadingsTable(format, f"{tmp_path}/old", {"header": "true"})

    reports = run_text_time_reports(spark, table, DAY)
    assert_rows_equal(reports.figures, [("a", 2**40, 1, 5, 2**40, 2**40, 2, 3)])
    sql_reports = run_text_time_sql_reports(spark, table, DAY, "old")
    assert_rows_equal(sql_reports.counts, collect_rows(reports.counts))
    assert_rows_equal(sql_reports.day_readings, day_rows)


def test_single_day_read_prunes_other_partitions(spark, store):
    corrupt_partition(store, "2018-06-06")
    table = ReadingsTable("parquet", store.path)
    assert_rows_equal(table.read(spark, DAY), [STORED_READINGS[1]])
    assert_rows_equal(store.read([DAY, date(2001, 1, 1)]), [STORED_READINGS[1]])
    assert_rows_equal(table.read(spark, date(2001, 1, 1)), [])


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, store):
    files_before = list_files_by_day(store.path)
    changed = [
        make_reading("a", None, utc_datetime()),
        make_reading("b", 1, utc_datetime("2018-06-07")),
    ]
    writes = create_df(
        spark,
        [(*row, n) for n, row in enumerate([*STORED_READINGS[1:], *changed])],
        WRITE_LOG_SCHEMA,
    )

    outcomes = upserts.merge_writes(store, writes)
    assert_rows_equal(
        outcomes.select("outcome"), zip(["updated", "inserted", "unchanged"])
    )
    assert_rows_equal(store.read(), [STORED_READINGS[0], STORED_READINGS[2], *changed])
    files_after = list_files_by_day(store.path)
    assert [
        day for day in sorted(files_after) if files_after[day] != files_before.get(day)
    ] == [5, 7]

    assert_rows_equal(
        upserts.merge_writes(store, writes).select("outcome"), [("unchanged",)] * 3
    )
    assert list_files_by_day(store.path) == files_after


@pytest.mark.parametrize("moves_before_failure", [0, 1, 2, 3])
def test_merge_can_be_retried_after_partial_failure(
    spark, store, monkeypatch, moves_before_failure
):
    new_rows = [
        make_reading("b", 1, utc_datetime(day)) for day in ("2018-06-04", "2018-06-05")
    ]
    writes = create_df(
        spark, [(*row, n) for n, row in enumerate(new_rows)], WRITE_LOG_SCHEMA
    )
    completed_moves = []
    original_move = HadoopFileSystem.move

    def failing_move(fs: HadoopFileSystem, source: str, target: str) -> None:
        if len(completed_moves) == moves_before_failure:
            raise OSError("failure made up for the test")
        completed_moves.append(original_move(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        upserts.merge_writes(store, writes)
    upserts.merge_writes(store, writes)
    assert_rows_equal(store.read(), STORED_READINGS + new_rows)


def test_task_retries_after_partial_writes_create_no_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    messages = [
        make_message(
            n, make_envelope("a", n, utc_datetime(seconds=n)) if n % 3 else None
        )
        for n in range(30)
    ]
    flaky_messages = create_df(spark, messages, MESSAGE_SCHEMA).mapInArrow(
        fail_first_attempt, MESSAGE_SCHEMA
    )
    split = split_messages(flaky_messages, f"{tmp_path}/split")
    assert (split.readings.count(), split.quarantine.count()) == (20, 10)
    table = open_file_store(spark, f"{tmp_path}/readings")
    table.upsert(valid_messages(flaky_messages))
    assert table.table.versions.read().count() == 20


def test_rows_upserted_after_interrupted_replace_survive_recovery(
    spark, store, monkeypatch
):
    replacement = make_reading("a", 50, utc_datetime())
    new_row = make_reading("b", 1, utc_datetime())
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "finish_replacing", lambda table: None)
        store.table.replace(create_df(spark, [replacement], READING_SCHEMA))
    store.table.upsert(create_df(spark, [new_row], READING_SCHEMA))
    store.table.versions.finish_replacing()
    assert_rows_equal(store.read([DAY]), [replacement, new_row])


def test_reading_many_days_prunes_other_partitions(spark, store):
    corrupt_partition(store, "2018-06-06")
    seconds_with_outlier = "IF(id = 1001, 300000000000, 1528156800 - 86400 * id)"
    time_expr = f"timestamp_seconds({seconds_with_outlier}) AS reading_time"
    stored = store.ranked_days_of(spark.range(1002).selectExpr(time_expr))
    assert_rows_equal(stored.select(*READING_SCHEMA.names), STORED_READINGS[:2])


def test_merge_rejects_writes_missing_key_or_sequence(spark, store):
    with pytest.raises(ValueError, match="needs a device_id"):
        upserts.merge_writes(
            store,
            create_df(
                spark, [(*make_reading(None, 1, utc_datetime()), 1)], WRITE_LOG_SCHEMA
            ),
        )
    with pytest.raises(ValueError, match="write_seq"):
        upserts.merge_writes(store, store.read())


def test_backfill_overwrites_one_partition_even_with_empty_input(spark, store):
    files_before = list_files_by_day(store.path)
    payloads = [
        make_envelope("b", 7, utc_datetime(seconds=86399.9)),
        make_envelope("a", 9, utc_datetime("2018-06-06")),
    ]
    messages = create_df(
        spark, [make_message(*pair) for pair in enumerate(payloads)], MESSAGE_SCHEMA
    )
    for _ in range(2):
        lifecycle.backfill_day(store, messages, DAY)
        assert_rows_equal(
            store.read(),
            [
                STORED_READINGS[0],
                STORED_READINGS[2],
                make_reading("b", 7, utc_datetime(seconds=86399)),
            ],
        )
    lifecycle.backfill_day(store, messages.limit(0), DAY)
    assert_rows_equal(store.read(), [STORED_READINGS[0], STORED_READINGS[2]])
    assert list_files_by_day(store.path) == {**files_before, 5: set()}
    assert files_before[5] <= {
        file.name for file in Path(store.path).glob("_replaced/*/old/*/*/*")
    }


def test_retention_is_idempotent_and_archives_late_readings(spark, store, tmp_path):
    archive_path = f"{tmp_path}/archive"
    cutoff = utc_datetime("2018-06-05")
    second_store, third_store = (
        open_file_store(spark, f"{tmp_path}/{name}") for name in ("second", "third")
    )
    for _ in range(2):
        lifecycle.expire_readings(
            ReadingsTable("parquet", store.path), cutoff, archive_path, second_store
        )
        assert_rows_equal(
            lifecycle.read_archive(spark, archive_path),
            [("a", utc_datetime("2018-06-04"), 1, 1, *[4] * 5)],
        )
        assert_rows_equal(second_store.read(), STORED_READINGS[1:])

    second_store.table.upsert(
        create_df(
            spark,
            [make_reading("a", 9, utc_datetime("2018-06-04", 60))],
            READING_SCHEMA,
        )
    )
    lifecycle.expire_readings(
        ReadingsTable("parquet", second_store.path), cutoff, archive_path, third_store
    )
    assert_rows_equal(
        lifecycle.read_archive(spark, archive_path),
        [("a", utc_datetime("2018-06-04"), 2, 2, 13, 4, 9, 4, 9)],
    )
    assert_rows_equal(third_store.read(), STORED_READINGS[1:])


@pytest.mark.parametrize("second_target", ["kept", "elsewhere"])
def test_advancing_retention_cutoff_matches_fresh_run(
    spark, store, tmp_path, second_target
):
    source = ReadingsTable("parquet", store.path)
    archive_path = f"{tmp_path}/archive"
    for cutoff, target in (("2018-06-05", "kept"), ("2018-06-06", second_target)):
        target_store = open_file_store(spark, f"{tmp_path}/{target}")
        lifecycle.expire_readings(
            source, utc_datetime(cutoff), archive_path, target_store
        )
    assert_rows_equal(
        lifecycle.read_archive(spark, archive_path).select("temperature_sum"),
        [(4,), (5,)],
    )
    assert_rows_equal(target_store.read(), STORED_READINGS[2:])
    with pytest.raises(ValueError, match="beyond the cutoff"):
        lifecycle.expire_readings(
            source, utc_datetime("2018-06-05"), archive_path, target_store
        )


def test_retention_does_not_publish_store_on_row_count_mismatch(spark, store, tmp_path):
    source = ReadingsTable("parquet", store.path)
    archive_path = f"{tmp_path}/archive"
    lifecycle.expire_readings(
        source, utc_datetime(), archive_path, open_file_store(spark, f"{tmp_path}/a")
    )
    store.table.upsert(
        create_df(
            spark, [make_reading("late", 1, utc_datetime("2018-06-01"))], READING_SCHEMA
        )
    )
    with pytest.raises(RuntimeError, match="of 4 readings"):
        lifecycle.expire_readings(
            source,
            utc_datetime(),
            archive_path,
            open_file_store(spark, f"{tmp_path}/b"),
        )
    assert not (tmp_path / "b").exists()


def test_migration_is_idempotent(spark, store, tmp_path):
    rows = [
        ("a", 1, 8.0, 9.0, "2018-06-05 02:00:00+02:00"),
        ("b", 2, 8.0, 9.0, "2018-06-05 02:00:00+02:00"),
        ("b", 2**40, 8.0, 9.0, "2018-06-05 03:00:00+03:00"),
        ("b", 3, None, 9.0, "unknown"),
    ]
    legacy = create_df(spark, rows, LEGACY_READING_SCHEMA)
    quarantine = migration.open_legacy_quarantine(spark, f"{tmp_path}/quarantine")
    for expected_inserts in (1, 0):
        outcomes = migration.migrate_legacy(legacy, store, quarantine)
        assert outcomes.filter("outcome = 'inserted'").count() == expected_inserts
        assert_rows_equal(
            store.read(),
            [*STORED_READINGS, make_reading("b", 2, utc_datetime(), (8.0, 9.0))],
        )
        assert_rows_equal(
            quarantine.read(), [(*rows[2], "bad_temperature"), (*rows[3], "bad_time")]
        )
    with pytest.raises(ValueError, match="time_text"):
        migration.migrate_legacy(legacy.drop("time_text"), store, quarantine)


def test_summary_refresh_lowers_maximum_and_prunes_other_partitions(
    spark, store, tmp_path
):
    summary = upserts.DailySummary(spark, f"{tmp_path}/summary")
    summary.build(store)
    corrupt_partition(store, "2018-06-06")
    for _ in range(2):
        summary.refresh(
            store,
            create_df(
                spark, [(*make_reading("a", 1, utc_datetime()), 1)], WRITE_LOG_SCHEMA
            ),
        )
        maximums = summary.read().select("max_temperature", "refreshed")
        assert_rows_equal(maximums, [(4, False), (1, True), (6, False)])


def test_summary_refresh_applies_late_writes_unless_superseded(spark, store, tmp_path):
    summary = upserts.DailySummary(spark, f"{tmp_path}/summary")
    summary.build(store)
    late_writes = [
        (*make_reading("a", 120, utc_datetime(seconds=2)), 3),
        (*make_reading("a", 130, utc_datetime(seconds=1)), 4),
    ]
    for writes in ([(*make_reading("a", 50, utc_datetime(seconds=1)), 9)], late_writes):
        summary.refresh(store, create_df(spark, writes, WRITE_LOG_SCHEMA))
    assert_rows_equal(
        summary.read().filter("refreshed"), [("a", DAY, 3, 3, 120, 5, True)]
    )


def test_log_recompaction_rewrites_only_changed_partitions(spark, tmp_path):
    path = f"{tmp_path}/compacted"
    write_log = [(*row, n) for n, row in enumerate(STORED_READINGS)]
    upserts.compact_writes(create_df(spark, write_log, WRITE_LOG_SCHEMA), path)
    files_before = list_files_by_day(path)
    new_write = (*make_reading("a", 99, utc_datetime()), 7)
    compacted = upserts.compact_writes(
        create_df(spark, [*write_log[1:], new_write], WRITE_LOG_SCHEMA), path
    )
    assert_rows_equal(compacted, [(*new_write, 2), (*write_log[2], 1)])
    assert list_files_by_day(path)[6] == files_before[6]


def test_split_rerun_rejects_different_input_with_same_row_count(spark, tmp_path):
    split_messages(
        create_df(spark, [make_message(0, None)], MESSAGE_SCHEMA), f"{tmp_path}/split"
    )
    with pytest.raises(RuntimeError, match="not these"):
        split_messages(
            create_df(spark, [make_message(0, b"{}")], MESSAGE_SCHEMA),
            f"{tmp_path}/split",
        )


def test_only_newer_messages_overwrite_compacted_or_repaired_rows(spark, store):
    def read_temperature() -> int:
        (row,) = store.read([DAY]).collect()
        return row.temperature

    upsert_reading(spark, store, 3, 120)
    upsert_reading(spark, store, 1, 110)
    store.table.compact([DAY])
    assert store.table.versions.read().count() == len(STORED_READINGS)
    upsert_reading(spark, store, 2, 130)
    assert read_temperature() == 120

    upserts.merge_writes(
        store,
        create_df(
            spark, [(*make_reading("a", 20, utc_datetime()), 1)], WRITE_LOG_SCHEMA
        ),
    )
    upsert_reading(spark, store, 3, 120)
    assert read_temperature() == 20
    upsert_reading(spark, store, 4, 10)
    assert read_temperature() == 10


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        open_file_store(spark, f"{tmp_path}/store[1]")


def test_atomic_write_does_not_treat_partial_output_as_complete(spark, tmp_path):
    def write_then_fail(staging_path: str) -> None:
        spark.range(1).write.parquet(staging_path)
        raise OSError("failure made up for the test")

    target = f"{tmp_path}/table"
    with pytest.raises(OSError):
        write_atomic_if_absent(spark, target, write_then_fail)
    write_atomic_if_absent(spark, target, spark.range(2).write.parquet)
    write_atomic_if_absent(spark, target, spark.range(3).write.parquet)
    assert spark.read.parquet(target).count() == 2

    (tmp_path / "empty").mkdir()
    with pytest.raises(FileExistsError):
        write_atomic_if_absent(spark, f"{tmp_path}/empty", spark.range(2).write.parquet)


def test_empty_store_returns_no_rows_and_missing_store_raises(spark, tmp_path):
    open_file_store(spark, f"{tmp_path}/store").create(
        create_df(spark, [], READING_SCHEMA)
    )
    assert_rows_equal(
        ReadingsTable("parquet", f"{tmp_path}/store").read(spark, DAY), []
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ReadingsTable("parquet", f"{tmp_path}/mistyped").read(spark)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))
