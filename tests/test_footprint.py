"""Test that jobs write well-compressed files, minimize shuffles and keep tasks small."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import (
    utc_datetime,
    make_envelope,
    create_df,
    make_message,
    make_reading,
    write_data_dir,
)
from tests.test_plans import get_executed_plan
from thermotide.analytics import clocks
from thermotide.analytics.incidents import stuck_sensor_runs
from thermotide.functions.time import DAY
from thermotide.jobs.quarantine import split_messages
from thermotide.operators import layout
from thermotide.operators.messages import valid_messages
from thermotide.plans import streams
from thermotide.plans.audits import clock_offset_correction
from thermotide.plans.store import upsert_readings
from thermotide.schemas import MESSAGE_SCHEMA, READING_SCHEMA, SAMPLE_SCHEMA
from thermotide.session import get_working_session
from thermotide.sources import keyed_table
from thermotide.sources.brokers import EARLIEST, FileBroker
from thermotide.sources.files import read_parquet_stream
from thermotide.sources.store import open_file_store, open_quarantine_table
from thermotide.streaming import alerts, dashboards, forwarding
from thermotide.streaming.ingest import Ingest, build_ingest_reconciliation
from thermotide.streaming.replay import replay, create_sliced_feed
from thermotide.streaming.runtime import AVAILABLE_NOW, ResultTable, await_queries


def make_sample_messages() -> list[tuple]:
    return [
        make_message(n, make_envelope("cab"[n % 3], n, utc_datetime(seconds=n)))
        for n in range(12)
    ]


def make_sample_readings() -> list[tuple]:
    return [make_reading("cab"[n % 3], n, utc_datetime(seconds=n)) for n in range(12)]


def read_compression_codecs(directory: Path, pattern: str = "**/*.parquet") -> set[str]:
    footers = map(pq.read_metadata, directory.glob(pattern))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def recorded(spark, tmp_path, configure):
    """Yield a sample data directory. Queries write to its `thermotide` subdirectory."""
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    tables = {
        "sensor_messages": make_sample_messages(),
        "sensor_readings": make_sample_readings(),
    }
    yield write_data_dir(tmp_path, **tables)
    spark.conf.set("spark.checkpoint.dir", original_checkpoint_dir)


def test_store_and_feed_use_zstd_without_changing_session_conf(
    spark, recorded, tmp_path
):
    original_conf = spark.conf.getAll
    store = open_file_store(spark, f"{tmp_path}/thermotide/store")
    store.create(create_df(spark, make_sample_readings(), READING_SCHEMA))
    create_sliced_feed(
        create_df(spark, make_sample_messages(), MESSAGE_SCHEMA),
        F.col("msg_offset") % 3,
        3,
    )
    (file,) = tmp_path.glob("thermotide/store/**/*.parquet")
    assert pq.ParquetFile(file).read()["device_id"].to_pylist() == list("aaaabbbbcccc")
    assert read_compression_codecs(tmp_path / "thermotide") == {"ZSTD"}
    assert store.read().sparkSession is spark and spark.conf.getAll == original_conf


def test_working_session_preserves_configured_codec_and_lower_limits(spark, configure):
    configure("spark.sql.parquet.compression.codec", "gzip")
    configure("spark.sql.files.maxPartitionBytes", "1m")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1GB")
    session = get_working_session(spark)
    assert session.conf.get("spark.sql.parquet.compression.codec") == "gzip"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        16 << 20
    )
    assert get_working_session(spark) is session is get_working_session(session)


def test_ingest_replay_writes_only_zstd_files(spark, recorded, tmp_path):
    assert streams.stream_ingest(spark, recorded).count() == 12
    assert read_compression_codecs(tmp_path / "thermotide") == {"ZSTD"}


def run_in_two_batches(spark, job, messages: list[tuple]):
    batch_index = (F.col("msg_offset") >= len(messages) // 2).cast("int")
    feed = create_sliced_feed(
        create_df(spark, messages, MESSAGE_SCHEMA), batch_index, 2
    )
    replay(lambda: job.start(feed.stream(), AVAILABLE_NOW), feed)
    return job.result()


def capture_plans(monkeypatch, target_class: type, method_name: str) -> list[str]:
    plans = []
    original_method = getattr(target_class, method_name)

    def spy(self, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_method(self, df, *args, **kwargs)

    monkeypatch.setattr(target_class, method_name, spy)
    return plans


@pytest.mark.parametrize("crowded", [False, True])
def test_clean_topic_shuffles_payloads_once_unless_span_limit_is_exceeded(
    spark, tmp_path, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(forwarding, "_MESSAGES_PER_SPAN", 0)
    plans = capture_plans(monkeypatch, FileBroker, "publish")
    values = [(1, 0.0), (1, -0.0), (None, 0.0), (None, -0.0), (2, 0.0), (1, 0.0)]
    payloads = [
        make_envelope("a", temperature, utc_datetime(), (latitude, None))
        for temperature, latitude in values
    ]
    job = forwarding.CleanTopic(spark, str(tmp_path), "out")
    forwarded_df = run_in_two_batches(
        spark, job, [make_message(n, payload) for n, payload in enumerate(payloads)]
    )
    assert sorted(row.msg_offset for row in forwarded_df.collect()) == [0, 2, 4]
    assert (
        len(set(re.findall(r"Exchange hashpartitioning\(.*?\)", plans[1])))
        == 1 + crowded
    )


def test_sliding_windows_of_any_length_aggregate_in_one_shuffle(spark, tmp_path):
    seconds = [-1000, -400.001, -400, -0.001, 0, 199.999, 200, 600, 999.999, 1000]
    times = [utc_datetime("1970-01-01", second) for second in seconds]
    messages = [
        make_message(n, make_envelope("a", n, time), time)
        for n, time in enumerate(times)
    ]
    job = dashboards.SlidingExtremes(spark, str(tmp_path), length=1000, slide=400)
    windows_df = run_in_two_batches(spark, job, messages)
    assert get_executed_plan(windows_df).count("Exchange") == 1
    expected = [
        ("a", start, len(window_values), max(window_values), min(window_values))
        for start in range(-2000, 2000, 400)
        if (
            window_values := [
                n for n, second in enumerate(seconds) if start <= second < start + 1000
            ]
        )
    ]
    actual = windows_df.withColumn(
        "window_start", F.unix_seconds("window_start")
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_upsert_sorts_day_partitions_by_device_and_avoids_broadcast(
    spark, recorded, tmp_path
):
    writes = [
        (*make_reading("b", 99, utc_datetime(seconds=2)), 1),
        (*make_reading("a", 7, utc_datetime(seconds=50)), 2),
    ]
    write_data_dir(
        tmp_path, sensor_readings=make_sample_readings(), reading_writes=writes
    )
    merged_df = upsert_readings(spark, recorded)
    assert "Broadcast" not in get_executed_plan(merged_df)
    outcome_counts = dict(merged_df.groupBy("outcome").count().collect())
    assert outcome_counts == {"inserted": 1, "updated": 1, "untouched": 11}
    (file,) = tmp_path.glob("thermotide/store-*/utc_day=*/*/*.parquet")
    assert pq.ParquetFile(file).read()["device_id"].to_pylist() == list("aaaaabbbbcccc")
    assert read_compression_codecs(tmp_path / "thermotide") == {"ZSTD"}


def test_rebuild_from_archive_writes_only_zstd_files(spark, recorded, tmp_path):
    assert streams.rebuild_from_archive(spark, recorded).count() == 12
    assert read_compression_codecs(tmp_path / "thermotide") == {"ZSTD"}


@pytest.mark.parametrize("size", [40, 400])
def test_stuck_sensor_runs_scales_partitions_with_row_count(spark, monkeypatch, size):
    monkeypatch.setattr(layout, "ROWS_PER_SORT", 10)
    rows = [make_reading("a", 1, utc_datetime(seconds=3600 * n)) for n in range(size)]
    runs_df = stuck_sensor_runs(create_df(spark, rows, READING_SCHEMA))
    assert re.search(
        rf"hashpartitioning\(device_id#\d+, day#\d+, {size // 10}\)",
        get_executed_plan(runs_df),
    )
    assert [run.readings for run in runs_df.collect()] == [size]


def test_live_report_merges_batch_with_history_in_one_shuffle(spark, tmp_path):
    job = dashboards.LiveDeviceReport(spark, str(tmp_path))
    payloads = [
        make_envelope("a", 1, utc_datetime()),
        make_envelope("b", 2, utc_datetime()),
        make_envelope("a", 3, utc_datetime()),
    ]
    valid_df = valid_messages(
        create_df(
            spark, [make_message(*args) for args in enumerate(payloads)], MESSAGE_SCHEMA
        )
    )
    job._readings.append(valid_df.filter("msg_offset < 2"), 0)
    deltas_df = job._moves(valid_df.filter("msg_offset = 2"), 1)
    assert get_executed_plan(deltas_df).count("Exchange") == 1
    actual = deltas_df.select("device_id", "temperature", "change").collect()
    assert sorted(map(tuple, actual)) == [("a", 1, -1), ("a", 3, 1)]


def test_ingest_reconciliation_prunes_reading_value_columns(spark, tmp_path):
    store = open_file_store(spark, f"{tmp_path}/store")
    store.upsert(
        valid_messages(create_df(spark, make_sample_messages(), MESSAGE_SCHEMA))
    )
    reconciliation_df = build_ingest_reconciliation(
        store, open_quarantine_table(spark, f"{tmp_path}/quarantine")
    )
    assert "latitude" not in get_executed_plan(reconciliation_df)
    assert list(map(tuple, reconciliation_df.collect())) == [
        ("readings-main", 0, 12, 0, 0, 12)
    ]


def test_undelivered_samples_merges_batch_with_history_without_join(
    spark, tmp_path, monkeypatch
):
    plans = capture_plans(monkeypatch, ResultTable, "upsert")
    create_df(spark, [("lost", 5, None, 1000)], SAMPLE_SCHEMA).write.parquet(
        f"{tmp_path}/samples"
    )
    samples_df = read_parquet_stream(spark, f"{tmp_path}/samples", SAMPLE_SCHEMA)
    job = alerts.UndeliveredSamples(spark, f"{tmp_path}/job", samples_df)
    undelivered_rows = run_in_two_batches(spark, job, make_sample_messages()).collect()
    assert list(map(tuple, undelivered_rows)) == [("lost", 1000, 5)]
    assert "Join" not in plans[1]


def test_split_messages_uses_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    messages_df = create_df(
        spark, [*make_sample_messages(), make_message(12, None)], MESSAGE_SCHEMA
    )
    split = split_messages(messages_df, f"{tmp_path}/split")
    assert (split.readings.count(), split.quarantine.count()) == (12, 1)
    assert len(writer_limits) == 1 and writer_limits[0] > 2


def test_clock_delays_are_materialized_once_with_zstd(
    spark, recorded, tmp_path, monkeypatch
):
    plans = []
    original_middle_values = clocks.middle_values

    def spy(delays_df, *args):
        plans.append(get_executed_plan(delays_df))
        return original_middle_values(delays_df, *args)

    monkeypatch.setattr(clocks, "middle_values", spy)
    on_time_messages = [
        make_message(n, make_envelope("a", n, utc_datetime(seconds=n)))
        for n in range(12)
    ]
    write_data_dir(tmp_path, sensor_messages=on_time_messages)
    assert [
        row.offset_ms for row in clock_offset_correction(spark, recorded).collect()
    ] == [0] * 12
    assert "Exchange" not in plans[0]
    assert read_compression_codecs(tmp_path / "thermotide") == {"ZSTD"}


@pytest.mark.parametrize(("keys", "shuffles"), [(0, 1), (1, 2), (100, 1)])
def test_store_read_merges_upserts_with_minimal_shuffles(
    spark, tmp_path, monkeypatch, configure, keys, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(keyed_table, "_BROADCAST_KEYS", keys, raising=False)
    store = open_file_store(spark, f"{tmp_path}/store")

    def upsert(*records: tuple[int, str, int, int]) -> None:
        messages = [
            make_message(
                offset, make_envelope(device, temperature, utc_datetime(seconds=second))
            )
            for offset, device, temperature, second in records
        ]
        store.upsert(valid_messages(create_df(spark, messages, MESSAGE_SCHEMA)))

    initial_readings = [
        make_reading(device, 1, utc_datetime())
        for device in ("a", "twice", "twice", None)
    ]
    store.create(
        create_df(
            spark,
            [*initial_readings, make_reading("a", 1, utc_datetime(seconds=DAY))],
            READING_SCHEMA,
        )
    )
    upsert((9, "ahead", 9, 0))
    store.table.compact()
    upsert(
        (1, "a", 3, 0),
        (2, "a", 2, 0),
        (3, "ahead", 30, 0),
        (4, "new", 4, 0),
        (5, "a", 5, DAY),
    )

    current_df = store.read()
    assert get_executed_plan(current_df).count("Exchange hashpartitioning") == shuffles
    expected = [
        ("a", 2),
        ("a", 5),
        ("ahead", 9),
        ("new", 4),
        ("twice", 1),
        ("twice", 1),
        (None, 1),
    ]
    assert_rows_equal(current_df.select("device_id", "temperature"), expected)


@pytest.mark.parametrize(("largest_task", "files"), [(100, 3), (5, 1)])
def test_ingest_shuffles_only_small_day_partitions_and_oversized_tasks(
    spark, tmp_path, monkeypatch, largest_task, files
):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 5, raising=False)
    monkeypatch.setattr(layout, "MAX_ROWS_PER_WRITER", largest_task, raising=False)
    times = [utc_datetime(seconds=n if n % 10 else DAY + n) for n in range(30)]
    messages = [
        make_message(n, make_envelope("a", n, time)) for n, time in enumerate(times)
    ]
    for start in (0, 10, 20):
        chunk_df = create_df(spark, messages[start : start + 10], MESSAGE_SCHEMA)
        chunk_df.coalesce(1).write.parquet(f"{tmp_path}/topics", "append")
    store = open_file_store(spark, f"{tmp_path}/store")
    quarantine = open_quarantine_table(spark, f"{tmp_path}/quarantine")
    source = FileBroker(f"{tmp_path}/topics")
    ingest = Ingest(spark, source, None, store, quarantine, f"{tmp_path}/progress")
    await_queries([ingest.start(EARLIEST, AVAILABLE_NOW)])

    partition_dirs = sorted(tmp_path.glob("store/utc_day=*"))
    assert [len(list(path.glob("*/*.parquet"))) for path in partition_dirs] == [
        files,
        1,
    ]
    assert_rows_equal(store.read().select("temperature"), [(n,) for n in range(30)])


def test_subscription_uses_concurrent_writers_to_avoid_sort(
    spark, recorded, monkeypatch
):
    writer_limits = []
    original_start_query = forwarding.start_query

    def spy(writer, *args):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return original_start_query(writer, *args)

    monkeypatch.setattr(forwarding, "start_query", spy)
    delivered_df = streams.message_stream_source(spark, recorded)
    assert_rows_equal(
        delivered_df.select("msg_value"),
        [(message[1],) for message in make_sample_messages()],
    )
    assert len(writer_limits) == 3 and min(writer_limits) > 2
