"""Test that streaming jobs match their SQL definitions after crashes and give correct intermediate results."""

from collections.abc import Iterator
from concurrent.futures import Future
from inspect import signature

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.concurrency import submit_selected_cases
from tests.rows import (
    utc_datetime,
    make_envelope,
    create_df,
    make_message,
    to_epoch_millis,
)
from thermotide.operators.messages import deduplicate_readings, valid_messages
from thermotide.plans import streams
from thermotide.plans.catalog import get_sql_definition
from thermotide.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, OFFSET_KEY, SAMPLE_SCHEMA
from thermotide.sources.datasets import load_messages, load_readings, load_samples
from thermotide.streaming import alerts, dashboards, forwarding
from thermotide.streaming.replay import (
    create_message_feed,
    replay,
    create_replay_session,
    create_sample_feed,
    create_sliced_feed,
)
from thermotide.streaming.runtime import AVAILABLE_NOW, await_queries
from thermotide.streaming.state import (
    FILES_BEFORE_COMPACTION_SETTING,
    DeviceStateTable,
    HistoryTable,
    create_time_layout,
)

NUM_SLICES = 4
FAILING_BATCHES = {1, 2}

# Job classes, keyed by the name of the query that defines their expected result.
JOBS = {
    "stream_device_report": dashboards.LiveDeviceReport,
    "stream_last_state": dashboards.LastState,
    "stream_device_sessions": dashboards.DeviceSessions,
    "stream_sliding_extremes": dashboards.SlidingExtremes,
    "stream_reject_rate": dashboards.RejectRate,
    "stream_undelivered_samples": alerts.UndeliveredSamples,
    "stream_silence_alerts": alerts.SilenceAlerts,
    "stream_record_alerts": alerts.RecordAlerts,
    "stream_dedup_republish": forwarding.CleanTopic,
}


def run_with_injected_failures(spark, job_class, data_dir: str, job_dir: str):
    """Return a job's result when selected batches fail once, after writing but before checkpointing.

    Messages are batched randomly, except for `CleanTopic`, which cannot retract its output.
    """
    pending_failures = set(FAILING_BATCHES)

    class CrashingJob(job_class):
        def _for_each_batch(self, stream, write, interval):
            def write_and_crash(batch_df, batch_id: int) -> None:
                write(batch_df, batch_id)
                if batch_id in pending_failures:
                    pending_failures.remove(batch_id)
                    raise OSError("failure made up for the test")

            return super()._for_each_batch(stream, write_and_crash, interval)

    messages_df = load_messages(spark, data_dir)
    if job_class is forwarding.CleanTopic:
        feeds = [create_message_feed(messages_df, NUM_SLICES)]
    else:
        feeds = [
            create_sliced_feed(messages_df, F.floor(F.rand(1) * NUM_SLICES), NUM_SLICES)
        ]
    extra_args = {
        alerts.RecordAlerts: [load_readings(spark, data_dir)],
        forwarding.CleanTopic: ["out"],
    }
    if job_class is alerts.UndeliveredSamples:
        feeds.append(
            create_sliced_feed(load_samples(spark, data_dir), F.floor(F.rand(1) * 3), 3)
        )
        extra_args[job_class] = [feeds[1].stream()]

    def create_job():
        bucket_kwargs = (
            {"bucket": 12 * 3600} if "bucket" in signature(job_class).parameters else {}
        )
        return CrashingJob(
            spark, job_dir, *extra_args.get(job_class, []), **bucket_kwargs
        )

    def start_with_retry():
        try:
            await_queries(create_job().start(feeds[0].stream(), AVAILABLE_NOW))
        except StreamingQueryException:
            return create_job().start(feeds[0].stream(), AVAILABLE_NOW)
        return []

    replay(start_with_retry, *feeds)
    assert not pending_failures
    return create_job().result().toArrow()


@pytest.fixture(scope="module")
def results(
    request, spark, awkward_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    base_dir = tmp_path_factory.mktemp("crashes")
    session = spark.newSession()
    session.conf.set(FILES_BEFORE_COMPACTION_SETTING, 2)
    yield from submit_selected_cases(
        request,
        lambda name: run_with_injected_failures(
            session, JOBS[name], awkward_dir, f"{base_dir}/{name}"
        ),
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_regardless_of_crashes_and_batch_boundaries(
    name, results, awkward_dir
):
    assert_matches_sql(
        results[name].result(), get_sql_definition(getattr(streams, name)), awkward_dir
    )


@pytest.mark.parametrize("files", [1, 7])
def test_replay_slices_by_arrival_order_regardless_of_partitioning(spark, files):
    messages = [
        make_message(offset // 2, None, utc_datetime(), partition=offset % 2)
        for offset in range(30)
    ]
    feed = create_message_feed(
        create_df(spark, messages, MESSAGE_SCHEMA).repartition(files), 3
    )
    slices = [
        sorted(collect_rows(spark.read.parquet(path).select(*ARRIVAL_ORDER)))
        for path in feed.waiting
    ]
    assert list(map(len, slices)) == [10] * 3
    assert slices[0][-1] < slices[1][0] and slices[1][-1] < slices[2][0]


def test_replay_session_does_not_modify_caller_conf(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    replay_conf = create_replay_session(session).conf
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None
    assert replay_conf.get("spark.sql.shuffle.partitions") == "3"
    assert replay_conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def run_single_message_batches(spark, job, *messages: tuple):
    """Process one message per batch, yielding the result after each. Offsets must be sequential from 0."""
    feed = create_sliced_feed(
        create_df(spark, messages, MESSAGE_SCHEMA), F.col("msg_offset"), len(messages)
    )
    for index in range(len(messages)):
        feed.release(index)
        await_queries(job.start(feed.stream(), AVAILABLE_NOW))
        yield job.result()


def test_silence_alert_opens_after_timeout_and_closes_when_device_resumes(
    spark, tmp_path
):
    timeout_at = utc_datetime(seconds=3 * 3600)
    resumed_at = utc_datetime("2018-06-06")
    results = run_single_message_batches(
        spark,
        alerts.SilenceAlerts(spark, str(tmp_path)),
        make_message(0, make_envelope("a", 1, 0), utc_datetime()),
        make_message(1, None, timeout_at),
        make_message(2, None, utc_datetime(seconds=3 * 3600 + 0.001)),
        make_message(3, make_envelope("a", 1, 0), resumed_at),
    )
    for expected in (
        [],
        [],
        [("a", utc_datetime(), timeout_at, None)],
        [("a", utc_datetime(), timeout_at, resumed_at)],
    ):
        assert_rows_equal(next(results), expected)


def test_late_message_merges_two_sessions(spark, tmp_path):
    messages = [
        make_message(n, make_envelope("a", n, utc_datetime(seconds=s)))
        for n, s in enumerate([10_800, 0, 5400])
    ]
    results = run_single_message_batches(
        spark, dashboards.DeviceSessions(spark, str(tmp_path)), *messages
    )
    assert [next(results).count() for _ in range(2)] == [1, 2]
    assert_rows_equal(
        next(results), [("a", utc_datetime(), utc_datetime(seconds=10_800), 3, 2, 0)]
    )


def test_correction_lowers_live_report_max_and_count(spark, tmp_path):
    messages = [
        make_message(n, make_envelope("a", temperature, utc_datetime()))
        for n, temperature in enumerate([120, 20, None])
    ]
    results = run_single_message_batches(
        spark, dashboards.LiveDeviceReport(spark, str(tmp_path)), *messages
    )
    for expected in ((120, 1), (20, 1), (None, 0)):
        assert_rows_equal(
            next(results).select("max_temperature", "temperature_count"), [expected]
        )


def test_far_future_reading_is_excluded_without_closing_windows(spark, tmp_path):
    job = dashboards.SlidingExtremes(spark, str(tmp_path))
    times = [utc_datetime("2035-01-01"), utc_datetime(), utc_datetime()]
    *_, result_df = run_single_message_batches(
        spark,
        job,
        *(make_message(n, make_envelope("a", n, t)) for n, t in enumerate(times)),
    )
    assert_rows_equal(
        result_df, [("a", utc_datetime(seconds=-900 * n), 2, 2, 1) for n in range(4)]
    )
    assert_rows_equal(
        job.untimely().select("msg_offset", "reading_time"), [(0, times[0])]
    )


@pytest.mark.parametrize(
    "kind, rows", [(dashboards.SlidingExtremes, 4), (dashboards.RejectRate, 1)]
)
def test_twelve_day_partition_lag_drops_no_messages(spark, tmp_path, kind, rows):
    times = [utc_datetime("2018-06-17"), utc_datetime("2018-06-18"), utc_datetime()]
    messages = [
        make_message(n, make_envelope("a", n, time), time, partition=n)
        for n, time in enumerate(times)
    ]
    *_, result_df = run_single_message_batches(
        spark, kind(spark, str(tmp_path)), *messages
    )
    assert_rows_equal(result_df.select("messages"), [(1,)] * rows * len(messages))


def test_late_message_retracts_false_silence_alert(spark, tmp_path):
    hours = [0, 4, 2]
    messages = [
        make_message(n, make_envelope("a", 1, 0), utc_datetime(seconds=3600 * h))
        for n, h in enumerate(hours)
    ]
    results = run_single_message_batches(
        spark, alerts.SilenceAlerts(spark, str(tmp_path)), *messages
    )
    assert [result_df.count() for result_df in results] == [0, 1, 0]


def test_clean_topic_deduplicates_to_same_readings_as_its_source_messages(
    spark, tmp_path, small_dir
):
    messages_df = load_messages(spark, small_dir)
    job = forwarding.CleanTopic(spark, str(tmp_path), "out", bucket=10**6)
    feed = create_message_feed(messages_df, 2)
    replay(lambda: job.start(feed.stream(), AVAILABLE_NOW), feed)
    forwarded_df = messages_df.join(job.result(), list(OFFSET_KEY), "semi")
    clean_df, source_df = (
        deduplicate_readings(valid_messages(df))
        for df in (job.sink.read(spark), forwarded_df)
    )
    assert_rows_equal(clean_df, collect_rows(source_df))


def test_clean_topic_fails_on_out_of_order_message_unless_allowed(spark, tmp_path):
    correction = make_envelope("a", 20, utc_datetime())
    original = make_envelope("a", 120, utc_datetime())
    messages_df = create_df(
        spark,
        [
            make_message(0, correction, utc_datetime(seconds=9)),
            make_message(1, original),
        ],
        MESSAGE_SCHEMA,
    )
    feed = create_sliced_feed(messages_df, F.col("msg_offset"), 2)
    strict_job = forwarding.CleanTopic(spark, str(tmp_path), "out")
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        replay(lambda: strict_job.start(feed.stream(), AVAILABLE_NOW), feed)
    assert strict_job.result().count() == 1
    lenient_job = forwarding.CleanTopic(
        spark, str(tmp_path), "out", allow_disorder=True
    )
    await_queries(lenient_job.start(feed.stream(), AVAILABLE_NOW))
    assert lenient_job.result().count() == 2


def test_sample_is_undelivered_until_its_message_is_consumed(spark, tmp_path):
    sample_feed = create_sample_feed(
        create_df(
            spark, [("a", 5, None, to_epoch_millis(utc_datetime()))], SAMPLE_SCHEMA
        ),
        slices=1,
    )
    sample_feed.release(0)
    job = alerts.UndeliveredSamples(spark, str(tmp_path), sample_feed.stream())
    results = run_single_message_batches(
        spark,
        job,
        make_message(0, None),
        make_message(1, make_envelope("a", 5, utc_datetime())),
    )
    assert_rows_equal(next(results), [("a", to_epoch_millis(utc_datetime()), 5)])
    assert [
        job.result(overdue_at=utc_datetime(seconds=s)).count() for s in (60, 61)
    ] == [0, 1]
    assert_rows_equal(next(results), [])


def test_compaction_preserves_state_needed_for_batch_retry(spark, tmp_path, configure):
    configure(FILES_BEFORE_COMPACTION_SETTING, 3)
    schema = "device_id string, value int"
    state = DeviceStateTable(spark, str(tmp_path), schema, ["device_id"])
    devices_df = create_df(spark, [("a",), ("b",)], "device_id string")
    state_after_batch = [[("a", 0)], [("a", 0), ("b", 1)], [("a", 2)], [("a", 3)], []]
    for batch_id in (0, 1, 2, 2, 3):
        previous_df = state.lookup(devices_df, batch_id)
        assert_rows_equal(previous_df, state_after_batch[batch_id - 1])
        state.apply(
            state.changes(
                previous_df, create_df(spark, state_after_batch[batch_id], schema)
            ),
            batch_id,
        )
    assert_rows_equal(state.read(), [("a", 3)])
    assert spark.read.parquet(f"{tmp_path}/shard=0/layer=base").count() == 2


def test_history_table_rejects_changed_bucket_length(spark, tmp_path):
    history = HistoryTable(
        spark, str(tmp_path), "at timestamp", create_time_layout("at", 60)
    )
    history.append(create_df(spark, [(utc_datetime(),)], "at timestamp"), 0)
    with pytest.raises(ValueError, match="another length"):
        HistoryTable(
            spark, str(tmp_path), "at timestamp", create_time_layout("at", 300)
        )
