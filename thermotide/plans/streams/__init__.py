"""Run streaming jobs to the end of the recorded topics, restarting between micro-batches."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.functions.time import DAY, timestamp_literal
from thermotide.jobs.lifecycle import backfill_day
from thermotide.jobs.reports import run_device_reports
from thermotide.jobs.upserts import merge_writes
from thermotide.operators.layout import session_for_rows
from thermotide.plans.defaults import MAIN_TOPIC, PRODUCTION_TOPICS, REPORT_DAY
from thermotide.schemas import MESSAGE_SCHEMA, READING_SCHEMA
from thermotide.scratch import new_scratch_path
from thermotide.session import read_with_small_splits, get_working_session
from thermotide.sources.brokers import (
    EARLIEST,
    LATEST,
    FileBroker,
    Subscription,
    Topics,
    get_end_offsets,
)
from thermotide.sources.datasets import load, load_messages, load_readings, load_samples
from thermotide.sources.kafka import open_broker
from thermotide.sources.store import (
    ReadingsTable,
    open_file_store,
    open_quarantine_table,
)
from thermotide.streaming import alerts, dashboards, forwarding
from thermotide.streaming.handover import simulate_handover
from thermotide.streaming.ingest import (
    CrashRecoveryCheck,
    Ingest,
    build_ingest_reconciliation,
)
from thermotide.streaming.publish import (
    TelemetryPipeline,
    publish_samples,
    parse_published_samples,
)
from thermotide.streaming.replay import (
    BacklogBroker,
    ReplayFeed,
    create_backlog_feed,
    compute_batch_count,
    create_message_feed,
    replay,
    create_replay_session,
    create_sample_feed,
)
from thermotide.streaming.runtime import AVAILABLE_NOW, StreamJob

# A replayed batch spans days rather than seconds, so state is partitioned into multi-day buckets.
_REPLAY_BUCKET = 4 * DAY


def _build_ordered_feed(messages: DataFrame) -> ReplayFeed:
    return create_message_feed(messages, compute_batch_count(messages))


def _load_message_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return _build_ordered_feed(read_with_small_splits(spark, load_messages, data_dir))


def _samples(spark: SparkSession, data_dir: str) -> ReplayFeed:
    samples = read_with_small_splits(spark, load_samples, data_dir)
    return create_sample_feed(samples, compute_batch_count(samples))


def _copy_commits(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "commits")
    load(spark, data_dir, "consumer_commits").write.parquet(path)
    return path


def _create_ingest(spark: SparkSession, source: FileBroker, topics: Topics) -> Ingest:
    scratch_dir = new_scratch_path(spark, "ingest")
    table = open_file_store(spark, f"{scratch_dir}/readings")
    quarantine = open_quarantine_table(spark, f"{scratch_dir}/quarantine")
    return Ingest(
        get_working_session(spark),
        source,
        topics,
        table,
        quarantine,
        f"{scratch_dir}/progress",
    )


def _run_replay(job: StreamJob, data_dir: str, topics: Topics = None) -> DataFrame:
    feed = _load_message_feed(job.spark, data_dir)
    session = get_working_session(create_replay_session(job.spark), job.settings)
    if job.has_state_per_device:
        # The first batch fixes the state store's partition count; Spark never repartitions state.
        session = session_for_rows(session, feed.largest_batch())
    messages = feed.broker().stream(session, Subscription(topics), job.progress)
    replay(lambda: job.start(messages, AVAILABLE_NOW), feed)
    return job.result()


def message_stream_source(
    spark: SparkSession, data_dir: str, topics: Topics = PRODUCTION_TOPICS
) -> DataFrame:
    """Subscribe to `topics` and return the raw messages received."""
    archive = forwarding.TopicArchive(spark, new_scratch_path(spark, "subscription"))
    _run_replay(archive, data_dir, topics)
    return archive.messages().select(*MESSAGE_SCHEMA.names)


def message_sink(
    spark: SparkSession, data_dir: str, topic: str = MAIN_TOPIC
) -> DataFrame:
    """Publish the samples as a stream, and read the messages back."""
    feed = _samples(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "producer")
    sink = FileBroker(f"{scratch_dir}/topics")
    checkpoint_dir = f"{scratch_dir}/progress"
    replay(
        lambda: [
            publish_samples(
                feed.stream(),
                sink,
                topic,
                progress=checkpoint_dir,
                interval=AVAILABLE_NOW,
            )
        ],
        feed,
    )
    return parse_published_samples(sink.read(spark))


def stream_ingest(
    spark: SparkSession, data_dir: str, topics: Topics = PRODUCTION_TOPICS
) -> DataFrame:
    """Ingest the subscribed topics into an empty readings table."""
    feed = _load_message_feed(spark, data_dir)
    ingest = _create_ingest(spark, feed.broker(), topics)
    replay(lambda: [ingest.start(EARLIEST, AVAILABLE_NOW)], feed)
    return ingest.table.read()


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    group: str = "store-writer",
    starting: str = LATEST,
) -> DataFrame:
    """Resume ingestion from a consumer group's committed offsets, tagging each row's origin."""
    messages = read_with_small_splits(spark, load_messages, data_dir)
    feed = create_backlog_feed(messages, compute_batch_count(messages))
    commits_path = _copy_commits(spark, data_dir)
    backlog_broker = BacklogBroker(
        feed.path, commits=commits_path, known_ends=get_end_offsets(messages)
    )
    ingest = _create_ingest(spark, backlog_broker, topics=None)
    ingest.table.create(read_with_small_splits(spark, load_readings, data_dir))
    replay(lambda: [ingest.resume(group, starting, AVAILABLE_NOW)], feed)
    origin_expr = "IF(msg_offset IS NULL, 'store', 'stream') AS origin"
    return ingest.table.table.read().selectExpr(*READING_SCHEMA.names, origin_expr)


def stream_group_handover(
    spark: SparkSession,
    data_dir: str,
    group: str = "store-writer",
    at: datetime = datetime(2018, 6, 12),
    starting: str = LATEST,
) -> DataFrame:
    """Simulate a consumer stopping and a new one resuming from the group's committed offsets."""
    messages = load_messages(spark, data_dir)
    commits_path = _copy_commits(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "handover")
    return simulate_handover(messages, commits_path, group, at, scratch_dir, starting)


def stream_crash_recovery(
    spark: SparkSession, data_dir: str, failing_batch: int = 1
) -> DataFrame:
    """Crash the ingest job after a write, restart it, and reconcile all messages."""
    feed = _load_message_feed(spark, data_dir)
    ingest = _create_ingest(spark, feed.broker(), topics=None)
    batch_count = feed.batches()
    recovery_check = CrashRecoveryCheck(ingest, min(failing_batch, batch_count - 1))
    replay(lambda: [recovery_check.run()], feed)
    if batch_count and not recovery_check.has_crashed:
        raise RuntimeError("the drill ended without its crash, so it proves nothing")
    return build_ingest_reconciliation(ingest.table, ingest.quarantine)


def store_maintenance_cycle(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2018, 6, 8),
    rebuilt_day: date = date(2018, 6, 6),
) -> DataFrame:
    """Run ingestion, merge, backfill and compaction on one store, then replay all messages."""
    initial_messages = read_with_small_splits(spark, load_messages, data_dir).filter(
        F.col("msg_time") < timestamp_literal(at)
    )
    feed = _build_ordered_feed(initial_messages)
    ingest = _create_ingest(spark, feed.broker(), topics=None)
    store = ingest.table
    store.create(read_with_small_splits(spark, load_readings, data_dir))
    replay(lambda: [ingest.start(EARLIEST, AVAILABLE_NOW)], feed)

    merge_writes(store, load(spark, data_dir, "reading_writes"))
    backfill_day(store, feed.broker().read(spark), rebuilt_day)
    store.table.compact()

    feed = _load_message_feed(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "second-ingest")
    second_ingest = replace(
        ingest, source=feed.broker(), progress=f"{scratch_dir}/progress"
    )
    replay(lambda: [second_ingest.start(EARLIEST, AVAILABLE_NOW)], feed)
    report = run_device_reports(spark, ReadingsTable("parquet", store.path), REPORT_DAY)
    report.combined.write.parquet(f"{scratch_dir}/device_report")
    return store.read()


def telemetry_end_to_end(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Publish the samples, ingest the messages and return the device report."""
    feed = _samples(spark, data_dir)
    pipeline = TelemetryPipeline(
        spark, new_scratch_path(spark, "telemetry"), MAIN_TOPIC
    )
    replay(lambda: pipeline.start(feed.stream(), AVAILABLE_NOW), feed)
    return pipeline.reports(day).combined


def relay_through_connectors(
    spark: SparkSession,
    data_dir: str,
    topic: str = MAIN_TOPIC,
    store_format: str = "orc",
) -> DataFrame:
    """Stream samples through a broker into a store, both selected by format, and read the store."""
    feed = _samples(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "relay")
    broker = open_broker("parquet", f"{scratch_dir}/broker")
    pipeline = TelemetryPipeline(
        spark,
        scratch_dir,
        topic,
        broker,
        ReadingsTable(store_format, f"{scratch_dir}/store"),
    )
    replay(lambda: pipeline.start(feed.stream(), AVAILABLE_NOW), feed)
    pipeline.reports(REPORT_DAY).combined.write.parquet(f"{scratch_dir}/device_report")
    return pipeline.table.read()


def stream_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each device's daily temperature min, max and count."""
    scratch_dir = new_scratch_path(spark, "report")
    return _run_replay(
        dashboards.LiveDeviceReport(spark, scratch_dir, bucket=_REPLAY_BUCKET), data_dir
    )


def stream_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each device's latest temperature and location."""
    return _run_replay(
        dashboards.LastState(spark, new_scratch_path(spark, "last-state")), data_dir
    )


def stream_sliding_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min and max temperature per device over one-hour windows sliding every 15 minutes."""
    return _run_replay(
        dashboards.SlidingExtremes(spark, new_scratch_path(spark, "windows")), data_dir
    )


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's activity."""
    scratch_dir = new_scratch_path(spark, "sessions")
    return _run_replay(
        dashboards.DeviceSessions(spark, scratch_dir, bucket=_REPLAY_BUCKET), data_dir
    )


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly message rejection rate per topic."""
    return _run_replay(
        dashboards.RejectRate(spark, new_scratch_path(spark, "reject-rate")), data_dir
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for devices that have not reported for three hours."""
    scratch_dir = new_scratch_path(spark, "silence")
    return _run_replay(
        alerts.SilenceAlerts(spark, scratch_dir, bucket=_REPLAY_BUCKET), data_dir
    )


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for new per-device record temperatures, using the store as the baseline."""
    history = load_readings(spark, data_dir)
    return _run_replay(
        alerts.RecordAlerts(spark, new_scratch_path(spark, "records"), history),
        data_dir,
    )


def stream_undelivered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that did not reach the broker within one minute."""
    sample_feed = _samples(spark, data_dir)
    message_feed = _load_message_feed(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "undelivered")
    job = alerts.UndeliveredSamples(
        spark, scratch_dir, sample_feed.stream(), bucket=_REPLAY_BUCKET
    )
    replay(
        lambda: job.start(message_feed.stream(), AVAILABLE_NOW),
        sample_feed,
        message_feed,
    )
    return job.result()


def stream_dedup_republish(
    spark: SparkSession, data_dir: str, topic: str = "readings-clean"
) -> DataFrame:
    """Deduplicate valid messages and republish them to `topic`, keyed by device."""
    scratch_dir = new_scratch_path(spark, "clean")
    return _run_replay(
        forwarding.CleanTopic(spark, scratch_dir, topic, bucket=_REPLAY_BUCKET),
        data_dir,
    )


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topics, and return the archive's manifest."""
    return _run_replay(
        forwarding.TopicArchive(spark, new_scratch_path(spark, "archive")), data_dir
    )


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics, then rebuild the readings table from that archive alone."""
    archive = forwarding.TopicArchive(spark, new_scratch_path(spark, "archive"))
    _run_replay(archive, data_dir)
    feed = _build_ordered_feed(archive.messages().select(*MESSAGE_SCHEMA.names))
    ingest = _create_ingest(spark, feed.broker(), topics=None)
    replay(lambda: [ingest.start(EARLIEST, AVAILABLE_NOW)], feed)
    return ingest.table.read()
