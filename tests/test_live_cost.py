"""Test that rows read by a small batch stay roughly constant as a streaming job's history grows."""

import json
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from itertools import product
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.concurrency import THREADS
from tests.rows import utc_datetime, create_df, to_epoch_millis
from thermotide.functions.envelope import encode_envelope
from thermotide.schemas import READING_SCHEMA, SAMPLE_SCHEMA
from thermotide.session import build_session
from thermotide.sources.files import read_parquet_stream
from thermotide.streaming import alerts, dashboards, forwarding
from thermotide.streaming.replay import create_sliced_feed
from thermotide.streaming.runtime import AVAILABLE_NOW, await_queries

SHORT, LONG = 10_000, 100_000

JOBS = {
    "report": dashboards.LiveDeviceReport,
    "sessions": dashboards.DeviceSessions,
    "silence": alerts.SilenceAlerts,
    "records": lambda spark, folder: alerts.RecordAlerts(
        spark, folder, create_df(spark, [], READING_SCHEMA)
    ),
    "clean": lambda spark, folder: forwarding.CleanTopic(spark, folder, "out"),
    "undelivered": lambda spark, folder: alerts.UndeliveredSamples(
        spark, folder, read_parquet_stream(spark, f"{folder}/samples", SAMPLE_SCHEMA)
    ),
}


def create_device_messages_df(spark, history_size: int) -> DataFrame:
    """Generate `history_size` same-day messages at 20 per second, then five corrections to recent ones."""
    reading_index = F.expr(
        f"IF(id < {history_size}, id, {history_size} - 200 * (id - {history_size} + 1))"
    )
    event_time_ms = to_epoch_millis(utc_datetime()) + 50 * reading_index
    payload = encode_envelope(
        reading_index.cast("string"), F.col("id") % 97, *[F.lit(1.0)] * 2, event_time_ms
    )
    return spark.range(history_size + 5).select(
        F.lit(None).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        F.lit("topic").alias("topic"),
        F.lit(0).cast("long").alias("partition_id"),
        F.col("id").alias("msg_offset"),
        F.timestamp_millis(to_epoch_millis(utc_datetime()) + 50 * F.col("id")).alias(
            "msg_time"
        ),
    )


def run_small_batch(spark, folder: Path, job_name: str, history_size: int) -> str:
    """Run a job on `history_size` messages, then on five more, and return the second run's ID."""
    batch_index = (F.col("msg_offset") >= history_size).cast("int")
    feed = create_sliced_feed(
        create_device_messages_df(spark, history_size), batch_index, 2
    )
    job = JOBS[job_name](spark, f"{folder}/{job_name}-{history_size}")
    for index in range(2):
        feed.release(index)
        (query,) = job.start(feed.stream(), AVAILABLE_NOW)
        await_queries([query])
    return str(query.runId)


def rows_read_by_small_batches(folder: Path) -> dict[tuple[str, int], int]:
    """Return rows read per (job name, history size), parsed from a dedicated session's event log."""
    (folder / "events").mkdir()
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": f"{folder}/events",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.checkpoint.dir": f"{folder}/checkpoints",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "3g",
        "spark.ui.enabled": "false",
    }
    cases = list(product(JOBS, (SHORT, LONG)))
    with build_session("cost", "local[*]", spark_conf) as spark, ThreadPoolExecutor(
        THREADS
    ) as pool:
        run_ids = list(
            pool.map(lambda case: run_small_batch(spark, folder, *case), cases)
        )

    run_id_by_stage, rows_by_run = {}, Counter()
    with next((folder / "events").glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerJobStart":
                run_id = event["Properties"].get("spark.jobGroup.id")
                run_id_by_stage.update(dict.fromkeys(event["Stage IDs"], run_id))
            elif metrics := event.get("Task Metrics"):
                rows_by_run[run_id_by_stage[event["Stage ID"]]] += metrics[
                    "Input Metrics"
                ]["Records Read"]
    return {case: rows_by_run[run_id] for case, run_id in zip(cases, run_ids)}


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory) -> dict[tuple[str, int], int]:
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            rows_read_by_small_batches, tmp_path_factory.mktemp("cost")
        ).result()


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_reads_scale_sublinearly_with_history_size(name, rows_read):
    assert 5 < rows_read[name, LONG] < 2.5 * rows_read[name, SHORT]
    assert rows_read[name, LONG] < LONG / 4
