"""Tests that each Spark task processes only a small fraction of a large table."""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    utc_datetime,
    make_envelope,
    make_message,
    make_reading,
    write_data_dir,
)
from thermotide import session
from thermotide.operators import layout
from thermotide.plans.catalog import get_all_queries

NUM_ROWS = 12_000

QUERIES = [
    "stream_reject_rate",
    "stream_topic_archive",
    "stream_last_state",
    "readings_on_day",
    "backfill_day",
    "expire_and_downsample",
]
LARGE_FLEET_CASE = "stream_last_state with a device per message"


def write_tables(folder: Path, senders: int = 50) -> str:
    """Write each input table as a single time-ordered Parquet file with many row groups."""
    times = [utc_datetime("2018-06-06", n) for n in range(NUM_ROWS)]
    tables = {
        "sensor_messages": [
            make_message(n, make_envelope(f"d{n % senders}", n, time), time)
            for n, time in enumerate(times)
        ],
        "sensor_readings": [
            make_reading(f"d{n}", n, utc_datetime("2018-06-01", n))
            for n in range(NUM_ROWS)
        ],
    }
    data_dir = write_data_dir(folder, **tables)
    for name in tables:
        file = folder / f"{name}.parquet"
        pq.write_table(pq.read_table(file), file, row_group_size=500)
    return data_dir


def run_queries(folder: Path) -> None:
    """Run the queries on one core, with task size limits scaled down for the test tables."""
    session._TASK_BYTE_LIMITS.update(dict.fromkeys(session._TASK_BYTE_LIMITS, 32 << 10))
    layout.ROWS_PER_SORT = 1000
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.checkpoint.dir": f"{folder}/checkpoints",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": f"{folder}/events",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = session.build_session("task-size", "local[1]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    data_dir = write_tables(folder)
    for name in QUERIES:
        spark.sparkContext.setLocalProperty("query", name)
        get_all_queries()[name](spark, data_dir).write.save(
            format="noop", mode="append"
        )

    (folder / "fleet").mkdir()
    fleet_dir = write_tables(folder / "fleet", senders=NUM_ROWS)
    spark.sparkContext.setLocalProperty("query", LARGE_FLEET_CASE)
    get_all_queries()["stream_last_state"](spark, fleet_dir).write.save(
        format="noop", mode="append"
    )
    spark.stop()


@pytest.fixture(scope="module")
def tasks(tmp_path_factory) -> dict[str, list[dict]]:
    """Return task metrics by query. Event logging requires a session in a separate process."""
    folder = tmp_path_factory.mktemp("task-size")
    (folder / "events").mkdir()
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_queries, folder).result()
    (event_log,) = folder.glob("events/local-*")
    query_by_stage, metrics = {}, defaultdict(list)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            query_by_stage.update(
                dict.fromkeys(event["Stage IDs"], event["Properties"].get("query"))
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics[query_by_stage[event["Stage ID"]]].append(event["Task Metrics"])
    return metrics


def rows_read(task: dict) -> int:
    shuffle_records = task["Shuffle Read Metrics"]["Total Records Read"]
    return task["Input Metrics"]["Records Read"] + shuffle_records


def rows_written(task: dict) -> int:
    return task["Output Metrics"]["Records Written"]


def assert_task_input_bounded(tasks: list[dict]) -> None:
    assert sum(map(rows_read, tasks)) >= NUM_ROWS
    assert max(map(rows_read, tasks)) <= NUM_ROWS // 2


def test_replay_table_copy_has_bounded_task_input(tasks):
    assert_task_input_bounded(tasks["stream_reject_rate"])


def test_archive_write_does_not_buffer_messages(tasks):
    write_tasks = [task for task in tasks["stream_topic_archive"] if rows_written(task)]
    assert sum(map(rows_written, write_tasks)) == 2 * NUM_ROWS
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}


def test_last_state_query_has_bounded_task_input(tasks):
    assert_task_input_bounded(tasks["stream_last_state"])


def test_large_fleet_state_write_has_bounded_task_input(tasks):
    write_tasks = [
        task
        for task in tasks[LARGE_FLEET_CASE]
        if rows_written(task) and task["Peak Execution Memory"]
    ]
    assert sum(map(rows_written, write_tasks)) >= NUM_ROWS
    assert max(map(rows_read, write_tasks)) <= NUM_ROWS // 10


def test_large_fleet_state_read_has_bounded_shuffle_input(tasks):
    shuffle_records = [
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks[LARGE_FLEET_CASE]
    ]
    assert sum(shuffle_records) >= 2 * NUM_ROWS
    assert max(shuffle_records) <= NUM_ROWS // 10


def test_partitioning_single_day_file_has_bounded_task_input(tasks):
    assert_task_input_bounded(tasks["readings_on_day"])


def test_backfilling_single_day_file_has_bounded_task_input(tasks):
    assert_task_input_bounded(
        [task for task in tasks["backfill_day"] if task["Peak Execution Memory"]]
    )


def test_hourly_downsampling_and_read_have_bounded_task_input(tasks):
    assert_task_input_bounded(
        [
            task
            for task in tasks["expire_and_downsample"]
            if task["Peak Execution Memory"]
        ]
    )
