"""Test that physical plans have the properties needed to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from thermotide.jobs.reports import run_device_reports, run_sql_reports
from thermotide.operators.messages import valid_messages
from thermotide.plans.catalog import get_all_queries
from thermotide.sources.datasets import load_messages, load_readings
from thermotide.sources.store import ReadingsTable, open_file_store


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    return lambda name: get_executed_plan(get_all_queries()[name](spark, small_dir))


def test_device_report_uses_one_pruned_scan_and_one_shuffle(plan):
    plan_text = plan("device_report")
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)
    assert "partial_max" in plan_text and "latitude" not in plan_text


@pytest.mark.parametrize("name", ["temperature_range_on_day", "sql_readings_on_day"])
def test_day_filter_is_pushed_down_as_range(plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(reading_time.*LessThan\(", plan(name)
    )


def test_store_prunes_day_partitions_and_skips_merge_after_compaction(
    spark, small_dir, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", 9000)
    store = open_file_store(spark, f"{tmp_path}/store")
    day = date(2018, 6, 5)
    store.create(load_readings(spark, small_dir))
    store.upsert(valid_messages(load_messages(spark, small_dir)))
    table = ReadingsTable("parquet", store.path)

    def assert_pruned() -> None:
        for readings in (
            table.read(spark, day),
            run_sql_reports(spark, table, day).day_readings,
        ):
            filters = re.findall(
                r"PartitionFilters: \[([^\]]*)", get_executed_plan(readings)
            )
            assert filters and all(
                re.search(r"utc_day#\d+ = 2018-06-05", expr) for expr in filters
            )

    assert_pruned()
    store.table.compact()
    assert_pruned()
    plan_text = get_executed_plan(run_device_reports(spark, table, day).combined)
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("Sort"),
    ) == (1, 1, 0)
    assert "latitude" not in plan_text and "msg_offset" not in plan_text


def test_offset_range_filter_is_pushed_down(plan):
    pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset.*LessThanOrEqual\(msg_offset"
    )
    assert re.search(pattern, plan("topic_range_read"))


@pytest.mark.parametrize(
    "name",
    [
        "parse_envelopes",
        "second_collisions",
        "delivery_audit",
        "reconcile_topic_with_store",
    ],
)
def test_payloads_are_parsed_once_and_in_the_jvm(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json") == 1 and "Python" not in plan_text


@pytest.mark.parametrize(
    "name", ["offset_gaps", "micro_batch_load", "consumer_lag", "commit_latency"]
)
def test_broker_audits_prune_payload_column(plan, name):
    assert "msg_value" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["temperature_jumps", "resample_to_grid", "overheat_episodes", "device_travel"],
)
def test_rows_are_aggregated_before_shuffle_by_device(plan, name):
    lines = plan(name).splitlines()
    shuffle_pattern = re.compile(r"Exchange hashpartitioning\(device_id#\d+, \d+\)")
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if shuffle_pattern.search(line)
    ]
    assert shuffle_inputs and all("Aggregate" in line for line in shuffle_inputs)


@pytest.mark.parametrize(
    "name", ["reading_at_inspection", "peer_correlation", "approx_chatty_devices"]
)
def test_plan_has_no_keyless_join_or_single_partition_stage(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan(name))
