"""End-to-end CLI tests that follow the usage described in the README."""

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    utc_datetime,
    make_envelope,
    make_message,
    to_epoch_millis,
    make_reading,
    write_data_dir,
)
from thermotide import cli
from thermotide.jobs.lifecycle import read_archive
from thermotide.sources.store import ReadingsTable


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to a temporary directory of sample tables."""
    write_data_dir(
        tmp_path,
        device_samples=[
            ("a", 20 + n, (1.5, 2.5), to_epoch_millis(utc_datetime(seconds=n)))
            for n in range(3)
        ],
        sensor_readings=[
            make_reading("a", 1, utc_datetime("2018-06-01")),
            make_reading("a", 2, utc_datetime()),
        ],
        sensor_messages=[
            make_message(0, make_envelope("a", 3, utc_datetime())),
            make_message(1, make_envelope("a", "4", utc_datetime())),
        ],
        reading_writes=[(*make_reading("b", 5, utc_datetime("2018-06-06")), 1)],
        legacy_readings=[("c", 6, None, None, "2018-06-07 00:00:00Z")],
        consumer_commits=[("writer", "readings-main", 0, 0, utc_datetime())],
    )
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def read_temperatures(spark, path) -> list[int]:
    return sorted(
        row.temperature
        for row in ReadingsTable("parquet", str(path)).read(spark).collect()
    )


def test_publish_ingest_and_report(spark, run, tmp_path, capsys):
    run("publish --samples ~/device_samples.parquet --messages ~/topics --topic t")
    run(
        "ingest --messages ~/topics --topics t --table ~/live --quarantine ~/rejects"
        " --progress ~/progress --start earliest --once"
    )
    run("report --table ~/live --day 2018-06-05 --output ~/reports")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/reports/extremes"), [("a", 22, 20)]
    )
    run("sql-report --table ~/live --day 2018-06-05")
    run("inspect --messages ~/topics")
    stdout = capsys.readouterr().out
    assert "|a        |22      |" in stdout and "data.location.latitude" in stdout


def test_resume_from_consumer_group_offsets_and_recover_quarantined_messages(
    spark, run, tmp_path
):
    run("copy --table ~/sensor_readings.parquet --store ~/live")
    spark.read.parquet(f"{tmp_path}/consumer_commits.parquet").write.parquet(
        f"{tmp_path}/commits"
    )
    run(
        "ingest --messages ~/sensor_messages.parquet --table ~/live --quarantine ~/rejects"
        " --progress ~/progress --group writer --commits ~/commits --once"
    )
    run("compact --store ~/live --day 2018-06-05")
    run("recover --quarantine ~/rejects --folder ~/recovery")
    assert read_temperatures(spark, tmp_path / "live") == [1, 3]
    assert read_temperatures(spark, tmp_path / "recovery/recovered") == [4]


def test_store_maintenance(spark, run, tmp_path):
    run("copy --table ~/sensor_readings.parquet --store ~/store")
    run("merge --store ~/store --writes ~/reading_writes.parquet")
    run(
        "backfill --store ~/store --messages ~/sensor_messages.parquet --day 2018-06-05"
    )
    run(
        "migrate --store ~/store --legacy ~/legacy_readings.parquet --quarantine ~/rejects"
    )
    run("expire --table ~/store --cutoff 2018-06-03 --archive ~/archive --store ~/kept")
    assert read_temperatures(spark, tmp_path / "kept") == [3, 5, 6]
    assert_rows_equal(
        read_archive(spark, f"{tmp_path}/archive").select("temperature_sum"), [(1,)]
    )


def test_telemetry_pipeline_with_configured_broker_and_store(spark, run, tmp_path):
    base_command = "telemetry --samples ~/device_samples.parquet --topic t --day 2018-06-05 --folder ~/flow"
    run(
        f"{base_command} --messages ~/broker --format json --table ~/store --output ~/out"
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/extremes"), [("a", 22, 20)])
    assert spark.read.parquet(f"{tmp_path}/broker").count() == 3
    assert ReadingsTable("json", f"{tmp_path}/store").read(spark).count() == 3
    with pytest.raises(ValueError, match="cannot keep"):
        run(f"{base_command} --format jdbc")


def test_string_timestamp_reports_compression_and_erasure(spark, run, tmp_path):
    run(
        "report --table ~/legacy_readings.parquet --text-time --day 2018-06-07 --output ~/out"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/day_extremes").drop("day"), [("c", 6, 6)]
    )
    run("compress --table ~/sensor_readings.parquet --max-error 5 --output ~/out")
    assert read_temperatures(spark, tmp_path / "out/kept") == [1, 2]
    run(
        "erase --devices ~/out/kept --source store=~/sensor_readings.parquet --folder ~/erased"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/erased/receipt"), [("a", "store", 2, 0)]
    )


def test_streaming_job_and_named_query_read_arguments_from_file(spark, run, tmp_path):
    (tmp_path / "arguments").write_text(f"--output\n{tmp_path}/out\n")
    run(
        "follow records --messages ~/sensor_messages.parquet --table ~/sensor_readings.parquet"
        " --folder ~/records --once @~/arguments"
    )
    run("query sql_readings_on_day --data ~ --set day=2018-06-01 @~/arguments")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/result").select("kind"), [("high",)]
    )
    assert read_temperatures(spark, tmp_path / "out/sql_readings_on_day") == [1]
    with pytest.raises(SystemExit, match="not 'zone'"):
        run("query sql_readings_on_day --data ~ --set zone=UTC")


def test_model_commands_write_tables_and_print_metrics(run, tmp_path, capsys):
    common_args = "--table ~/sensor_readings.parquet --folder ~/models"
    run(f"forecast {common_args} --day 2018-06-05")
    run(f"cluster {common_args}")
    run(
        f"predict-faults {common_args} --inspections ~/device_inspections.parquet --cutoff 2018-06-04"
    )
    output_tables = {path.name for path in (tmp_path / "models").iterdir()}
    assert output_tables == {
        "forecasts",
        "errors",
        "centres",
        "devices",
        "scores",
        "quality",
    }
    stdout = capsys.readouterr().out
    assert "forecast_error" in stdout and "area_under_roc" in stdout


def test_defaults():
    parse = cli.build_parser().parse_args
    ingest_args = parse(
        "ingest --messages m --table t --quarantine q --progress p".split()
    )
    assert (ingest_args.start, ingest_args.interval) == ("latest", "5 seconds")
    publish_args = parse("publish --messages m --samples s --topic t".split())
    assert (publish_args.acks, publish_args.retries, publish_args.linger_ms) == (
        "all",
        3,
        5,
    )
    with pytest.raises(SystemExit):
        parse("publish --messages m --samples s".split())
