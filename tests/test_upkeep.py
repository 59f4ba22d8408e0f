"""Edge case tests for compression, device erasure, clock correction and firmware history."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.rows import (
    utc_datetime,
    make_envelope,
    create_df,
    make_message,
    read_rows,
    make_reading,
    write_data_dir,
)
from thermotide.analytics.clocks import correct_clocks
from thermotide.analytics.deadband import deadband_compress
from thermotide.analytics.firmware import firmware_history
from thermotide.jobs.erasure import erase_devices
from thermotide.operators.messages import valid_messages
from thermotide.plans import places, store
from thermotide.plans.catalog import get_sql_definition
from thermotide.schemas import MESSAGE_SCHEMA, READING_SCHEMA


def reference_deadband_compress(
    readings: list[tuple], max_error: int, max_pause: int
) -> list[list]:
    rows_by_device, retained = defaultdict(list), []
    for row in sorted(readings, key=lambda row: row[4]):
        rows_by_device[row[0]].append(row)
    for rows in rows_by_device.values():
        retained.append([*rows[0], 1, 0])
        for row in rows[1:]:
            last = retained[-1]
            error = abs(row[1] - last[1]) if None not in (row[1], last[1]) else 0
            exceeds_deadband = error > max_error or (row[1] is None) != (
                last[1] is None
            )
            if (
                exceeds_deadband
                or row is rows[-1]
                or (row[4] - last[4]).total_seconds() >= max_pause
            ):
                retained.append([*row, 1, 0])
            else:
                last[5:] = last[5] + 1, max(last[6], error)
    return retained


def test_compression_matches_sequential_reference(spark, data_dir):
    readings = [tuple(row.values()) for row in read_rows(data_dir, "sensor_readings")]
    expected = reference_deadband_compress(readings, 2, 21_600)
    assert_rows_equal(store.deadband_compress(spark, data_dir), expected)


@pytest.mark.parametrize(
    "max_error, max_pause, chunk", [(2, 20, 20), (0, 7, 31), (3, 1, 50)]
)
def test_compression_matches_reference_across_chunk_boundaries(
    spark, max_error, max_pause, chunk
):
    rng, rows = Random(chunk), []
    for device_id, steps in {
        "stuck": [0],
        "drifting": [-1, 0, 0, 1],
        "wild": [-3, 0, 3],
    }.items():
        value, second = 50, -400
        for _ in range(500):
            value = value + rng.choice(steps)
            second = second + rng.choice([1] * 30 + [2, 45])
            is_missing = device_id == "wild" and second % 40 < 5
            rows.append(
                make_reading(
                    device_id,
                    None if is_missing else value,
                    utc_datetime("1970-01-01", second),
                )
            )
    rows += [
        make_reading("extreme", (-1) ** n * (2**31 - 1), utc_datetime(seconds=n))
        for n in range(3)
    ]
    retained = collect_rows(
        deadband_compress(
            create_df(spark, rows, READING_SCHEMA), max_error, max_pause, chunk
        )
    )
    assert_rows_equal(retained, reference_deadband_compress(rows, max_error, max_pause))
    compressed = create_df(spark, [row[:5] for row in retained], READING_SCHEMA)
    assert deadband_compress(compressed, max_error, max_pause, chunk).count() == len(
        retained
    )


def test_erasure_matches_malformed_messages_to_devices_and_is_resumable(
    spark, tmp_path
):
    # The malformed payloads are synthetic.
    erased = [
        make_message(0, make_envelope('a"é', 1, 0), key=b"other"),
        make_message(1, b"\xff", key='a"é'.encode()),
        make_message(
            2, b'\xff{"deviceId": 7, "deviceId" : "a\\"\\u00e9", "temp', key=b""
        ),
    ]
    retained = [
        make_message(3, make_envelope("other", 1, 0), key='a"é'.encode()),
        make_message(4, b'{"deviceId": "a\\"\\u00e9"', key=b"other"),
        make_message(5, b'{"deviceId": "a\\"\\u00e9'),
        make_message(6, b'{"deviceId": "' + b"x" * 200_000),
    ]
    readings = [
        make_reading(device_id, 1, utc_datetime())
        for device_id in ('a"é', 'A"é', 'A"é', None)
    ]
    tables = {
        "store": create_df(spark, readings, READING_SCHEMA),
        "raw": create_df(spark, erased + retained, MESSAGE_SCHEMA),
    }
    devices = create_df(
        spark, zip(['a"é', 'a"é', "absent", "", None]), "device_id string"
    )

    failing_messages = tables["raw"].filter(
        "assert_true(false, 'failure made up for the test') IS NULL"
    )
    with pytest.raises(Exception, match="made up"):
        erase_devices(devices, {**tables, "raw": failing_messages}, str(tmp_path))
    files_before = set(Path(tmp_path, "store").iterdir())
    counts = [("store", 1, 3), ("raw", 3, 4)]
    expected = [('a"é', *row) for row in counts]
    expected += [("absent", name, 0, remaining) for name, _, remaining in counts]
    assert_rows_equal(erase_devices(devices, tables, str(tmp_path)), expected)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/raw"), retained)
    assert set(Path(tmp_path, "store").iterdir()) == files_before
    with pytest.raises(RuntimeError, match="without these devices"):
        erase_devices(
            create_df(spark, [('A"é',)], "device_id string"), tables, str(tmp_path)
        )


def test_clock_correction_shifts_slow_clock_and_uses_arrival_time_when_unset(
    spark, tmp_path
):
    times = [utc_datetime(seconds=second - 3600) for second in range(5)] + [
        utc_datetime("1970-01-01")
    ]
    messages = [
        make_message(n, make_envelope("slow", n, time)) for n, time in enumerate(times)
    ]
    messages += [
        make_message(900, make_envelope("slow", 99, times[0])),
        make_message(7, make_envelope("new", 1, times[0])),
    ]
    corrected = correct_clocks(
        valid_messages(create_df(spark, messages, MESSAGE_SCHEMA)), str(tmp_path)
    )
    expected = [
        (n or 99, 3_600_000, "shifted", utc_datetime(seconds=n)) for n in range(5)
    ]
    expected += [
        (5, 3_600_000, "arrival", utc_datetime(seconds=5)),
        (1, None, "kept", times[0]),
    ]
    assert_rows_equal(
        corrected.select("temperature", "offset_ms", "action", "corrected_time"),
        expected,
    )


def test_firmware_rollback_starts_new_version_interval(spark):
    def make_versioned_payload(version: str) -> bytes:
        return make_envelope("a", 1, 0)[:-1] + f', "v": {version}}}'.encode()

    payloads = [
        make_envelope("a", 1, 0),
        *map(make_versioned_payload, ["1", '"7"', "2", "2.5"]),
        b"{",
        make_versioned_payload("1"),
    ]
    messages = [
        make_message(n, payload, key=b"a") for n, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        firmware_history(
            create_df(spark, [*messages, make_message(9, b"{")], MESSAGE_SCHEMA)
        ).drop("device_id"),
        [
            (1, None, utc_datetime(), utc_datetime(seconds=1), 1, 0),
            (2, 1, utc_datetime(seconds=1), utc_datetime(seconds=3), 2, 0),
            (3, 2, utc_datetime(seconds=3), utc_datetime(seconds=6), 3, 1),
            (4, 1, utc_datetime(seconds=6), None, 1, 0),
        ],
    )


def test_nearest_devices_in_dense_cluster_match_brute_force(spark, tmp_path):
    rng = Random(8)
    spreads = [1.8e-7] * 600 + [1e-6] * 30 + [1e-3] * 20
    rows = [
        make_reading(
            f"d{n}",
            1,
            utc_datetime(),
            (40 + rng.uniform(0, spread), 7 + rng.uniform(0, spread)),
        )
        for n, spread in enumerate(spreads)
    ]
    rows += [(f"twin{n}", *rows[n // 3][1:]) for n in range(12)]
    input_dir = write_data_dir(tmp_path, sensor_readings=rows)
    query = places.nearest_devices
    assert_matches_sql(query(spark, input_dir), get_sql_definition(query), input_dir)
