"""Decoding, parsing, repairing and encoding payloads. The broken ones are made up for the tests."""

import json
import math
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.rows import (
    EPOCH,
    utc_datetime,
    make_envelope,
    create_df,
    make_message,
    to_epoch_millis,
    read_rows,
    write_data_dir,
)
from thermotide.analytics import payloads
from thermotide.functions.time import EARLIEST_MS, LATEST_MS, parse_text_with_offset
from thermotide.jobs import quarantine
from thermotide.operators.messages import (
    normalize_time,
    filter_rejected,
    validate_messages,
)
from thermotide.plans import messages as queries
from thermotide.plans import streams
from thermotide.plans.catalog import get_sql_definition
from thermotide.schemas import MESSAGE_SCHEMA, OFFSET_KEY
from thermotide.sources.brokers import FileBroker


def text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", "replace")


def get_message_position(row: dict) -> tuple:
    return tuple(row[name] for name in OFFSET_KEY)


def classify_envelope(document: object) -> tuple[str | None, tuple]:
    """Return an envelope's rejection reason and parsed reading, computed without Spark."""

    def get_field(parent: dict | None, name: str, *types: type):
        value = (parent or {}).get(name)
        overflows = (
            types == (int,) and type(value) is int and not -(2**63) <= value < 2**63
        )
        if value is not None and (type(value) not in types or overflows):
            raise TypeError(name)
        return value

    if not isinstance(document, dict):
        return "corrupt", ()
    try:
        data = get_field(document, "data", dict)
        device = get_field(data, "deviceId", str)
        time = get_field(data, "time", int)
        temperature = get_field(data, "temperature", int)
        location = get_field(data, "location", dict)
        coords = [
            get_field(location, name, int, Decimal)
            for name in ("latitude", "longitude")
        ]
    except TypeError:
        return "corrupt", ()
    if not device or time is None:
        return "key_missing", ()
    if not (
        EARLIEST_MS <= time <= LATEST_MS and -(2**31) <= (temperature or 0) < 2**31
    ):
        return "out_of_range", ()
    reading_time = EPOCH + timedelta(seconds=int(Decimal(time) / 1000))
    return None, (
        device,
        temperature,
        *(None if x is None else float(x) for x in coords),
        reading_time,
    )


def parse_payload(raw: bytes | None) -> object:
    try:
        return json.loads(raw.decode(), parse_float=Decimal) if raw else {}
    except ValueError:
        return None


def repair_envelope(candidate: object) -> object:
    data = candidate.get("data") if isinstance(candidate, dict) else None
    if not isinstance(data, dict):
        return candidate
    location = data.get("location") if isinstance(data.get("location"), dict) else {}
    numeric_fields = [
        (data, "temperature"),
        (data, "time"),
        (location, "latitude"),
        (location, "longitude"),
    ]
    for parent, name in numeric_fields:
        value = parent.get(name)
        if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            parent[name] = Decimal(value) if "." in value else int(value)
    if isinstance(data.get("temperature"), Decimal):
        data["temperature"] = int(data["temperature"].to_integral_value(ROUND_HALF_UP))
    if isinstance(data.get("time"), str) and len(data["time"]) == 23:
        try:
            data["time"] = to_epoch_millis(
                utc_datetime(
                    str(datetime.strptime(data["time"], "%Y-%m-%d %H:%M:%S.%f"))
                )
            )
        except ValueError:
            pass
    return candidate


def test_quarantine_lists_every_reject_with_its_reason(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "sensor_messages"):
        raw = row["msg_value"]
        if reason := classify_envelope(parse_payload(raw))[0]:
            expected.append(
                (
                    *get_message_position(row),
                    reason,
                    text(raw),
                    None if raw is None else len(raw),
                )
            )
    assert_rows_equal(queries.quarantine_rejects(spark, data_dir), expected)


def test_recovery_matches_reference_repair(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "sensor_messages"):
        document = parse_payload(row["msg_value"])
        if classify_envelope(document)[0] == "corrupt":
            for index, candidate in enumerate(
                document if isinstance(document, list) else [document]
            ):
                reason, reading = classify_envelope(repair_envelope(candidate))
                if reason is None:
                    expected.append((*get_message_position(row), index, *reading))
    assert expected
    assert_rows_equal(queries.recover_rejected_payloads(spark, data_dir), expected)


def test_split_and_recovery_account_for_every_message(spark, tmp_path):
    bodies = [
        make_envelope("a", 1, 0),
        make_envelope("a", "2", 0),
        b"\xff\x00",
        b"",
        None,
    ]
    messages = create_df(
        spark,
        [make_message(n, body, key=b"\xfe") for n, body in enumerate(bodies)],
        MESSAGE_SCHEMA,
    )
    split = quarantine.split_messages(messages, f"{tmp_path}/split")
    assert_rows_equal(split.readings.select("msg_offset", "temperature"), [(0, 1)])
    assert_rows_equal(
        split.quarantine.select("msg_key", "msg_value"),
        [(b"\xfe", b) for b in bodies[1:]],
    )

    recovery = quarantine.recover_rejects(split.quarantine, f"{tmp_path}/recovery")
    assert_rows_equal(recovery.readings.select("msg_offset", "temperature"), [(1, 2)])
    assert_rows_equal(recovery.quarantine.select("msg_offset"), [(2,), (3,), (4,)])

    with pytest.raises(RuntimeError, match="5 of 2"):
        quarantine.split_messages(messages.limit(2), f"{tmp_path}/split")


def test_large_payload_is_parsed_without_truncation(spark):
    padded = b'{"note": "' + b"x" * 3_000_000 + b'", ' + make_envelope("a", 1, 0)[1:]
    messages = create_df(
        spark, [make_message(0, padded), make_message(1, padded[:-1])], MESSAGE_SCHEMA
    )
    assert_rows_equal(
        filter_rejected(validate_messages(messages)).select("msg_offset", "reason"),
        [(1, "corrupt")],
    )


def test_decodes_payloads_in_full(spark, data_dir):
    expected = [
        (*get_message_position(r), text(r["msg_value"]))
        for r in read_rows(data_dir, "sensor_messages")
    ]
    assert_rows_equal(queries.decode_payloads(spark, data_dir), expected)


def test_range_read_resolves_timestamp_bounds_to_offsets(spark, data_dir):
    rows = [
        r
        for r in read_rows(data_dir, "sensor_messages")
        if r["topic"] != "readings-bench"
    ]
    bounds = {}
    for partition in {get_message_position(row)[:2] for row in rows}:
        partition_rows = [
            row for row in rows if get_message_position(row)[:2] == partition
        ]
        bounds[partition] = [
            min(
                (
                    row["msg_offset"]
                    for row in partition_rows
                    if row["msg_time"] >= utc_datetime(day)
                ),
                default=math.inf,
            )
            for day in ("2018-06-05", "2018-06-08")
        ]
    expected = [
        (
            *get_message_position(row),
            row["msg_time"],
            text(row["msg_key"]),
            text(row["msg_value"]),
        )
        for row in rows
        if bounds[get_message_position(row)[:2]][0]
        <= row["msg_offset"]
        < bounds[get_message_position(row)[:2]][1]
    ]
    assert_rows_equal(queries.topic_range_read(spark, data_dir), expected)


@pytest.mark.parametrize(
    "start, end, offsets",
    [
        ("earliest", "latest", [0, 1, 2]),
        ("earliest", utc_datetime(seconds=1), [0]),
        (utc_datetime(seconds=1), "latest", [1, 2]),
        (utc_datetime(seconds=1), utc_datetime(seconds=9), [1, 2]),
        (utc_datetime(seconds=9), "latest", []),
    ],
)
def test_range_read_handles_open_and_out_of_range_bounds(
    spark, tmp_path, start, end, offsets
):
    messages = create_df(
        spark, [make_message(n, None) for n in range(3)], MESSAGE_SCHEMA
    )
    messages.write.parquet(f"{tmp_path}/topics")
    broker = FileBroker(f"{tmp_path}/topics")
    assert_rows_equal(
        broker.read(spark, None, start, end).select("msg_offset"), zip(offsets)
    )
    with pytest.raises(ValueError, match="earliest"):
        broker.read(spark, None, "latest", end)


@pytest.mark.parametrize(
    "query", [queries.encode_envelopes, queries.publish_readings, streams.message_sink]
)
def test_published_payloads_round_trip(spark, data_dir, query):
    def get_finite(coords: dict | None, name: str) -> float | None:
        value = (coords or {}).get(name)
        return value if value is not None and math.isfinite(value) else None

    def flatten_sample(
        device: object, temperature: object, coords: dict | None, time: object
    ) -> tuple:
        return (
            device,
            temperature,
            get_finite(coords, "latitude"),
            get_finite(coords, "longitude"),
            time,
        )

    published = collect_rows(query(spark, data_dir))
    samples = [
        flatten_sample(*row.values()) for row in read_rows(data_dir, "device_samples")
    ]
    assert_rows_equal([row[3:] for row in published], samples, tolerance=0)
    for topic, key, payload, *columns in published:
        data = json.loads(payload, parse_constant=pytest.fail)["data"]
        parsed = flatten_sample(
            *map(data.get, ("deviceId", "temperature", "location", "time"))
        )
        assert (topic, key, parsed) == (
            "readings-main",
            columns[0] or "",
            tuple(columns),
        )


def test_timestamps_truncate_toward_zero_and_round_trip_as_text(spark):
    times = [1527842109999, -1500, -400, EARLIEST_MS, LATEST_MS, LATEST_MS + 1, None]
    raw_df = create_df(spark, zip(times), "time_ms bigint")
    formatted = dict(
        collect_rows(normalize_time(raw_df).select("time_ms", "time_text"))
    )
    assert [formatted[time] for time in times] == [
        "2018-06-01 08:35:09Z",
        "1969-12-31 23:59:59Z",
        "1970-01-01 00:00:00Z",
        "0001-01-01 00:00:00Z",
        "9999-12-31 23:59:59Z",
        None,
        None,
    ]
    local_time_df = normalize_time(
        raw_df.filter(F.col("time_ms") == times[0]), "Asia/Kathmandu"
    )
    round_trip = local_time_df.select(
        "local_time_text", parse_text_with_offset(F.col("local_time_text"))
    )
    assert_rows_equal(
        round_trip, [("2018-06-01 14:20:09+05:45", utc_datetime("2018-06-01 08:35:09"))]
    )


def test_inferred_table_flattens_fields_and_preserves_corrupt_records(spark, tmp_path):
    bodies = [
        b'{"data": {"n": 1, "mixed": 1, "tags": ["x", 2]}, "topic": true, "empty": {}}',
        b'[{"data": {"n": 2.5, "N": 3, "mixed": {"deep": 1}}}, 7]',
        b"not \xff json",
        None,
    ]
    input_dir = write_data_dir(
        tmp_path, sensor_messages=[make_message(*pair) for pair in enumerate(bodies)]
    )
    table = queries.parse_inferred(spark, input_dir).drop("topic", "partition_id")
    assert table.dtypes == [
        ("msg_offset", "bigint"),
        ("element_index", "int"),
        ("data_N", "bigint"),
        ("data_mixed", "string"),
        ("data_n_", "double"),
        ("data_tags", "array<string>"),
        ("empty", "string"),
        ("topic_", "boolean"),
        ("corrupt_record", "string"),
    ]
    assert_rows_equal(
        table,
        [
            (0, 0, None, "1", 1.0, ["x", "2"], "{}", True, None),
            (1, 0, 3, '{"deep":1}', 2.5, None, None, None, None),
            (1, 1, *[None] * 6, "7"),
            (2, 0, *[None] * 6, "not � json"),
            (3, 0, *[None] * 7),
        ],
    )


def test_inferred_table_preserves_value_counts(spark, small_dir):
    fields = run_sql(get_sql_definition(queries.topic_inspect), small_dir).to_pylist()
    expected = {
        field["field_path"].replace(".", "_"): field["value_count"]
        for field in fields
        if field["field_type"] != "struct"
    }
    table = queries.parse_inferred(spark, small_dir).toArrow()
    assert {name: len(table) - table[name].null_count for name in expected} == expected


def test_inferred_table_handles_very_wide_payload_without_data_loss(spark):
    wide_record = {f"k{number}": number for number in range(10_001)}
    bodies = [
        make_envelope("a", 5, 0),
        make_envelope("b", 6, 0),
        json.dumps(wide_record).encode(),
    ]
    messages = create_df(
        spark, [make_message(*pair) for pair in enumerate(bodies)], MESSAGE_SCHEMA
    )
    table = payloads.build_inferred_table(messages, payloads.infer_fields(messages))
    first, _, last = table.orderBy("msg_offset").collect()
    assert (first.data_deviceId, first.data_location_latitude) == ("a", 1.5)
    assert last.k0 == 0 and json.loads(last.whole_record) == wide_record
