"""Generate a small dataset with a high density of edge cases.

All data is synthetic, including the malformed payloads. Values are sampled from short lists of
values at and around each threshold, so ties and boundary cases are frequent.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.rows import (
    utc_datetime,
    make_envelope,
    make_message,
    to_epoch_millis,
    make_reading,
)
from thermotide.functions.time import EARLIEST_MS, LATEST_MS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
NAN = math.nan

DEVICES = ["a", "A", "a ", 'q"\\,', "kühl", "kühl", "￮", "\U0001f321", "x" * 310]
EDGE_CASE_TEMPERATURES = [
    None,
    -1,
    0,
    40,
    45,
    60,
    65,
    95,
    96,
    100,
    101,
    130,
    131,
    INT_MIN,
    INT_MAX,
]
LOCATIONS = [
    (1.5, 2.5),
    (1.5, 2.5001),
    (0.0, 0.0),
    (0.0, 2.5),
    (None, 2.5),
    (91.0, 2.5),
    (-90.0, 180.0),
]
STORED_LOCATIONS = [*LOCATIONS, (NAN, NAN), (1.5, math.inf), (-0.0, 2.5), (None, None)]
INTERVAL_SECONDS = [
    1,
    1,
    1,
    899,
    900,
    900,
    3599,
    3600,
    3601,
    7199,
    7200,
    14400,
    14401,
    86399,
    86400,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"17",
    b'"text"',
    b"[]",
    b"{}",
    b'{"link check"}',
    b"\x02\xff\xed\xa0\x80 \xf0\x9f\x98",
    b'{"data": null}',
    b'{"data": 5}',
    b'{"data": []}',
    b'{"data": {"deviceId": "a", "time": 5',
    b'{"data": {"deviceId": "a", "time": 5, "location": "here"}}',
    b'{"data": {"deviceId": "a", "time": 5e3}}',
    b'{"data": {"deviceId": "a", "time": 5, "temperature": 4e1}}',
    b'{"data": {"deviceId": "a", "temprature": "7", "time": "2018-06-05 01:02:03.004"}}',
    b'{\n "v": 2,\n "data": {"time": 5, "deviceId": "\\u0061", "location": {"latitude": 3}}\n}',
    b'{"odd `name`: <": {"1": [{"in": 1}], "": null, "deep": {"er": {"est": 1.5}}}, "unparsed": 1}',
    b'{"power": 1}',
    b'{"power": {"cell": {"volts": 3.3}}}',
    make_envelope("", 1, 5),
    make_envelope(None, 1, 5),
    make_envelope("a", 1, None),
    make_envelope("a", INT_MAX + 1, 5),
    make_envelope("a", 1, EARLIEST_MS - 1),
    make_envelope("a", 1, LATEST_MS + 1),
    make_envelope("a", 1, 2**63 - 1),
    make_envelope("a", 1, -(2**63)),
    make_envelope("a", True, 5),
    make_envelope("a", "ERR", 5),
    make_envelope("a", " 7", 5),
    make_envelope("a", "7\n", 5),
    make_envelope("a", "1e1", 5),
    make_envelope("a", 46.5, 5),
    make_envelope("a", -46.5, -1500),
    make_envelope("a", "46.4999999999999999999", "007"),
    make_envelope("a", "2147483647.5", 5),
    make_envelope("a", "1", "5.0"),
    make_envelope("a", "1", 5.0),
    make_envelope("a", "1", "2018-02-30 00:00:00.000"),
    make_envelope("a", "1", "2018-06-05 00:00:60.000"),
    make_envelope("a", "1", "2018-06-05 00:00:00"),
    make_envelope("a", "1", "2018-10-07 02:15:00.000", ("-16.4", "103")),
    make_envelope("a", 1, 5, ("NaN", 1)),
    make_envelope("a", 1, 5, ([1], 1)),
    b" ["
    + make_envelope("a", 1, 5)
    + b", 3, null, [], "
    + make_envelope("A", "2", "6000")
    + b"]",
]


def generate_tables(seed: int = 11) -> dict[str, list[tuple]]:
    rng = Random(seed)
    messages = _generate_messages(rng)
    readings = _readings(rng)
    return {
        "sensor_readings": readings,
        "sensor_messages": messages,
        "reading_writes": _writes(rng, readings),
        "legacy_readings": _generate_legacy_readings(rng),
        "device_samples": _samples(rng, messages),
        "consumer_commits": _generate_commits(rng, messages),
        "device_inspections": _generate_inspections(rng, readings),
    }


def _readings(rng: Random) -> list[tuple]:
    rows = []
    for device in ["", *DEVICES]:
        timestamp = utc_datetime("2018-05-20")
        temperature = 60
        location = LOCATIONS[0]
        repeat_probability = rng.choice([0.0, 0.7, 0.93])
        for _ in range(170):
            timestamp += timedelta(seconds=rng.choice(INTERVAL_SECONDS))
            if rng.random() >= repeat_probability:
                temperature = rng.choice(EDGE_CASE_TEMPERATURES)
                location = rng.choice(STORED_LOCATIONS)
            rows.append(
                make_reading(
                    device,
                    None if rng.random() < 0.05 else temperature,
                    timestamp,
                    location,
                )
            )
    rows += [
        make_reading("busy", rng.randint(85, 105), utc_datetime(seconds=s))
        for s in range(-400, 400)
    ]
    rows += [
        make_reading("mute", None, utc_datetime(seconds=s), (None, None))
        for s in range(3)
    ]
    rows += [
        make_reading("a", 40, utc_datetime(seconds=s), rng.choice(STORED_LOCATIONS))
        for s in range(40)
    ]
    for timestamp_str in (
        "0001-01-03",
        "1582-10-10",
        "1969-12-31 23:59:59",
        "1970-01-01",
        "9999-12-30",
    ):
        rows.append(make_reading("clock", 70, utc_datetime(timestamp_str)))
    for timestamp_str in ("2017-11-05", "2018-03-11", "2018-03-31 15:00"):
        rows += [
            make_reading("clock", s % 3, utc_datetime(timestamp_str, 1800 * s))
            for s in range(-2, 58)
        ]
    rows += _places(rng)
    unique_rows = list({(row[0], row[4]): row for row in rows}.values())
    rng.shuffle(unique_rows)
    return unique_rows


def _places(rng: Random) -> list[tuple]:
    """Generate polar, antimeridian and metre-scale clusters, plus long chains in space and time."""
    locations = [(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(25)]
    locations += [(90.0, 10.0), (90.0, -70.0), (19.0, 180.0), (19.0, -180.0)]
    locations += [
        (19 + rng.random() / 60, rng.choice([1, -1]) * rng.uniform(179.99, 180))
        for _ in range(25)
    ]
    locations += [
        (-33 + rng.random() / 1e5, 18 + rng.random() / 1e5) for _ in range(90)
    ]
    locations += [
        (-33.004495 + rng.random() / 1e5, 18 + rng.random() / 1e5) for _ in range(90)
    ]
    locations += [(48.0, 11.0)] * 7 + [(40 + 0.004 * step, -3.0) for step in range(60)]
    rows = [
        make_reading(f"spot-{n}", n % 131, utc_datetime(), location)
        for n, location in enumerate(locations)
    ]
    for peer in range(6):
        location = (19.0, (179.998 + peer / 1000 + 180) % 360 - 180)
        for hour in range(10 * peer, 10 * peer + 80):
            temperature = (
                50
                if peer == 2
                else round(60 + 3 * peer + 9 * math.sin(hour / 3.82) + rng.random() * 4)
            )
            rows.append(
                make_reading(
                    f"peer-{peer}",
                    temperature,
                    utc_datetime("2018-06-01", 3600 * hour + peer),
                    location,
                )
            )
    timestamp = utc_datetime("2018-06-02")
    for device_index in range(45):
        rows += [
            make_reading(
                f"life-{device_index}", 20, timestamp + timedelta(seconds=s), (7.0, 7.0)
            )
            for s in (0, 60)
        ]
        timestamp += timedelta(
            seconds=60
            + (3601 if device_index == 40 else rng.choice([1, 3600, 3600, -60]))
        )
    for step in range(40):
        longitude = (178.05 + step / 10 + 180) % 360 - 180
        rows.append(
            make_reading(
                "front",
                91 + step % 5,
                utc_datetime("2018-06-03", 3600 * step),
                (-5.05, longitude),
            )
        )
    return rows


def _generate_messages(rng: Random) -> list[tuple]:
    partitions = [
        ("readings-main", 0),
        ("readings-main", 1),
        ("readings-edge", 0),
        ("readings-bench", 3),
    ]
    offsets = dict(zip(partitions, [0, 2**32 - 90, 16_300, 5]))
    delays_ms = [
        0,
        400,
        60_000,
        60_001,
        -60_000,
        -300_000,
        -300_001,
        7_200_000,
        7_200_001,
    ]
    delays_ms += [5_400_000, 5_400_001, -86_400_000, -86_400_001, 3 * 86_400_000]
    gap_seconds = [
        0,
        0,
        0,
        0,
        0.001,
        1,
        1,
        5,
        5,
        60,
        900,
        900,
        5400,
        10_800,
        10_800.001,
    ]
    now, rows = utc_datetime("2018-06-04 23:00"), []

    def append_message(payload: bytes | None, timestamp: datetime) -> None:
        topic, partition = topic_partition = rng.choice(partitions)
        offsets[topic_partition] += rng.choice([1] * 30 + [2, 40_000])
        key = rng.choice([None, b"", b"a", b"A", "ü".encode()])
        rows.append(
            make_message(
                offsets[topic_partition], payload, timestamp, topic, partition, key
            )
        )

    for _ in range(200):
        now += timedelta(seconds=rng.choice(gap_seconds))
        for _ in range(rng.randint(1, 6)):
            values = rng.choice(EDGE_CASE_TEMPERATURES), to_epoch_millis(
                now
            ) - rng.choice(delays_ms)
            append_message(
                make_envelope(
                    rng.choice([*DEVICES, "new"]), *values, rng.choice(LOCATIONS)
                ),
                now,
            )
        append_message(rng.choice(rows)[1], now - timedelta(seconds=rng.choice([0, 2])))
    for second in range(40):
        append_message(
            make_envelope(
                "a",
                40,
                utc_datetime(seconds=second),
                rng.choice([*LOCATIONS, (None, None)]),
            ),
            now,
        )
    for time_ms in (EARLIEST_MS, -1500, -1000, -400, 0, 999, LATEST_MS):
        append_message(make_envelope("clock", rng.randint(0, 130), time_ms), now)
    for timestamp in (
        utc_datetime("1969-12-31 22:30"),
        utc_datetime("1970-01-01", -0.001),
    ):
        append_message(make_envelope("clock", 5, timestamp), timestamp)
    for payload in MALFORMED_PAYLOADS * 2:
        append_message(payload, utc_datetime("2018-06-05", rng.randrange(200_000)))
    append_message(b"not a reading", now + timedelta(hours=3))
    rng.shuffle(rows)
    return rows


def _writes(rng: Random, readings: list[tuple]) -> list[tuple]:
    targets = rng.sample(readings, 60) + [
        make_reading("new", 1, utc_datetime("2019-01-01", s)) for s in range(9)
    ]
    rows, sequence = [], -3
    for _ in range(300):
        sequence += rng.choice([1, 1, 1, 70_000])
        row = rng.choice([*targets, *[targets[0]] * 30])
        if rng.random() < 0.4:
            row = make_reading(
                row[0], rng.choice([row[1], None]), row[4], rng.choice(STORED_LOCATIONS)
            )
        rows += [(*row, sequence)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_legacy_readings(rng: Random) -> list[tuple]:
    timestamp_strings = [
        "2018-06-05 00:00:00Z",
        "2018-06-05 00:00:00+00:00",
        "2018-06-05 00:00:00-00:00",
        "2018-06-05 05:45:00+05:45",
        "2018-06-05 18:00:00+18:00",
        "2018-06-04 06:00:00-18:00",
        "2018-06-05 18:01:00+18:01",
        "2018-06-05 00:00:00+05:60",
        "2018-06-05 00:00:00+0530",
        "2018-06-05 00:00:00Z\n",
        " 2018-06-05 00:00:00Z",
        "2018-06-05T00:00:00Z",
        "2018-06-05 24:00:00Z",
        "2018-06-05 23:59:60Z",
        "2018-06-05 00:00:00",
        "2018-02-29 00:00:00Z",
        "2016-02-29 00:00:00Z",
        "2018-13-01 00:00:00Z",
        "1582-10-10 00:00:00Z",
        "0000-06-05 00:00:00Z",
        "0001-01-01 00:00:00+01:00",
        "9999-12-31 23:59:59-01:00",
        "50397-05-24 12:00:30Z",
        "٢018-06-05 00:00:00Z",
        "",
    ]
    temperatures = [None, 5, 6, INT_MAX, INT_MAX + 1, INT_MIN - 1]
    return [
        (device, rng.choice(temperatures), 3.5, NAN, timestamp_str)
        for device in DEVICES
        for timestamp_str in timestamp_strings
    ]


def _samples(rng: Random, messages: list[tuple]) -> list[tuple]:
    rows = []
    for _, payload, *_ in rng.sample(messages, 400):
        if payload not in [*MALFORMED_PAYLOADS, b"not a reading"]:
            data = json.loads(payload)["data"]
            time_ms = max(data["time"] + rng.choice([0, 0, 0, 1]), -2000)
            for _ in range(rng.randint(1, 2)):
                coords = rng.choice([*STORED_LOCATIONS, None, (1e-7, 0.1 + 0.2)])
                rows.append(
                    (
                        data["deviceId"],
                        rng.choice([*EDGE_CASE_TEMPERATURES, 2**40]),
                        coords,
                        time_ms,
                    )
                )
    for time_ms in (
        None,
        -(2**63),
        2**63 - 1,
        EARLIEST_MS - 1,
        LATEST_MS + 1,
        -1500,
        -400,
    ):
        rows += [(device, 1, None, time_ms) for device in (None, "", "a", "tab\t \0")]
    rows += [
        ("clock", 1, None, to_epoch_millis(utc_datetime("2017-11-05 04:00", 900 * n)))
        for n in range(6)
    ]
    return rows + rows[:9]


def _generate_commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        ("archiver", "readings-gone", 0, 7, utc_datetime()),
        ("alerting", "readings-main", 0, -1, utc_datetime()),
    ]
    for _, _, topic, partition, offset, timestamp in rng.sample(messages, 150):
        consumer_group = (
            "archiver" if partition == 3 else rng.choice(["store-writer", "archiver"])
        )
        delay_seconds = rng.choice([-1, 5, 5.001, 900])
        rows.append(
            (
                consumer_group,
                topic,
                partition,
                offset + rng.randint(0, 2),
                timestamp + timedelta(seconds=delay_seconds),
            )
        )
    rewinds = [
        ("store-writer", "readings-main", 0, offset, utc_datetime("2018-07-01"))
        for offset in (9, 30)
    ]
    return rows + rows[:9] + rewinds


def _generate_inspections(rng: Random, readings: list[tuple]) -> list[tuple]:
    inspections = [(None, utc_datetime()), ("a", None), ("unknown", utc_datetime())]
    for device, *_, timestamp in rng.sample(readings, 200):
        inspections.append(
            (
                device,
                timestamp
                + timedelta(seconds=rng.choice([-0.5, 0, 3600, 3600.5, 3601])),
            )
        )
    return [
        (
            inspection_id,
            *inspection,
            rng.choice(EDGE_CASE_TEMPERATURES),
            rng.choice([True, False, None]),
        )
        for inspection_id, inspection in enumerate(inspections + inspections[:9])
    ]
