"""Test the ingest job across batch orderings, starting offsets, restarts and crashes."""

from dataclasses import replace
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    create_arrow_table,
    utc_datetime,
    make_envelope,
    create_df,
    make_message,
    make_reading,
    write_data_dir,
)
from thermotide.plans import streams
from thermotide.schemas import (
    COMMIT_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_KEY,
    READING_SCHEMA,
    SAMPLE_SCHEMA,
)
from thermotide.sources.brokers import (
    EARLIEST,
    LATEST,
    FileBroker,
    Subscription,
    parse_topics,
)
from thermotide.sources.store import open_file_store, open_quarantine_table
from thermotide.streaming.ingest import (
    CrashRecoveryCheck,
    Ingest,
    build_ingest_reconciliation,
)
from thermotide.streaming.publish import publish_samples
from thermotide.streaming.replay import MIN_BATCHES
from thermotide.streaming.runtime import AVAILABLE_NOW, await_queries


@pytest.fixture
def ingest(spark, tmp_path):
    (tmp_path / "topics").mkdir()
    return Ingest(
        spark,
        FileBroker(
            f"{tmp_path}/topics", {"maxFilesPerTrigger": "1"}, f"{tmp_path}/commits"
        ),
        "readings-main, readings-edge",
        open_file_store(spark, f"{tmp_path}/readings"),
        open_quarantine_table(spark, f"{tmp_path}/quarantine"),
        f"{tmp_path}/progress",
    )


def publish_messages(ingest: Ingest, *messages: tuple) -> None:
    source_dir = Path(ingest.source.path)
    pq.write_table(
        create_arrow_table(messages, MESSAGE_SCHEMA), source_dir / "_arriving"
    )
    (source_dir / "_arriving").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def make_message_at_offset(offset: int, partition: int = 0) -> tuple:
    """Build a valid message that uses `offset` as its temperature and its timestamp's seconds."""
    return make_message(
        offset,
        make_envelope(f"d{partition}", offset, utc_datetime(seconds=offset)),
        partition=partition,
    )


def read_temperatures(ingest: Ingest) -> list[int]:
    return sorted(row.temperature for row in ingest.table.read().collect())


def count_input_rows(query) -> int:
    await_queries([query])
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_keeps_latest_message_regardless_of_batch_order(ingest):
    batches = [[], [], []]
    for device, order in enumerate(permutations(range(3))):
        for batch, offset in zip(batches, order):
            payload = make_envelope(
                str(device),
                [7, 8, None][offset],
                utc_datetime(seconds=0.9 - offset / 10),
            )
            batch.append(make_message(offset, payload, partition=device))
    for batch in [*batches, batches[0]]:
        publish_messages(ingest, *batch)
    await_queries([ingest.start(EARLIEST, AVAILABLE_NOW)])
    expected = [make_reading(str(device), None, utc_datetime()) for device in range(6)]
    assert_rows_equal(ingest.table.read().select(*READING_SCHEMA.names), expected)


def test_latest_skips_backlog_only_on_first_start(ingest):
    publish_messages(ingest, make_message_at_offset(1))
    await_queries([ingest.start(interval=AVAILABLE_NOW)])
    assert read_temperatures(ingest) == []
    publish_messages(
        ingest, make_message_at_offset(2), make_message_at_offset(0, partition=1)
    )
    await_queries([ingest.start(interval=AVAILABLE_NOW)])
    assert read_temperatures(ingest) == [0, 2]


def test_running_ingest_consumes_subscribed_topics_and_quarantines_corrupt_messages(
    ingest,
):
    query = ingest.start(EARLIEST, "100 milliseconds")
    try:
        publish_messages(
            ingest, make_message(0, make_envelope("a", 5, 0), topic="readings-bench")
        )
        query.processAllAvailable()
        assert not list(Path(ingest.table.path).rglob("*.parquet"))
        # The first payload is deliberately malformed JSON.
        publish_messages(ingest, make_message(0, b"\xff{"), make_message_at_offset(1))
        query.processAllAvailable()
    finally:
        query.stop()
    await_queries([ingest.start(EARLIEST, AVAILABLE_NOW)])
    assert read_temperatures(ingest) == [1]
    assert_rows_equal(
        ingest.quarantine.read(), [(*make_message(0, b"\xff{"), "corrupt")]
    )


@pytest.mark.parametrize(
    "starting, expected", [(LATEST, [2, 3, 99]), (EARLIEST, [2, 3, 7, 99])]
)
def test_resuming_consumer_group_does_not_reprocess_messages(
    spark, ingest, tmp_path, starting, expected
):
    initial_readings = [
        make_reading("d0", 99, utc_datetime(seconds=second)) for second in (1, 2)
    ]
    ingest.table.create(create_df(spark, initial_readings, READING_SCHEMA))
    publish_messages(
        ingest,
        make_message_at_offset(1),
        make_message_at_offset(2),
        make_message_at_offset(3),
        make_message_at_offset(7, partition=1),
    )
    commit_history = [
        ("writer", "readings-main", 0, 4, utc_datetime(seconds=1)),
        ("writer", "readings-main", 0, 2, utc_datetime("2999-01-01")),
        ("other", "readings-main", 1, 0, utc_datetime(seconds=3)),
    ]
    create_df(spark, commit_history, COMMIT_SCHEMA).write.parquet(ingest.source.commits)

    await_queries([ingest.resume("writer", starting, AVAILABLE_NOW)])
    assert read_temperatures(ingest) == expected
    assert_rows_equal(
        ingest.source.committed(spark, "writer").drop("topic"), [(0, 4), (1, 8)]
    )
    assert_rows_equal(ingest.source.committed(spark, "other").drop("topic"), [(1, 0)])

    version_count = ingest.table.table.versions.read().count()
    assert count_input_rows(ingest.resume("writer", starting, AVAILABLE_NOW)) == 0
    ingest_without_checkpoint = replace(ingest, progress=f"{tmp_path}/other-progress")
    await_queries([ingest_without_checkpoint.resume("writer", starting, AVAILABLE_NOW)])
    assert ingest.table.table.versions.read().count() == version_count


def test_failed_write_does_not_commit_offsets(spark, ingest, tmp_path):
    class FailingTable:
        def upsert(self, df) -> None:
            raise OSError("failure made up for the test")

    publish_messages(ingest, make_message_at_offset(1))
    with pytest.raises(Exception, match="made up for the test"):
        await_queries(
            [replace(ingest, table=FailingTable()).resume("g", EARLIEST, AVAILABLE_NOW)]
        )
    assert ingest.source.committed(spark, "g").isEmpty()


@pytest.mark.parametrize("failing_batch", [0, 2])
def test_crash_recovery_reprocesses_only_failed_batch(ingest, failing_batch):
    for batch_id in range(3):
        publish_messages(
            ingest,
            make_message(2 * batch_id, make_envelope("a", batch_id, 0)),
            make_message(2 * batch_id + 1, None),
        )
    recovery_check = CrashRecoveryCheck(ingest, failing_batch)
    assert count_input_rows(recovery_check.run()) == 2 * (3 - failing_batch)
    assert recovery_check.has_crashed
    assert_rows_equal(
        build_ingest_reconciliation(ingest.table, ingest.quarantine),
        [("readings-main", 0, 1, 2, 3, 6)],
    )
    assert ingest.quarantine.read().count() == 3


@pytest.mark.parametrize("count", [1, 30])
def test_recovery_check_injects_crash_when_all_timestamps_are_equal(
    spark, tmp_path, monkeypatch, count
):
    start_calls, original_start = [], Ingest.start
    monkeypatch.setattr(
        Ingest,
        "start",
        lambda *args, **kwargs: start_calls.append(1)
        or original_start(*args, **kwargs),
    )
    messages = [
        make_message(offset, make_envelope("a", offset, 0), utc_datetime())
        for offset in range(count)
    ]
    reconciliation_df = streams.stream_crash_recovery(
        spark, write_data_dir(tmp_path, sensor_messages=messages)
    )
    assert_rows_equal(reconciliation_df, [("readings-main", 0, 1, count - 1, 0, count)])
    assert len(start_calls) == MIN_BATCHES + 1


def test_published_messages_get_unique_and_stable_offsets(spark, tmp_path):
    broker = FileBroker(f"{tmp_path}/topics")
    samples_df = create_df(spark, [("a", 1, None, 0)] * 5, SAMPLE_SCHEMA)
    publish_samples(samples_df, broker, "one")
    initial_offsets = set(broker.read(spark).select(*OFFSET_KEY).collect())
    publish_samples(samples_df, broker, "one")
    all_offsets = set(broker.read(spark, "one").select(*OFFSET_KEY).collect())
    assert (len(initial_offsets), len(all_offsets)) == (
        5,
        10,
    ) and initial_offsets < all_offsets
    with pytest.raises(ValueError, match="topic"):
        publish_samples(samples_df, broker, "")


def test_subscription_arguments_are_validated():
    assert parse_topics(" a, b ,") == parse_topics(["a", "b"]) == ["a", "b"]
    with pytest.raises(ValueError):
        parse_topics(" , ")
    with pytest.raises(ValueError):
        Subscription("a", "yesterday")
