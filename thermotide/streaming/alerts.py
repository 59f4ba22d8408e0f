"""Streaming alerts for inactive devices, record temperatures and undelivered samples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotide.functions.temperature import extremes, is_nominal
from thermotide.functions.time import (
    DAY,
    HOUR,
    is_valid_epoch_millis,
    timestamp_literal,
)
from thermotide.operators.intervals import merge_intervals
from thermotide.operators.messages import delay_ms, valid_messages, validate_messages
from thermotide.operators.readings import select_nominal_readings
from thermotide.schemas import ARRIVAL_ORDER, OFFSET_KEY, BROKER_METADATA_SCHEMA
from thermotide.sources.files import HadoopFileSystem
from thermotide.streaming.runtime import (
    DEFAULT_INTERVAL,
    ResultTable,
    StreamJob,
    cached,
)
from thermotide.streaming.state import (
    DEFAULT_BUCKET_SECONDS,
    DeviceStateTable,
    HistoryTable,
    create_time_layout,
)

_DAY_MS = 1000 * DAY


class SilenceAlerts(StreamJob):
    """Open an alert when a device is inactive for over `limit` seconds; close it when it resumes.

    The clock is the latest arrival time across all messages, so an alert opens without waiting for
    the device, and replays are deterministic. If late data from a lagging partition falls within
    a gap, the alert is shortened, split or retracted.

    The state holds each device's activity sessions, sharded by the start day of the next session.
    Each batch looks up its own devices, plus those that the history shows have just timed out.
    """

    _STILL_LAST = -(2**31)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int = 3 * HOUR,
        bucket: int = DEFAULT_BUCKET_SECONDS,
    ):
        super().__init__(spark, folder)
        self._limit_ms = 1000 * limit
        self._bucket_ms = 1000 * bucket
        self._stretches = DeviceStateTable(
            spark,
            f"{folder}/stretches",
            "device_id string, start_ms bigint, end_ms bigint, back_ms bigint, silent boolean",
            ["device_id", "start_ms"],
            shard=F.expr(f"coalesce(floor(back_ms / {_DAY_MS}), {self._STILL_LAST})"),
        )
        self._heard = HistoryTable(
            spark,
            f"{folder}/heard",
            "device_id string, at timestamp",
            create_time_layout("at", bucket),
        )
        self.alerts = ResultTable(
            spark,
            f"{folder}/alerts",
            "device_id string, last_heard_at timestamp, alert_at timestamp, back_at timestamp",
            ["last_heard_at", "device_id"],
            "last_heard_at",
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        arrivals = validate_messages(messages).selectExpr(
            "IF(reason IS NULL, device_id, NULL) AS device_id",
            "unix_millis(msg_time) AS heard_ms",
        )
        return self._for_each_batch(arrivals, self._write, interval)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # No gap within a timeout-sized window can exceed the timeout, so its min and max suffice.
        intervals = batch_df.groupBy(
            "device_id", F.floor(F.col("heard_ms") / self._limit_ms)
        ).agg(F.min("heard_ms").alias("start_ms"), F.max("heard_ms").alias("end_ms"))
        with cached(intervals.select("device_id", "start_ms", "end_ms")) as intervals:
            earliest_ms, latest_ms = intervals.agg(
                F.min("start_ms"), F.max("end_ms")
            ).first()
            prev_clock_ms, clock_ms = self._advance_clock(batch_id, latest_ms)
            if latest_ms is None:
                return
            incoming_df = intervals.filter("device_id IS NOT NULL")
            devices = incoming_df.select("device_id").union(
                self._run_out(prev_clock_ms, clock_ms, batch_id)
            )
            shards = [
                self._STILL_LAST,
                *range(earliest_ms // _DAY_MS, prev_clock_ms // _DAY_MS + 1),
            ]
            state_df = self._stretches.lookup(devices, batch_id, shards)

            next_start = F.lead("start_ms").over(
                Window.partitionBy("device_id").orderBy("start_ms")
            )
            is_silent = (
                F.coalesce("back_ms", F.lit(clock_ms)) - F.col("end_ms")
                > self._limit_ms
            )
            sessions = (
                merge_intervals(
                    incoming_df.union(state_df.select(*incoming_df.columns)),
                    self._limit_ms,
                )
                .withColumn("back_ms", next_start)
                .withColumn("silent", is_silent)
            )
            with cached(self._stretches.changes(state_df, sessions)) as changes:
                alerts = changes.filter("silent").selectExpr(
                    "device_id",
                    "present",
                    "timestamp_millis(end_ms) AS last_heard_at",
                    f"timestamp_millis(end_ms + {self._limit_ms}) AS alert_at",
                    "timestamp_millis(back_ms) AS back_at",
                )
                self.alerts.upsert(alerts, batch_id)
                active_sessions = changes.filter("present AND NOT silent")
                self._heard.append(
                    active_sessions.withColumn("at", F.timestamp_millis("end_ms")),
                    batch_id,
                )
                self._stretches.apply(changes, batch_id)

    def _advance_clock(
        self, batch_id: int, latest_ms: int | None
    ) -> tuple[int | None, int | None]:
        """Advance the clock and return its values before and after the batch.

        Each batch persists its clock as the name of an empty marker directory.
        """
        fs = HadoopFileSystem(self.spark, self.folder)
        markers = fs.matching(f"{self.folder}/clock/{batch_id - 1}/*")
        prev_clock_ms = max(
            (int(marker.rpartition("/")[2]) for marker in markers), default=latest_ms
        )
        clock_ms = prev_clock_ms if latest_ms is None else max(prev_clock_ms, latest_ms)
        if clock_ms is not None:
            fs.make_folder(f"{self.folder}/clock/{batch_id}/{clock_ms}")
        return prev_clock_ms, clock_ms

    def _run_out(self, prev_clock_ms: int, clock_ms: int, batch_id: int) -> DataFrame:
        """Return the devices whose inactivity timeout may have expired during this batch."""
        start_ms = prev_clock_ms - self._limit_ms
        end_ms = min(prev_clock_ms, clock_ms - self._limit_ms)
        buckets = range(start_ms // self._bucket_ms, end_ms // self._bucket_ms + 1)
        in_range = F.col("at").between(
            *(F.timestamp_millis(F.lit(bound)) for bound in (start_ms, end_ms))
        )
        return self._heard.read(buckets, batch_id).filter(in_range).select("device_id")


class RecordAlerts(StreamJob):
    """Alert when a temperature in the nominal range sets a new high or low for its device.

    Highs and lows are seeded from `history`, a readings table that is only read on the first run.
    The state holds every high and low a device has set, at most one per degree, so subsequent
    alerts can be corrected or retracted when a lagging partition delivers an earlier message.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = history
        schema_ddl = f"{BROKER_METADATA_SCHEMA.toDDL()}, device_id string, kind string, temperature int"
        schema_ddl += ", previous_record int"
        self._records = DeviceStateTable(
            spark, f"{folder}/records", schema_ddl, ["device_id", "temperature"]
        )
        self.alerts = ResultTable(
            spark, f"{folder}/alerts", schema_ddl, OFFSET_KEY, "msg_time"
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        extreme_values = F.explode(
            F.array_distinct(F.array("max_temperature", "min_temperature"))
        )
        extremes_df = (
            select_nominal_readings(self._history).groupBy("device_id").agg(*extremes())
        )
        self._records.seed(
            extremes_df.select("device_id", extreme_values.alias("temperature"))
        )
        nominal_df = valid_messages(messages).filter(is_nominal())
        return self._for_each_batch(
            nominal_df.select("device_id", "temperature", *ARRIVAL_ORDER),
            self._write,
            interval,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("msg_time")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._first_arrivals(batch_df)) as incoming_df:
            state_df = self._records.lookup(incoming_df, batch_id)
            candidates_df = self._first_arrivals(
                incoming_df.unionByName(state_df.select(*incoming_df.columns))
            )
            with cached(
                self._records.changes(state_df, self._records_among(candidates_df))
            ) as changes:
                self.alerts.upsert(changes.filter("kind IS NOT NULL"), batch_id)
                self._records.apply(changes, batch_id)

    @staticmethod
    def _first_arrivals(df: DataFrame) -> DataFrame:
        """Keep the earliest arrival per device and temperature, as only it can set a high or low.

        Seeded rows have null arrival columns, so they sort first.
        """
        first_arrival = F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
        earliest_df = df.groupBy("device_id", "temperature").agg(first_arrival)
        return earliest_df.select("device_id", "temperature", "first.*")

    @staticmethod
    def _records_among(candidates_df: DataFrame) -> DataFrame:
        arrival_window = Window.partitionBy("device_id").orderBy(
            *ARRIVAL_ORDER, "temperature"
        )
        preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        kind_expr = "CASE WHEN temperature > high THEN 'high' WHEN temperature < low THEN 'low' END"
        return (
            candidates_df.withColumn(
                "high", F.max("temperature").over(preceding_window)
            )
            .withColumn("low", F.min("temperature").over(preceding_window))
            .filter("(temperature BETWEEN low AND high) IS NOT TRUE")
            .withColumn("kind", F.expr(f"IF(msg_time IS NULL, NULL, {kind_expr})"))
            .withColumn("previous_record", F.expr("IF(temperature > high, high, low)"))
        )


class UndeliveredSamples(StreamJob):
    """Detect samples from a second stream that reached the broker late or not at all.

    A sample is reported as soon as it is seen without a matching message that arrived within
    `tolerance` seconds, and retracted if a match appears later. A watermarked stream-stream join
    would drop samples with clock skew and depend on the streams' relative progress, so events are
    stored in a history table with partitions of `bucket` seconds instead.
    """

    _SAMPLE = ["time_ms", "device_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        samples: DataFrame,
        tolerance: int = 60,
        bucket: int = DEFAULT_BUCKET_SECONDS,
    ):
        super().__init__(spark, folder)
        self._samples = samples
        self._tolerance_ms = 1000 * tolerance
        self._sightings = HistoryTable(
            spark,
            f"{folder}/sightings",
            "device_id string, time_ms bigint, event_time timestamp, temperature bigint,"
            " taken boolean, delivered boolean",
            create_time_layout("event_time", bucket),
        )
        self.undelivered = ResultTable(
            spark,
            f"{folder}/undelivered",
            "device_id string, time_ms bigint, temperature bigint, delivered boolean,"
            " event_time timestamp",
            self._SAMPLE,
            "event_time",
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        valid_samples = self._samples.filter(
            F.col("device_id").isNotNull() & is_valid_epoch_millis(F.col("time_ms"))
        )
        on_time_messages = valid_messages(messages).filter(
            F.abs(delay_ms()) <= self._tolerance_ms
        )
        events = valid_samples.selectExpr(
            *self._SAMPLE, "temperature", "true AS taken", "false AS delivered"
        ).union(on_time_messages.selectExpr(*self._SAMPLE, "NULL", "false", "true"))
        return self._for_each_batch(events, self._write, interval)

    def result(self, overdue_at: datetime | None = None) -> DataFrame:
        """Return all undelivered samples, or only those past their deadline as of `overdue_at`."""
        undelivered_df = (
            self.undelivered.read()
            .filter("NOT delivered")
            .drop("delivered", "event_time")
        )
        if overdue_at is None:
            return undelivered_df
        deadline = F.col("time_ms") + self._tolerance_ms
        return undelivered_df.filter(
            deadline < F.unix_millis(timestamp_literal(overdue_at))
        )

    def _merged(self, events: DataFrame, *extra_aggs: str) -> DataFrame:
        aggs = [
            F.max(name).alias(name) for name in ("temperature", "taken", "delivered")
        ]
        merged_df = events.groupBy(*self._SAMPLE).agg(*aggs, *map(F.expr, extra_aggs))
        return merged_df.withColumn("event_time", F.timestamp_millis("time_ms"))

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort by device to improve compression in downstream shuffles.
        with cached(
            self._merged(batch_df).sortWithinPartitions("device_id", "time_ms")
        ) as incoming_df:
            history_df = self._sightings.near(incoming_df, batch_id)
            combined_df = incoming_df.selectExpr("*", "false AS earlier").unionByName(
                history_df.selectExpr("*", "true AS earlier")
            )
            was_listed_expr = "any(taken AND earlier) AND NOT any(delivered AND earlier) AS was_listed"
            samples = self._merged(combined_df, was_listed_expr)
            changes = samples.filter("was_listed OR (taken AND NOT delivered)")
            self.undelivered.upsert(changes, batch_id)
            self._sightings.append(incoming_df, batch_id)
