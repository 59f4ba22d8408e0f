"""Streaming dashboard tables: reports, latest values, windows, sessions and reject rates."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotide.functions.geo import has_usable_coordinates
from thermotide.functions.temperature import extremes, merged_extremes
from thermotide.functions.time import (
    DAY,
    EARLIEST_MS,
    HOUR,
    LATEST_MS,
    day_start,
    period_start,
    utc_day,
)
from thermotide.operators.intervals import merge_intervals
from thermotide.operators.messages import (
    REJECT_REASONS,
    delay_ms,
    valid_messages,
    validate_messages,
)
from thermotide.schemas import (
    ARRIVAL_ORDER,
    DEVICE_FIRST_KEY,
    OFFSET_KEY,
    READING_SCHEMA,
    READING_KEY,
    BROKER_METADATA_SCHEMA,
    build_struct,
)
from thermotide.sources.folder_table import DAY_COLUMN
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


class LiveDeviceReport(StreamJob):
    """Maintains daily min, max and count per device, consistent with the keyed readings table.

    A correction can retract a maximum, which a running aggregate cannot handle, so the job keeps a
    temperature histogram per device and day. Each batch looks up only the reading keys it writes,
    in a history table partitioned into `bucket`-second intervals, and moves their counts from the
    old temperature to the new one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket: int = DEFAULT_BUCKET_SECONDS
    ):
        super().__init__(spark, folder)
        self._readings = HistoryTable(
            spark,
            f"{folder}/readings",
            f"device_id string, reading_time timestamp, temperature int, {BROKER_METADATA_SCHEMA.toDDL()}",
            create_time_layout("reading_time", bucket),
        )
        self._tallies = DeviceStateTable(
            spark,
            f"{folder}/tallies",
            "device_id string, day date, temperature int, readings bigint",
            ["device_id", "temperature"],
            shard=F.unix_date("day"),
        )
        self.report = ResultTable(
            spark,
            f"{folder}/report",
            "device_id string, day date, max_temperature int, min_temperature int,"
            " temperature_count bigint, day_start timestamp",
            ["device_id", "day"],
            "day_start",
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        readings_df = valid_messages(messages).select(
            *READING_KEY, "temperature", *ARRIVAL_ORDER
        )
        return self._for_each_batch(readings_df, self._write, interval)

    def result(self) -> DataFrame:
        return self.report.read().drop("day_start")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        day = utc_day("reading_time").alias("day")
        with cached(batch_df):
            existing_df = self._tallies.lookup(
                batch_df.select("device_id", day), batch_id
            )
            counts_df = (
                self._moves(batch_df, batch_id)
                .select("device_id", day, "temperature", "change")
                .unionByName(existing_df, allowMissingColumns=True)
                .groupBy("device_id", "day", "temperature")
                .agg(
                    F.sum("change").alias("change"),
                    F.expr("sum(nvl(change, readings)) readings"),
                )
            )
            with cached(counts_df):
                self.report.upsert(self._changed_days(counts_df), batch_id)
                changes_df = counts_df.filter("change != 0").withColumn(
                    "present", F.expr("readings > 0")
                )
                self._tallies.apply(changes_df, batch_id)
            self._readings.append(batch_df, batch_id)

    def _moves(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return count deltas per upserted reading: -1 for its old temperature, +1 for its new."""
        history_df = self._readings.near(batch_df, batch_id)
        version = F.struct(*ARRIVAL_ORDER, "temperature")
        deltas_sql = (
            "stack(2, new.temperature, 1, old.temperature, -int(old IS NOT NULL))"
        )
        return (
            batch_df.unionByName(
                history_df.withColumn("earlier", F.lit(True)), allowMissingColumns=True
            )
            .groupBy(*DEVICE_FIRST_KEY)
            .agg(
                F.max(version).alias("new"),
                F.max(F.when(F.col("earlier"), version)).alias("old"),
            )
            .filter("NOT new <=> old")
            .selectExpr(*READING_KEY, f"{deltas_sql} AS (temperature, change)")
            .filter("change != 0")
        )

    @staticmethod
    def _changed_days(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.filter("readings > 0")
            .groupBy("device_id", "day")
            .agg(
                *extremes(),
                F.expr(
                    "sum(IF(temperature IS NULL, 0, readings)) AS temperature_count"
                ),
                F.expr("any(change > 0) AS changed"),
            )
            .filter("changed")
            .withColumn("day_start", day_start("day"))
        )


class LastState(StreamJob):
    """Tracks each device's latest temperature and position by event time.

    Messages timestamped more than `max_lead` seconds after their arrival are ignored; otherwise one
    bad device clock could block updates for years. The state is one row per device.
    """

    has_state_per_device = True

    def __init__(self, spark: SparkSession, folder: str, max_lead: int = DAY):
        super().__init__(spark, folder)
        self._max_lead = max_lead
        self._devices = DeviceStateTable(
            spark,
            f"{folder}/devices",
            "device_id string, last_event_at timestamp, last_heard_at timestamp,"
            " temperature int, latitude double, longitude double",
            ["device_id"],
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        def get_latest(condition: Column, *columns: str) -> Column:
            return F.max(
                F.when(condition, F.struct("time_ms", *ARRIVAL_ORDER, *columns))
            )

        states_df = (
            valid_messages(messages)
            .filter(delay_ms() >= -1000 * self._max_lead)
            .groupBy("device_id")
            .agg(
                F.timestamp_millis(F.max("time_ms")).alias("last_event_at"),
                F.max("msg_time").alias("last_heard_at"),
                get_latest(F.col("temperature").isNotNull(), "temperature").alias(
                    "measured"
                ),
                get_latest(has_usable_coordinates(), "latitude", "longitude").alias(
                    "located"
                ),
            )
            .select(
                "*", "measured.temperature", "located.latitude", "located.longitude"
            )
        )
        return self._for_each_batch(states_df, self._write, interval)

    def result(self) -> DataFrame:
        return self._devices.read()

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        self._devices.tidy([0], batch_id)
        self._devices.upsert(updates_df, batch_id)


class SlidingExtremes(StreamJob):
    """Computes each device's min and max over `length`-second windows, every `slide` seconds.

    Only on-time messages are included: at most `max_delay` seconds behind the broker timestamp and
    at most `max_lead` ahead of it. The rest go to a side table. Each batch writes partial
    aggregates that are merged on read, so the job is stateless and tolerates any partition lag.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = HOUR,
        slide: int = 900,
        max_delay: int = 2 * HOUR,
        max_lead: int = 300,
    ):
        super().__init__(spark, folder)
        if not 0 < slide <= length:
            raise ValueError(
                "windows must slide by a positive time of at most their length"
            )
        # No window starts or ends within a pane, so its messages all fall into the same windows.
        self._pane = F.expr(
            f"time_ms - pmod(time_ms, {1000 * math.gcd(length, slide)})"
        )
        # Unlike `window`, `explode` preserves the input partitioning.
        latest_start = F.expr(f"pane - pmod(pane, {1000 * slide})")
        starts = F.sequence(
            latest_start, latest_start - 1000 * length, F.lit(-1000 * slide)
        )
        matching_starts = F.filter(
            starts, lambda start: F.col("pane") < start + 1000 * length
        )
        self._window_starts = F.explode(matching_starts)
        self._is_timely = delay_ms().between(-1000 * max_lead, 1000 * max_delay)
        self.parts = ResultTable(
            spark,
            f"{folder}/windows",
            "device_id string, window_start timestamp, part bigint, messages bigint,"
            " max_temperature int, min_temperature int",
            ["device_id", "window_start", "part"],
            "window_start",
        )
        ddl = build_struct(READING_SCHEMA, BROKER_METADATA_SCHEMA).toDDL()
        self._untimely = ResultTable(
            spark, f"{folder}/untimely", ddl, OFFSET_KEY, "msg_time"
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        valid_df = valid_messages(messages).select(
            *READING_SCHEMA.names, *BROKER_METADATA_SCHEMA.names, "time_ms"
        )
        return self._for_each_batch(valid_df, self._write, interval)

    def result(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return all windows, or only those starting on the given UTC days."""
        partials_df = self.parts.read_together("device_id", days)
        windows = partials_df.groupBy("device_id", "window_start", DAY_COLUMN)
        return windows.agg(
            F.sum("messages").alias("messages"), *merged_extremes()
        ).drop(DAY_COLUMN)

    def untimely(self) -> DataFrame:
        """Return the late and future-dated readings, with their offsets and arrival times."""
        return self._untimely.read()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            partials_df = (
                batch_df.filter(self._is_timely)
                .groupBy("device_id", self._pane.alias("pane"))
                .agg(F.count("*").alias("messages"), *extremes())
                .repartition("device_id")
                .withColumn("start_ms", self._window_starts)
                .groupBy(
                    "device_id", F.timestamp_millis("start_ms").alias("window_start")
                )
                .agg(F.sum("messages").alias("messages"), *merged_extremes())
            )
            self.parts.upsert(
                partials_df.withColumn("part", F.lit(batch_id).cast("long")), batch_id
            )
            self._untimely.upsert(batch_df.filter(~self._is_timely), batch_id)


class DeviceSessions(StreamJob):
    """Sessionizes each device's messages, splitting on inactivity longer than `gap` seconds.

    Arbitrarily late messages can extend or merge sessions, so there is no watermark and the
    sessions table is itself the state. Time is divided into numbered `bucket`-second intervals, and
    a session is stored under its interval tree fork node: the covered bucket number with the most
    trailing zero bits (Kriegel, Pötke and Seidl, "Managing intervals efficiently", 2000). Looking
    up sessions near a message then reads only a few shards, regardless of session or history length.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: int = 90 * 60, bucket: int = HOUR
    ):
        super().__init__(spark, folder)
        self._gap_ms = 1000 * gap
        self._bucket_ms = 1000 * bucket
        first_bucket = self._span("start_ms")
        last_bucket = self._span("end_ms")
        fork_level = f"length(bin(({first_bucket} - 1) ^ {last_bucket})) - 1"
        self._sessions = DeviceStateTable(
            spark,
            f"{folder}/sessions",
            "device_id string, start_ms bigint, end_ms bigint, messages bigint,"
            " max_temperature int, min_temperature int",
            ["device_id", "start_ms"],
            shard=F.expr(
                f"shiftleft(shiftright({last_bucket}, {fork_level}), {fork_level})"
            ),
            shard_name=f"bucket_of_{bucket}s",
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        events_df = valid_messages(messages).select(
            "device_id", "time_ms", "temperature"
        )
        return self._for_each_batch(events_df, self._write, interval)

    def result(self) -> DataFrame:
        return self._sessions.read().selectExpr(
            "device_id",
            "timestamp_millis(start_ms) AS session_start",
            "timestamp_millis(end_ms) AS session_end",
            "messages",
            "max_temperature",
            "min_temperature",
        )

    def _span(self, time_ms: str) -> str:
        """Return a SQL expression for the 1-based bucket number of a timestamp."""
        return f"(greatest({time_ms} - ({EARLIEST_MS}), 0) div {self._bucket_ms} + 1)"

    def _folders_in_reach(self) -> Column:
        """Return a row's candidate shards: buckets within the gap and their tree ancestors."""
        first_bucket = self._span(f"start_ms - {self._gap_ms}")
        last_bucket = self._span(f"end_ms + {self._gap_ms}")
        levels = f"sequence(1, {((LATEST_MS - EARLIEST_MS) // self._bucket_ms + 1).bit_length()})"
        ancestors = (
            f"transform({levels}, level -> shiftleft(shiftright({bound}, level) | 1, level))"
            for bound in (first_bucket, last_bucket)
        )
        return F.expr(
            f"array_distinct(concat(sequence({first_bucket}, {last_bucket}), {', '.join(ancestors)}))"
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Messages in one gap-sized interval share a session, so pre-aggregate before the shuffle.
        partials_df = batch_df.groupBy(
            "device_id", F.floor(F.col("time_ms") / self._gap_ms)
        ).agg(
            F.min("time_ms").alias("start_ms"),
            F.max("time_ms").alias("end_ms"),
            F.count("*").alias("messages"),
            *extremes(),
        )
        with cached(partials_df):
            existing_df = self._sessions.lookup(
                partials_df, batch_id, self._folders_in_reach()
            )
            intervals_df = partials_df.select(*existing_df.columns).unionByName(
                existing_df
            )
            aggregates = [F.sum("messages").alias("messages"), *merged_extremes()]
            sessions_df = merge_intervals(intervals_df, self._gap_ms, *aggregates)
            self._sessions.apply(
                self._sessions.changes(existing_df, sessions_df), batch_id
            )


class RejectRate(StreamJob):
    """Counts rejected messages by topic, hour and reason, flagging rates above `alert_percent`.

    The state is one row per topic and hour and never expires, so late messages are always counted.
    """

    def __init__(self, spark: SparkSession, folder: str, alert_percent: int = 10):
        super().__init__(spark, folder)
        self._alert_percent = alert_percent
        self.hours = ResultTable(
            spark,
            f"{folder}/hours",
            "topic string, hour_start timestamp, messages bigint, corrupt bigint,"
            " key_missing bigint, out_of_range bigint, reject_share double, alert boolean",
            ["topic", "hour_start"],
            "hour_start",
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        validated_df = validate_messages(messages).select("topic", "msg_time", "reason")
        hourly_df = validated_df.groupBy(
            "topic", period_start("msg_time", HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            (F.count("reason") / F.count("*")).alias("reject_share"),
            (F.count("reason") * 100 > F.count("*") * self._alert_percent).alias(
                "alert"
            ),
        )
        return self._for_each_batch(hourly_df, self.hours.upsert, interval)

    def result(self) -> DataFrame:
        return self.hours.read()
