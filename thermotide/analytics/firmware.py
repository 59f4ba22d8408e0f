"""Firmware version history for each device, derived from its messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.envelope import STRICT_JSON_OPTIONS, decode_message_key
from thermotide.functions.time import DAY, period_index
from thermotide.operators.messages import validate_messages
from thermotide.operators.series import Series
from thermotide.schemas import ARRIVAL_ORDER
from thermotide.scratch import materialize


def firmware_history(messages: DataFrame) -> DataFrame:
    """Return each device's contiguous intervals on one `firmware`, with message and reject counts.

    A valid message may report its version in the integer field `v`, next to `data`. The version is
    forward-filled in arrival order and is null until first reported. A rollback starts a new
    interval. A rejected message is attributed to the device in its message key, if there is one.
    """
    is_valid = F.col("reason").isNull()
    version = F.from_json(
        F.col("msg_value").cast("string"), "v bigint", STRICT_JSON_OPTIONS
    )["v"]
    device_messages = validate_messages(messages).select(
        F.when(is_valid, F.col("device_id"))
        .otherwise(decode_message_key())
        .alias("device_id"),
        *ARRIVAL_ORDER,
        F.when(is_valid, version).alias("release"),
        (~is_valid).alias("rejected"),
    )
    arrival_series = Series(["device_id"], ARRIVAL_ORDER, period_index("msg_time", DAY))
    arrival_series, device_messages = arrival_series.balanced(
        materialize(device_messages.filter("device_id != ''"), "releases")
    )
    is_change = F.expr("int(release IS NOT NULL AND NOT release <=> previous_release)")
    lagged_df = arrival_series.with_neighbours(
        device_messages, ["release"], skip_nulls=True
    )
    intervals = (
        arrival_series.with_running(lagged_df, {"changes": (F.sum, is_change)})
        .groupBy("device_id", "changes")
        .agg(
            F.max("release").alias("firmware"),
            F.min("msg_time").alias("started_at"),
            F.count("*").alias("messages"),
            F.count_if("rejected").alias("rejected"),
        )
    )
    interval_series = Series(["device_id"], ["changes"], F.shiftright("changes", 16))
    intervals_with_end = interval_series.with_neighbours(
        materialize(intervals, "stretches"), ["started_at"], ["next"]
    )
    return interval_series.with_running(
        intervals_with_end, {"stretch": (F.sum, F.lit(1))}
    ).selectExpr(
        "device_id",
        "int(stretch) AS stretch",
        "firmware",
        "started_at",
        "next_started_at AS ended_at",
        "messages",
        "rejected",
    )
