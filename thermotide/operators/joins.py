"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.thermotide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized table fits within the session's broadcast size limit."""
    limit_bytes = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    # JSON length is a simple bound on row size that also works for nested columns.
    size_bytes = rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= int(limit_bytes)


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since the planner's size estimate ignores rows added by explode."""
    return rows.hint("merge")


def hashed_chunk(column: str, num_chunks: int = 1024) -> Column:
    """Return a hash-based salt to use as `chunk` when facts have no time or offset to bucket by."""
    return F.pmod(F.xxhash64(column), num_chunks)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    chunk: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join a large fact table to a lookup with few rows per key (inner, left, semi or anti).

    A small lookup is broadcast to avoid shuffling the facts. Otherwise the join is salted with
    `chunk`: lookup rows are replicated to each chunk that has facts for their key, spreading a
    skewed key across tasks by chunk. `chunk` can be None if the join keys are unique in `facts`.
    """
    return join_materialized_lookup(
        facts, materialize(lookup, "details"), join_keys, chunk, how
    )


def join_materialized_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    chunk: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join as in `join_lookup`, using a lookup table that is already materialized."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(join_keys), how)
    if chunk is None:
        return facts.join(never_broadcast(lookup), list(join_keys), how)
    salted_facts = facts.withColumn("_chunk", chunk)
    salted_lookup = (
        salted_facts.select(*join_keys, "_chunk")
        .distinct()
        .join(never_broadcast(lookup), list(join_keys))
    )
    return salted_facts.join(
        never_broadcast(salted_lookup), [*join_keys, "_chunk"], how
    ).drop("_chunk")


def join_as_of(
    probes: DataFrame, events: DataFrame, join_keys: Sequence[str], lookback: int
) -> DataFrame:
    """As-of join each probe to the latest event for its key, adding the event's `match` or null.

    Both inputs need the join keys and an epoch `second`. An event can precede its probe by up to
    `lookback` seconds. Events need a `match` column of any type and must be unique per key and
    second.

    Time is bucketed by `lookback`, so each probe only checks its own bucket and the previous one.
    Probes are deduplicated per key and second to bound the bucket size. A single sort per bucket
    then finds all matches without a cross product of probes and events.
    """
    time_keys = [*join_keys, "second"]
    bucket = F.floor(F.col("second") / max(lookback, 1))
    bucketed_probes = (
        probes.select(*time_keys)
        .dropna()
        .distinct()
        .select(
            "*",
            F.explode(F.array(bucket - 1, bucket)).alias("span"),
            F.lit(True).alias("is_probe"),
        )
    )
    bucketed_events = events.select(
        *time_keys, "match", bucket.alias("span"), F.lit(False).alias("is_probe")
    )
    bucketed_events = bucketed_events.join(
        bucketed_probes.select(*join_keys, "span").distinct(),
        [*join_keys, "span"],
        "semi",
    )
    running_window = (
        Window.partitionBy(*join_keys, "span")
        .orderBy("second", "is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_event = F.last(
        F.expr("IF(is_probe, NULL, (second, match))"), ignorenulls=True
    ).over(running_window)
    matches = (
        bucketed_events.unionByName(bucketed_probes, allowMissingColumns=True)
        .withColumn("event", latest_event)
        .filter(
            F.col("is_probe") & (F.col("second") - F.col("event.second") <= lookback)
        )
        .groupBy(*time_keys)
        .agg(F.max_by("event.match", "event.second").alias("match"))
    )
    return probes.join(matches, time_keys, "left").select(*probes.columns, "match")
