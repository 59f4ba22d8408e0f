"""Schema enforcement and deduplication by key for the keyed store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, dropping extra columns.

    Fails immediately if a column is missing or has an incompatible type, and at execution time on
    numeric overflow.
    """
    present = {name.lower() for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")
    return df.to(schema)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest version for each key; null versions sort lowest.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    input partition before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("winner")
    )
    return latest.select(*key_cols, "winner.*").select(*df.columns)
