"""Helpers for building document keys and mapping Python functions over bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SPANS_DDL = "array<struct<start long, end long>>"

Columns = Sequence[Column | str]


def as_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def as_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null join `key` that distinguishes different texts with the same `doc_id`."""
    return F.struct(
        "doc_id", F.xxhash64(as_utf8_bytes("text")).alias("text_hash")
    ).alias("key")


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def pack_row_without_text() -> Column:
    """Like `pack_row`, but blank the text so operators that rewrite it do not carry it twice."""
    return (
        pack_row().withField("text", F.when(F.col("text").isNotNull(), "")).alias("row")
    )


def unpack_row_with_text(df: DataFrame) -> DataFrame:
    """Unpack the `row` struct, substituting the new `text` unless the original was null."""
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return df.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already sets a limit.

    With the 64 MB default, every task holds several times that much outside the JVM heap. The
    setting is read at execution time, so it must remain set. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 4)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each slice fits in `SLICE_BYTES` or has a single row."""
    for batch in batches:
        if batch.nbytes > SLICE_BYTES and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def map_slices(
    df: DataFrame,
    keep_cols: Columns,
    input_cols: Columns,
    output_ddl: str,
    func_factory: Callable[[], Callable[..., Iterable]],
) -> DataFrame:
    """Return `keep_cols` followed by the `output_ddl` columns computed from `input_cols`.

    Each task calls `func_factory` once. It returns a function that takes one Arrow array per input
    and returns one array or list per output. An input that names a column in `keep_cols` is sent
    to Python only once.
    """
    limit_arrow_batch_size(df.sparkSession)
    keep_schema = df.select(*keep_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*keep_schema, *output_schema])
    names = schema.names
    types = to_arrow_schema(output_schema).types
    num_kept = len(keep_schema)

    projection, input_indices = list(keep_cols), []
    for column in input_cols:
        if isinstance(column, str) and column in keep_schema.names:
            input_indices.append(keep_schema.names.index(column))
        else:
            input_indices.append(num_kept + len(projection) - len(keep_cols))
            column = F.col(column) if isinstance(column, str) else column
            projection.append(column.alias(f"argument_{len(projection)}"))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func = None
        for batch in split_batches(batches):
            func = func or func_factory()
            results = map(pa.array, func(*map(batch.column, input_indices)), types)
            yield pa.record_batch([*batch.columns[:num_kept], *results], names=names)
        # Python workers are reused, and Arrow would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return df.select(*projection).mapInArrow(process_partition, schema)


def flat_map_slices(
    df: DataFrame, output_ddl: str, func: Callable[..., Iterable[Iterable]]
) -> DataFrame:
    """Map each slice to zero or more rows with the schema `output_ddl`.

    `func` takes one Arrow array per column and yields batches with one array or list per output.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    names = schema.names
    types = to_arrow_schema(schema).types

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for columns in func(*batch.columns):
                yield pa.record_batch(list(map(pa.array, columns, types)), names=names)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def vectorize_row_function(func: Callable[..., Sequence]) -> Callable[..., Iterable]:
    """Wrap a per-row function so it accepts the Arrow arrays passed by `map_slices`."""
    return lambda *arrays: zip(*map(func, *(array.to_pylist() for array in arrays)))


def map_rows(
    df: DataFrame,
    keep_cols: Columns,
    input_cols: Columns,
    output_ddl: str,
    func: Callable[..., Sequence],
) -> DataFrame:
    """Run `map_slices` with a per-row function that needs no per-task initialization."""
    return map_slices(
        df, keep_cols, input_cols, output_ddl, lambda: vectorize_row_function(func)
    )
