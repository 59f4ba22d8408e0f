"""Deduplicate sequences of consecutive lines across a corpus."""

from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.rows import (
    Columns,
    document_key,
    map_rows,
    pack_row_without_text,
    as_text,
    unpack_row_with_text,
)
from thermotide.operators.joins import hashed_chunk, join_lookup
from thermotide.scratch import materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, and line counts `n_lines` and `n_removed`.

    Compares sliding windows of `window_lines` lines. The first occurrence of a window, ordered by
    `doc_id` (nulls last) and position, is kept; every line in a later occurrence is removed.
    Windows are computed on the original input, and duplicates may overlap or share a document.

    Leading and trailing whitespace is ignored when comparing lines. Blank lines are excluded from
    windows and counts, and are removed only between two removed lines. Null text becomes empty.
    Rows with the same ID and text are treated as one document and get the same result; other ID
    ties are broken by a hash of the text.
    """
    return _remove_duplicate_windows(docs, ["doc_id"], window_lines)


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate lines in `text`, keeping all columns and dropping rows with every line removed.

    Text with no removed lines is returned unchanged, even if null or empty.
    """
    deduplicated_df = _remove_duplicate_windows(
        docs, [pack_row_without_text()], window_lines
    )
    return unpack_row_with_text(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_lines")
    )


def _remove_duplicate_windows(
    docs: DataFrame, passthrough_cols: Columns, window_lines: int
) -> DataFrame:
    keyed_df = docs.select(
        *passthrough_cols, document_key(), as_text("text").alias("text")
    )
    return map_rows(
        join_lookup(
            keyed_df, _find_duplicate_windows(docs, window_lines), ["key"], None, "left"
        ),
        keyed_df.columns[: len(passthrough_cols)],
        ["text", "later"],
        "text string, n_lines long, n_removed long",
        partial(_strip_windows, window_lines=window_lines),
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return duplicate window positions per document `key`, excluding first occurrences."""
    digests_df = map_rows(
        docs,
        [document_key()],
        [as_text("text")],
        "digests array<binary>",
        partial(_hash_windows, window_lines=window_lines),
    )
    windows_df = digests_df.select(
        "key", F.posexplode("digests").alias("position", "digest")
    )
    windows_df = materialize(windows_df, "line-windows")
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "position")
    duplicate_digests_df = (
        windows_df.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .select("digest", "first")
    )
    return (
        join_lookup(windows_df, duplicate_digests_df, ["digest"], hashed_chunk("key"))
        .filter(sort_key != F.col("first"))
        .groupBy("key")
        .agg(F.collect_set("position").alias("later"))
    )


def _hash_windows(text: str, window_lines: int) -> tuple[list[bytes]]:
    lines = filter(None, map(str.strip, text.split("\n")))
    line_hashes = [xxhash.xxh3_128_digest(line.encode()) for line in lines]
    windows = zip(*(line_hashes[offset:] for offset in range(window_lines)))
    return ([xxhash.xxh3_128_digest(b"".join(window)) for window in windows],)


def _strip_windows(
    text: str, later: list[int] | None, window_lines: int
) -> tuple[str, int, int]:
    duplicate_positions = {
        start + offset for start in later or () for offset in range(window_lines)
    }
    output_lines, position = [], 0
    for line in text.split("\n"):
        is_blank = not line.strip()
        if position not in duplicate_positions or (
            is_blank and position - 1 not in duplicate_positions
        ):
            output_lines.append(line)
        position += not is_blank
    return "\n".join(output_lines), position, len(duplicate_positions)
