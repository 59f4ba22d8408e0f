"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ren tu sa vel or in da pu she ni gor ath e".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words of two to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def generate_paragraphs(seed: int, count: int) -> list[str]:
    return [generate_text(seed * 100_000 + index, 8) for index in range(count)]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Row], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with three partitions from `(id, text)` rows."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{id_column: row_id, "text": text} for row_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[Row]:
    """Return nulls, blanks, duplicate rows and ids, non-Latin text and a very long document.

    Ids start at 900, apart from nulls and the int64 limits.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\n"),
        (903, "12 + 34 = 46"),
        (None, generate_text(904, 90)),
        (None, None),
        (905, generate_text(905, 90)),
        (905, generate_text(905, 90)),
        (906, generate_text(906, 20)),
        (906, generate_text(907, 20)),
        (907, "Größe İstanbul 東京都に行く 🙂🙂 a\x00b c d\r\n"),
        (908, generate_text(908, long_text_words)),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order so they can be compared as multisets."""
    return sorted(map(tuple, rows), key=repr)
