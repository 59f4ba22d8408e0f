"""Suffix sorting with DC3, the difference cover modulo 3 algorithm.

See Kärkkäinen, Sanders and Burkhardt (2006). Every step is a distributed Spark sort over one row
per symbol, so there is no limit on the total size of the sequences.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.llm.sorting import count_predecessors, rank_by_key

_POSITION_COLUMNS = ("sequence", "index")
_END_SENTINEL = -1

# The merge sorts two lists: residues 0 and 1, then residues 0 and 2, giving four row kinds. The
# matrix selects which kinds each row counts, so that every smaller suffix is counted exactly once.
_ZERO_BESIDE_ONES, _ONE, _ZERO_BESIDE_TWOS, _TWO = range(4)
_COUNTED_KINDS = np.array([[1, 1, 0, 0], [1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 0]])


def rank_suffixes(symbols: DataFrame, depth: int) -> DataFrame:
    """Return the `rank` of the suffix at each `sequence` and `index`, across all sequences.

    `symbols` has a `symbol` of any sortable type for each index starting at 0. Suffixes stop at the
    end of their sequence and are ordered by their first `depth` symbols. Suffixes sharing that
    prefix get adjacent, possibly equal, ranks in arbitrary order. If `depth` is the length of the
    longest sequence, sorting by rank gives the generalized suffix array.
    """
    symbol_ranks, all_distinct = rank_by_key(symbols, ["symbol"], _POSITION_COLUMNS)
    if all_distinct or depth <= 1:
        return symbol_ranks
    terms = _compute_rank_terms(
        symbol_ranks.withColumnRenamed("rank", "symbol"), depth, stride=1
    )
    return (
        terms.repartition("sequence")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.sum("rank").alias("rank"))
    )


def _compute_rank_terms(symbols: DataFrame, depth: int, stride: int) -> DataFrame:
    """Return rows whose `rank` values sum to the suffix rank at each position.

    Positions keep their original indices throughout the recursion. At each level, a symbol
    represents `stride` original symbols, and its successor is `stride` positions later.
    """
    stride_window = Window.partitionBy("sequence", F.col("index") % stride).orderBy(
        "index"
    )
    residue = F.expr(f"index div {stride} % 3")

    def lead(column: str, offset: int) -> Column:
        return F.lead(column, offset, _END_SENTINEL).over(stride_window)

    triple_cols = {
        "symbol": F.col("symbol"),
        "second": lead("symbol", 1),
        "third": lead("symbol", 2),
    }
    triples = symbols.withColumns(triple_cols)
    if depth <= 3:
        return rank_by_key(triples, list(triple_cols), _POSITION_COLUMNS)[0]

    # Rank the sample suffixes (residues 1 and 2) by their triples, and recurse if there are ties.
    sample, all_distinct = rank_by_key(
        triples.filter(residue != 0), list(triple_cols), _POSITION_COLUMNS
    )
    if not all_distinct:
        reduced_symbols = sample.withColumnRenamed("rank", "symbol")
        sample = _compute_rank_terms(reduced_symbols, math.ceil(depth / 3), stride * 3)

    # Merge: any non-sample suffix and any sample suffix both reach the sample within two steps.
    positions = (
        symbols.unionByName(sample, allowMissingColumns=True)
        .repartition("sequence")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("symbol").alias("symbol"), F.sum("rank").alias("rank"))
        .withColumns({**triple_cols, "next": lead("rank", 1), "then": lead("rank", 2)})
    )
    kinds = (
        F.when(residue == 0, F.lit([_ZERO_BESIDE_ONES, _ZERO_BESIDE_TWOS]))
        .when(residue == 1, F.lit([_ONE]))
        .otherwise(F.lit([_TWO]))
    )
    needs_two_steps = F.col("kind") >= _ZERO_BESIDE_TWOS
    entries = positions.select("*", F.explode(kinds).alias("kind")).select(
        *_POSITION_COLUMNS,
        "kind",
        "rank",
        "symbol",
        needs_two_steps.alias("list"),
        F.when(needs_two_steps, F.col("second"))
        .otherwise(_END_SENTINEL)
        .alias("second"),
        F.when(needs_two_steps, F.col("then")).otherwise(F.col("next")).alias("rest"),
    )
    sort_cols = ["list", "symbol", "second", "rest", *_POSITION_COLUMNS]
    merged = count_predecessors(
        entries, sort_cols, [*_POSITION_COLUMNS, "rank"], _COUNTED_KINDS
    )
    return merged.selectExpr(*_POSITION_COLUMNS, "before + coalesce(rank, 0) AS rank")
