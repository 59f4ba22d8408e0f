"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, including any extra ones. Empty input produces an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.llm.bpe import encode_documents
from thermotide.llm.decontamination import drop_contaminated
from thermotide.llm.language import keep_identified, train_languages
from thermotide.llm.lines import drop_repeated_lines
from thermotide.llm.queries import load_default_ranks, load
from thermotide.llm.simhash import drop_near_duplicates
from thermotide.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on all labelled documents and drop texts that match no language.

    Texts that are null, empty or have no letters are dropped. The filter ignores a row's `lang`.
    """
    return keep_identified(docs, train_languages(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents with no remaining lines.

    `n_chars` is recomputed. Duplicate rows get the same result; the next stage deduplicates them.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of SimHash near-duplicates, choosing the smallest id.

    Null, empty and blank texts form one group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of an item in the `benchmark` table, in any order.

    Null and empty texts are always kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` per row. Null and empty texts have no tokens."""
    return encode_documents(docs, load_default_ranks())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Intermediate results are materialized as Parquet under `spark.checkpoint.dir`, so losing an
    executor requires recomputing at most the current stage.
    """
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
