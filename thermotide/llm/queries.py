"""Queries that run each operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.llm.bpe import decode_documents, encode_documents, read_ranks
from thermotide.llm.decontamination import find_contamination
from thermotide.llm.fingerprints import fingerprint_documents
from thermotide.llm.language import identify_languages, train_languages
from thermotide.llm.licenses import scan_licenses
from thermotide.llm.lines import remove_repeated_lines
from thermotide.llm.main_text import extract_main_text
from thermotide.llm.repeats import remove_repeats
from thermotide.llm.secret_scan import KINDS, scan_secrets
from thermotide.llm.simhash import near_duplicate_groups
from thermotide.operators.layout import repartition_for_parallelism
from thermotide.sources.datasets import get_table_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the `documents`, `benchmark` or `pages` table from the data directory."""
    return repartition_for_parallelism(
        spark.read.parquet(get_table_path(data_dir, name))
    )


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return read_ranks(os.path.join(directory, RANK_FILE))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, counts by kind and a pattern-match digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def build_match_struct(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), secret.kind)
        fields = {
            "start": secret.match_start,
            "rank": rank,
            "kind": secret.kind,
            "end": secret.end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(secrets: Column | str) -> Column:
        matches = F.sort_array(F.transform(secrets, build_match_struct))
        spans = F.transform(
            matches, lambda match: F.concat_ws(":", match.kind, match.start, match.end)
        )
        return F.array_join(spans, ",")

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, pattern_kinds),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets("novel"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    ranks = load_default_ranks(tokenizer_dir)
    encoded_df = encode_documents(
        load(spark, data_dir, "documents"), ranks, packed=True
    )
    return decode_documents(encoded_df, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out documents."""
    docs = load(spark, data_dir, "documents")
    models = train_languages(docs.filter(~is_held_out()))
    return identify_languages(docs, models).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across all documents, keeping the first occurrence."""
    return remove_repeated_lines(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its highest-coverage test item."""
    benchmark_df = spark.read.parquet(get_table_path(data_dir, "benchmark"))
    return find_contamination(load(spark, data_dir, "documents"), benchmark_df)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an invertible sketch of each document's paragraphs."""
    return fingerprint_documents(load(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining content."""
    return remove_repeats(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, data_dir, "pages"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the span and coverage of every match."""
    return scan_licenses(load(spark, data_dir, "documents"))
