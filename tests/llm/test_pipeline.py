"""Tests for the pipeline on a synthetic corpus and for invariants of all operators and stages."""

import datetime
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_paragraphs,
    generate_text,
)
from thermotide.llm import queries
from thermotide.llm.__main__ import main
from thermotide.llm.bpe import decode_documents

PER_DOCUMENT_QUERIES = [
    queries.simhash_groups,
    queries.secret_spans,
    queries.token_round_trip,
    queries.benchmark_leaks,
    queries.predicted_languages,
    queries.document_fingerprints,
    queries.repeated_substrings,
    queries.page_texts,
    queries.deduplicated_lines,
    queries.license_matches,
]

# Input column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """key row later count score held_out fingerprint component_id n_removed digest data item
    seeds token_ids decoded host subtree argument_0 _chunk with.dot""".split()


def write_corpus_dir(spark, folder, rows, benchmark_rows, extra_column_names=()) -> str:
    extra_columns = [F.lit(name).alias(name) for name in extra_column_names]
    docs_df = create_documents_df(spark, rows).select(
        "*",
        F.when(F.col("doc_id") % 7 != 3, "xx").alias("lang"),
        F.lit(None).cast("string").alias("source"),
        F.length("text").cast("long").alias("n_chars"),
        F.lit(datetime.datetime(2020, 1, 2, 3, 4)).alias("fetched"),
        *extra_columns,
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    pages_df = docs_df.withColumnsRenamed({"doc_id": "page_id", "source": "url"})
    pages_df.withColumn("html", F.col("text")).write.parquet(f"{folder}/pages.parquet")
    benchmark_df = create_documents_df(spark, benchmark_rows, "item_id").select(
        "*", *extra_columns
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def run_concurrently(function, cases) -> list:
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(function, cases))


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    benchmark_rows = [(1, generate_text(908, 20)), (None, None)]
    return write_corpus_dir(
        spark,
        tmp_path_factory.mktemp("odd"),
        make_edge_case_rows(),
        benchmark_rows,
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus_dir(spark, tmp_path_factory.mktemp("empty"), [], [])


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {
        doc_id: "\n".join(generate_paragraphs(doc_id, 6)) for doc_id in range(20)
    }
    single_line = generate_text(100, 900)
    benchmark_text = generate_text(101, 20)
    unique_line = generate_text(102, 30)
    injected_docs = {
        20: single_line,
        21: "1234 5678",
        22: clean_docs[0],
        23: "\n".join([*generate_paragraphs(1, 4), unique_line]),
        24: f"{single_line} kalo",
        25: f"{generate_text(103, 50)} {benchmark_text}",
    }
    data_dir = write_corpus_dir(
        spark, tmp_path, (clean_docs | injected_docs).items(), [(0, benchmark_text)]
    )
    tokens_df = corpus_pipeline.run(spark, data_dir)
    decoded = decode_documents(tokens_df, queries.load_default_ranks()).collect()
    assert {row.doc_id: row.decoded.decode() for row in decoded} == clean_docs | {
        20: single_line,
        23: unique_line,
    }


def test_stages_pass_through_edge_case_rows_and_extra_columns(spark, odd_dir):
    docs_df = spark.read.parquet(f"{odd_dir}/documents.parquet")
    input_rows = sort_rows(docs_df.collect())

    def validate_and_count_output(stage) -> int:
        output_df = stage[1](spark, docs_df, odd_dir)
        output_rows = sort_rows(output_df.collect())
        assert output_df.dtypes == docs_df.dtypes and set(output_rows) <= set(
            input_rows
        )
        return len(output_rows)

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    assert [
        len(input_rows) - count
        for count in run_concurrently(validate_and_count_output, filters)
    ] == [5, 0, 4, 1]
    assert tokenize(spark, docs_df, odd_dir).count() == len(input_rows)


def test_queries_return_one_result_per_edge_case_row(spark, odd_dir):
    results = run_concurrently(
        lambda query: query(spark, odd_dir).collect(), PER_DOCUMENT_QUERIES
    )
    for rows in results:
        assert sort_rows(row[:1] for row in rows) == sort_rows(
            row[:1] for row in make_edge_case_rows()
        )


def test_empty_input_returns_no_rows(spark, empty_dir):
    all_queries = [corpus_pipeline.run, *PER_DOCUMENT_QUERIES]
    assert not any(
        run_concurrently(lambda query: query(spark, empty_dir).collect(), all_queries)
    )


def test_cli_encode_decode_round_trip(spark, odd_dir, tmp_path):
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    paths = [f"{odd_dir}/documents.parquet", f"{tmp_path}/tokens", f"{tmp_path}/bytes"]
    for command, source, target in zip(
        ["encode-documents", "decode-documents"], paths, paths[1:]
    ):
        main([command, "--input", source, "--output", target, "--ranks", ranks_path])
    decoded = spark.read.parquet(paths[-1]).select("doc_id", "decoded").collect()
    assert sort_rows(decoded) == sort_rows(
        (n, (text or "").encode()) for n, text in make_edge_case_rows()
    )
