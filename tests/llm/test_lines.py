"""Tests for line deduplication against a single-pass, set-based reference implementation."""

import random

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_paragraphs,
)
from thermotide.llm import queries
from thermotide.llm.lines import drop_repeated_lines, remove_repeated_lines


def reference_line_dedup(rows) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(line.strip() for line in lines[start : start + 3])
            if window in seen:
                removed_indices.update(range(start, start + 3))
            seen.add(window)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append(
            (doc_id, "\n".join(retained_lines), len(lines), len(removed_indices))
        )
    return sort_rows(results)


def test_line_dedup_matches_reference_on_random_lines(spark, either_join):
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices("abcdefg", k=rng.randint(1, 14)))) for n in range(80)
    ]
    rows += [(80, "\n".join(generate_paragraphs(1, 20_000) * 2))]
    assert sort_rows(
        remove_repeated_lines(create_documents_df(spark, rows)).collect()
    ) == reference_line_dedup(rows)


def test_deduplicated_lines_query_matches_reference(spark, small_dir, supplied):
    assert sort_rows(
        queries.deduplicated_lines(spark, small_dir).collect()
    ) == reference_line_dedup(supplied)


def test_handles_blank_lines_overlaps_and_edge_case_rows(spark):
    unchanged_rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (3, "a\nb"),
        (4, "\n\n\n\n\n"),
        *make_edge_case_rows(),
    ]
    rows_with_repeats = [
        (2, "x\n\n a\r\n\nb\nc\n\ny"),
        (5, "q\nq\nq\nq\nq"),
        (None, "a\nb\nc\nz"),
    ]
    docs_df = create_documents_df(
        spark, [*unchanged_rows, *rows_with_repeats, (6, "a\nb\nc\n")]
    )
    expected = [*unchanged_rows, (2, "x\n\n\ny"), (5, "q"), (None, "z")]
    assert sort_rows(drop_repeated_lines(docs_df).collect()) == sort_rows(expected)
