"""Secret scans. Every credential here is made up for the test and opens nothing."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from thermotide.llm import queries
from thermotide.llm.secret_scan import (
    find_secrets,
    build_identifier_dictionary,
    compute_novelty,
    redact_secrets,
)

DICTIONARY = build_identifier_dictionary()


def generate_fake_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def scan_text(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text, DICTIONARY)
    ]


def reference_regex_matches(text: str) -> list[tuple[int, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [(assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("🙂 PassWord : 'abcdef' and token=short", [("assign", "abcdef")]),
        ("secret=token=abcdefg", [("assign", "token=abcdefg")]),
        ("toKen=abcdefg", []),
        (f"x AKIA{'Q' * 16} AKIA{'Q' * 15}", [("access", f"AKIA{'Q' * 16}")]),
        (f"{'ab' * 12} {'a' * 23} {'AB' * 12}", [("hex", "ab" * 12)]),
        (f'"apikey": "{"0f" * 20}"', [("assign", "0f" * 20), ("hex", "0f" * 20)]),
    ],
)
def test_detects_secret_patterns(text, expected):
    assert scan_text(text) == expected


@pytest.mark.parametrize(
    "setting",
    [
        "Authorization: Bearer {}",
        "signing_key <- '{}'",
        "db://app:{}@db.example/x",
        "pwd {0} {0}",
    ],
)
@pytest.mark.parametrize("length", [16, 24, 40])
def test_flags_random_strings_in_sensitive_contexts_as_novel(setting, length):
    keys = [generate_fake_key(seed, length) for seed in range(50)]
    detected = [
        ("novel", key) in scan_text(f"{generate_text(1, 40)} {setting.format(key)}")
        for key in keys
    ]
    assert sum(detected) >= 49


def test_detects_every_line_of_multiline_key():
    lines = [generate_fake_key(seed, 64) for seed in range(6)]
    assert scan_text("\n".join(["made-up private key:", *lines])) == [
        ("novel", line) for line in lines
    ]


@pytest.mark.parametrize(
    "text",
    [
        "auth(getPasswordFromEnvironment())",
        "key <- defaultCredentialProviderFactory",
        "Bearer YOUR_OAUTH2_ACCESS_TOKEN_HERE",
        "session aB1aB1aB1aB1aB1aB1aB1aB1",
        "the key to Internationalization is patience",
        f"the build is called {generate_fake_key(1)}",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(text):
    assert scan_text(text) == []


def test_similar_identifiers_in_context_lower_novelty():
    identifier = "zqxjVorbkWufyGlimp"
    without_context, with_context = (
        f"key({identifier})",
        f"key({identifier}) # zqxjVorbkList, makeWufyGlimp",
    )
    assert (
        compute_novelty(with_context, 4, 22, DICTIONARY)
        < 0.6
        < 0.8
        < compute_novelty(without_context, 4, 22, DICTIONARY)
    )


def test_redaction_replaces_overlapping_findings_once(spark):
    row_with_secrets = (1, f"token = '{'0f' * 20}' and Bearer {generate_fake_key(0)}.")
    redacted = redact_secrets(
        create_documents_df(spark, [row_with_secrets, *make_edge_case_rows()])
    ).collect()
    expected = [(1, "token = '<SECRET>' and Bearer <SECRET>."), *make_edge_case_rows()]
    assert sort_rows(redacted) == sort_rows(expected)


def test_secret_spans_query_returns_spans_and_digest(spark, tmp_path, supplied):
    rows = [
        *supplied,
        *make_edge_case_rows(),
        (1, f"é🙂 token: {'1a' * 13}, Bearer {generate_fake_key(0)}"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans, kinds = reference_regex_matches(text or ""), ("assign", "access", "hex")
        serialized_spans = ",".join(
            f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = [sum(span[1] == kind for span in spans) for kind in range(3)]
        novel_fields = [",novel:45:77", 1] if "Bearer" in (text or "") else ["", 0]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                serialized_spans + novel_fields[0],
                novel_fields[1],
            )
        )
    assert sort_rows(queries.secret_spans(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f'é🙂 Token = "{"0f" * 12}"'), (2, f"AKIA{'Q' * 16}SECRET=abcdef")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:3:36,hex:12:36", "access:0:26,assign:20:33"]
    assert [row.base_sha256 for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
