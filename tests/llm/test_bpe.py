"""Test the backtracking BPE encoder against tiktoken and check the encode/decode round trip."""

import hashlib
import os
import random
import struct
import sys
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows
from thermotide.llm import queries
from thermotide.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_documents,
    encode_documents,
    read_ranks,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("merging", **encoding_kwargs).encode_ordinary


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_default_ranks()


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(request):
    ranks = read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")
    )
    return Encoder(ranks), build_reference_encoder(ranks)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    text=st.text(
        st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" 'st\n0e")
    )
)
def test_matches_tiktoken_on_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == pack_token_ids(reference_encode(text))


def test_matches_tiktoken_on_recent_unicode_letters_and_numbers(encoders):
    encode, reference_encode = encoders
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        char for char in alphanumeric_chars if unicodedata.category(char) == "Cn"
    ]
    # The apostrophe groups with the suffix after a letter or number, else with the preceding text.
    assert [
        char
        for char in recent_chars
        if encode(f"{char}'s") != pack_token_ids(reference_encode(f"{char}'s"))
    ] == []


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", "-_", " ", "0", "theredone", "東京", "\x1c\x85 "]
)
def test_matches_tiktoken_on_long_pieces(encoders, unit):
    encode, reference_encode = encoders
    for repeats in (7, 255, 6001):
        assert encode(unit * repeats) == pack_token_ids(
            reference_encode(unit * repeats)
        )


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    encode = Encoder(ranks)
    reference_encode = build_reference_encoder(ranks)
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert encode(text) == pack_token_ids(reference_encode(text))


@pytest.mark.parametrize("as_bytes", [False, True])
def test_edge_case_rows_round_trip(spark, ranks, as_bytes):
    rows = [*make_edge_case_rows(), (1, "<|endoftext|> isn't special")]
    reference_encode = build_reference_encoder(ranks)
    encoded_df = encode_documents(
        create_documents_df(spark, rows), ranks, packed=as_bytes
    )
    expected = []
    for doc_id, text in rows:
        token_ids = reference_encode(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                pack_token_ids(token_ids) if as_bytes else token_ids,
                (text or "").encode(),
            )
        )
    assert sort_rows(decode_documents(encoded_df, ranks).collect()) == sort_rows(
        expected
    )


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = [([104, 105],), ([104, 999],), (None,), ([104, None],), ([],)]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "token_ids array<int>"), BYTE_RANKS
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"hi",
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        encode_documents(create_documents_df(spark, []), {b"a": 0})


def test_round_trip_query_hashes_token_ids_and_text(spark, small_dir, supplied, ranks):
    reference_encode = build_reference_encoder(ranks)
    expected = [
        (doc_id, len(token_ids := reference_encode(text)))
        + tuple(
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), text.encode())
        )
        for doc_id, text in supplied
    ]
    assert sort_rows(queries.token_round_trip(spark, small_dir).collect()) == sort_rows(
        expected
    )
