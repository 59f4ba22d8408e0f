"""Linear-time byte-level BPE using greedy longest matching with backtracking.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its
own bytes (van Antwerpen and Neubeck, 2024). The encoder picks the longest token compatible with
the previous one and backtracks if there is none. It backtracks from each position at most once.
"""

import base64
import re
import struct
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from thermotide.llm.rows import map_slices, as_text

# Pre-tokenization pattern for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, then numbers, added after Unicode 16.0. The `regex` package recognizes them, but
# tiktoken splits text using Unicode 16.0, where they are unassigned.
_NEWER_UNICODE_CHARS = (
    "՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝"
    "꟢꟱꭬-꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"
)
# The leading range check lets most text skip the large character class.
_NEWER_UNICODE_PATTERN = re.compile(f"[^\0-՗](?<=[{_NEWER_UNICODE_CHARS}])")
_UNASSIGNED_CHAR = "￿"

MAX_VOCAB_SIZE = 1 << 20
# Just below a resize threshold at which a dict doubles its capacity.
_MAX_CACHE_SIZE = 340_000
_PIECES_PER_BATCH = 1 << 16


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a local rank file. Each line holds a Base64 token and its rank, which is also its ID."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class _BoundedCache(dict):
    """A memoization cache for a single-argument function, cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        result = self[key] = self._function(key)
        return result


class Encoder:
    """Encodes text using BPE ranks, caching the result for each piece.

    The caches hold no reference to their owner. A reference cycle would keep a finished task's
    caches in worker memory until a later garbage collection.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._packed = _BoundedCache(_PieceEncoder(ranks).pack)

    def __call__(self, text: str) -> bytes:
        """Encode `text` into token IDs packed as little-endian unsigned 32-bit integers."""
        pieces = self._split(text)
        batches = (
            pieces[i : i + _PIECES_PER_BATCH]
            for i in range(0, len(pieces), _PIECES_PER_BATCH)
        )
        return b"".join(
            b"".join(map(self._packed.__getitem__, batch)) for batch in batches
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            _NEWER_UNICODE_PATTERN.sub(_UNASSIGNED_CHAR, text), concurrent=False
        )
        return [text[match.start() : match.end()] for match in matches]


class _PieceEncoder:
    """Encodes one pre-tokenized piece. Tokens are Latin-1 strings, one character per byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        rank_by_token = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._ids = {
            token: struct.pack("<I", rank) for token, rank in rank_by_token.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token in rank_by_token:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(partial(_longest_prefix, self._automaton))
        self._compatible = _BoundedCache(
            partial(_is_valid_token_pair, rank_by_token.get)
        )

    def pack(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        return self._ids.get(piece) or b"".join(
            map(self._ids.get, self._backtrack(piece))
        )

    def _backtrack(self, piece: str) -> list[str]:
        # Matches are ordered by end index, so each start position keeps its longest match.
        candidates = {
            end_index + 1 - len(token): token
            for end_index, token in self._automaton.iter(piece)
        }

        # Only one sequence of compatible tokens leads to a position, so nothing is tried twice.
        is_compatible = self._compatible
        longest_prefix = self._shorter
        tokens, position, end = [""], 0, len(piece)
        while position < end:
            prev_token, token = tokens[-1], candidates[position]
            while token and not is_compatible[prev_token, token]:
                token = longest_prefix[token]
            if token:
                tokens.append(token)
                position += len(token)
            else:
                position -= len(tokens.pop())
                candidates[position] = longest_prefix[prev_token]
        return tokens[1:]


def _longest_prefix(automaton: ahocorasick.Automaton, token: str) -> str:
    """Return the longest proper prefix of `token` in the vocabulary, or "" for a single byte."""
    prefixes = (
        automaton.get(token[:length], "") for length in range(len(token) - 1, 0, -1)
    )
    return next(filter(None, prefixes), "")


def _is_valid_token_pair(
    rank_of: Callable[[str, int], int], pair: tuple[str, str]
) -> bool:
    """Check whether merging the pair's bytes, lowest rank first, reproduces the same tokens.

    A piece's first token is paired with an empty token, as it may also be unreachable by merges.
    """
    left, right = pair
    parts = list(left + right)
    ranks = [
        rank_of(first + second, MAX_VOCAB_SIZE)
        for first, second in zip(parts, parts[1:])
    ]
    while ranks and (min_rank := min(ranks)) < MAX_VOCAB_SIZE:
        i = ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del ranks[i]
        if i < len(ranks):
            ranks[i] = rank_of(parts[i] + parts[i + 1], MAX_VOCAB_SIZE)
        if i:
            ranks[i - 1] = rank_of(parts[i - 1] + parts[i], MAX_VOCAB_SIZE)
    return parts == ([left, right] if left else [right])


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `n_tokens` and `token_ids`.

    Null or empty text produces no tokens. Each match of `pattern` is encoded independently, with
    no special tokens. IDs are returned as an array or, if `packed`, as little-endian unsigned
    32-bit integers, the format that training jobs memory-map.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(_validate_ranks(ranks))

    def make_encoder() -> Callable:
        encoder = Encoder(broadcast_ranks.value, pattern)

        def encode(texts: pa.Array) -> tuple:
            encoded = [encoder(text) for text in texts.to_pylist()]
            return [len(ids) // 4 for ids in encoded], (
                encoded if packed else _unpack_token_ids(encoded)
            )

        return encode

    output_schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_slices(docs, ["doc_id"], [as_text("text")], output_schema, make_encoder)


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode packed or unpacked `token_ids` to bytes, adding or replacing the `decoded` column.

    The result is null if `token_ids` is null or contains an out-of-vocabulary ID.
    """
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(
        _validate_ranks(ranks)
    )
    packed = encoded.schema["token_ids"].dataType == BinaryType()

    def make_decoder() -> Callable:
        vocab_tokens = pa.array(list(broadcast_ranks.value), pa.binary())
        vocab_ids = pa.array(list(broadcast_ranks.value.values()), pa.int32())

        def decode(ids: pa.Array) -> tuple:
            ids = _unpack_token_ids(ids.to_pylist()) if packed else ids
            token_bytes = vocab_tokens.take(pc.index_in(ids.flatten(), vocab_ids))
            offsets = np.append(0, ids.value_lengths().fill_null(0)).cumsum(
                dtype=np.int32
            )
            token_lists = pa.ListArray.from_arrays(
                offsets, token_bytes, mask=ids.is_null()
            )
            return (pc.binary_join(token_lists, b""),)

        return decode

    return map_slices(
        encoded.drop("decoded"), ["*"], ["token_ids"], "decoded binary", make_decoder
    )


def _unpack_token_ids(packed: list[bytes | None]) -> pa.ListArray:
    arrays = [
        None if ids is None or len(ids) % 4 else np.frombuffer(ids, "<i4")
        for ids in packed
    ]
    return pa.array(arrays, pa.list_(pa.int32()))


def _validate_ranks(ranks: Mapping[bytes, int]) -> dict[bytes, int]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    ids = set(ranks.values())
    if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_VOCAB_SIZE:
        raise ValueError(f"ranks must be distinct and from 0 to {MAX_VOCAB_SIZE - 1}")
    return dict(ranks)
