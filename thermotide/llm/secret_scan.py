"""Detect credentials by regex and by the low compressibility of strings near sensitive keywords."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from thermotide.llm.rows import (
    map_rows,
    pack_row_without_text,
    as_text,
    unpack_row_with_text,
)

MIN_NOVELTY = 0.8

# Finding kinds, in tie-break order for findings with the same start offset.
KINDS = ("assign", "access", "hex", "novel")

# Maps each kind to (pattern, capture group containing the secret, minimum secret length).
_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Signs that a secret may follow: a keyword, a URL username or a well-known key prefix.
_SENSITIVE = re.compile(
    rb"pass(?:word|wd|phrase)|pwd|secret|token|key|auth(?!ors?\b)|bearer|credential|signature"
    rb"|session|cookie|://[^\s:/@]{1,64}:|gh[opsu]_|xox[abps]-|sk_(?:live|test)_"
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]")))
_KEYWORD_DISTANCE = 48
_CONTEXT_SIZE = 2048

# Words commonly found in identifiers and placeholders near credentials.
IDENTIFIERS = tuple("""
    access account address admin algorithm application argument authentication authorization base64
    bearer bucket buffer builder cache callback certificate change client cluster config
    configuration connection context controller cookie create credential current database decode
    default delete development digest directory document dummy enable encode encrypt endpoint
    environment error example exception expire factory fetch field file filter format from function
    generate handler hash header here host identifier index initialize insert instance interface
    internal invalid key length load local login manager message method model name number oauth2
    object option output parameter parse password path placeholder policy private process production
    profile project property provider public query random read redacted refresh region remote
    replace repository request required resolve resource response result sample secret security
    server service session settings sha256 signature source staging storage store string system
    template test timeout token type update user validate value variable verify version write your
    """.split())

# Prose prepended to every scored string. A frame of only a few bytes would be stored uncompressed;
# this prefix triggers entropy coding, with short codes for common letters.
_PRIMING_TEXT = (
    b"when people write names for the things in their programs they tend to reach for short and "
    b"familiar words, joined in the order in which one would say them aloud, so that whoever "
    b"comes along later can quickly judge what each is meant to hold. a machine drawing at random "
    b"has no such habits, and what it makes looks like nothing else on the page around it."
)


class Secret(NamedTuple):
    """A finding, with its span in code points and its novelty (compressed bytes per character).

    `match_start` is the start of the full match. For an assignment, that is where the name begins.
    """

    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def scan_secrets(
    docs: DataFrame,
    min_novelty: float = MIN_NOVELTY,
    identifiers: Iterable[str] = IDENTIFIERS,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, sorted by start. Null or empty texts have none.

    Assigned values, access keys and long hex strings are always reported. Any other string is
    reported as `novel` if it closely follows a sensitive keyword, mixes cases or letters and
    digits, and compresses to at least `min_novelty` bytes per character with a zstandard dictionary
    of the surrounding text and `identifiers`. Names and placeholders compress well; keys do not.
    """
    detect = partial(
        find_secrets,
        dictionary=build_identifier_dictionary(identifiers),
        min_novelty=min_novelty,
    )
    fields = "kind string, start long, end long, novelty double, match_start long"
    output_ddl = f"secrets array<struct<{fields}>>"
    return map_rows(
        docs, ["doc_id"], [as_text("text")], output_ddl, lambda text: (detect(text),)
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "<SECRET>", min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Replace each group of overlapping findings with `placeholder`, preserving all columns.

    Null texts remain null.
    """
    dictionary = build_identifier_dictionary()

    def redact_text(text: str) -> tuple[str]:
        parts, last_end = [], 0
        for secret in find_secrets(text, dictionary, min_novelty):
            if secret.start >= last_end:
                parts += text[last_end : secret.start], placeholder
            last_end = max(last_end, secret.end)
        return ("".join(parts) + text[last_end:],)

    redacted = map_rows(
        docs, [pack_row_without_text()], [as_text("text")], "text string", redact_text
    )
    return unpack_row_with_text(redacted)


def build_identifier_dictionary(identifiers: Iterable[str] = IDENTIFIERS) -> bytes:
    """Build a compression dictionary of the words in UPPER_CASE, CamelCase and snake_case."""
    words = list(identifiers)
    styles = (
        "_".join(words).upper(),
        "".join(map(str.capitalize, words)),
        "_".join(words),
    )
    return " ".join(styles).encode()


def find_secrets(
    text: str, dictionary: bytes, min_novelty: float = MIN_NOVELTY
) -> list[Secret]:
    """Return the findings in one text, sorted by start offset and then by kind."""
    findings = [
        Secret(
            kind,
            *match.span(group),
            compute_novelty(text, *match.span(group), dictionary),
            match.start(),
        )
        for kind, (pattern, group, min_length) in _RULES.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    reported_mask = bytearray(len(text))
    for secret in findings:
        reported_mask[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
    for start, end in _candidates(text):
        if 0 in reported_mask[start:end]:
            if (
                novelty := compute_novelty(text, start, end, dictionary)
            ) >= min_novelty:
                findings.append(Secret("novel", start, end, novelty, start))
    return sorted(findings, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def compute_novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Return the compressed bytes a span adds per character, given the dictionary and its context.

    Other occurrences of the span are removed from the context so a repeated key is still detected.
    """
    candidate = text[start:end]
    context = f"{text[max(start - _CONTEXT_SIZE, 0) : start]} {text[end : end + _CONTEXT_SIZE]}"
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + context.replace(candidate, " ").encode(),
        zstandard.DICT_TYPE_RAWCONTENT,
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=_CONTEXT_SIZE
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    added_bytes = len(compress(_PRIMING_TEXT + candidate.encode())) - len(
        compress(_PRIMING_TEXT)
    )
    return max(added_bytes, 0) / len(candidate)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of key-like strings that contain or closely follow a sensitive keyword."""
    # Encode one byte per code point so byte offsets match string offsets.
    keyword_ends = (
        m.end() for m in _SENSITIVE.finditer(text.encode("ascii", "replace").lower())
    )
    keyword_end = next(keyword_ends, None)
    if keyword_end is None:
        return
    for match in _CANDIDATE.finditer(text):
        while keyword_end + _KEYWORD_DISTANCE < match.start():
            if (keyword_end := next(keyword_ends, None)) is None:
                return
        # Skip the first character, since a leading capital is not evidence of a secret.
        num_classes = sum(
            bool(pattern.search(match[0], 1)) for pattern in _CHARACTER_CLASSES
        )
        if keyword_end < match.end() and num_classes > 1:
            yield match.span()
            # Extend the keyword's range to cover keys wrapped across multiple lines.
            if text.startswith(("\n", "\r\n"), match.end()):
                keyword_end = max(keyword_end, match.end() + 2 - _KEYWORD_DISTANCE)
