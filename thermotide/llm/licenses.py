"""Detect license texts and notices in documents, tolerating line wrapping and minor edits."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.alignment import banded_alignment
from thermotide.llm.hashing import RollingHash, winnow
from thermotide.llm.license_templates import LicenseTemplate, get_standard_templates
from thermotide.llm.rows import map_slices, vectorize_row_function, as_text
from thermotide.llm.words import WordSplitter

MIN_COVERAGE = 0.8
MAX_TEMPLATE_CHARACTERS = 16 << 20

_NGRAM_SIZE = 3
_MAX_WINDOW = 6
_MAX_BAND = 48


class LicenseMatch(NamedTuple):
    """A matched license, its span in code points, and the fraction of template words matched."""

    license: str
    start: int
    end: int
    coverage: float


class _Alignment(NamedTuple):
    score: int
    coverage: float
    first: int
    last: int
    license: str


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[LicenseTemplate] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licenses` names, and `matches` ordered by start offset.

    A match must align at least `min_coverage` of a template's words, including all required words.
    Case, punctuation and line breaks are ignored. Overlapping matches are resolved by highest
    alignment score, then highest coverage, then license name. Null or empty text yields empty
    arrays. Every task indexes the templates, so they are limited to 16 million characters in total.
    """
    templates = get_standard_templates() if templates is None else list(templates)
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("too many templates for one scan; split them over several")

    def create_matcher() -> Callable:
        index = TemplateIndex(templates)
        return vectorize_row_function(lambda text: (index.matches(text, min_coverage),))

    output_schema = (
        "matches array<struct<license string, start long, end long, coverage double>>"
    )
    matches_df = map_slices(
        docs, ["doc_id"], [as_text("text")], output_schema, create_matcher
    )
    license_names = F.sort_array(F.array_distinct("matches.license"))
    return matches_df.select("doc_id", license_names.alias("licenses"), "matches")


class TemplateIndex:
    """An inverted index from winnowed word trigrams to their positions in license templates."""

    def __init__(self, templates: Iterable[LicenseTemplate]):
        self._split = WordSplitter()
        self._templates: list[tuple[str, list[int], set[int]]] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            word_hashes = self._split(template.text).hashes
            if len(word_hashes) < _NGRAM_SIZE:
                raise ValueError(
                    f"a template of {template.license} has under {_NGRAM_SIZE} words"
                )
            required_tokens = set(self._split(template.required).hashes.tolist())
            self._templates.append(
                (template.license, word_hashes.tolist(), required_tokens)
            )
            # Use a smaller window for short notices so one changed word cannot prevent a match.
            window_size = min(max(len(word_hashes) // 8, 1), _MAX_WINDOW)
            positions, fingerprints, _ = winnow(word_hashes, _NGRAM_SIZE, window_size)
            for position, fingerprint in zip(positions.tolist(), fingerprints.tolist()):
                self._postings[fingerprint].append((template_id, position))
        self._fingerprints = np.array(sorted([0, *self._postings]), np.uint64)

    def matches(
        self, text: str, min_coverage: float = MIN_COVERAGE
    ) -> list[LicenseMatch]:
        """Return the non-overlapping license matches in `text`, ordered by start offset."""
        words = self._split(text)
        candidates = self._candidates(words.hashes)
        if not candidates:
            return []
        tokens = words.hashes.tolist()
        alignments = [
            alignment
            for template_id, votes in candidates.items()
            for alignment in self._align(template_id, votes, tokens, min_coverage)
        ]
        matched_mask = np.zeros(len(tokens), bool)
        matches = []
        alignments.sort(key=lambda x: (-x.score, -x.coverage, x.license, x.first))
        for alignment in alignments:
            if not matched_mask[alignment.first : alignment.last + 1].any():
                matched_mask[alignment.first : alignment.last + 1] = True
                span = int(words.starts[alignment.first]), int(
                    words.ends[alignment.last]
                )
                matches.append(
                    LicenseMatch(alignment.license, *span, alignment.coverage)
                )
        return sorted(matches, key=lambda match: match.start)

    def _candidates(self, word_hashes: np.ndarray) -> dict[int, Counter]:
        """Count fingerprint matches by template and implied starting word offset."""
        ngrams = RollingHash(word_hashes).grams(_NGRAM_SIZE)
        nearest = self._fingerprints.take(
            np.searchsorted(self._fingerprints, ngrams), mode="clip"
        )
        votes: dict[int, Counter] = defaultdict(Counter)
        for text_pos in np.flatnonzero(nearest == ngrams).tolist():
            for template_id, template_pos in self._postings[int(ngrams[text_pos])]:
                votes[template_id][text_pos - template_pos] += 1
        return votes

    def _align(
        self, template_id: int, votes: Counter, tokens: list[int], min_coverage: float
    ) -> Iterator[_Alignment]:
        """Align a template around each diagonal, most votes first, skipping any already covered."""
        license_name, pattern, required_tokens = self._templates[template_id]
        band = min(len(pattern) // 2, _MAX_BAND)
        covered_diagonals: set[int] = set()
        for diagonal, _ in votes.most_common():
            if diagonal in covered_diagonals:
                continue
            nearby_tokens = set(
                tokens[max(diagonal - band, 0) : diagonal + len(pattern) + band]
            )
            if not required_tokens <= nearby_tokens:
                continue
            if (
                sum(map(nearby_tokens.__contains__, pattern)) / len(pattern)
                < min_coverage
            ):
                continue
            score, pairs = banded_alignment(pattern, tokens, diagonal, band)
            covered_diagonals.update(
                text_pos - template_pos for template_pos, text_pos in pairs
            )
            coverage = len(pairs) / len(pattern)
            if coverage >= min_coverage and required_tokens <= {
                tokens[text_pos] for _, text_pos in pairs
            }:
                yield _Alignment(
                    score, coverage, pairs[0][1], pairs[-1][1], license_name
                )
