"""Tests for license detection and for banded alignment against a reference implementation."""

import random
import textwrap

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from thermotide.llm import queries
from thermotide.llm.alignment import GAP, MATCH, MISMATCH, banded_alignment
from thermotide.llm.license_templates import LicenseTemplate, get_standard_templates
from thermotide.llm.licenses import TemplateIndex, scan_licenses

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated
but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution."""

BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a
copy of the software and accompanying documentation covered by this license (the "Software") to use,
reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works
of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject
to the following: The copyright notices in the Software and this entire statement, including the
above license grant, this restriction and the following disclaimer, must be included in all copies
of the Software, in whole or in part, and all derivative works of the Software, unless such copies
or derivative works are solely in the form of machine-executable object code generated by a source
language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING
THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more
information, please refer to <https://unlicense.org/>"""


@pytest.fixture(scope="module")
def index() -> TemplateIndex:
    return TemplateIndex(get_standard_templates())


def reference_alignment_score(pattern, text, diagonal: int, band: int) -> int:
    scores = {}
    for i, pattern_token in enumerate(pattern):
        for j, text_token in enumerate(text):
            if abs(j - i - diagonal) <= band:
                match_score = scores.get((i - 1, j - 1), 0) + (
                    MATCH if pattern_token == text_token else MISMATCH
                )
                gap_score = (
                    max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
                )
                scores[i, j] = max(0, match_score, gap_score)
    return max(scores.values(), default=0)


def test_banded_alignment_matches_reference():
    rng = random.Random(1)
    for _ in range(400):
        pattern, text = (rng.choices("abcd", k=rng.randint(0, 25)) for _ in range(2))
        diagonal = rng.randint(-8, 12)
        band = rng.randint(0, 30)
        score, pairs = banded_alignment(pattern, text, diagonal, band)
        assert score == reference_alignment_score(pattern, text, diagonal, band)
        assert all(pattern[i] == text[j] for i, j in pairs)


def test_each_template_matches_only_its_own_license(index):
    for template in get_standard_templates():
        matches = index.matches(
            f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
        )
        assert [(match.license, match.coverage) for match in matches] == [
            (template.license, 1.0)
        ]


@pytest.mark.parametrize(
    "license, body",
    [("Zlib", ZLIB), ("BSL-1.0", BOOST), ("Unlicense", UNLICENSE)],
    ids=["zlib", "boost", "unlicense"],
)
def test_short_license_fully_matches_without_notice(index, license, body):
    text = f"{generate_text(1, 30)}\n{body}\n{generate_text(2, 30)}"
    (match,) = index.matches(text)
    assert (match.license, match.coverage) == (license, 1.0)
    assert text[match.start : match.end] == body.rstrip("./>")


def test_unlicense_first_sentence_matches_as_notice(index):
    assert [match.license for match in index.matches(UNLICENSE.partition(".")[0])] == [
        "Unlicense"
    ]


def test_finds_span_of_modified_license_in_code_comments(index):
    words = get_standard_templates()[0].text.split()
    words[20:24], words[60:60], words[100] = [], generate_text(3, 12).split(), "changed"
    body = "\n# ".join(textwrap.wrap(" ".join(words), 50))
    text = f"🙂 {generate_text(4, 5000)}\n# {body}\n{generate_text(5, 20)}"
    (match,) = index.matches(text)
    assert match.license == "MIT" and 0.95 < match.coverage < 1
    assert text[match.start : match.end] == body.rstrip(".")


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Beerware License.",
        "Licensed under the Apache License, Version 1.1",
        "all rights were reserved under the terms of the treaty",
        " ".join(get_standard_templates()[0].text.split()[:60]),
    ],
)
def test_similar_text_and_fragments_do_not_match(index, text):
    assert index.matches(text) == []


def test_every_occurrence_is_reported(index):
    assert len(index.matches("All rights reserved. " * 2000)) == 2000
    assert [match.license for match in index.matches(" ".join([*NOTICES] * 2))] == [
        *NOTICES.values()
    ] * 2


def test_scan_handles_custom_templates_and_edge_case_rows(spark):
    custom_templates = [
        LicenseTemplate("House", "for use within this house only", "house")
    ]
    rows = [
        *make_edge_case_rows(),
        (1, "For use within THIS house only. All rights reserved."),
    ]
    actual = scan_licenses(create_documents_df(spark, rows), custom_templates).collect()
    assert len(actual) == len(rows)
    assert [row for row in actual if row.matches] == [
        (1, ["House"], [("House", 0, 30, 1.0)])
    ]


def test_license_matches_query_finds_notices_in_sample_data(spark, small_dir, supplied):
    licenses_by_doc = dict(
        queries.license_matches(spark, small_dir).drop("matches").collect()
    )
    for doc_id, text in supplied:
        assert set(licenses_by_doc[doc_id]) >= {
            name for notice, name in NOTICES.items() if notice in text
        }
        assert (
            not licenses_by_doc[doc_id]
            or "under" in text.lower()
            or "reserved" in text.lower()
        )
    assert any(licenses_by_doc.values())
