"""Test that the inverted index of rare words finds the same license notices as a brute-force scan."""

import math
import random

import pytest
from pytest import approx

from lexloom.llm.license_templates import TEMPLATES, Template
from lexloom.llm.licenses import build_index, compute_idf, scan_licenses
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, prose
from tests.support import local_table, physical_plan


def detect_license_labels(spark, *texts):
    matches_per_doc = collect_ordered(
        scan_licenses(documents(spark, enumerate(texts))), "matches"
    )
    return [sorted({match.label for match in matches}) for matches in matches_per_doc]


def test_scan_matches_brute_force_on_corrupted_and_overlapping_notices(spark):
    def corrupt_notice(template):
        words = [
            rng.choice([word] * 12 + [word.upper(), "other", ""])
            for word in template.text.split()
        ]
        return rng.choice([" ", "\n * ", "_"]).join(words[rng.choice([0, 0, 2]) :])

    rng = random.Random(1)
    texts = [
        rng.choice([" ", ". ", " x "]).join(
            map(corrupt_notice, rng.choices(TEMPLATES, k=4))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "MİT LİCENSE",
        "mit\N{NO-BREAK SPACE}license",
        "permit licenses",
        "general public general",
    ]
    actual = collect_ordered(
        scan_licenses(documents(spark, enumerate(texts))), "n_words", "matches"
    )
    for text, (n_words, matches) in zip(texts, actual):
        expected = [
            (start, i)
            for i, template in enumerate(TEMPLATES)
            for start in brute.template_starts(text, template)
        ]
        assert [(match.start, match.template) for match in matches] == sorted(expected)
        assert n_words == len(brute.license_words(text)) and all(
            0 < match.score <= 1 for match in matches
        )


def test_detects_license_families_and_variants(spark):
    assert detect_license_labels(
        spark,
        "This work is licensed under the GNU General Public License, version 3.",
        "See the GNU Lesser General Public License.",
        "// SPDX-License-Identifier: Apache-2.0",
        "Photo: CC-BY-SA. Text: all rights reserved.",
        "Sie kam mit. A public license, in general, reserved all rights.",
    ) == [
        ["gpl", "gpl-3.0"],
        ["gpl", "lgpl"],
        ["apache-2.0"],
        ["all-rights-reserved", "cc-by-sa"],
        [],
    ]


def test_anchors_are_rarest_required_words_and_scores_are_idf_weighted(spark):
    template = Template("own", "unique the a b c d", ("the a b c d",), weight=0.8)
    docs = documents(
        spark,
        enumerate(["the a b c d", "the the b", "the b", "unique the a b c d", None]),
    )
    idf = compute_idf(docs, [template])
    assert (idf["the"], idf["unique"]) == approx((math.log1p(6 / 5), math.log1p(6 / 2)))
    assert set(build_index([template], idf).postings) == {"a", "c", "d"}
    actual = [
        [(match.start, match.score) for match in matches]
        for matches in collect_ordered(scan_licenses(docs, [template]), "matches")
    ]
    assert actual == [
        [(-1, approx(0.8 - 0.8 * idf["unique"] / sum(idf.values())))],
        [],
        [],
        [(0, 0.8)],
        [],
    ]


def test_rejects_template_missing_its_key_phrase():
    with pytest.raises(ValueError, match="lacks its key phrase"):
        build_index([Template("own", "a b", ("b a",))], {"a": 1, "b": 1})


def test_finds_all_notices_in_long_text_without_python_udf_or_shuffle(spark):
    text = prose(random.Random(2), 50_000) + " MIT license" * 30_000
    scanned_df = scan_licenses(
        local_table(spark, [(0, text)], "doc_id long, text string").coalesce(1)
    )
    assert not any(
        operator in physical_plan(scanned_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert [match.start for match in scanned_df.first().matches] == list(
        range(50_000, 110_000, 2)
    )
