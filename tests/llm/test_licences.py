"""Tests for licence scanning, checked against brute-force template matching."""

import random
import re
import textwrap

import pytest

from feedmill.llm import queries
from feedmill.llm.licence_templates import TEMPLATES
from feedmill.llm.licences import scan_licences
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_rows_equal


def extract_bigrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng, texts = random.Random(4), []
    for _, template in TEMPLATES * 2:
        words = re.findall(r"[^\W_]+", template)
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, len(words))
            words[start : start + rng.randint(0, 2)] = rng.choices(
                ["the", "x"], k=rng.randint(0, 2)
            )
        texts.append(" ".join(words))
    template_bigrams = [
        (licence, extract_bigrams(template)) for licence, template in TEMPLATES
    ]

    def find_best_match(text: str) -> tuple:
        bigrams = extract_bigrams(text)
        scores = [
            (-2 * len(bigrams & b) / (len(bigrams) + len(b)), -len(b), name)
            for name, b in template_bigrams
        ]
        neg_dice, _, licence = min(scores)
        return (licence, -neg_dice) if -neg_dice >= min_dice else (None, None)

    result = scan_licences(corpus(spark, enumerate(texts)), min_dice=min_dice)
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(result.select("doc_id", "license", "dice"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange|Join", get_physical_plan(result))


def test_detects_notices_in_sentences_lines_and_wrapped_comments(spark):
    mit_template = next(
        template
        for _, template in TEMPLATES
        if template.startswith("Permission is hereby")
    )
    header = textwrap.indent(textwrap.fill(mit_template, 60), " * ")
    cases = {
        f"/* {generate_text(1, 90)}\n *\n{header}\n */\n{generate_text(2, 200)}": [
            "MIT"
        ],
        f"{generate_text(3, 30_000)}. ALL RIGHTS  RESERVED! More.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "Released under the MIT Licence.\r\nLicensed under CC BY-NC 4.0": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "A driving license is issued under the general rules, and rights are reserved.": [],
    }
    result = scan_licences(corpus(spark, [*enumerate(cases), *make_edge_case_rows()]))
    expected = [
        *enumerate(cases.values()),
        *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
    ]
    assert_rows_equal(result.select("doc_id", "licenses"), expected)


def test_custom_templates_match_full_text_and_break_ties_by_name(spark):
    licence_text = "\n\n".join(generate_text(n, 60) for n in range(8))
    docs = corpus(spark, [(1, licence_text.upper())])
    result = scan_licences(docs, [("Second", licence_text), ("First", licence_text)])
    assert_rows_equal(result, [(1, "First", 1.0, licence_text.upper(), ["First"])])
    with pytest.raises(ValueError, match="two words"):
        scan_licences(docs, [("Short", "word")])


def test_report_detects_notices_in_sample_corpus(spark, sample_dir, sample_docs):
    spdx_ids = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    actual = dict(
        queries.licence_report(spark, sample_dir).select("doc_id", "licenses").collect()
    )
    expected = {
        doc_id: [spdx_ids[phrase] for phrase in spdx_ids if phrase in text]
        for doc_id, text in sample_docs
    }
    assert sum(
        actual[doc_id] != licences for doc_id, licences in expected.items()
    ) < 0.005 * len(expected)
    assert sum(map(bool, actual.values())) > 20
