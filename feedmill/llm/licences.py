"""Licence detection using the Dice coefficient over word bigrams, without Python UDFs.

The candidate passages are a text's sentences, lines and paragraphs, plus the full text. Each is
normalised to lowercase words and compared with the templates. The Dice coefficient is twice the
number of shared bigrams divided by the sum of the two set sizes. It can reach a threshold t only if
the sizes are within a factor of (2 - t) / t, so only templates of similar size are compared.

The templates are a literal in the query plan, so the scan is a single pass with no join or shuffle.
"""

import json
import math
import re
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from feedmill.llm.corpus import whole_text
from feedmill.llm.licence_templates import TEMPLATES
from feedmill.operators.columns import build_struct, with_columns_computed_once

MIN_DICE = 0.8

# Sentence, line and paragraph delimiters. A line of only comment markers also ends a paragraph.
_PASSAGE_DELIMITERS = (r"(?<=[.!?])\s+|\R", r"\R", r"\n[\h#*/;-]*+\r?\n")
_TEMPLATE_TYPE = (
    "array<struct<licence: string, bigrams: array<string>, fewest: int, most: bigint>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return (doc_id, license, dice, passage, licenses) for each input row.

    ``templates`` holds (licence, text) pairs, each with at least two words of text. A passage
    matches its most similar template if the score reaches ``min_dice``, and ``licenses`` lists all
    matched licences alphabetically. The other columns describe the best match, with ties broken by
    longest template, then by licence name. A text with no match, such as an empty one, gets nulls
    and an empty ``licenses``. Rows are scored independently, so duplicates get identical results.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    prepared = [
        _prepare_template(licence, template_text, min_dice)
        for licence, template_text in templates
    ]
    known_bigrams = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    prefilter_words = sorted(
        {word for template in prepared for word in _select_prefilter_words(template)}
    )
    template_array = from_json(lit(json.dumps(prepared)), _TEMPLATE_TYPE)

    def match_passage(passage: Column) -> Column:
        def match_bigrams(bigrams: Column) -> Column:
            shared = F.filter(bigrams, lambda bigram: bigram.isin(known_bigrams))
            return _evaluate_once(
                shared,
                lambda s: _best_template_match(
                    template_array, passage, size(bigrams), s
                ),
            )

        return _evaluate_once(
            _evaluate_once(_extract_words(passage), _bigrams), match_bigrams
        )

    text = col("text")
    passages = concat(
        *[split(text, pattern) for pattern in _PASSAGE_DELIMITERS], array(text)
    )

    def passes_prefilter(passage: Column) -> Column:
        return exists(_extract_words(passage), lambda word: word.isin(prefilter_words))

    scored = transform(
        F.filter(array_distinct(passages), passes_prefilter), match_passage
    )
    matches = when(
        passes_prefilter(text),
        F.filter(scored, lambda match: match["dice"] >= min_dice),
    )
    rows = with_columns_computed_once(
        docs.select("doc_id", whole_text().alias("text")), matches=matches
    )
    best_match = array_min("matches")
    return rows.select(
        "doc_id",
        best_match["licence"].alias("license"),
        best_match["dice"].alias("dice"),
        best_match["passage"].alias("passage"),
        sort_array(array_distinct(coalesce("matches.licence", array()))).alias(
            "licenses"
        ),
    )


def _prepare_template(licence: str, template_text: str, min_dice: float) -> dict:
    """Compute a template's bigrams and the minimum and maximum bigram count of a matching passage."""
    words = re.findall(r"[^\W_]+", template_text.lower().replace("licenc", "licens"))
    bigrams = sorted({f"{first} {second}" for first, second in zip(words, words[1:])})
    if not bigrams:
        raise ValueError(f"A template of {licence} has fewer than two words.")
    threshold = Fraction(str(min_dice))
    ratio = threshold / (2 - threshold)
    bounds = {
        "fewest": math.ceil(len(bigrams) * ratio),
        "most": math.floor(len(bigrams) / ratio),
    }
    return {"licence": licence, "bigrams": bigrams, **bounds}


def _select_prefilter_words(template: dict) -> list[str]:
    """Select the longest words until too few bigrams remain for a match without any of them."""
    selected, uncovered = [], [bigram.split() for bigram in template["bigrams"]]
    while len(uncovered) >= template["fewest"]:
        selected.append(max((word for pair in uncovered for word in pair), key=len))
        uncovered = [pair for pair in uncovered if selected[-1] not in pair]
    return selected


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _extract_words(text: Column) -> Column:
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_distinct(
        transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
    )


def _best_template_match(
    templates: Column, passage: Column, passage_size: Column, shared_bigrams: Column
) -> Column:
    """Return the best match as a struct that sorts best first, or null if no size bounds are met."""

    def within_size_bounds(template: Column) -> Column:
        return (size(shared_bigrams) >= template["fewest"]) & (
            passage_size <= template["most"]
        )

    def score_template(template: Column) -> Column:
        template_size = size(template["bigrams"])
        return _evaluate_once(
            2
            * size(array_intersect(shared_bigrams, template["bigrams"]))
            / (passage_size + template_size),
            lambda dice: build_struct(
                distance=1 - dice,
                brevity=-template_size,
                licence=template["licence"],
                dice=dice,
                passage=passage,
            ),
        )

    return array_min(transform(F.filter(templates, within_size_bounds), score_template))
