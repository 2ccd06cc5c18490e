"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from feedmill.llm import near_duplicates as module
from feedmill.llm import queries
from feedmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, make_df, collect_rows


def extract_shingles(text: str | None) -> set[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_similar_pairs(rows) -> set[tuple]:
    shingle_sets = [
        (doc_id, extract_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    pairs = combinations(shingle_sets, 2)
    overlapping = ((a, x, b, y) for (a, x), (b, y) in pairs if not x.isdisjoint(y))
    return {(a, b) for a, x, b, y in overlapping if 100 * len(x & y) >= 75 * len(x | y)}


def deduplicate_brute_force(rows) -> list[tuple]:
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in find_similar_pairs(rows):
        low, high = sorted((group_ids[a], group_ids[b]))
        group_ids = {
            doc_id: low if label == high else label
            for doc_id, label in group_ids.items()
        }
    return [
        (n, len(extract_shingles(text)), group_ids[n], group_ids[n] == n)
        for n, text in rows
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of", f"w{rng.random()}"])
    return " ".join(words)


def generate_near_duplicates(seed: int, num_texts: int) -> list[str]:
    """Generate texts by mutating earlier ones, with many pairs on each side of the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 100)]
    while len(texts) < num_texts:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(1, 5), rng))
    return texts


def test_handles_threshold_transitive_matches_short_texts_and_edge_cases(spark):
    words = generate_text(1, 44).split()
    other_words = generate_text(2, 44).split()
    texts = [
        " ".join(words),
        " ".join(words[:34]),
        " ".join(other_words),
        " ".join(other_words[:33]),
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[i : i + 104])
        for i in range(240, -1, -12)
    ]
    texts += [
        "Two Words",
        "two\t\x0bwords\n",
        "two words more",
        "ÄPFEL",
        "äPFEL",
        "two words",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = deduplicate_brute_force(rows)
    assert [row[2] for row in expected[:25]] == [0, 0, 2, 3] + [4] * 21
    assert_rows_equal(find_near_duplicates(corpus(spark, rows)), expected)


def test_finds_all_duplicates_in_skewed_buckets(spark, without_broadcasts):
    passage = generate_text(4, 90)
    texts = generate_near_duplicates(5, 200) + [
        f"{passage} {generate_text(n + 10, 8 + n % 40)}" for n in range(100)
    ]
    texts += [generate_text(6, 30)] * 150
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(corpus(spark, rows)), deduplicate_brute_force(rows)
    )


def test_prefix_filter_keeps_similar_pairs_and_ignores_shared_boilerplate(spark):
    rows = list(enumerate(generate_near_duplicates(7, 60)))
    boilerplate_rows = [
        (100 + n, f"{generate_text(8, 60)} {generate_text(n + 10, 16)}")
        for n in range(200)
    ]
    texts = make_df(spark, "node bigint, text string", rows + boilerplate_rows)
    pairs, _ = module._find_prefix_candidates(
        texts.withColumn("component", texts.node), SimilarityConfig()
    )
    candidates = {tuple(sorted(pair)) for pair in collect_rows(pairs)}
    assert candidates >= find_similar_pairs(rows) != set()
    assert max(map(max, candidates)) < 100


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(9, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs = corpus(spark, [*rows, (None, "alone")])
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(
        result.select("doc_id", "text"), [rows[1], *rows[4:], (None, "alone")]
    )


def test_default_banding_has_low_false_negative_rate():
    assert SimilarityConfig().miss_probability(0.75) < 1 / 590_000
    assert SimilarityConfig().miss_probability(0.1) > 0.999
    with pytest.raises(ValueError):
        SimilarityConfig(halves=1)


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        deduplicate_brute_force(sample_docs),
    )
