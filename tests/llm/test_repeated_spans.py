"""Tests for suffix sorting and repeated span removal, checked against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedmill.llm import queries
from feedmill.llm.blocks import lengths_to_offsets
from feedmill.llm.prefix_free import parse_texts, find_repeated_starts, sort_suffixes
from feedmill.llm.repeated_spans import (
    _iter_segments,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_rows


def find_spans_brute_force(rows, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    results = []
    for (doc_id, _), text, hashes in zip(rows, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, retained_bytes))
    return results


def assert_matches_brute_force(spark, rows, window: int, **options) -> None:
    result_rows = collect_rows(
        find_repeated_spans(corpus(spark, rows), window, **options)
    )
    actual = [
        (*row[:2], list(map(tuple, row[2])), bytes(row[3])) for row in result_rows
    ]
    assert_rows_equal(actual, find_spans_brute_force(rows, window))


def generate_mutated_excerpts(rng: random.Random, min_length: int) -> list[bytes]:
    alphabet = rng.choice([b"a", b"ab", b"abc\0\xff", bytes(range(256))])
    original = bytes(rng.choices(alphabet, k=300))
    texts = []
    for _ in range(rng.randint(1, 6)):
        text = bytearray(
            original[rng.randint(0, 200) :][: rng.randint(min_length, 300)]
        )
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(alphabet)
        texts.append(bytes(text))
    return texts


@pytest.mark.parametrize("depth", [1, 3, 7, 8, 20, 60])
def test_prefix_free_suffix_sort_matches_brute_force(depth):
    rng = random.Random(depth)
    for _ in range(40):
        texts = generate_mutated_excerpts(rng, depth)
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets(list(map(len, texts)))
        prefixes = [text[i : i + depth] for text in texts for i in range(len(text))]
        order = sort_suffixes(data, offsets, np.arange(len(data)), depth)
        assert [prefixes[position] for position in order.positions] == sorted(prefixes)
        counts = Counter(prefixes)
        expected = [len(prefix) == depth and counts[prefix] > 1 for prefix in prefixes]
        assert find_repeated_starts(data, offsets, depth).tolist() == expected


def test_repetitive_text_produces_small_dictionary():
    text = (generate_text(1, 400) * 50).encode()
    parse = parse_texts(np.frombuffer(text, np.uint8), lengths_to_offsets([len(text)]))
    assert sum(map(len, parse.dictionary)) < len(text) / 30


def test_repeated_phrase_produces_few_short_segments():
    texts = [b"Over and over. " * count for count in range(60, 400)]
    segments = {
        text[start:end]
        for text in texts
        for start, end, *_ in _iter_segments(text, 400, 134)
    }
    assert len(segments) < 40 and max(map(len, segments)) < 700


def test_removes_minimum_length_repeats_and_preserves_edge_case_rows(spark):
    passage = generate_text(1, 200)[:400]
    short_passage = generate_text(2, 200)[:399]
    texts = [f"<{passage}>", f"[{passage}]", f"<{short_passage}>", f"[{short_passage}]"]
    texts += [
        f"{generate_text(3, 80)}|{generate_text(4, 30)}/{generate_text(3, 80)}",
        "x" * 400,
        "y" * 401,
        "né " * 30_000,
    ]
    # A string split across adjacent rows must not count as another occurrence.
    texts += [
        generate_text(5, 100),
        generate_text(5, 100)[:300],
        generate_text(5, 100)[300:],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 400)


def test_splits_frequent_passage_into_small_buckets(spark, without_broadcasts):
    rng = random.Random(7)
    passage = generate_text(6, 14)
    texts = [
        f"{generate_text(n, 9)} {passage[rng.randint(0, 30) :]} {generate_text(-n, 7)}"
        for n in range(200)
    ]
    texts += ["".join(rng.choices(["ab", "aab"], k=50)) for _ in range(30)] + [
        passage
    ] * 300
    assert_matches_brute_force(spark, list(enumerate(texts)), 36, bucket_bytes=600)


def test_span_removal_produces_valid_utf8_and_preserves_schema(spark):
    passage = generate_text(8, 100)
    # The two accented letters share their first UTF-8 byte, so the repeated span includes it.
    rows = [
        (1, f"one:{passage}é!", 0),
        (2, f"two;{passage}è?", 0),
        (3, f"{passage}\n", 0),
    ]
    rows += [(4, None, None), (5, "", 7), (None, "short", 5), (None, "short", 5)]
    docs = corpus(spark, rows, ", n_chars bigint")
    result = remove_repeated_spans(docs)
    assert result.dtypes == docs.dtypes
    expected = [(1, "one:!", 5), (2, "two;?", 5), *rows[3:]]
    assert_rows_equal(result.select("doc_id", "text", "n_chars"), expected)


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in find_spans_brute_force(
            sample_docs, 400
        )
    ]
    assert_rows_equal(queries.repeated_span_report(spark, sample_dir), expected)
