"""Test invertible fingerprints against exact set differences of paragraphs."""

import random
from collections import Counter

from pyspark.sql.functions import col, inline, lit

from feedmill.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_fingerprints,
    compute_fingerprints,
    paragraph_digests,
)
from tests.llm.support import corpus, make_edge_case_rows, get_physical_plan
from tests.support import collect_rows


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def compared(spark, pairs):
    docs_df = corpus(spark, [(None, *pair) for pair in pairs], ", newer string")
    return docs_df.select(compute_fingerprints("text", "newer").alias("result")).select(
        col("result.fingerprint").alias("original"), inline("result.versions")
    )


def count_paragraphs(text: str | None) -> Counter:
    paragraphs = (tuple(line.split()) for line in (text or "").encode().splitlines())
    return Counter(filter(None, paragraphs))


def compute_hex_digests(text: str | None) -> set[str]:
    return {f"{digest:016x}" for digest in paragraph_digests((text or "").encode())}


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(3)
    texts = [
        make_paragraphs(rng.choices(range(60), k=rng.randint(0, 80)))
        for _ in range(200)
    ]
    texts += [text for _, text in make_edge_case_rows()]
    pairs = list(zip(texts, texts[1:]))
    result_df = compared(spark, pairs)
    assert "Exchange" not in get_physical_plan(result_df)
    for (old, new), row in zip(pairs, result_df.collect(), strict=True):
        assert row.removed == sorted(
            compute_hex_digests(old) - compute_hex_digests(new)
        )
        assert row.added == sorted(compute_hex_digests(new) - compute_hex_digests(old))
        intersection = count_paragraphs(old) & count_paragraphs(new)
        union = count_paragraphs(old) | count_paragraphs(new)
        assert row.likeness == (intersection.total() / union.total() if union else 1)
        assert (row.original == row.fingerprint) == (
            count_paragraphs(old) == count_paragraphs(new)
        )


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(20_000))
    small_diff, large_diff = compared(
        spark, [(long_text, make_paragraphs(range(2, 20_001))), (long_text, "other")]
    ).collect()
    assert (len(small_diff.removed), len(small_diff.added), small_diff.cells) == (
        2,
        1,
        3 * DEFAULT_SKETCH_WIDTH,
    )
    assert len(large_diff.removed) == 20_000 and 20_000 < large_diff.cells < 60_000
    assert len(large_diff.original) == len(large_diff.fingerprint)


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs = [
        ("a\nb\nb", " b \r\n\na\nc"),
        (None, " \n"),
        (make_paragraphs(range(99)), ""),
    ]
    fingerprints_df = compared(spark, pairs)
    comparisons_df = fingerprints_df.select(
        compare_fingerprints(col("original"), col("fingerprint"))["likeness"],
        compare_fingerprints(col("original"), lit(None).cast("string")),
    )
    assert collect_rows(comparisons_df) == [(0.5, None), (1.0, None), (None, None)]
