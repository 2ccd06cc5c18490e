"""Tests for sequence packing: parity with a sequential reference and token ID round trips."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from feedmill.llm import queries
from feedmill.llm.corpus import get_tokenizer_path
from feedmill.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_to_sequences,
)
from feedmill.llm.packing_plan import plan_packing
from feedmill.llm.subwords import SubwordTokenizer
from feedmill.running import DataError
from tests.llm.support import corpus, make_edge_case_rows
from tests.llm.test_byte_pairs import FRAGMENTS
from tests.support import assert_rows_equal, make_df, collect_rows


def compute_reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted bin loads after pairing large items and packing the rest best-fit decreasing."""
    descending = sorted(lengths, reverse=True)
    large = [length for length in descending if 3 * length > capacity]
    loads = []
    small = descending[len(large) :]
    while large:
        loads.append(large.pop(0))
        if paired_length := next(
            (length for length in large if loads[-1] + length <= capacity), None
        ):
            large.remove(paired_length)
            loads[-1] += paired_length
    for length in small:
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def validate_and_get_bin_loads(assignments) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def compute_expected_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append((doc_id, chunk_index, start, end - start, ids[start:end]))
    return chunks


@pytest.mark.parametrize("capacity", [1, 2, 3, 12, 100])
def test_plan_matches_sequential_bin_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        candidate_lengths = [
            rng.randint(1, capacity) for _ in range(rng.randint(1, 30))
        ]
        lengths = rng.choices(candidate_lengths, k=rng.randint(0, 150))
        assignments = [
            (
                run.first_bin + n // run.per_bin,
                run.first_offset + n % run.per_bin * run[0],
                run[0],
            )
            for run in plan_packing(Counter(lengths), capacity)
            for n in range(run.item_count)
        ]
        assert Counter(length for _, _, length in assignments) == Counter(lengths)
        assert validate_and_get_bin_loads(assignments) == compute_reference_bin_loads(
            lengths, capacity
        )


def test_plan_stays_small_for_trillions_of_items():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**10) + 1 for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    assert sum(run.item_count for run in plan) == sum(counts.values())
    assert len(plan) < 10 * 2048


def test_packs_each_chunk_exactly_once_for_edge_cases(spark):
    rng = random.Random(2)
    tokenizer = SubwordTokenizer(get_tokenizer_path(queries.TOKENIZER_FILE))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [" a" * count for count in (63, 64, 127, 128)] + ["tie"] * 200
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assignments = assign_to_sequences(
        tokenize_into_pieces(corpus(spark, rows), tokenizer, 64), 64
    )
    chunks = assignments.collect()
    expected = compute_expected_chunks(rows, 64)
    assert_rows_equal([chunk[:5] for chunk in chunks], expected)
    loads = validate_and_get_bin_loads(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert loads == compute_reference_bin_loads([chunk[3] for chunk in expected], 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(assignments).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[chunk.offset :][: chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_rejects_invalid_lengths_and_unsupported_tokenizers(spark):
    with pytest.raises(DataError, match="3 pieces"):
        assign_to_sequences(make_df(spark, "length int", zip([None, 0, 5, 11])), 10)
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    layout = collect_rows(queries.packing_layout(spark, sample_dir))
    expected = [
        (*chunk, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *chunk, ids in compute_expected_chunks(sample_docs, 2048)
    ]
    assert_rows_equal([row[:5] for row in layout], expected)
    loads = validate_and_get_bin_loads((row[5], row[6], row[3]) for row in layout)
    assert max(loads) == 2048 and sum(loads) > 0.99 * 2048 * len(loads)
