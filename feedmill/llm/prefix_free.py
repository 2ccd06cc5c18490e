"""Suffix sorting for one bucket of repetitive text using prefix-free parsing.

The method is from Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling
hash marks trigger strings, and a phrase runs from one trigger to the end of the next. No phrase
suffix longer than a trigger can then be a proper prefix of another. Text suffixes can therefore be
sorted by the remainder of their phrase, with ties broken by the phrases that follow. Only the
distinct phrases and the short phrase sequence need sorting, however repetitive the text is.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedmill.llm.blocks import lengths_to_offsets, rolling_hashes, find_run_starts

# A window of _TRIGGER_BYTES bytes is a trigger if the top _TRIGGER_BITS bits of its hash are zero.
_TRIGGER_BYTES = 6
_TRIGGER_BITS = 5
_PAIRS_PER_COMPARISON = 4096


class PrefixFreeParse(NamedTuple):
    """Texts encoded as a sequence of phrases, with one entry per phrase occurrence."""

    starts: np.ndarray
    phrase_ids: np.ndarray
    # Index of each text's first entry, followed by the total number of entries.
    bounds: np.ndarray
    dictionary: list[bytes]


class SuffixOrder(NamedTuple):
    """Suffixes in sorted order. The head of a suffix is the part within its first phrase."""

    positions: np.ndarray
    head_ranks: np.ndarray
    # Start offset of the phrase after the head, or the end of the text if there is none.
    tail_starts: np.ndarray


def parse_texts(data: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
    """Build the prefix-free parse of the non-empty texts in ``data``, delimited by ``offsets``."""
    hashes = rolling_hashes(data, _TRIGGER_BYTES)
    triggers = np.flatnonzero(hashes >> np.uint64(64 - _TRIGGER_BITS) == 0)
    text_ends = offsets[np.searchsorted(offsets, triggers, "right")]
    starts = np.union1d(offsets[:-1], triggers[triggers + _TRIGGER_BYTES <= text_ends])
    first_entries = np.searchsorted(starts, offsets)
    ends = np.append(starts[1:], 0) + _TRIGGER_BYTES
    ends[first_entries[1:] - 1] = offsets[1:]

    raw_bytes, phrase_to_id = data.tobytes(), {}
    spans = zip(starts.tolist(), ends.tolist())
    phrase_ids = [
        phrase_to_id.setdefault(raw_bytes[start:end], len(phrase_to_id))
        for start, end in spans
    ]
    return PrefixFreeParse(
        starts, np.array(phrase_ids), first_entries, list(phrase_to_id)
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of the strings delimited by ``offsets``, by prefix doubling.

    Ranks start at 1. Suffixes do not cross string boundaries, and those with the same first
    ``depth`` symbols share a rank.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    bits_per_symbol = (int(symbols.max()) + 1).bit_length()
    prefix_length = min(63 // bits_per_symbol, depth)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    sort_keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        sort_keys <<= bits_per_symbol
        sort_keys |= padded[step : step + size] * (suffix_lengths > step)

    ranks = np.ones(size, np.int64)
    tied = np.arange(size)
    while True:
        order = np.argsort(sort_keys)
        tied = tied[order]
        old_starts = find_run_starts(ranks[tied])
        new_starts = find_run_starts(sort_keys[order])
        group_sizes = np.diff(new_starts, append=len(tied))
        old_start_by_suffix = np.repeat(
            old_starts, np.diff(old_starts, append=len(tied))
        )
        ranks[tied] += np.repeat(new_starts, group_sizes) - old_start_by_suffix
        tied = tied[
            np.repeat(group_sizes > 1, group_sizes)
            & (suffix_lengths[tied] >= prefix_length)
        ]
        step = min(prefix_length, depth - prefix_length)
        if not step or not len(tied):
            return ranks
        next_ranks = ranks.take(tied + step, mode="clip") * (
            suffix_lengths[tied] > step
        )
        sort_keys = ranks[tied] << 32 | next_ranks
        prefix_length = prefix_length + step


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, depth: int
) -> SuffixOrder:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes."""
    parse = parse_texts(data, offsets)
    phrase_offsets = lengths_to_offsets([len(phrase) for phrase in parse.dictionary])
    dictionary = np.frombuffer(b"".join(parse.dictionary), np.uint8)
    dictionary_ranks = suffix_ranks(dictionary, phrase_offsets, depth)
    phrase_starts = phrase_offsets[parse.phrase_ids]
    parse_ranks = suffix_ranks(dictionary_ranks[phrase_starts], parse.bounds, depth)

    tail_ranks = np.append(parse_ranks[1:], 0)
    tail_ranks[parse.bounds[1:] - 1] = 0
    tail_starts = np.append(parse.starts[1:], len(data))
    entry_indices = np.repeat(np.arange(len(parse.starts)), tail_starts - parse.starts)[
        positions
    ]
    head_ranks = dictionary_ranks[
        (phrase_starts - parse.starts)[entry_indices] + positions
    ]
    order = np.argsort(head_ranks << 32 | tail_ranks[entry_indices])
    return SuffixOrder(
        positions[order], head_ranks[order], tail_starts[entry_indices[order]]
    )


def find_repeated_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of ``length`` bytes starts.

    Suffixes with a common prefix are adjacent in sorted order, so only adjacent pairs are compared.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    suffixes = sort_suffixes(
        data, offsets, np.flatnonzero(suffix_lengths >= length), length
    )
    candidates = np.flatnonzero(suffixes.head_ranks[1:] == suffixes.head_ranks[:-1])
    tail_starts = suffixes.tail_starts
    # A head ends with the trigger that starts its tail, so equal heads imply those bytes match.
    tail_lcp = _common_prefix_lengths(
        data, tail_starts[candidates], tail_starts[candidates + 1], length
    ).clip(_TRIGGER_BYTES)
    matches = candidates[
        tail_starts[candidates] - suffixes.positions[candidates] + tail_lcp >= length
    ]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes.positions[matches]] = is_repeated[
        suffixes.positions[matches + 1]
    ] = True
    return is_repeated


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length per pair of positions, up to ``max_length``."""
    unique_pairs, inverse_indices = np.unique(left << 32 | right, return_inverse=True)
    windows = sliding_window_view(
        np.append(data, np.zeros(max_length + 1, np.uint8)), max_length + 1
    )
    lcp = np.empty(len(unique_pairs), np.int64)
    for start in range(0, len(unique_pairs), _PAIRS_PER_COMPARISON):
        chunk = slice(start, start + _PAIRS_PER_COMPARISON)
        mismatches = (
            windows[unique_pairs[chunk] >> 32]
            != windows[unique_pairs[chunk] & 0xFFFFFFFF]
        )
        mismatches[:, max_length] = True
        lcp[chunk] = mismatches.argmax(axis=1)
    return lcp[inverse_indices]
