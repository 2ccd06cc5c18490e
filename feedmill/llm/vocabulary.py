"""A byte-level BPE vocabulary that encodes pre-tokens by merge rank and decodes IDs to bytes."""

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from feedmill.llm.blocks import (
    unpack_binary_array,
    concat_lists,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    find_run_starts,
)

# The pre-tokenization pattern used with byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKEN_REGEX = regex.compile(SPLIT_PATTERN)
_SINGLE_PRE_TOKEN_PATTERN = r"\A ?\p{L}+\z"

_NO_MERGE = 2**31 - 1
# Vectorized merging takes one pass per byte of the longest pre-token, so longer ones use a heap.
_LONG_PIECE_BYTES = 64


class Vocabulary:
    """A ranked BPE vocabulary. A token's rank is its ID, and the lowest rank is merged first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        # The index is a hash table. Missing pairs return -1, which selects the trailing sentinel.
        pairs, self._merged_ids = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()
        self._pairs = pd.Index(pairs)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __len__(self) -> int:
        return len(self._tokens)

    @property
    def starts_word(self) -> np.ndarray:
        """Boolean mask, indexed by ID, of the tokens that start with a space."""
        return (
            pc.starts_with(self._tokens, " ")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize each word and return its token IDs."""
        is_single = pc.match_substring_regex(words, _SINGLE_PRE_TOKEN_PATTERN).to_numpy(
            zero_copy_only=False
        )
        single_pieces = words.filter(is_single).cast(pa.string())
        words_to_split = words.filter(~is_single)
        split_pieces = pa.array(
            map(PRE_TOKEN_REGEX.findall, words_to_split.to_pylist()),
            pa.list_(pa.string()),
        )
        ids = self.encode(pa.concat_arrays([split_pieces.flatten(), single_pieces]))
        counts = np.append(
            split_pieces.value_lengths().to_numpy(),
            np.ones(len(single_pieces), np.int32),
        )
        inverse_order = np.argsort(np.argsort(is_single, kind="stable"))
        return concat_lists(ids, lengths_to_offsets(counts)).take(inverse_order)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs for each pre-token, encoding each distinct pre-token only once."""
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        data, offsets = unpack_binary_array(dict_array.dictionary)
        lengths = np.diff(offsets)
        vocab_ids = (
            pc.index_in(dict_array.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        is_long = (vocab_ids < 0) & (lengths > _LONG_PIECE_BYTES)
        in_short_piece = np.repeat((vocab_ids < 0) & ~is_long, lengths)
        piece_indices = np.repeat(np.arange(len(lengths)), lengths)
        ids = self._byte_ids[data]

        parts = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        parts += self._merge_side_by_side(
            piece_indices[in_short_piece], ids[in_short_piece]
        )
        for piece_index in np.flatnonzero(is_long):
            merged = self._merge_with_heap(
                ids[offsets[piece_index] : offsets[piece_index + 1]].tolist()
            )
            parts.append((np.full(len(merged), piece_index), merged))
        piece_indices, ids = map(np.concatenate, zip(*parts))
        counts = np.bincount(piece_indices, minlength=len(lengths))
        ordered_ids = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        return build_list_array(ordered_ids, lengths_to_offsets(counts)).take(
            dict_array.indices
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes. Raise ``IndexError`` for unknown IDs."""
        ids, offsets = unpack_list_array(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("Some ids are not in the vocabulary.")
        data, token_offsets = unpack_binary_array(tokens)
        buffers = [
            None,
            pa.py_buffer(token_offsets[offsets].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    def _merge_side_by_side(
        self, piece_indices: np.ndarray, ids: np.ndarray
    ) -> list[tuple]:
        """Run vectorized BPE, applying each pre-token's lowest-rank merge on every pass.

        Return (piece_indices, ids) pairs in completion order.
        """
        finished = []
        ranks = self._ranks_at(np.arange(len(ids)), piece_indices, ids)
        while len(ids):
            starts = find_run_starts(piece_indices)
            best_merges = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_merges >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished.append((piece_indices[~is_active], ids[~is_active]))

            positions = best_merges[can_merge] & 0xFFFFFFFF
            ids[positions], is_active[positions + 1] = ranks[positions], False
            positions = np.cumsum(is_active)[positions] - 1
            piece_indices = piece_indices[is_active]
            ids = ids[is_active]
            ranks = ranks[is_active]
            changed_positions = np.concatenate(
                [positions, np.maximum(positions - 1, 0)]
            )
            ranks[changed_positions] = self._ranks_at(
                changed_positions, piece_indices, ids
            )
        return finished

    def _ranks_at(
        self, positions: np.ndarray, piece_indices: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging the token at each position with the next in its pre-token."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pair_indices = self._pairs.get_indexer(
            ids[positions] << 32 | ids[next_positions]
        )
        in_same_piece = (next_positions > positions) & (
            piece_indices[next_positions] == piece_indices[positions]
        )
        return np.where(in_same_piece, self._merged_ids[pair_indices], _NO_MERGE)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged_ids.tolist()))

    def _merge_with_heap(self, byte_ids: list[int]) -> list[int]:
        # A doubly linked list with a sentinel at each end. Pairs with a negative ID have no rank.
        ids = [-1, *byte_ids, -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def get_rank(pos: int) -> int | None:
            return self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(1, len(byte_ids)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = rank, -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in ids if token_id >= 0]
