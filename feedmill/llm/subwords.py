"""Subword tokenization from a byte-level ``tokenizers`` file, encoding each distinct word once."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedmill.llm.blocks import (
    unpack_binary_array,
    concat_lists,
    build_list_array,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 512
# A single leading space with no other whitespace.
_PLAIN_WORD_PATTERN = r"\A [^\p{Z}\p{Cc}]+\z"


class SubwordTokenizer:
    """A byte-level BPE tokenizer for Spark tasks. The tokenizer file is only needed on the driver.

    Special token strings are encoded as ordinary text, so a document cannot inject a separator.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                config[step] for step in ("normalizer", "truncation", "padding")
            )
            and all(token["special"] for token in config["added_tokens"])
        )
        if not is_supported:
            raise ValueError(f"{path} is not a plain byte-level tokenizer.")
        vocabulary = config["model"]["vocab"]
        tokens = sorted(vocabulary, key=vocabulary.get)
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.array([len(token) for token in tokens], np.int32)
        # Cache only the words from the most recent call to bound memory usage.
        self._recent_words = pa.array([], pa.large_string())
        self._recent_ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text.

        A space adjacent to a visible ASCII character always starts a new token, so texts are split
        at those positions into words, most of which are duplicates.
        """
        data, offsets = unpack_binary_array(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        cache_indices = (
            pc.index_in(words.dictionary, self._recent_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new_ids = self._encode_words(words.dictionary.filter(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._recent_ids) + np.arange(
            len(new_ids)
        )
        self._recent_words = words.dictionary
        self._recent_ids = pa.concat_arrays([self._recent_ids, new_ids]).take(
            cache_indices
        )
        return concat_lists(
            self._recent_ids.take(words.indices), np.searchsorted(word_offsets, offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word. Plain words are concatenated for faster encoding."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(is_plain, kind="stable")
        words, is_plain = words.take(order), is_plain[order]

        def encode_chunk(start: int) -> list[int]:
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            inputs = ["".join(chunk)] if is_plain[start] else chunk
            options = {"is_pretokenized": True, "add_special_tokens": False}
            return self._tokenizer.encode_batch_fast([inputs], **options)[0].ids

        encoded_chunks = map(encode_chunk, range(0, len(words), _WORDS_PER_CALL))
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), unpack_binary_array(words)[1]
        )
        return build_list_array(ids, offsets).take(np.argsort(order))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }
