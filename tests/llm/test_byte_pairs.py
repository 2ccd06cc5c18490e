"""Test chunked BPE encoding against tiktoken, and the round trip back to bytes."""

import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from feedmill.llm import queries
from feedmill.llm.byte_pairs import decode, encode
from feedmill.llm.corpus import get_tokenizer_path
from feedmill.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.support import corpus, make_edge_case_rows
from tests.support import assert_rows_equal, make_df

FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "e",
    " ",
    "   ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    " ",
]
FRAGMENTS += [
    "word",
    "Über",
    "12",
    "½",
    "?!",
    "漢字",
    "🙂",
    "é",
    "<|endoftext|>",
    "a" * 70,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def in_one_go():
    lines = Path(get_tokenizer_path(queries.RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.mark.parametrize("chunking", [(8, 8), (37, 16), ()])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, in_one_go, chunking
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [" " * 500 + "x", "ab" * 3000, "'" * 99 + "ll", "é" * 40_000]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = decode(encode(corpus(spark, rows), vocabulary, *chunking), vocabulary)
    assert_rows_equal(
        result_df,
        [
            (doc_id, in_one_go(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_encoding_matches_tiktoken_across_unicode_scripts(vocabulary, in_one_go):
    chars = map(chr, [*range(0x3100), *range(0x3100, 0x20000, 7)])
    assigned_chars = [
        char for char in chars if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    text = "".join(f"a{char}'s {char}{char}\n\n{char}1" for char in assigned_chars)
    token_ids = vocabulary.encode(pa.array(regex.findall(SPLIT_PATTERN, text)))
    assert token_ids.flatten().to_pylist() == in_one_go(text)


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark):
    byte_vocabulary = Vocabulary(
        {bytes([value]): value for value in range(256)} | {b"ab": 300}
    )
    encoded_df = make_df(
        spark, "doc_id int, ids array<int>", [(1, [300, 0xC3]), (2, None), (3, [])]
    )
    assert_rows_equal(
        decode(encoded_df, byte_vocabulary).drop("ids"),
        [(1, b"ab\xc3"), (2, b""), (3, b"")],
    )
    for unknown_id in (299, 301):
        with pytest.raises(IndexError):
            byte_vocabulary.decode(pa.array([[unknown_id]]))


def test_encode_rejects_insufficient_overlap(spark, vocabulary):
    with pytest.raises(ValueError, match="overlap"):
        encode(corpus(spark, []), vocabulary, overlap_chars=4)


def test_token_round_trip_matches_tiktoken_on_sample_corpus(
    spark, sample_dir, sample_docs, in_one_go
):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = in_one_go(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        return doc_id, len(token_ids), *digests

    assert_rows_equal(
        queries.token_round_trip(spark, sample_dir),
        [make_expected_row(*doc) for doc in sample_docs],
    )
