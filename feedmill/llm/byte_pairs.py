"""Byte-level BPE encoding and decoding, with long texts encoded in overlapping chunks.

A regex splits each text into pre-tokens, which are encoded independently. Long texts are split
into chunks that are pre-tokenized by separate tasks. A chunk may start inside a pre-token, so it
overlaps the previous chunk. Their matches are identical from the first boundary they share, the
sync point (column ``seam``). The segments between sync points (column ``stretch``) are then encoded
in parallel and concatenated. If a pre-token spans an entire overlap, there is no sync point and
both chunks belong to the same segment.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from feedmill.llm.blocks import (
    concat_lists,
    lengths_to_offsets,
    split_batches_by_size,
    split_text_batches,
)
from feedmill.llm.corpus import select_keyed_texts
from feedmill.llm.vocabulary import PRE_TOKEN_REGEX, Vocabulary

# Splitting a text only affects pre-token boundaries less than this many characters from the split.
_BOUNDARY_MARGIN = 4

_INT_LIST_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 2**16,
    overlap_chars: int = 64,
) -> DataFrame:
    """Encode texts as token ids, returning one (doc_id, ids) row per input row.

    Empty texts produce no ids, and special-token strings are treated as ordinary text. The result
    matches encoding each text in a single pass, regardless of chunk size.
    """
    if not 2 * _BOUNDARY_MARGIN <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"The overlap must lie between {2 * _BOUNDARY_MARGIN} characters and a chunk."
        )
    texts = select_keyed_texts(docs)
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    is_single_chunk = octet_length("text") <= chunk_chars + overlap_chars
    encoded_short_docs = texts.filter(is_single_chunk).mapInArrow(
        partial(_encode_single_chunks, vocabulary=vocabulary),
        f"{key_ddl}, ids array<int>",
    )

    chunk_options = {"step": chunk_chars, "overlap": overlap_chars}
    chunks = (
        texts.filter(~is_single_chunk)
        .mapInArrow(
            partial(_split_into_chunks, **chunk_options),
            f"{key_ddl}, chunk int, text string",
        )
        .groupBy("key", "chunk", "text")
        .agg(count("*").cast("int").alias("copies"))
    )
    boundaries_ddl = "lengths array<int>, head array<int>, tail array<int>"
    pre_tokenized = chunks.mapInArrow(
        partial(_pre_tokenize_chunks, **chunk_options),
        f"{chunks.schema.toDDL()}, {boundaries_ddl}",
    )
    encoded_segments = _build_aligned_segments(
        pre_tokenized, **chunk_options
    ).mapInArrow(
        partial(_encode_segments, vocabulary=vocabulary),
        f"{key_ddl}, copies int, stretch bigint, ids array<int>",
    )
    ordered_ids = sort_array(collect_list(struct("stretch", "ids")))["ids"]
    encoded_long_docs = (
        encoded_segments.groupBy("key", "copies")
        .agg(flatten(ordered_ids).alias("ids"))
        .select(explode(array_repeat("key", "copies")).alias("key"), "ids")
    )
    return encoded_short_docs.unionByName(encoded_long_docs).select("key.doc_id", "ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning one (doc_id, ids, decoded) row per (doc_id, ids) input row.

    ``decoded`` is binary because a partial id sequence may end inside a multi-byte character. Null
    ids decode to empty bytes, and an out-of-vocabulary id raises an error.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(
            batches, lambda batch: batch["ids"].value_lengths(), 2**20
        ):
            yield block.append_column("decoded", vocabulary.decode(block["ids"]))

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    ids_df = encoded.select("doc_id", ids)
    return ids_df.mapInArrow(decode_batches, f"{ids_df.schema.toDDL()}, decoded binary")


def _build_aligned_segments(chunks: DataFrame, step: int, overlap: int) -> DataFrame:
    """Find the sync points and group the chunk slices between them into segments."""
    doc_window = Window.partitionBy("key").orderBy("chunk")
    first_shared_boundary = array_min(
        array_intersect("head", lag("tail").over(doc_window))
    )
    sync_point = when(col("chunk") == 0, 0).otherwise(first_shared_boundary)
    part = struct("chunk", "begin", "end", "text", "lengths")
    return (
        chunks.withColumn("seam", sync_point)
        .withColumn("begin", coalesce("seam", lit(overlap - _BOUNDARY_MARGIN)))
        .withColumns(
            {
                "end": coalesce(lead("begin").over(doc_window) + step, length("text")),
                "stretch": count("seam").over(doc_window),
            }
        )
        .repartition("key", "stretch")
        .groupBy("key", "copies", "stretch")
        .agg(
            sort_array(collect_list(part)).alias("parts"),
            F.sum(octet_length("text")).alias("size"),
        )
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches):
        row_indices, chunk_indices, chunks = zip(
            *(
                (row_index, start // step, text[start : start + step + overlap])
                for row_index, text in enumerate(block["text"].to_pylist())
                for start in range(0, max(len(text) - overlap, 1), step)
            )
        )
        yield pa.record_batch(
            {
                "key": block["key"].take(pa.array(row_indices)),
                "chunk": pa.array(chunk_indices, pa.int32()),
                "text": pa.array(chunks),
            }
        )


def _pre_tokenize_chunks(
    batches: Iterable[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Append the pre-token lengths and their start offsets within the head and tail overlaps."""
    for block in split_text_batches(batches):
        lengths, heads, tails = [], [], []
        for text in block["text"].to_pylist():
            lengths.append(list(map(len, PRE_TOKEN_REGEX.findall(text))))
            starts = lengths_to_offsets(lengths[-1])[:-1]
            heads.append(starts[starts < overlap].tolist())
            in_tail = (starts >= step) & (starts < step + overlap - _BOUNDARY_MARGIN)
            tails.append((starts[in_tail] - step).tolist())
        for name, values in {"lengths": lengths, "head": heads, "tail": tails}.items():
            block = block.append_column(name, pa.array(values, _INT_LIST_TYPE))
        yield block


def _merge_pre_tokens(parts: list[dict]) -> list[str]:
    text_slices, boundaries, position = [], [], 0
    for part in parts:
        begin = part["begin"]
        end = part["end"]
        starts = lengths_to_offsets(part["lengths"])
        boundaries += (
            starts[(starts >= begin) & (starts < end)] - begin + position
        ).tolist()
        text_slices.append(part["text"][begin:end])
        position += end - begin
    text = "".join(text_slices)
    return [
        text[start:stop] for start, stop in zip(boundaries, [*boundaries[1:], position])
    ]


def _encode_segments(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for block in split_batches_by_size(batches, lambda batch: batch["size"], 2**22):
        ids = _encode_pre_tokens(
            map(_merge_pre_tokens, block["parts"].to_pylist()), vocabulary
        )
        yield block.drop_columns(["parts", "size"]).append_column("ids", ids)


def _encode_single_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches):
        ids = _encode_pre_tokens(
            map(PRE_TOKEN_REGEX.findall, block["text"].to_pylist()), vocabulary
        )
        yield pa.record_batch({"key": block["key"], "ids": ids})


def _encode_pre_tokens(
    pre_token_lists: Iterable[list[str]], vocabulary: Vocabulary
) -> pa.ListArray:
    arrays = [pa.array(pre_tokens, pa.string()) for pre_tokens in pre_token_lists]
    offsets = lengths_to_offsets(list(map(len, arrays)))
    return concat_lists(vocabulary.encode(pa.concat_arrays(arrays)), offsets)
