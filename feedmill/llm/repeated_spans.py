"""Exact substring deduplication of a corpus using a distributed suffix array.

A window is a substring of ``min_bytes`` bytes, and its anchor (minimizer) is the minimum hash of
its shorter substrings. Equal windows have equal anchors, so the anchors partition the corpus's
suffix array into buckets that can be sorted independently. Adjacent windows usually share an anchor
and are shuffled together as one text segment.

1. Segments are counted by digest, without their text. Buckets with one suffix per string need no
   sorting, and identical segments are deduplicated within each bucket.
2. Oversized buckets are repartitioned using longer anchors. The final anchor is the window itself,
   so even a passage that appears in every document ends up in small buckets.
3. Each bucket is highly repetitive and is sorted using prefix-free parsing. Comparing adjacent
   suffixes in sorted order identifies the repeated windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from feedmill.llm.blocks import (
    lengths_to_offsets,
    rolling_hashes,
    find_run_starts,
    split_text_batches,
)
from feedmill.llm.corpus import pack_row_struct, select_keyed_texts, row_key, whole_text
from feedmill.llm.prefix_free import find_repeated_starts
from feedmill.operators.columns import has_column, union_by_name
from feedmill.operators.joins import salted_lookup_join
from feedmill.running import cleanup_shuffle_files, pinned, pinned_with, release

# Long texts are hashed in chunks of this many windows to bound task memory.
_WINDOWS_PER_CHUNK = 2**16
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SPAN_REMOVAL_SCHEMA = "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_pieces array<binary>"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 2**19
) -> DataFrame:
    """Find repeated substrings and return (doc_id, n_bytes, spans, kept) for each input row.

    A byte of the UTF-8 encoded text is removed if it lies in a substring of ``min_bytes`` bytes
    that also occurs elsewhere, in the same text or another. All occurrences are removed, including
    both copies of a duplicate row. ``spans`` holds the maximal removed ranges as byte offsets, and
    ``kept`` holds the remaining bytes. Texts shorter than ``min_bytes`` are unchanged.
    ``bucket_bytes`` limits how much text is sorted at once and does not affect the result.
    """
    texts_df = select_keyed_texts(docs)
    deduped_df = _remove_spans(texts_df, _find_spans(texts_df, min_bytes, bucket_bytes))
    kept_bytes = array_join(col("kept_pieces").cast("array<string>"), "").cast("binary")
    return deduped_df.select("key.doc_id", "n_bytes", "spans", kept_bytes.alias("kept"))


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove the spans identified by ``find_repeated_spans`` from each document.

    Spans are expanded to character boundaries, and documents left with only whitespace after
    removal are dropped. ``n_chars``, if present, is updated for modified texts. Other rows are
    unchanged.
    """
    packed_df = pack_row_struct(docs, key=row_key(), text=whole_text())
    # Avoid shuffling the text twice: the copy in the struct only records whether it was null.
    row_without_text = col("row").withField(
        "text", when(col("row.text").isNotNull(), "")
    )
    spans_df = _find_spans(select_keyed_texts(docs), min_bytes, bucket_bytes)
    deduped_df = _remove_spans(
        packed_df.withColumn("row", row_without_text), spans_df, whole_characters=True
    )

    is_modified = F.size("spans") > 0
    text = col("text")
    row = col("row").withField("text", concat("row.text", text))
    if has_column(docs, "n_chars"):
        length = F.length(text).try_cast(docs.select("n_chars").schema[0].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.withColumn(
            "text", array_join(col("kept_pieces").cast("array<string>"), "")
        )
        .filter(~is_modified | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_spans(texts_df: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Materialize (key, found) rows with the possibly overlapping byte ranges to remove."""
    if window < 1:
        raise ValueError("min_bytes must be at least 1.")
    pieces_df = texts_df.select(
        "key", lit(0).cast("bigint").alias("origin"), _as_bytes("text")
    )
    span_dfs, unsorted_dfs, temp_dfs = [], [], []
    for anchor_bytes in sorted({window // 3 + 1, window - window // 12, window}):
        segments_df = _find_candidate_segments(pieces_df, window, anchor_bytes)
        span_dfs.append(
            segments_df.filter(col("copies") > 1).select("key", "start", "end")
        )
        is_oversized = (col("bucket_bytes") > bucket_bytes) & lit(anchor_bytes < window)
        to_sort_df, metrics = pinned_with(
            _attach_segment_text(segments_df.filter("contested"), pieces_df),
            crowded=count_if(is_oversized),
        )
        cleanup_shuffle_files(texts_df.sparkSession)
        temp_dfs += [segments_df, to_sort_df]
        unsorted_dfs.append(
            to_sort_df.filter(~is_oversized).select("anchor", "key", "origin", "text")
        )
        if not metrics["crowded"]:
            break
        pieces_df = to_sort_df.filter(is_oversized).select("key", "origin", "text")

    buckets_df = (
        union_by_name(unsorted_dfs).repartition("anchor").sortWithinPartitions("anchor")
    )
    search_fn = partial(_search_buckets, window=window, block_bytes=bucket_bytes // 4)
    span_dfs.append(buckets_df.mapInArrow(search_fn, span_dfs[0].schema))
    ranges = collect_set(struct("start", "end")).alias("found")
    result_df = pinned(union_by_name(span_dfs).groupBy("key").agg(ranges))
    release(*temp_dfs)
    cleanup_shuffle_files(texts_df.sparkSession)
    return result_df


def _as_bytes(col_name: str) -> Column:
    return col(col_name).cast("binary").alias(col_name)


def _find_candidate_segments(
    pieces_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Materialize the segments that may contain a repeated window.

    ``copies`` counts a segment's identical occurrences. ``contested`` flags one occurrence of each
    segment in a bucket that needs sorting, and ``bucket_bytes`` is their total size in that bucket.
    """
    schema = (
        f"key {pieces_df.schema['key'].dataType.simpleString()}, origin bigint, start bigint,"
        " end bigint, anchor bigint, digest bigint, periodic boolean"
    )
    split_fn = partial(_split_pieces, window=window, anchor_bytes=anchor_bytes)
    segments_df = pinned(pieces_df.mapInArrow(split_fn, schema))
    occurrence_hash = xxhash64("key", "start")
    salt_cols = ["key", "start"]

    candidate_count = F.sum(1 + col("periodic").cast("int")).alias("rivals")
    shared_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(candidate_count)
        .filter(col("rivals") > 1)
        .select("anchor")
    )
    matched_df = pinned(
        salted_lookup_join(
            segments_df, shared_anchors_df, ["anchor"], salt_cols, "left_semi"
        )
    )
    release(segments_df)

    distinct_df = pinned(
        matched_df.groupBy("anchor", "digest", "periodic").agg(
            count("*").alias("copies"),
            F.min(occurrence_hash).alias("chosen"),
            F.max(col("end") - col("start")).alias("size"),
        )
    )
    buckets_df = (
        distinct_df.groupBy("anchor")
        .agg(
            candidate_count,
            F.min("copies").alias("rarest"),
            F.sum("size").alias("bucket_bytes"),
        )
        .filter((col("rivals") > 1) & (col("rarest") == 1))
        .select("anchor", "bucket_bytes")
    )
    stats_df = salted_lookup_join(
        distinct_df.drop("periodic", "size"), buckets_df, ["anchor"], ["digest"]
    )
    needs_sort = col("bucket_bytes").isNotNull() & (occurrence_hash == col("chosen"))
    candidates_df = pinned(
        salted_lookup_join(matched_df, stats_df, ["anchor", "digest"], salt_cols)
        .withColumn("contested", needs_sort)
        .drop("digest", "periodic", "chosen")
    )
    release(matched_df, distinct_df)
    cleanup_shuffle_files(pieces_df.sparkSession)
    return candidates_df


def _attach_segment_text(segments_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
    """Join segments to their text, returning (key, origin, text, anchor, bucket_bytes) pieces."""
    segment_set = collect_set(struct("start", "end", "anchor", "bucket_bytes"))
    grouped_df = segments_df.groupBy("key", "origin").agg(
        sort_array(segment_set).alias("wanted")
    )

    def add_text_field(segment: Column) -> Column:
        position = segment["start"] - col("origin") + 1
        size = segment["end"] - segment["start"]
        return segment.withField(
            "text", substring("text", position.cast("int"), size.cast("int"))
        )

    # Duplicate rows share a key, so only one of them is needed.
    return (
        pieces_df.join(grouped_df, ["key", "origin"])
        .dropDuplicates(["key", "origin"])
        .select("key", inline(transform("wanted", add_text_field)))
        .select("key", col("start").alias("origin"), "text", "anchor", "bucket_bytes")
    )


def _split_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        segments_per_piece = [
            list(_iter_segments(text, window, anchor_bytes))
            for text in batch["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(segments_per_piece)),
            [len(segments) for segments in segments_per_piece],
        )
        fields = np.array(
            [s for segments in segments_per_piece for s in segments], np.uint64
        ).reshape(-1, 5)
        start, end, anchor, digest, periodic = np.ascontiguousarray(fields.T).view(
            np.int64
        )
        origin = batch["origin"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "origin": origin,
                "start": origin + start,
                "end": origin + end,
                "anchor": anchor,
                "digest": digest,
                "periodic": periodic > 0,
            }
        )


def _iter_segments(text: bytes, window: int, anchor_bytes: int) -> Iterator[tuple]:
    """Yield (start, end, anchor, digest, periodic) for each run of windows sharing an anchor.

    A segment is periodic if two of its own windows may be equal.
    """
    hashes_per_window = window - anchor_bytes + 1
    data = np.frombuffer(text, np.uint8)
    for chunk_start in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1]
        hashes = rolling_hashes(chunk, anchor_bytes)
        anchors = _sliding_minimum(hashes, hashes_per_window)
        starts = _segment_starts(hashes, anchors, hashes_per_window)
        boundaries = (chunk_start + np.append(starts, len(anchors))).tolist()
        for start, stop, anchor in zip(
            boundaries, boundaries[1:], anchors[starts].tolist()
        ):
            end = stop + window - 1
            # If two windows in the run are equal, the overlap of all its windows occurs again.
            is_periodic = text.find(text[stop - 1 : start + window], stop, end) >= 0
            yield start, end, anchor, xxh3_64_intdigest(text[start:end]), is_periodic


def _segment_starts(
    hashes: np.ndarray, anchors: np.ndarray, hashes_per_window: int
) -> np.ndarray:
    """Return the offsets where the anchor changes, plus regular split points within long runs.

    A run long enough that its anchor must recur is split at those recurrences. Periodic text of
    any length therefore produces identical segments, which are deduplicated within their bucket.
    """
    run_starts = find_run_starts(anchors)
    run_lengths = np.diff(run_starts, append=len(anchors))
    split_points = []
    for run in np.flatnonzero(run_lengths > hashes_per_window):
        start = run_starts[run]
        recurrences = start + np.flatnonzero(
            hashes[start : start + run_lengths[run]] == anchors[start]
        )
        split_points.append(
            recurrences[
                :: np.searchsorted(recurrences, recurrences[0] + hashes_per_window)
            ]
        )
    return (
        np.union1d(run_starts, np.concatenate(split_points))
        if split_points
        else run_starts
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _search_buckets(
    batches: Iterable[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort segments already ordered by anchor and yield repeats as (key, start, end)."""
    for table in _rebatch_by_anchor(batches, block_bytes):
        texts = table["text"].to_pylist()
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_repeated = find_repeated_starts(
            np.frombuffer(b"".join(texts), np.uint8), offsets, window
        )
        run_starts = np.union1d(find_run_starts(is_repeated), offsets[:-1])
        run_lengths = np.diff(run_starts, append=len(is_repeated))[
            is_repeated[run_starts]
        ]
        run_starts = run_starts[is_repeated[run_starts]]
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        starts = (
            table["origin"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
        )
        keys = table["key"].combine_chunks().take(row_indices)
        yield pa.record_batch(
            {"key": keys, "start": starts, "end": starts + run_lengths + window - 1}
        )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``block_bytes``, keeping rows with the same anchor together."""
    pending = []
    for batch in split_text_batches(batches, max(block_bytes, 1)):
        table = pa.Table.from_batches([*pending, batch])
        last_bucket_start = find_run_starts(table["anchor"].to_numpy())[-1]
        if last_bucket_start:
            yield table.slice(0, last_bucket_start)
        pending = table.slice(last_bucket_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _remove_spans(
    df: DataFrame, spans_df: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, the merged ``spans`` and the remaining ``kept_pieces``."""
    schema = f"{df.drop('text').schema.toDDL()}, {_SPAN_REMOVAL_SCHEMA}"

    def remove_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].to_pylist()
            ranges = batch["found"].to_pylist()
            spans = [
                _merge_ranges(r or [], text, whole_characters)
                for text, r in zip(texts, ranges)
            ]
            pieces = pa.array(
                map(_slices_outside_spans, texts, spans), pa.list_(pa.binary())
            )
            yield (
                batch.drop_columns(["text", "found"])
                .append_column("n_bytes", pa.array(map(len, texts), pa.int64()))
                .append_column("spans", pa.array(spans, _SPANS_TYPE))
                .append_column("kept_pieces", pieces)
            )

    joined_df = df.withColumn("text", _as_bytes("text")).join(spans_df, "key", "left")
    return joined_df.select(*df.columns, "found").mapInArrow(
        remove_from_batches, schema
    )


def _merge_ranges(
    ranges: list[dict], text: bytes, whole_characters: bool
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent byte ranges."""
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in ranges):
        while whole_characters and start and _is_utf8_continuation(text, start):
            start -= 1
        while whole_characters and _is_utf8_continuation(text, end):
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _is_utf8_continuation(text: bytes, position: int) -> bool:
    return position < len(text) and text[position] >> 6 == 0b10


def _slices_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
