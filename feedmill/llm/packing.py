"""Pack documents into fixed-capacity training sequences with few splits and little padding.

Packing is planned globally, so the result matches a single-machine run. Only the histogram of piece
lengths is collected to the driver to build the plan. Each piece is then joined to its placement by
its rank among pieces of the same length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.blocks import (
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from feedmill.llm.corpus import pack_row_struct, whole_text
from feedmill.llm.packing_plan import Placement, plan_packing
from feedmill.llm.subwords import SubwordTokenizer
from feedmill.operators.columns import column
from feedmill.running import DataError, pinned
from feedmill.session import get_shuffle_partitions

DEFAULT_SEQUENCE_LENGTH = 2048
# Target number of slices per shuffle partition when ranking pieces of the same length.
_SLICES_PER_PARTITION = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row and split it into pieces: (doc_id, piece, start, length, ids).

    ``eos_token_id`` is appended to every text, so an empty text yields a one-token piece. Only texts
    longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    ``start`` is the piece's token offset in the text. Duplicate rows each yield their own pieces.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2**23):
            ids, offsets = unpack_list_array(tokenizer.encode_texts(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_token_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            ends = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": build_list_array(ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>"
    return texts.mapInArrow(tokenize_and_split, schema)


def assign_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Only a ``length`` column is required; values that are null or outside 1 to ``capacity`` raise
    ``DataError``. Sequences are numbered from 0 and have no gaps. Pieces of equal length are
    ordered by row hash.
    """
    spark = pieces.sparkSession
    pieces, length = pieces.drop("sequence_id", "offset"), col("length")
    row_hash = xxhash64(
        *[column(name) for name, dtype in pieces.dtypes if "map<" not in dtype]
    )
    hashed_rows = pinned(
        pack_row_struct(pieces, length=length.cast("bigint"), draw=row_hash)
    )
    valid_length = when(length.between(1, capacity), length)
    counts = dict(hashed_rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise DataError(
            f"{counts[None]} pieces don't have a length between 1 and {capacity}."
        )

    plan = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = spark.createDataFrame(pa.table(list(plan.T), Placement._fields))
    relative_rank = col("rank") - col("first_rank")
    relative_bin = call_function("div", relative_rank, col("per_bin"))
    return (
        _rank_within_length(hashed_rows, counts, capacity)
        .join(broadcast(placements), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("item_count")))
        .select(
            "row.*",
            (col("first_bin") + relative_bin).alias("sequence_id"),
            (col("first_offset") + relative_rank % col("per_bin") * length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate assigned pieces into unpadded sequences: (sequence_id, ids, doc_ids, offsets)."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("contents"))
        .select(
            "sequence_id",
            flatten("contents.ids").alias("ids"),
            col("contents.doc_id").alias("doc_ids"),
            col("contents.offset").alias("offsets"),
        )
    )


def _rank_within_length(
    df: DataFrame, counts: dict[int, int], capacity: int
) -> DataFrame:
    """Rank rows from 0 within each length, salting frequent lengths into slices to avoid skew."""
    target_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    rows_per_slice = sum(counts.values()) // target_slices + 1
    slices_by_length = [
        counts.get(length, 0) // rows_per_slice + 1 for length in range(capacity + 1)
    ]
    slice_count = from_json(lit(str(slices_by_length)), "array<int>")[col("length")]
    salted = df.withColumn("slice", pmod("draw", slice_count))

    cumulative_window = Window.partitionBy("length").orderBy("slice")
    first_rank = F.sum("count").over(cumulative_window) - col("count")
    # Small enough to broadcast: at most one row per length, plus target_slices.
    slice_starts = (
        salted.groupBy("length", "slice").count().withColumn("slice_start", first_rank)
    )
    rank_in_slice = (
        row_number().over(Window.partitionBy("length", "slice").orderBy("draw")) - 1
    )
    return (
        salted.withColumn("in_slice", rank_in_slice)
        .join(broadcast(slice_starts), ["length", "slice"])
        .select("row", "length", (col("slice_start") + col("in_slice")).alias("rank"))
    )
