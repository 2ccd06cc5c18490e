"""Exact deduplication with a two-pass Bloom prefilter. No Python runs on the executors.

The first pass counts the hits on each bit position and sets the bits that are hit at least twice.
The second probes the filter for every row. A row with any unset bit is guaranteed to be unique and
skips the shuffle; only the remaining candidates are shuffled and compared by the SHA-256 digest of
their text.

The filter is capped at ``max_filter_bytes``. A corpus that needs a larger filter gets more false
positives and therefore a larger shuffle, but the result is the same.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    explode,
    lit,
    lower,
    max_by,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from feedmill.llm.corpus import pack_row_struct, whole_text
from feedmill.operators.columns import with_columns_computed_once
from feedmill.operators.joins import salted_lookup_join
from feedmill.running import pinned, pinned_with, release

# Two hash functions and 16 bits per row give a 1.4% false positive rate.
_FILTER_HASH_COUNT = 2
_FILTER_BITS_PER_ROW = 16
# Each filter page is one Spark bitmap value, which has this fixed size.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES
# Enough for 134 million rows at the false positive rate above.
MAX_FILTER_BYTES = 2**28


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Flag duplicates, returning (doc_id, keep_id, group_size, kept, text_sha256) per input row.

    Texts must match exactly, with null treated as the empty string. The largest ``doc_id`` in each
    group is kept. Identical rows each count towards ``group_size`` and get the same ``kept`` flag.
    Null ids sort lowest, so they are kept only if the group has no non-null id.
    """
    digests, filter_pages, page_count = _build_duplicate_filter(docs, max_filter_bytes)
    unique, candidates = _split_duplicate_candidates(digests, filter_pages, page_count)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    resolved_candidates = salted_lookup_join(candidates, groups, ["digest"], ["doc_id"])
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    return singletons.unionByName(resolved_candidates).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest ``doc_id``.

    Ties on the id are broken by a hash of the row.
    """
    digests, filter_pages, page_count = _build_duplicate_filter(docs, max_filter_bytes)
    release(digests)
    hashed_docs = with_columns_computed_once(
        pack_row_struct(docs), digest=_text_digest("row.text")
    )
    unique, candidates = _split_duplicate_candidates(
        hashed_docs, filter_pages, page_count
    )
    sort_key = struct("row.doc_id", xxhash64(col("row").cast("string")))
    deduplicated = candidates.groupBy("digest").agg(
        max_by("row", sort_key).alias("row")
    )
    return unique.unionByName(deduplicated).select("row.*")


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(whole_text(text_col), 256))


def _page_index(page_count: int) -> Column:
    """Return the index of the filter page that holds all of a digest's bits."""
    return pmod(xxhash64("digest"), page_count)


def _bit_positions() -> list[Column]:
    """Return a digest's bit positions within its page."""
    return [
        pmod(xxhash64("digest", lit(n)), _PAGE_BITS).cast("int")
        for n in range(_FILTER_HASH_COUNT)
    ]


def _build_duplicate_filter(
    docs: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Build the filter and return the row digests, its non-empty (page, bits) and page count."""
    hashed_docs = docs.select("doc_id", _text_digest("text").alias("digest"))
    digests, metrics = pinned_with(hashed_docs, rows=count("*"))
    required_pages = metrics["rows"] * _FILTER_BITS_PER_ROW // _PAGE_BITS + 1
    page_count = max(1, min(required_pages, max_filter_bytes // _PAGE_BYTES))
    hits = digests.select(
        _page_index(page_count).alias("page"),
        explode(array(*_bit_positions())).alias("cell"),
    )
    collisions = hits.groupBy("page", "cell").count().filter(col("count") > 1)
    pages = collisions.groupBy("page").agg(bitmap_construct_agg("cell").alias("bits"))
    return digests, pinned(pages), page_count


def _split_duplicate_candidates(
    df: DataFrame, pages: DataFrame, page_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into guaranteed unique rows and duplicate candidates, without a shuffle."""
    is_candidate = col("bits").isNotNull()
    for bit_pos in _bit_positions():
        byte = substring("bits", shiftright(bit_pos, 3) + 1, lit(1))
        is_candidate &= bit_get(conv(F.hex(byte), 16, 10).cast("int"), bit_pos % 8) == 1
    joined = df.withColumn("page", _page_index(page_count)).join(
        broadcast(pages), "page", "left"
    )
    return joined.filter(~is_candidate).select(df.columns), joined.filter(
        is_candidate
    ).select(df.columns)
