"""Near-duplicate detection using MinHash LSH with tensored banding.

LSH banding needs many hash tables, each keyed by several minhashes. Here each text gets a small
number of half keys, and every pair of half keys forms the key of one table (Andoni and Indyk,
2006). Thirty half keys of three minhashes give 435 tables from 90 minhashes instead of 2,610. The
false negative rate is 1 in 600,000 at a similarity of 0.75, and 1 in 70 million at 0.8.

The search avoids generating all pairs within a bucket:

1. Texts with identical shingle sets are deduplicated to a single representative.
2. Each member of a bucket is compared with the bucket's most central member.
3. A bucket is resolved if its other members now belong to one connected component. Members of
   unresolved buckets go through an exact prefix filter (Xiao et al., 2008), which generates only
   cross-component candidate pairs that can reach the threshold.

Every candidate pair is verified against the full shingle sets of both texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    min_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from feedmill.llm.blocks import (
    build_list_array,
    lengths_to_offsets,
    rolling_hashes,
    find_run_starts,
    split_text_batches,
)
from feedmill.llm.corpus import pack_row_struct, select_keyed_texts, row_key
from feedmill.operators.columns import build_struct
from feedmill.operators.components import connected_components
from feedmill.operators.joins import salted_lookup_join
from feedmill.running import cleanup_shuffle_files, pinned, pinned_with, release

_SHINGLES_PER_STEP = 2048
_PERMUTATION_SEED = 2006


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``), Jaccard similarity threshold (``percent``) and LSH settings."""

    words: int = 5
    percent: int = 75
    halves: int = 30
    hashes_per_half: int = 3

    def __post_init__(self) -> None:
        if min(self.words, self.hashes_per_half, self.halves - 1) < 1:
            raise ValueError(
                "Banding needs a word, a hash per half and two halves at least."
            )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100.")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that texts with this similarity share fewer than two half keys."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** (self.halves - 1) * (
            1 - p_match + self.halves * p_match
        )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning (doc_id, n_shingles, component_id, kept) per input row.

    Texts are split on ASCII whitespace and A to Z are lowercased. A text shorter than the shingle
    size yields one shingle; a text with no words yields none and matches nothing. Each group is a
    connected component of the similarity graph. Its smallest id is its ``component_id`` and is kept.

    Rows with the same id are treated as one document with the edges of all its texts. A row with
    a null id joins a group only on an identical shingle set; otherwise it is kept, with a null
    ``component_id``.
    """
    return _assign_duplicate_groups(select_keyed_texts(docs), rule).drop("key")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that ``find_near_duplicates`` keeps, deduplicated by row key."""
    kept_keys = pinned(
        _assign_duplicate_groups(select_keyed_texts(docs), rule)
        .filter("kept")
        .select("key")
    )
    kept_rows = pack_row_struct(docs, key=row_key()).join(kept_keys, "key", "left_semi")
    canonical_row = min_by("row", xxhash64(col("row").cast("string")))
    return kept_rows.groupBy("key").agg(canonical_row.alias("row")).select("row.*")


def _assign_duplicate_groups(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, n_shingles bigint,"
        " set_digest binary, halves array<bigint>"
    )
    signatures = pinned(
        texts.mapInArrow(partial(_compute_minhash_signatures, rule=rule), schema)
    )
    signatures = signatures.withColumn("doc_id", col("key.doc_id"))
    valid_signatures = signatures.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    first_by_key = min_by(struct("key", "n_shingles", "halves"), "key").alias("first")
    representatives = pinned(
        valid_signatures.groupBy("set_digest")
        .agg(first_by_key)
        .select("set_digest", col("first.key.doc_id").alias("node"), "first.*")
    )

    components = _find_similar_components(representatives, texts, rule)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    nodes_with_min_id = salted_lookup_join(components, min_ids, ["component"], ["node"])
    component_lookup = representatives.join(nodes_with_min_id, "node", "left").select(
        "set_digest", coalesce("smallest", "node").alias("smallest")
    )
    component_id = coalesce("smallest", "doc_id")
    return salted_lookup_join(
        signatures, component_lookup, ["set_digest"], ["key"]
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_similar_components(
    representatives: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Materialize (node, component) for representatives with at least one similarity edge."""
    bucket_members = _build_lsh_buckets(representatives, rule)
    candidate_nodes = representatives.join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    candidate_texts = pinned(
        texts.join(candidate_nodes.select("key", "node"), "key")
        .dropDuplicates(["key"])
        .drop("key")
    )
    cleanup_shuffle_files(texts.sparkSession)

    non_centre_members = bucket_members.filter(col("node") != col("centre"))
    centre_pairs = non_centre_members.select(
        col("centre").alias("a"), col("node").alias("b")
    )
    centre_edges, _ = _verify_candidate_pairs(centre_pairs, candidate_texts, rule)
    components = connected_components(centre_edges)

    unresolved_nodes = _find_unresolved_nodes(non_centre_members, components)
    prefix_pairs, intermediates = _find_prefix_candidates(
        candidate_texts.join(unresolved_nodes, "node"), rule
    )
    prefix_edges, prefix_edge_count = _verify_candidate_pairs(
        prefix_pairs, candidate_texts, rule
    )
    if prefix_edge_count:
        intermediates.append(components)
        components = connected_components(
            components.toDF("a", "b").unionByName(prefix_edges)
        )
    release(
        bucket_members,
        candidate_texts,
        centre_edges,
        unresolved_nodes,
        prefix_edges,
        *intermediates,
    )
    cleanup_shuffle_files(texts.sparkSession)
    return components


def _build_lsh_buckets(representatives: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Materialize (bucket, node, centre) for buckets with multiple members, across all LSH tables.

    A half key unique to one text cannot produce a collision, so only shared half keys are paired.
    The centre is the member with the most frequent half keys, as it is most likely the original.
    """
    half_keys = representatives.select(
        "set_digest", "node", explode("halves").alias("half")
    )
    half_keys = half_keys.select(F.hash("set_digest").alias("variant"), "node", "half")
    shared_key_counts = half_keys.groupBy("half").count().filter(col("count") > 1)
    shared_keys_by_node = pinned(
        salted_lookup_join(half_keys, shared_key_counts, ["half"], ["node"], "inner")
        .groupBy("node", "variant")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("centrality"),
        )
        .filter(F.size("halves") > 1)
    )

    second_half_key = explode(F.slice("halves", col("place") + 2, rule.halves))
    bucket_entries = (
        shared_keys_by_node.select("*", posexplode("halves").alias("place", "first"))
        .select("node", "centrality", "first", second_half_key.alias("second"))
        .select(xxhash64("first", "second").alias("bucket"), "node", "centrality")
    )
    centre_node = F.max(struct("centrality", "node"))["node"]
    centres = (
        bucket_entries.groupBy("bucket")
        .agg(centre_node.alias("centre"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    members = bucket_entries.drop("centrality")
    members_with_centre = pinned(
        salted_lookup_join(members, centres, ["bucket"], ["node"], "inner")
    )
    release(shared_keys_by_node)
    cleanup_shuffle_files(representatives.sparkSession)
    return members_with_centre


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Materialize and count the pairs (a, b) that meet the similarity threshold."""
    distinct_pairs = pinned(pairs.distinct())
    pairs_with_text_b = salted_lookup_join(
        distinct_pairs, texts.select(_pair_side_columns("b")), ["b"], ["a"], "inner"
    )
    pairs_with_texts = salted_lookup_join(
        pairs_with_text_b,
        texts.select(_pair_side_columns("a")),
        ["a"],
        ["b"],
        "inner",
        sized_by=distinct_pairs,
    )
    edges = pairs_with_texts.mapInArrow(
        partial(_filter_similar_pairs, rule=rule), "a bigint, b bigint"
    )
    verified_edges, metrics = pinned_with(edges, links=count("*"))
    release(distinct_pairs)
    cleanup_shuffle_files(pairs.sparkSession)
    return verified_edges, metrics["links"]


def _pair_side_columns(side: str) -> list[Column]:
    return [col("node").alias(side), col("text").cast("binary").alias(f"text_{side}")]


def _find_unresolved_nodes(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Materialize (node, component) for members of buckets that span multiple components."""
    member_components = bucket_members.join(components, "node", "left").select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    mixed_buckets = (
        member_components.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = salted_lookup_join(
        member_components,
        mixed_buckets,
        ["bucket"],
        ["node"],
        "left_semi",
        sized_by=bucket_members,
    )
    return pinned(unresolved.select("node", "component").distinct())


def _find_prefix_candidates(
    texts: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Return cross-component candidate pairs (a, b) and the materialized DataFrames they depend on.

    Each text's shingles are sorted by ascending document frequency. Two texts have no overlap
    before their first common shingle, so the shingles remaining in both (``left``) must be enough
    to reach the threshold. Boilerplate shared by many texts sorts last, and generates candidates
    only for texts that contain little else.
    """
    schema = "node bigint, component bigint, shingles array<bigint>"
    shingle_sets = pinned(texts.mapInArrow(partial(_list_shingles, rule=rule), schema))
    node_columns = [
        "node",
        "component",
        F.size("shingles").cast("bigint").alias("size"),
    ]
    sets_with_size = shingle_sets.select(
        *node_columns, F.hash("shingles").alias("variant"), "shingles"
    )
    node_shingles = sets_with_size.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    shared_shingle_counts = (
        node_shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    sorted_by_frequency = sort_array(
        collect_list(build_struct(count=col("count"), id=col("shingle")))
    )
    remaining, size = col("left"), col("size")
    prefixes = pinned(
        salted_lookup_join(
            node_shingles, shared_shingle_counts, ["shingle"], ["node"], "inner"
        )
        .groupBy("node", "component", "size", "variant")
        .agg(sorted_by_frequency["id"].alias("ordered"), count("*").alias("shared"))
        .select("*", posexplode("ordered").alias("place", "shingle"))
        .withColumn("left", col("shared") - col("place"))
        .filter(100 * remaining >= rule.percent * size)
        .select(
            "shingle",
            "node",
            "component",
            "size",
            _max_candidate_size(rule).alias("reach"),
        )
    )

    index_prefixes = prefixes.filter(col("reach") >= size).toDF(
        "shingle", "a", "group_a", "size_a", "reach_a"
    )
    is_candidate = (
        (col("component") != col("group_a"))
        & (col("size_a") <= least(size, "reach"))
        & (size <= col("reach_a"))
    )
    # Join against per-component bounds first to avoid generating pairs within a component.
    component_bounds = index_prefixes.groupBy("shingle", "group_a").agg(
        F.min("size_a").alias("size_a"), F.max("reach_a").alias("reach_a")
    )
    component_matches = pinned(
        salted_lookup_join(prefixes, component_bounds, ["shingle"], ["node"], "inner")
        .filter(is_candidate)
        .drop("size_a", "reach_a")
    )
    pairs = salted_lookup_join(
        component_matches, index_prefixes, ["shingle", "group_a"], ["node"], "inner"
    )
    return pairs.filter(is_candidate).select("a", col("node").alias("b")), [
        shingle_sets,
        prefixes,
        component_matches,
    ]


def _max_candidate_size(rule: SimilarityConfig) -> Column:
    """Return the largest set size that meets the threshold if all remaining shingles match."""
    return floor((100 + rule.percent) * col("left") / rule.percent) - col("size")


def _shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_size, len(words))))))


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = np.sort(
        rolling_hashes(word_hashes, min(shingle_size, len(word_hashes)) or 1)
    )
    return hashes[find_run_starts(hashes)]


def _hash_block_shingles(
    batch: pa.RecordBatch, rule: SimilarityConfig
) -> list[np.ndarray]:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    return [_shingle_hashes(text, rule.words) for text in texts]


def _compute_minhash_signatures(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    shape = (rule.halves, rule.hashes_per_half)
    rng = np.random.default_rng(_PERMUTATION_SEED)
    permutations = rng.integers(2**32, size=(np.prod(shape), 1), dtype=np.uint32) | 1
    key_multipliers = rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)

    for batch in split_text_batches(batches):
        shingle_sets = _hash_block_shingles(batch, rule)
        minhashes = np.full(
            (len(shingle_sets), len(permutations)), 2**32 - 1, np.uint32
        )
        for signature, hashes in zip(minhashes, shingle_sets):
            hashes32 = (hashes ^ hashes >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
                permuted = permutations * hashes32[start : start + _SHINGLES_PER_STEP]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        half_keys = (
            (minhashes.reshape(-1, *shape) * key_multipliers).sum(axis=2).view(np.int64)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "halves": build_list_array(
                    half_keys.ravel(), np.arange(len(shingle_sets) + 1) * rule.halves
                ),
            }
        )


def _list_shingles(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = _hash_block_shingles(batch, rule)
        hashes = build_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )
        yield batch.select(["node", "component"]).append_column("shingles", hashes)


def _filter_similar_pairs(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def meets_threshold(text_a: bytes, text_b: bytes) -> bool:
        shingles_a = _shingles(text_a, rule.words)
        shingles_b = _shingles(text_b, rule.words)
        overlap = len(shingles_a & shingles_b)
        return 100 * overlap >= rule.percent * (
            len(shingles_a) + len(shingles_b) - overlap
        )

    for batch in split_text_batches(batches, name="text_a"):
        is_similar = map(
            meets_threshold, batch["text_a"].to_pylist(), batch["text_b"].to_pylist()
        )
        yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))
