"""Toxicity scoring using a factorization machine over hashed word features.

The model is trained on a bounded sample of the labelled texts. Its size is also bounded, so it is
serialized with the tasks, and scoring a corpus takes a single pass with no shuffle.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count_if,
    flatten,
    size,
    sort_array,
    xxhash64,
)
from xxhash import xxh32_intdigest

from feedmill.llm.blocks import (
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from feedmill.llm.corpus import whole_text
from feedmill.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    TermSets,
    fit_machine,
)
from feedmill.operators.columns import union_by_name
from feedmill.running import pinned, pinned_with, release

TOXICITY_THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"\w+")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 15_000,
    terms_per_label: int = 5_000_000,
    fitting: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    For each label, whole texts are sampled by ID hash, up to ``rows_per_label`` texts and
    ``terms_per_label`` terms in total. Sample weights restore the original class proportions. An ID
    with conflicting labels is treated as toxic, texts sharing an ID form one example, and null IDs
    and labels are ignored. With no labels, every score is 0.5.
    """
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    label = F.max(col("toxic").cast("int")).alias("label")
    doc_labels_df, label_counts = pinned_with(
        valid_labels_df.groupBy("doc_id")
        .agg(label)
        .withColumn("draw", xxhash64("doc_id")),
        clean=count_if(col("label") == 0),
        toxic=count_if(col("label") == 1),
    )
    sampled_labels_df = union_by_name(
        _sample_bottom_k(
            doc_labels_df.filter(col("label") == value),
            label_counts[name],
            rows_per_label,
        )
        for value, name in enumerate(("clean", "toxic"))
    )
    texts_df = docs.select("doc_id", whole_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    hashed_df = texts_df.select("label", "draw", "text").mapInArrow(
        _hash_terms, "label int, draw bigint, terms array<int>"
    )
    all_terms = array_distinct(flatten(collect_set("terms")))
    examples_df = pinned(
        hashed_df.groupBy("label", "draw").agg(sort_array(all_terms).alias("terms"))
    )

    cumulative_terms = F.sum(size("terms")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    within_limit_df = examples_df.select(
        "draw", (cumulative_terms <= terms_per_label).alias("fits")
    ).filter("fits")
    sample = (
        examples_df.join(broadcast(within_limit_df), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    release(doc_labels_df, examples_df)

    sample_labels = sample["label"].to_numpy()
    sample_counts = np.maximum(np.bincount(sample_labels, minlength=2), 1)
    class_weights = (
        np.array([label_counts["clean"], label_counts["toxic"]]) / sample_counts
    )
    term_sets = TermSets(*unpack_list_array(sample["terms"].combine_chunks()))
    return fit_machine(term_sets, sample_labels, class_weights[sample_labels], fitting)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each input row and return (doc_id, score, predicted).

    ``score`` is the probability that the text is toxic and is independent of other rows. Texts with
    no known words get the model's base rate. ``predicted`` is 1 when ``score >= threshold``.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            probabilities = model.chances(_extract_term_sets(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": probabilities})

    texts_df = docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    scored_df = texts_df.mapInArrow(score_batches, "doc_id bigint, score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_bottom_k(rows: DataFrame, total: int, count: int) -> DataFrame:
    """Return the ``count`` rows with the smallest ``draw`` hashes.

    The hashes are uniform, so the input can be filtered to a few times ``count`` before sorting.
    """
    fraction = (2 * count + 100) / max(total, 1)
    return (
        rows.filter(col("draw") <= (fraction - 0.5) * 2.0**64)
        .orderBy("draw")
        .limit(count)
    )


def _extract_term_sets(texts: pa.Array) -> TermSets:
    def hash_words(text: str) -> np.ndarray:
        words = set(
            _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())
        )
        return np.sort(
            np.fromiter(map(xxh32_intdigest, map(str.encode, words)), np.uint32)
        )

    term_hashes = [hash_words(text) for text in texts.to_pylist()]
    return TermSets(
        np.concatenate(term_hashes).view(np.int32),
        lengths_to_offsets(list(map(len, term_hashes))),
    )


def _hash_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        term_sets = _extract_term_sets(batch["text"])
        terms = build_list_array(term_sets.terms, term_sets.offsets)
        yield batch.drop_columns("text").append_column("terms", terms)
