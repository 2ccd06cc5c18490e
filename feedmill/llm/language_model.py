"""Text scoring with a causal self-attention model trained on the corpus itself.

Each text is ASCII-lowercased, split into words and terminated with an end-of-sequence (EOS) token.
Word counts over all training texts provide an add-one smoothed unigram baseline and the subword
frequencies. Each text is tokenized into subwords once; training and scoring reuse the stored ids.

The network trains for one epoch, in phases over disjoint, increasingly large subsets of the corpus.
In each phase, every task runs gradient descent on its partition from the same initial weights, and
an aggregation averages the weight updates. The model is small and fixed in size, so it is shipped
in the task closure. The word count table grows with the corpus, so it is joined instead.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from feedmill.llm.adam import Adam
from feedmill.llm.attention import Network, NetworkConfig, iter_window_batches
from feedmill.llm.blocks import (
    unpack_binary_array,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    split_batches_by_size,
    split_text_batches,
)
from feedmill.llm.corpus import select_keyed_texts, row_key, whole_text
from feedmill.llm.vectors import sum_partition_vectors
from feedmill.llm.vocabulary import Vocabulary
from feedmill.operators.joins import salted_lookup_join
from feedmill.running import cleanup_shuffle_files, pinned, pinned_with


class TrainingPhase(NamedTuple):
    """Settings for one training phase: fraction of the texts, learning rate and batch size."""

    share: float
    rate: float
    batch_tokens: int


# The short initial phases take many small-batch steps. This moves all tasks' weights into the same
# loss basin, where weight averaging is effective.
TRAINING_PHASES = (
    TrainingPhase(0.02, 0.02, 256),
    TrainingPhase(0.08, 0.015, 1024),
    TrainingPhase(0.9, 0.006, 4096),
)

_BLOCK_BYTES = 2**23
_SCORING_BATCH_TOKENS = 4096
# Prevents unbounded weight growth on a large corpus.
_WEIGHT_DECAY = 0.02
# Entry and word length limits for the in-task lookup of frequent words; other words are joined.
_COMMON_WORDS, _COMMON_WORD_BYTES = 2**18, 64
_SAMPLING_BUCKETS = 2**20


class TokenizedBlock(NamedTuple):
    """A block of texts as flattened word and subword arrays, with per-text offsets."""

    # Each word's index in the common word table, or -1 for words stored in order in other_words.
    entries: np.ndarray
    other_words: pa.Array
    word_offsets: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SubwordEncoding:
    """Embedding index, class and within-class log probability per subword, with EOS last."""

    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.class_of) - 1).newbyteorder("<")

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Pack each text's ids into a binary value, which Spark transfers far faster than an array."""
        ids_per_text = np.split(ids.astype(self._id_type), offsets[1:-1])
        return pa.array([text_ids.tobytes() for text_ids in ids_per_text], pa.binary())

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subword ids, each preceding subword's embedding index, and per-text offsets."""
        data, offsets = unpack_binary_array(packed)
        ids = data.view(self._id_type)
        # Every text ends with EOS, so after the roll EOS also precedes each text's first token.
        return ids, self.embedding_of.take(np.roll(ids, 1)), offsets // ids.itemsize


@dataclass(frozen=True)
class Lexicon(SubwordEncoding):
    """A ``SubwordEncoding`` plus the much larger tables that map words to subwords.

    ``common`` holds the most frequent words, each with its ``count`` and its subword ``ids``.
    """

    subwords: Vocabulary
    common: pa.RecordBatch

    @property
    def coding(self) -> SubwordEncoding:
        """The encoding without the word tables, sufficient for tasks that read encoded texts."""
        return SubwordEncoding(self.embedding_of, self.class_of, self.log_share)

    @classmethod
    def from_counts(
        cls,
        subwords: Vocabulary,
        counts: np.ndarray,
        common_words: pa.Table,
        config: NetworkConfig,
    ) -> "Lexicon":
        """Build a lexicon with equal-frequency classes of word-initial or continuation subwords.

        The most frequent subwords get their own embedding; the rest share the table's last quarter.
        """
        mass = counts + 1 / config.classes
        order = np.lexsort((-mass, np.append(subwords.starts_word, True)))
        class_ids = np.empty(len(mass), np.int32)
        class_ids[order] = (
            (np.cumsum(mass[order]) - mass[order] / 2) / mass.sum() * config.classes
        )
        log_probs = np.log(mass / np.bincount(class_ids, mass)[class_ids])
        # A subword whose mass spans several classes leaves some empty, so renumber contiguously.
        class_ids = np.unique(class_ids, return_inverse=True)[1].astype(np.int32)

        ranks = np.argsort(np.argsort(-mass, kind="stable"))
        n_dedicated = config.embeddings * 3 // 4
        embedding_ids = np.where(
            ranks < n_dedicated,
            ranks,
            n_dedicated + ranks % (config.embeddings - n_dedicated),
        )
        words, word_counts = (
            common_words[name].combine_chunks() for name in ("word", "count")
        )
        common_columns = {
            "word": words,
            "count": word_counts,
            "ids": _encode_words(words, subwords),
        }
        subword_arrays = (
            embedding_ids.astype(np.int32),
            class_ids,
            log_probs.astype(np.float32),
        )
        return cls(*subword_arrays, subwords, pa.record_batch(common_columns))

    def read(self, texts: pa.Array) -> TokenizedBlock:
        """Tokenize texts into words and subwords, reusing the precomputed ids of common words."""
        words, word_offsets = _split_words(texts)
        common_indices = (
            pc.index_in(words, self.common["word"]).fill_null(-1).to_numpy()
        )
        other_words = words.filter(common_indices < 0)
        dict_encoded = other_words.dictionary_encode()
        id_arrays = [
            self.common["ids"],
            _encode_words(dict_encoded.dictionary, self.subwords),
        ]
        lookup_indices = common_indices.copy()
        lookup_indices[common_indices < 0] = (
            len(self.common) + dict_encoded.indices.to_numpy()
        )
        ids, subword_offsets = unpack_list_array(
            pa.concat_arrays(id_arrays).take(lookup_indices)
        )
        return TokenizedBlock(
            common_indices,
            other_words,
            word_offsets,
            ids,
            subword_offsets[word_offsets],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its (word, count) table and total and distinct training token counts.

    ``encoded`` is the materialized encoding of ``corpus``, including held-out rows.
    """

    network: Network
    lexicon: Lexicon
    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    corpus: DataFrame
    encoded: DataFrame


def train_language_model(
    docs: DataFrame,
    subwords: Vocabulary,
    config: NetworkConfig = NetworkConfig(),
    phases: Sequence[TrainingPhase] = TRAINING_PHASES,
    held_out: Column | None = None,
) -> LanguageModel:
    """Train on the full text of each row, including duplicates. Empty input gives random weights.

    The weights vary slightly with partitioning; the counts do not. ``held_out`` rows are excluded
    from training but are still encoded, so ``score_texts`` can reuse the result.
    """
    is_training = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts = docs.select(row_key(), whole_text(), is_training).toDF(
        "key", "text", "taught"
    )
    train_texts = texts.filter("taught").select("text")
    partial_counts = train_texts.mapInArrow(_count_words, "word string, count bigint")
    word_counts, totals = pinned_with(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=coalesce(F.sum("count"), lit(0)),
        distinct=count("*"),
    )
    cleanup_shuffle_files(docs.sparkSession)
    common_words = _collect_frequent_words(word_counts)
    subword_counts = _count_subwords(word_counts, subwords)
    lexicon = Lexicon.from_counts(subwords, subword_counts, common_words, config)
    network = Network.untrained(
        replace(config, classes=int(lexicon.class_of.max()) + 1)
    )
    encoded = _encoded(texts, lexicon)

    bucket = pmod(xxhash64("key"), _SAMPLING_BUCKETS)
    cumulative_shares = np.cumsum([0, *(phase.share for phase in phases)])
    bucket_bounds = (
        np.rint(cumulative_shares / cumulative_shares[-1] * _SAMPLING_BUCKETS)
        .astype(int)
        .tolist()
    )
    for low, high, phase in zip(bucket_bounds, bucket_bounds[1:], phases):
        phase_rows = encoded.filter(col("taught") & bucket.between(low, high - 1))
        network = _train_phase(phase_rows, network, lexicon.coding, phase)
    token_counts = totals["tokens"], totals["distinct"]
    return LanguageModel(network, lexicon, word_counts, *token_counts, docs, encoded)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, n_subwords) for each input row.

    Tokens are a text's words plus EOS, so an empty text has one. ``n_known`` counts those seen in
    training. ``base_score`` is their log10 probability under the add-one smoothed unigram model.
    ``score`` is the log10 probability of their subwords under the network, with each subword scored
    once using overlapping windows.
    """
    encoded = (
        model.encoded
        if docs is model.corpus
        else _encoded(select_keyed_texts(docs), model.lexicon)
    )
    token_stats = encoded.select("key", "n_tokens", "n_common", "common_evidence")
    scored = pinned(
        encoded.select(*token_stats.columns, "n_bytes", "ids").mapInArrow(
            partial(_score_batches, network=model.network, coding=model.lexicon.coding),
            f"{token_stats.schema.toDDL()}, n_subwords bigint, score double",
        )
    )

    # Duplicate rows share a key, so divide the per-key totals by the number of copies.
    other_words = encoded.select(
        "key", posexplode("other_words").alias("place", "word")
    )
    n_copies = count_if(col("place") == 0)
    other_word_stats = (
        salted_lookup_join(other_words, model.word_counts, ["word"], ["key"])
        .groupBy("key")
        .agg(
            (count("count") / n_copies).cast("bigint").alias("n_other"),
            (F.sum(log10(col("count") + 1)) / n_copies).alias("other_evidence"),
        )
    )
    log_count_sum = col("common_evidence") + zeroifnull("other_evidence")
    log_denominator = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    return scored.join(other_word_stats, "key", "left").select(
        "key.doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_other")).alias("n_known"),
        (log_count_sum - col("n_tokens") * log_denominator).alias("base_score"),
        "score",
        "n_subwords",
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and per-text offsets. An empty string ends each text as EOS."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), " ", ""
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return words.flatten(), lengths_to_offsets(words.value_lengths().to_numpy())


def _encode_words(words: pa.Array, subwords: Vocabulary) -> pa.ListArray:
    """Encode each word as subword ids. The EOS id is ``len(subwords)``."""
    ids, offsets = unpack_list_array(
        subwords.encode_words(pc.binary_join_element_wise(" ", words, ""))
    )
    ids = ids.copy()
    ids[offsets[:-1][pc.binary_length(words).to_numpy() == 0]] = len(subwords)
    return build_list_array(ids, offsets)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches, _BLOCK_BYTES):
        words, _ = _split_words(block["text"])
        yield pa.record_batch(words.value_counts().flatten(), names=["word", "count"])


def _collect_frequent_words(word_counts: DataFrame) -> pa.Table:
    """Collect up to ``_COMMON_WORDS`` of the most frequent short words, using a histogram cutoff."""
    short_words = word_counts.filter(octet_length("word") <= _COMMON_WORD_BYTES)
    # Eight bins per doubling of the count limits the histogram to a few hundred rows.
    count_bin = floor(8 * log2("count"))
    histogram = dict(
        sorted(short_words.groupBy(count_bin).count().collect(), reverse=True)
    )
    top_bins = [
        b
        for b, n_words in zip(histogram, accumulate(histogram.values()))
        if n_words <= _COMMON_WORDS
    ]
    return short_words.filter(count_bin.isin(top_bins)).toArrow()


def _count_subwords(word_counts: DataFrame, subwords: Vocabulary) -> np.ndarray:
    vocab_size = len(subwords) + 1

    def count_partition_subwords(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(vocab_size)
        for batch in batches:
            ids, offsets = unpack_list_array(_encode_words(batch["word"], subwords))
            totals += np.bincount(
                ids, np.repeat(batch["count"].to_numpy(), np.diff(offsets)), vocab_size
            )
        return totals

    return sum_partition_vectors(word_counts, count_partition_subwords, vocab_size)


def _encoded(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Materialize each text's packed ``ids``, common word statistics and list of other words."""
    schema = (
        f"{texts.drop('text').schema.toDDL()}, n_bytes int, ids binary, n_tokens bigint,"
        " n_common bigint, common_evidence double, other_words array<string>"
    )
    return pinned(texts.mapInArrow(partial(_encode_batches, lexicon=lexicon), schema))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    log_counts = np.append(np.log10(lexicon.common["count"].to_numpy() + 1), 0)
    for block in split_text_batches(batches, _BLOCK_BYTES):
        common_indices, other_words, word_offsets, ids, offsets = lexicon.read(
            block["text"]
        )
        n_tokens = np.diff(word_offsets)
        n_other = np.add.reduceat(common_indices < 0, word_offsets[:-1], dtype=np.int64)
        yield pa.record_batch(
            {
                **{name: block[name] for name in block.column_names if name != "text"},
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int32()),
                "ids": lexicon.pack(ids, offsets),
                "n_tokens": n_tokens,
                "n_common": n_tokens - n_other,
                "common_evidence": np.add.reduceat(
                    log_counts[common_indices], word_offsets[:-1]
                ),
                "other_words": build_list_array(
                    other_words, lengths_to_offsets(n_other)
                ),
            }
        )


def _split_encoded_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return split_batches_by_size(batches, lambda batch: batch["n_bytes"], _BLOCK_BYTES)


def _train_phase(
    encoded: DataFrame, start: Network, coding: SubwordEncoding, phase: TrainingPhase
) -> Network:
    """Train on each partition from ``start`` and average the updates, weighted by token count."""
    context = start.shape.context

    def train_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        network = Network(start.shape, start.vector.copy())
        optimiser, token_count = Adam(network.vector), 0
        for block in _split_encoded_batches(batches):
            ids, inputs, offsets = coding.unpack(block["ids"])
            classes = coding.class_of.take(ids)
            token_count = token_count + len(ids)
            for batch in iter_window_batches(
                offsets, context, context, phase.batch_tokens, shuffled=True
            ):
                batch_inputs = inputs.take(batch.positions)
                targets = classes.take(batch.scored_positions)
                optimiser.step(
                    network.gradient(batch_inputs, batch.scored, targets), phase.rate
                )
                network.vector *= 1 - phase.rate * _WEIGHT_DECAY
        return np.append(network.vector - start.vector, 1.0) * token_count

    sums = sum_partition_vectors(
        encoded.select("n_bytes", "ids"), train_partition, len(start.vector) + 1
    )
    return Network(
        start.shape, (start.vector + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], network: Network, coding: SubwordEncoding
) -> Iterator[pa.RecordBatch]:
    context = network.shape.context
    stride = network.shape.stride
    for block in _split_encoded_batches(batches):
        ids, inputs, offsets = coding.unpack(block["ids"])
        classes = coding.class_of.take(ids)
        log_probs = coding.log_share.take(ids)
        for batch in iter_window_batches(
            offsets, context, stride, _SCORING_BATCH_TOKENS, openings_first=True
        ):
            batch_inputs = inputs.take(batch.positions)
            positions = batch.scored_positions
            log_probs[positions] += network.log_probabilities(
                batch_inputs, batch.scored, classes.take(positions)
            )

        scores = np.add.reduceat(log_probs, offsets[:-1], dtype=float) / np.log(10)
        yield (
            block.drop_columns(["n_bytes", "ids"])
            .append_column("n_subwords", pa.array(np.diff(offsets)))
            .append_column("score", pa.array(scores))
        )
