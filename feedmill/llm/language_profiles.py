"""Per-language text likelihoods from a naive Bayes model over distinct byte trigrams."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, trim

from feedmill.llm.blocks import rolling_hashes, find_run_starts, split_text_batches
from feedmill.llm.corpus import whole_text
from feedmill.llm.vectors import sum_partition_vectors
from feedmill.running import DataError

# The language code for a text that matches no known language.
UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
# The fraction of a language's trigrams modelled as uniform noise, such as names, codes and typos.
_NOISE_RATE = 0.05
# Each byte appears in three trigrams, so log-likelihoods are scaled down to avoid triple counting.
_OVERLAP = 3
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256))


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-likelihood ratios against uniformly random text, per trigram bucket and language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def outcomes(self) -> tuple[str, ...]:
        """The known languages, followed by ``UNDETERMINED``."""
        return (*self.languages, UNDETERMINED)

    def likelihoods(self, text: str) -> np.ndarray | None:
        """Return per-outcome likelihoods normalised to sum to 1, or None if the text has no letters."""
        trigrams = _trigram_buckets(text)
        if not len(trigrams):
            return None
        log_scores = np.append(
            self.log_ratios.take(trigrams, axis=0).sum(axis=0, dtype=float), 0
        )
        weights = np.exp((log_scores - log_scores.max()) / _OVERLAP)
        return weights / weights.sum()


def learn_profiles(docs: DataFrame, label_col: str = "lang") -> LanguageProfiles:
    """Fit language profiles from trigram counts, ignoring rows with no language in ``label_col``."""
    language = lower(trim(col(label_col).cast("string")))
    labelled = docs.select(language.alias("language"), whole_text().alias("text"))
    labelled = labelled.filter(~col("language").isin("", UNDETERMINED))
    language_rows = labelled.select("language").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise DataError(
            f"The column {label_col} names more than {MAX_LANGUAGES} languages."
        )
    languages = tuple(sorted(row.language for row in language_rows))
    shape = (len(languages), 2**_BUCKET_BITS)

    def count_partition_trigrams(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int32)
        counts_by_language = dict(zip(languages, counts))
        for block in split_text_batches(batches):
            for language_code, text in zip(*block.to_pydict().values()):
                counts_by_language[language_code][_trigram_buckets(text)] += 1
        return counts.ravel()

    counts = sum_partition_vectors(
        labelled, count_partition_trigrams, np.prod(shape)
    ).reshape(shape)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - _NOISE_RATE) * frequencies * shape[1] + _NOISE_RATE)
    return LanguageProfiles(languages, np.ascontiguousarray(log_ratios.T, np.float32))


def _trigram_buckets(text: str) -> np.ndarray:
    """Return the distinct hash buckets of the byte trigrams within words and at word boundaries."""
    data = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTERS_ONLY), np.uint8
    )
    buckets = (rolling_hashes(data, 3) >> np.uint64(64 - _BUCKET_BITS)).astype(
        np.uint32
    )
    buckets = np.sort(buckets[data[1:-1] != _SPACE])
    return buckets[find_run_starts(buckets)]
