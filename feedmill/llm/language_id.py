"""Language identification that combines evidence from a document's text, markup and URL.

By Bayes' rule, the posterior probability of a language is proportional to the product of

- the likelihood of the text in that language;
- the likelihood of the declared language, given the accuracy of declarations across the corpus;
- the prior for the document's host.

The prior is hierarchical and is estimated from grouped sums of the text likelihoods. It starts from
the corpus language distribution, adjusted for country-code suffixes, and is updated with the
suffix's other domains, the domain's other hosts and the host's other documents, in that order. This
avoids counting a document twice and smooths small hosts towards their parent levels.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from feedmill.llm.blocks import split_text_batches
from feedmill.llm.corpus import pack_row_struct, row_key, whole_text
from feedmill.llm.language_profiles import UNDETERMINED, LanguageProfiles
from feedmill.llm.web_pages import parse_host_parts
from feedmill.operators.columns import with_columns_computed_once
from feedmill.operators.joins import balanced_lookup, pinned_for_lookup
from feedmill.running import log, pinned, release

# Selected country-code suffixes, grouped by their primary language.
SUFFIX_LANGUAGES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "vi": ("vn",),
    "zh": ("cn", "tw"),
}
MIN_CONFIDENCE = 0.65

_URL_LEVELS = ("suffix", "domain", "host")
# The weight of the prior at each level, as an equivalent number of documents.
_PRIOR_PSEUDOCOUNT = 5.0
# The prior weight of a country's primary language, and the prior accuracy of a declared language.
_SUFFIX_TRUST, _DECLARATION_TRUST = 0.7, 0.8
_MAX_DECLARATION_WEIGHT = 0.99


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    address: str | None = None,
    declared: str | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return (doc_id, language, confidence, text_language, kept) for each input row.

    ``address`` names a column of URLs or source names, and ``declared`` a column of language codes.
    Rows with a null address share one prior, and null declarations are ignored. ``text_language``
    is the prediction from the text alone. Ties are broken alphabetically.

    A text that has no letters or matches no profile is labelled ``und``. ``kept`` is true if the
    language is in ``wanted`` (default: all known languages) with at least ``min_confidence``.
    """
    predictions = _predict_languages(docs, profiles, address, declared)
    passes_filter = _passes_language_filter(profiles, wanted, min_confidence).alias(
        "kept"
    )
    return predictions.select(
        "case.key.doc_id", "language", "confidence", "text_language", passes_filter
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    address: str | None = None,
    declared: str | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the input rows that ``identify_languages`` marks as ``kept``, unchanged.

    If the profiles contain no languages, filtering is skipped and all rows are returned.
    """
    if not profiles.languages:
        log.warning("No language is known, so no text is rejected for its language.")
        return docs
    predictions = _predict_languages(docs, profiles, address, declared)
    rejected = (
        predictions.filter(~_passes_language_filter(profiles, wanted, min_confidence))
        .select("case")
        .distinct()
    )
    rows = pack_row_struct(docs, case=_evidence_key(address, declared))
    return balanced_lookup(
        rows, pinned_for_lookup(rejected), ["case"], "left_anti"
    ).select("row.*")


def _optional_string_column(name: str | None) -> Column:
    return (col(name) if name else lit(None)).cast("string")


def _evidence_key(address: str | None, declared: str | None) -> Column:
    """Build a join key from the row key and a hash of the address and declared language."""
    context_hash = xxhash64(
        _optional_string_column(address), lit("/"), _optional_string_column(declared)
    )
    return struct(row_key().alias("key"), context_hash.alias("context"))


def _passes_language_filter(
    profiles: LanguageProfiles, wanted: Sequence[str] | None, min_confidence: float
) -> Column:
    languages = list(profiles.languages if wanted is None else wanted)
    return col("language").isin(languages) & (col("confidence") >= min_confidence)


def _predict_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    address: str | None,
    declared: str | None,
) -> DataFrame:
    outcomes = profiles.outcomes
    evidence = pinned(_extract_evidence(docs, profiles, address, declared))
    likelihoods = col("likelihoods")
    declared_index = col("claim")
    corpus_stats = evidence.agg(
        _elementwise_sum("likelihoods", outcomes).alias("texts"),
        F.count(likelihoods[declared_index]).alias("claims"),
        zeroifnull(F.sum(likelihoods[declared_index])).alias("right_claims"),
    ).first()
    corpus_prior = [
        (count + 1) / (sum(corpus_stats.texts) + len(outcomes))
        for count in corpus_stats.texts
    ]
    smoothed_correct = (
        corpus_stats.right_claims + _PRIOR_PSEUDOCOUNT * _DECLARATION_TRUST
    )
    accuracy = min(
        smoothed_correct / (corpus_stats.claims + _PRIOR_PSEUDOCOUNT),
        _MAX_DECLARATION_WEIGHT,
    )
    # Likelihood ratio for the declared language, floored at 1 so a declaration never penalises it.
    declared_ratio = max(accuracy / (1 - accuracy) * (len(outcomes) - 1), 1.0)

    rows = balanced_lookup(
        evidence, _compute_host_priors(evidence, outcomes, corpus_prior), _URL_LEVELS
    )
    joint = zip_with(
        likelihoods,
        _leave_one_out_posterior(col("prior"), col("texts"), likelihoods),
        lambda a, b: a * b,
    )
    posterior_weights = transform(
        joint, lambda p, i: when(i == declared_index, p * declared_ratio).otherwise(p)
    )
    odds = col("odds")
    total = aggregate(odds, lit(0.0), lambda acc, value: acc + value)

    def most_likely_language(scores: Column) -> Column:
        position = array_position(scores, array_max(scores)).cast("int")
        return coalesce(element_at(lit(list(outcomes)), position), lit(UNDETERMINED))

    return with_columns_computed_once(rows, odds=posterior_weights).select(
        "case",
        most_likely_language(odds).alias("language"),
        zeroifnull(array_max(odds) / total).alias("confidence"),
        most_likely_language(likelihoods).alias("text_language"),
    )


def _extract_evidence(
    docs: DataFrame,
    profiles: LanguageProfiles,
    address: str | None,
    declared: str | None,
) -> DataFrame:
    """Return each row's key, host parts, declared language index (``claim``) and ``likelihoods``."""
    language_code = regexp_extract(
        lower(_optional_string_column(declared)), r"^\s*([a-z]+)", 1
    )
    outcome_index = array_position(lit(list(profiles.outcomes)), language_code) - 1
    declared_index = when(
        language_code != "", pmod(outcome_index, len(profiles.outcomes))
    ).cast("int")
    rows = docs.select(
        _evidence_key(address, declared).alias("case"),
        *[
            part.alias(level)
            for level, part in parse_host_parts(
                _optional_string_column(address)
            ).items()
        ],
        declared_index.alias("claim"),
        whole_text().alias("text"),
    )

    def compute_likelihoods(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            row_likelihoods = map(profiles.likelihoods, block["text"].to_pylist())
            likelihoods = pa.array(row_likelihoods, pa.list_(pa.float64()))
            yield block.drop_columns("text").append_column("likelihoods", likelihoods)

    return rows.mapInArrow(
        compute_likelihoods,
        f"{rows.drop('text').schema.toDDL()}, likelihoods array<double>",
    )


def _compute_host_priors(
    evidence: DataFrame, outcomes: Sequence[str], corpus_prior: list[float]
) -> DataFrame:
    """Return each host's soft counts per language (``texts``) and ``prior`` from its parent levels."""

    def sum_by_level(
        df: DataFrame, column_name: str, depth: int, alias: str
    ) -> DataFrame:
        sums = df.groupBy(*_URL_LEVELS[:depth]).agg(
            _elementwise_sum(column_name, outcomes).alias(alias)
        )
        return pinned_for_lookup(sums)

    hosts = sum_by_level(evidence, "likelihoods", 3, "texts")
    domains = sum_by_level(hosts, "texts", 2, "domain_texts")
    suffixes = sum_by_level(domains, "domain_texts", 1, "suffix_texts")
    hierarchy = balanced_lookup(
        balanced_lookup(hosts, domains, _URL_LEVELS[:2]), suffixes, _URL_LEVELS[:1]
    )

    prior = lit(corpus_prior)
    for language in SUFFIX_LANGUAGES.keys() & outcomes:
        suffix_prior = [
            (1 - _SUFFIX_TRUST) * prob + _SUFFIX_TRUST * (outcome == language)
            for outcome, prob in zip(outcomes, corpus_prior)
        ]
        matches_suffix = col("suffix").isin(*SUFFIX_LANGUAGES[language])
        prior = when(matches_suffix, lit(suffix_prior)).otherwise(prior)
    prior = _leave_one_out_posterior(prior, col("suffix_texts"), col("domain_texts"))
    prior = _leave_one_out_posterior(prior, col("domain_texts"), col("texts"))
    priors = pinned_for_lookup(
        hierarchy.select(*_URL_LEVELS, "texts", prior.alias("prior"))
    )
    release(hosts, domains, suffixes)
    return priors


def _elementwise_sum(column_name: str, outcomes: Sequence[str]) -> Column:
    return array(
        *[zeroifnull(F.sum(col(column_name)[i])) for i in range(len(outcomes))]
    )


def _leave_one_out_posterior(
    prior: Column, group_counts: Column, member_counts: Column
) -> Column:
    """Return the Dirichlet posterior mean given a group's counts, excluding one member's counts."""
    other_counts = zip_with(
        group_counts,
        member_counts,
        lambda group, member: greatest(group - member, lit(0.0)),
    )
    weights = zip_with(
        other_counts, prior, lambda count, prob: count + _PRIOR_PSEUDOCOUNT * prob
    )
    return aggregate(
        other_counts,
        lit(_PRIOR_PSEUDOCOUNT),
        lambda acc, count: acc + count,
        lambda total: transform(weights, lambda weight: weight / total),
    )
