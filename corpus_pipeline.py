"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve the document schema. Null, empty and duplicate rows are handled as
documented by each stage's operator, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmill.llm.corpus import read_table, get_tokenizer_path
from feedmill.llm.exact_duplicates import drop_exact_duplicates
from feedmill.llm.language_id import filter_by_language
from feedmill.llm.language_profiles import learn_profiles
from feedmill.llm.near_duplicates import drop_near_duplicates
from feedmill.llm.packing import tokenize_into_pieces, assign_to_sequences
from feedmill.llm.queries import TOKENIZER_FILE
from feedmill.llm.repeated_spans import remove_repeated_spans
from feedmill.llm.subwords import SubwordTokenizer
from feedmill.running import cleanup_shuffle_files, pinned, release

# Low enough to remove any repeated 50-word passage, even if the words are short.
PASSAGE_BYTES = 200


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't confidently match a language learned from the ``lang`` labels."""
    return filter_by_language(docs, learn_profiles(docs), address="source")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that still occur more than once."""
    return remove_repeated_spans(docs, PASSAGE_BYTES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning one row per piece with its token IDs, sequence and offset."""
    return assign_to_sequences(
        tokenize_into_pieces(docs, SubwordTokenizer(get_tokenizer_path(TOKENIZER_FILE)))
    )


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = pinned(stage(spark, docs, sf_dir))
        release(previous_docs)
        cleanup_shuffle_files(spark)
    return docs
