"""Reports that run each operator with its default settings on a directory of Parquet tables.

``documents`` has doc_id, text, lang and source, ``labels`` has doc_id and toxic, and ``pages`` has
page_id, url and html. Large outputs are reduced to digests so that runs can be compared.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, length, lit, sha2, size
from pyspark.sql.types import LongType

from feedmill.llm import byte_pairs, packing, web_pages
from feedmill.llm.blocks import unpack_list_array
from feedmill.llm.corpus import in_fold, read_table, get_tokenizer_path
from feedmill.llm.exact_duplicates import find_exact_duplicates
from feedmill.llm.language_id import identify_languages
from feedmill.llm.language_model import score_texts, train_language_model
from feedmill.llm.language_profiles import learn_profiles
from feedmill.llm.licences import scan_licences
from feedmill.llm.near_duplicates import find_near_duplicates
from feedmill.llm.repeated_spans import find_repeated_spans
from feedmill.llm.subwords import SubwordTokenizer
from feedmill.llm.toxicity import score_toxicity, train_toxicity
from feedmill.llm.vocabulary import Vocabulary

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Same vocabulary as TOKENIZER_FILE.
SCORING_RANK_FILE = "byte_bpe_50k.tiktoken"


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated substrings of 400 bytes."""
    return find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(RANK_FILE))
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), vocabulary)
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page; each row has a doc_id or a page_id.

    Language profiles are trained on the documents. Documents use their source as the host, while
    pages use their URL and the language declared in their HTML.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        col("page_id").alias("doc_id"),
        "url",
        web_pages.extract_main_text(col("html")).alias("text"),
        web_pages.extract_declared_language(col("html")).alias("declared"),
    )
    profiles = learn_profiles(docs)
    doc_languages = identify_languages(docs, profiles, address="source")
    page_languages = identify_languages(
        pages, profiles, address="url", declared="declared"
    )
    return doc_languages.unionByName(
        page_languages.withColumnRenamed("doc_id", "page_id"), True
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's sequence id and offset after packing into 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, SubwordTokenizer(get_tokenizer_path(TOKENIZER_FILE))
    )
    checksum_udf = arrow_udf(_checksums, LongType())
    return packing.assign_to_sequences(
        pieces.withColumn("ids_crc32", checksum_udf("ids")).drop("ids")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability, holding out a seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    vocabulary = Vocabulary.from_file(get_tokenizer_path(SCORING_RANK_FILE))
    model = train_language_model(docs, vocabulary, held_out=is_held_out)
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document mentions or grants."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def _checksums(id_lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian 32-bit integers."""
    ids, offsets = unpack_list_array(id_lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
