"""Tests that each corpus pipeline stage is applied and clean documents pass through unchanged."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedmill.llm import queries
from feedmill.llm.__main__ import main
from feedmill.llm.corpus import get_tokenizer_path
from feedmill.registry import collect_public_functions
from feedmill.running import pinned
from tests.llm.support import corpus, generate_text
from tests.support import make_arrow_table, assert_rows_equal

METADATA_SCHEMA_SUFFIX = ", lang string, source string, n_chars bigint"
SCHEMAS = {
    "documents": f"doc_id bigint, text string {METADATA_SCHEMA_SUFFIX}",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def test_each_stage_produces_expected_rows(spark):
    def make_row(doc_id, text, lang="en"):
        return (
            doc_id,
            text,
            lang,
            None if doc_id is None else "web",
            text and len(text) or None,
        )

    passage = generate_text(1, 90)
    original = generate_text(2, 200)
    clean = [make_row(100 + n, generate_text(100 + n, 300)) for n in range(30)]
    clean += [
        make_row(1, generate_text(3, 30_000)),
        make_row(None, generate_text(4, 50), None),
        make_row(3, original),
    ]
    repeated_span_rows = [
        make_row(8, f"{generate_text(5, 99)}:{passage}"),
        make_row(9, f"{passage};{generate_text(6, 99)}"),
    ]
    near_duplicates = [make_row(4, f"{original} again")]
    exact_duplicates = [make_row(2, original), make_row(3, original)]
    unknown_language_rows = [
        make_row(5, None),
        make_row(6, ""),
        make_row(7, "совсем другой язык", None),
    ]
    rewritten = clean + [
        make_row(8, f"{generate_text(5, 99)}:"),
        make_row(9, f";{generate_text(6, 99)}"),
    ]
    distinct = clean + repeated_span_rows
    expected_by_stage = [
        distinct + near_duplicates + exact_duplicates,
        distinct + near_duplicates,
        distinct,
        rewritten,
    ]

    docs = input_docs = corpus(
        spark, expected_by_stage[0] + unknown_language_rows, METADATA_SCHEMA_SUFFIX
    )
    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs = pinned(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
        assert_rows_equal(docs.select(input_docs.columns[:5]), expected)

    token_ids_by_doc = {}
    for chunk in pack(spark, docs, "").orderBy("piece").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(chunk.ids)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    decoded = [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows_equal(decoded, [document[:2] for document in rewritten])


@pytest.mark.parametrize(
    "query",
    [*collect_public_functions(queries).values(), corpus_pipeline.run],
    ids=lambda q: q.__name__,
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    result = query(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[0] == "doc_id"


def test_cli_writes_report(spark, sample_dir, sample_docs, tmp_path):
    output_path = str(tmp_path / "licences")
    main(["licence_report", "--data", sample_dir, "--output", output_path])
    assert spark.read.parquet(output_path).count() == len(sample_docs)
