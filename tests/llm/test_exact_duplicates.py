"""Test exact deduplication and the Bloom filter that avoids shuffling most rows."""

import hashlib
import re

import pytest

from feedmill.llm import exact_duplicates as module
from feedmill.llm import queries, sql
from feedmill.llm.exact_duplicates import (
    MAX_FILTER_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import corpus, make_edge_case_rows, get_physical_plan
from tests.support import assert_matches_sql, assert_rows_equal

ROWS = [
    (1, "a"),
    (3, "a"),
    (2, "a"),
    (None, "a"),
    (4, "A"),
    (5, "a "),
    (6, "é"),
    (7, "é"),
]
ROWS += [*make_edge_case_rows(), *((100 + n, "hot") for n in range(600))]


def group_ids_by_text() -> dict[str, list]:
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return {
        text: sorted(ids, key=lambda doc_id: doc_id or 0)
        for text, ids in ids_by_text.items()
    }


def test_find_exact_duplicates_assigns_canonical_id_to_every_row(spark):
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_ids_by_text().items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(corpus(spark, ROWS))
    assert_rows_equal(result_df, expected)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(result_df))


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = corpus(spark, ROWS)
    result_df = drop_exact_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(ids[-1], text) for text, ids in group_ids_by_text().items()],
    )


@pytest.mark.parametrize(
    ("limit", "fewest", "most"), [(MAX_FILTER_BYTES, 0, 0.02), (1, 0.5, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, fewest, most):
    docs_df = spark.range(31_000).selectExpr(
        "id AS doc_id", "string(id % 30000) AS text"
    )
    _, candidates_df = module._split_duplicate_candidates(
        *module._build_duplicate_filter(docs_df, limit)
    )
    counts = dict(
        candidates_df.groupBy(candidates_df.doc_id % 30_000 < 1000).count().collect()
    )
    assert counts[True] == 2000
    assert fewest < counts[False] / 29_000 < most


def test_exact_duplicate_groups_matches_sql_on_sample_corpus(spark, sample_dir):
    result_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sql.EXACT_DUPLICATE_GROUPS, sample_dir)
