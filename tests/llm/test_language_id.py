"""Tests for language identification: held-out accuracy and the effect of each signal."""

import pytest
from pyspark.sql.functions import col, trim

from feedmill.llm import queries, web_pages
from feedmill.llm.corpus import read_table
from feedmill.llm.language_id import identify_languages, filter_by_language
from feedmill.llm.language_profiles import learn_profiles
from tests.llm.support import corpus
from tests.support import assert_rows_equal, make_df, read_input_rows, collect_rows

# Two synthetic languages in which the word "hotel" has the same frequency.
ENGLISH = "wick jump hotel"
GERMAN = "zarb dung hotel"
EITHER = "hotel"
PAGE_SCHEMA_SUFFIX = ", url string, declared string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, ENGLISH, "EN"), (2, GERMAN, "de"), (3, "other", None), (4, None, "de")]
    return learn_profiles(corpus(spark, rows, ", lang string"))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    trained_profiles = learn_profiles(docs.filter("doc_id % 2 = 0"))
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), trained_profiles, "source"
    ).collect()
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(sample_dir, "documents")
    }
    assert sum(
        row.kept and row.language == labels[row.doc_id] for row in predictions
    ) > 0.98 * len(predictions)


def test_page_metadata_only_decides_ambiguous_text(spark, profiles, without_broadcasts):
    rows = [(0, GERMAN, "https://a.one.example/", "de")] * 40
    rows += [(0, ENGLISH, "https://b.one.example/", "en")] * 15
    rows += [(0, ENGLISH, "https://two.example/", "en")] * 25
    cases = {
        (EITHER, "https://a.one.example/host", None): "de",
        (EITHER, "https://b.one.example/host-over-domain", None): "en",
        (EITHER, "https://new.one.example/domain", None): "de",
        (EITHER, "https://new.two.example/domain", None): "en",
        (EITHER, "https://example.de/suffix", None): "de",
        (EITHER, "https://example.co.uk/suffix", None): "en",
        (EITHER, "https://three.example/markup", "de-AT"): "de",
        (EITHER, "https://four.example/markup", "EN"): "en",
        (ENGLISH, "https://a.one.example/text-over-all", "de"): "en",
    }
    rows += [(doc_id, *case) for doc_id, case in enumerate(cases, 1)]
    result = identify_languages(
        corpus(spark, rows, PAGE_SCHEMA_SUFFIX), profiles, "url", "declared"
    )
    predictions = result.filter("doc_id > 0 AND confidence > 0.6").select(
        "doc_id", "language"
    )
    assert_rows_equal(predictions, enumerate(cases.values(), 1))


def test_filter_handles_edge_cases_and_preserves_matching_rows(spark, profiles):
    accepted = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, ENGLISH),
        (2, f"{ENGLISH} " * 50_000),
    ]
    rejected = [
        (1, GERMAN),
        (3, None),
        (4, ""),
        (None, "12 + 3"),
        (5, "совсем другой язык"),
    ]
    docs = corpus(
        spark, [(*row, None, None) for row in accepted + rejected], PAGE_SCHEMA_SUFFIX
    )
    result = filter_by_language(docs, profiles, "url", "declared", wanted=["en"])
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result.select("doc_id", "text"), accepted)


def test_tie_resolves_to_first_language_and_is_rejected(spark, profiles):
    result = identify_languages(corpus(spark, [(1, EITHER), (2, None)]), profiles)
    expected = [(1, "de", 0.5, "de", False), (2, "und", 0.0, "und", False)]
    assert_rows_equal(result, expected, tolerance=1e-3)


def test_filter_keeps_all_rows_when_corpus_has_no_labels(spark):
    docs = corpus(spark, [(1, ENGLISH, None), (2, None, None)], ", lang string")
    assert filter_by_language(docs, learn_profiles(docs)).count() == 2


def test_html_and_url_parsing_tolerates_malformed_input(spark):
    html_cases = {
        '<html class=x LANG="de-AT"><nav>menu</nav><p>My&nbsp;text<!-- no -->': (
            "My text",
            "de",
        ),
        "<meta content=fr http-equiv=Content-Language>a<script>t = '</p>'": ("a", "fr"),
        '<html lang=""><p lang="en">1 < 2': ("1 < 2", None),
        None: (None, None),
    }
    value = col("value")
    html_df = make_df(spark, "value string", zip(html_cases))
    parsed_df = html_df.select(
        trim(web_pages.extract_main_text(value)),
        web_pages.extract_declared_language(value),
    )
    assert collect_rows(parsed_df) == list(html_cases.values())

    url_cases = {
        "HTTPS://me@Shop.Example.co.uk:80/a.b?c": (
            "uk",
            "example.co.uk",
            "shop.example.co.uk",
        ),
        "a.b.example.org./": ("org", "example.org", "a.b.example.org"),
        "books": ("", "books", "books"),
        None: ("", "", ""),
    }
    urls_df = make_df(spark, "value string", zip(url_cases))
    assert collect_rows(
        urls_df.select(*web_pages.parse_host_parts(value).values())
    ) == list(url_cases.values())


def test_report_covers_all_documents_and_pages(spark, sample_dir, sample_docs):
    report = queries.language_report(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report if row.page_id is None) == sorted(
        dict(sample_docs)
    )
    languages = {row.page_id: row.language for row in report if row.doc_id is None}
    pages = read_input_rows(sample_dir, "pages")
    matches_declared = [
        f'lang="{languages[page["page_id"]]}"' in page["html"] for page in pages
    ]
    assert sum(matches_declared) > 0.98 * len(pages)
