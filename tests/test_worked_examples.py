"""Tests that compare reports on small synthetic inputs with hand-calculated results."""

import hashlib
import json
from datetime import date, datetime

import pytest

from feedmill.plans.indicators import queries as indicators
from feedmill.plans.metrics import queries as metrics
from feedmill.plans.places import queries as places
from feedmill.plans.reviews import queries as reviews
from feedmill.plans.sales import queries as sales
from tests.support import assert_rows_equal, write_inputs

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DAY_1, DAY_2, DAY_3, DAY_4 = (date(2025, 3, day) for day in range(1, 5))
EARLY, LATE, LATER = (datetime(2025, 3, day) for day in (1, 20, 21))


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_page_body(page_number: int, record_count: int) -> str:
    return json.dumps(
        [{"page": page_number, "pages": 2, "total": 3}, [{}] * record_count]
    )


def make_crawl_body(**ratings: float | None) -> str:
    return json.dumps(
        [
            {"placeId": place_id, "totalScore": score}
            for place_id, score in ratings.items()
        ]
    )


def hash_customer_id(customer_id: int) -> str:
    return hashlib.md5(b"%d" % customer_id).hexdigest()


# A's HDI rises by 0.02 per year and is missing for 2002. B is only in this feed, as "B" and "b".
HDI_ROWS = [("A", 2000, 0.52), ("A", 2001, 0.54), ("A", 2003, 0.58), ("A", 2004, 0.6)]
HDI_ROWS += [
    ("A", 2005, 0.62),
    ("B", 2000, 0.9),
    ("b", 2000, 0.8),
    ("C", 2000, 0.5),
    ("C", 2001, 0.6),
]
# Country code, year, GDP per capita and FDI net inflows.
WDI_ROWS = [
    ("A", 2000, 100, 10),
    ("A", 2001, 110, 30),
    ("A", 2003, 121, 80),
    ("A", 2002, 1, 1),
]
WDI_ROWS += [("C", 2000, 100, 20), ("C", 2001, 50, 60)]
ANN = {"name": "Ann", "stars": 5}
BO = {"name": "Bo", "stars": 2}

TABLES = {
    "hdi_raw": [
        dict(
            country_iso_code=code,
            country=code,
            year=str(year),
            indicator_code=name,
            value=value,
        )
        for code, year, hdi in HDI_ROWS
        for name, value in (("hdi", str(hdi)), ("le", "70"), ("mys", "8"))
    ],
    "wdi_raw": [
        dict(
            country_code=code,
            country_name=code,
            year=str(year),
            indicator_name=name,
            value=value,
        )
        for code, year, *values in WDI_ROWS
        for name, value in zip(("GDP_Per_Capita", "FDI_Net_Inflows"), values)
    ],
    "tracked_countries": table("country_code", ("C",), ("C",), ("a",)),
    "wdi_responses": table(
        "request_id status_code body",
        *[
            (1, 200, make_page_body(1, 1)),
            (1, 200, make_page_body(1, 2)),
            (1, 200, make_page_body(2, 1)),
        ],
        *[
            (2, 200, make_page_body(1, 2)),
            (2, 500, make_page_body(2, 1)),
            (3, 200, "["),
        ],
    ),
    "raw_products": table("product_id price", ("pen", 2), ("ink", 10), ("pad", None)),
    "raw_customers": table(
        "customer_id city", (1, "Bay"), (1, "Cove"), (2, "Bay"), (3, None)
    ),
    "raw_orders": table(
        "order_id customer_id product_id order_date quantity loaded_at",
        (1, 1, "pen", "2024-01-05", "3", datetime(2024, 1, 6)),
        (2, 2, "ink", "2024-01-09", "1.5", datetime(2024, 1, 12)),
        (3, 1, "pen", "2024-02-01", "-1", datetime(2024, 2, 1)),
        (4, 9, "pen", "2024-02-02", "8", datetime(2024, 2, 4)),
        (5, 1, "pen", "2024-02-30", "1", datetime(2024, 2, 9)),
        (6, 2, "cup", "2024-02-03", "1", datetime(2024, 2, 9)),
    ),
    "places_raw": table(
        "place_id scraped_at total_score reviews_count categories reviews",
        ("a", EARLY, 3.0, 1, ["Cafe"], [ANN, {}]),
        ("a", LATE, 4.0, 3, ["Cafe"], [ANN, {}]),
        ("a", LATER, 4.0, 3, ["Cafe", "Bar", "Cafe"], [ANN, BO, None, ANN]),
        ("b", EARLY, 2.0, 1, ["Cafe"], [{"stars": 9}]),
        ("c", EARLY, None, None, ["Cafe"], None),
    ),
    "metric_loads": table(
        "metric_date average_rating", (DAY_1, 1.0), (DAY_1, 4.0), (DAY_3, 5.0)
    ),
    "place_files": table(
        "run_date attempt body",
        *[
            (DAY_1, 1, make_crawl_body(a=1, z=1)),
            (DAY_1, 2, make_crawl_body(a=4, b=3, c=2)),
            (DAY_1, 3, "["),
        ],
        *[
            (DAY_2, 1, make_crawl_body(a=None)),
            (DAY_3, 1, make_crawl_body(a=1, c=2)),
            (DAY_3, 1, make_crawl_body(a=5)),
        ],
        (DAY_4, 1, make_crawl_body(a=5, b=None, c=2)),
    ),
}

EXPECTED_RESULTS = {
    indicators.wdi_page_audit: [
        (1, 2, 2, 3, 3, True),
        (2, 2, 1, 3, 2, False),
        (3, None, 0, None, 0, False),
    ],
    indicators.row_reconciliation: [
        ("hdi", 27, 9, 9, 2, 2, 5, False),
        ("wdi", 12, 6, 6, 0, 1, 5, False),
    ],
    indicators.indicator_growth: [
        ("A", 2000, None, None, 10.0),
        ("A", 2001, 0.02, 0.1, 20.0),
        ("A", 2003, None, None, 40.0),
        ("C", 2000, None, None, 20.0),
        ("C", 2001, 0.1, -0.5, 40.0),
    ],
    indicators.hdi_trend_forecast: [
        ("A", 2006 + n, 0.64 + 0.02 * n, 5) for n in range(5)
    ],
    indicators.series_gaps: [("A", 2002, 2002, 1)],
    indicators.conflicting_observations: [("hdi", "B", 2000, "hdi", 2, 0.9, 0.8, 0.9)],
    indicators.join_cardinality_check: [("hdi", "B", 2000, 2)],
    indicators.join_unmatched_keys: [
        ("A", 2002, "wdi", True),
        ("A", 2004, "hdi", True),
        ("A", 2005, "hdi", True),
        ("B", 2000, "hdi", False),
    ],
    indicators.feed_coverage: [
        *[("hdi", name, 9, 3, 2000, 2005) for name in ("hdi", "le", "mys")],
        *[
            ("wdi", name, 6, 2, 2000, 2003)
            for name in ("GDP_Per_Capita", "FDI_Net_Inflows")
        ],
        ("hdi", None, 27, 3, 2000, 2005),
        ("wdi", None, 12, 2, 2000, 2003),
    ],
    indicators.hdi_level_counts: [("Low", 3, 1), ("Medium", 2, 2)],
    indicators.hdi_level_transitions: [
        (2001, "Low", "Low", 1),
        (2001, "Low", "Medium", 1),
    ],
    indicators.country_rank_by_year: [
        ("A", 2000, 0.52, 100.0, 1, 1, None),
        ("A", 2001, 0.54, 110.0, 2, 1, 1),
        ("A", 2003, 0.58, 121.0, 1, 1, None),
        ("C", 2000, 0.5, 100.0, 2, 1, None),
        ("C", 2001, 0.6, 50.0, 1, 2, 2),
    ],
    indicators.report_trend: [
        ("A", "A", 2000, 0.52, 10.0),
        ("A", "A", 2001, 0.54, 30.0),
        ("A", "A", 2003, 0.58, 80.0),
    ],
    indicators.report_correlation: [
        (2000, 2, 0.51, 15.0, -1.0),
        (2001, 2, 0.57, 45.0, 1.0),
        (2003, 1, 0.58, 80.0, None),
        (None, 5, 0.548, 40.0, 4.2 / (0.00688 * 3400) ** 0.5),
    ],
    indicators.report_detail_export: [
        ("C", 2000, 0.5, 20.0, "Low"),
        ("C", 2001, 0.6, 60.0, "Medium"),
    ],
    sales.sales_by_city_month: [
        ("Bay", JANUARY, 2, 2, 5, 26),
        ("Bay", FEBRUARY, 1, 1, -1, -2),
        (None, FEBRUARY, 1, 1, 8, 16),
    ],
    sales.top_products_per_city: [("Bay", "ink", 20, 1), ("Bay", "pen", 4, 2)],
    sales.orders_reconciliation: [(JANUARY, 2, 0, 0, 2, 2), (FEBRUARY, 4, 1, 1, 2, 2)],
    sales.customer_sales_summary: [
        (1, hash_customer_id(1), 2, 4, date(2024, 1, 5), FEBRUARY),
        (2, hash_customer_id(2), 1, 20, date(2024, 1, 9), date(2024, 1, 9)),
        (3, hash_customer_id(3), 0, 0, None, None),
    ],
    sales.product_sales_summary: [
        ("pen", 3, 2, 10, 20, 0.5),
        ("ink", 1, 1, 2, 20, 0.5),
        ("pad", 0, 0, 0, 0, 0.0),
    ],
    sales.declared_tests_job: [
        ("raw_orders", "loaded_at", "not_null", 0, "pass"),
        ("raw_products", "product_id", "unique", 0, "pass"),
        ("raw_products", "price", "not_null", 1, "fail"),
        ("raw_customers", "city", "not_null", 1, "fail"),
        ("stg_orders", "no_such_column", "not_null", None, "error"),
        ("stg_orders", "quantity", "no_such_kind", None, "error"),
        ("stg_orders", "product_id", "relationships", 1, "fail"),
        ("stg_orders", "customer_id", "relationships", 1, "fail"),
        ("no_such_model", "order_id", "unique", None, "error"),
        ("fact_sales", "quantity", "custom", 1, "fail"),
    ],
    places.category_rating_summary: [("Cafe", 3, 2, 3.0, 3.5), ("Bar", 1, 1, 4.0, 4.0)],
    places.place_review_audit: [
        ("a", 4.0, 3, 0, 1, 0, 0, 2, 0, 4.0),
        ("b", 2.0, 1, 0, 0, 0, 0, 0, 1, None),
        ("c", None, 0, 0, 0, 0, 0, 0, 0, None),
    ],
    places.place_rating_history: [
        ("a", EARLY, LATE, 3.0, 1),
        ("a", LATE, None, 4.0, 3),
        ("b", EARLY, None, 2.0, 1),
        ("c", EARLY, None, None, 0),
    ],
    places.rating_distribution: [
        (EARLY.date(), 3, 2, 2.0, 2.5, 3.0),
        (LATE.date(), 1, 1, 4.0, 4.0, 4.0),
        (LATER.date(), 1, 1, 4.0, 4.0, 4.0),
    ],
    places.snapshot_changes_job: [
        (DAY_1, "a", None, "added", None, None, 4.0),
        (DAY_1, "b", None, "added", None, None, 3.0),
        (DAY_1, "c", None, "added", None, None, 2.0),
        (DAY_3, "a", DAY_1, "changed", "rating", 4.0, 5.0),
        (DAY_3, "b", DAY_1, "removed", None, 3.0, None),
        (DAY_4, "b", DAY_3, "added", None, None, None),
    ],
    reviews.review_history_job: [
        ("a", "Ann", 5, 1, EARLY, LATER),
        ("a", "Ann", 5, 2, LATER, LATER),
        ("a", "Bo", 2, 1, LATER, LATER),
        ("a", None, None, 1, EARLY, LATE),
        ("b", None, 9, 1, EARLY, EARLY),
    ],
    metrics.daily_metric_trend: [
        (DAY_1, 4.0, False, None, 4.0),
        (DAY_2, None, True, 4.0, 4.0),
        (DAY_3, 5.0, False, 4.0, 4.5),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("examples"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_report_matches_expected_results(spark, example_dir, query):
    assert_rows_equal(query(spark, example_dir), EXPECTED_RESULTS[query])
