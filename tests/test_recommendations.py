"""Test product recommendation constraints and hit rate on held-out purchases."""

from collections import Counter, defaultdict

from feedmill.plans.sales import recommendations
from feedmill.plans.sales.queries import product_recommendations
from feedmill.plans.sales.recommendations import SegmentationConfig, recommend
from feedmill.plans.sales.sql import SALES
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    run_sql,
    write_inputs,
)

SCHEMA = "customer_id bigint, product_id string"


def assert_valid_recommendations(recs, purchases) -> None:
    all_products = {product for _, product in purchases}
    candidates_by_customer = defaultdict(lambda: set(all_products))
    for customer, product in purchases:
        candidates_by_customer[customer].discard(product)
    recs_by_customer = defaultdict(dict)
    for customer, rank, product in recs:
        assert (
            customer in candidates_by_customer
            and rank not in recs_by_customer[customer]
        )
        recs_by_customer[customer][rank] = product
    for customer, candidates in candidates_by_customer.items():
        expected_count = min(5, len(candidates))
        assert sorted(recs_by_customer[customer]) == list(range(1, expected_count + 1))
        assert (
            len(candidates.intersection(recs_by_customer[customer].values()))
            == expected_count
        )


def load_purchases(data_dir: str, comparison_op: str) -> set[tuple]:
    statement = f"""
        SELECT customer_id, product_id FROM ({SALES})
        WHERE customer_id IS NOT NULL AND quantity > 0 AND order_date {comparison_op} '2024-10-01'
    """
    return set(run_sql(statement, data_dir).fetchall())


def test_trains_only_on_valid_purchases_before_cutoff(spark, tmp_path):
    def make_order(customer, product, quantity="1", day="2024-09-30"):
        return dict(
            customer_id=customer, product_id=product, quantity=quantity, order_date=day
        )

    orders = [
        make_order(1, "a"),
        make_order(1, "a"),
        make_order(2, "b"),
        make_order(2, "a", day="2024-10-01"),
    ]
    orders += [
        make_order(None, "c"),
        make_order(3, None),
        make_order(3, "unknown"),
        make_order(3, "c", day=None),
    ]
    orders += [make_order(3, "c", quantity) for quantity in ("0.4", "-1", "two", None)]
    products = [{"product_id": product} for product in ("a", "a", "b", "c", None)]
    data_dir = write_inputs(tmp_path, {"raw_orders": orders, "raw_products": products})
    assert_rows_equal(
        product_recommendations(spark, data_dir), [(1, 1, "b"), (2, 1, "a")]
    )


def test_recommendations_outperform_popularity_baseline_without_leakage(
    spark, sample_dir
):
    train = load_purchases(sample_dir, "<")
    holdout = load_purchases(sample_dir, ">=")
    recs = collect_rows(product_recommendations(spark, sample_dir))
    assert_valid_recommendations(recs, train)

    buyer_counts = Counter(product for _, product in train)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = set()
    for customer in {customer for customer, _ in train}:
        baseline.update(
            [(customer, p) for p in best_sellers if (customer, p) not in train][:5]
        )
    hits = holdout.intersection((customer, product) for customer, _, product in recs)
    assert len(hits) > 1.5 * len(holdout & baseline) > 150

    assert_rows_equal(recommend(make_df(spark, SCHEMA, train).repartition(5)), recs)


def test_recommends_remaining_products_when_few_are_unpurchased(spark):
    baskets = {1: range(12), 2: range(10), 3: [0, 0], 4: [11]}
    purchases = [
        (customer, f"p{n}") for customer, basket in baskets.items() for n in basket
    ]
    config = SegmentationConfig(segments=2)
    assert_valid_recommendations(
        collect_rows(recommend(make_df(spark, SCHEMA, purchases), model=config)),
        purchases,
    )


def test_fit_stops_when_likelihood_improvement_is_below_tolerance(spark, monkeypatch):
    likelihoods = [-1000, -900, -850, -845, -100]
    assign_segments = recommendations._best_segments
    monkeypatch.setattr(
        recommendations,
        "_best_segments",
        lambda *args: (assign_segments(*args)[0], likelihoods.pop(0)),
    )
    recommend(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b")]),
        model=SegmentationConfig(segments=2),
    )
    assert likelihoods == [-100]
