"""Product recommendations based on the purchases of similar customers.

Customers are clustered into a fixed number of segments, each a distribution over products
(a mixture of multinomials, fitted by hard expectation-maximization). Each customer is recommended
their segment's top products that they have not bought yet. Cost scales with the number of
purchases: there is no customer-product cross join and no self-join of products within a basket.

Weights and likelihoods are fixed-point integers, so results do not depend on summation order.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bit_count,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    zip_with,
)

from feedmill.operators.columns import all_not_null
from feedmill.operators.joins import (
    balanced_lookup,
    filter_allowed_values,
    lookup_join,
    pinned_for_lookup,
)
from feedmill.operators.ranking import get_top_n_rows, add_row_numbers
from feedmill.running import pinned, pinned_with, release

# Scale factor for storing purchase weights and log-likelihoods as integers.
_FIXED_POINT_SCALE = 10_000


@dataclass(frozen=True)
class SegmentationConfig:
    """Model hyperparameters, tuned on the last quarter of a training period."""

    segments: int = 32
    # Smoothing prior: pseudo-purchases per segment, following the global product distribution.
    prior_purchases: int = 200
    # Cap a basket's total weight at this many purchases so bulk buyers don't distort a segment.
    full_basket: int = 20
    # Stop fitting when an iteration's relative log-likelihood improvement falls below this value.
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if not 0 < self.segments < 64 or self.tolerance <= 0:
            raise ValueError("Use 1 to 63 segments and a positive tolerance.")


def get_purchases(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return staged orders with a customer ID, a date, a positive quantity and a known product."""
    purchases = orders.filter(all_not_null("customer_id", "order_date")).filter(
        col("quantity") > 0
    )
    return filter_allowed_values(
        purchases, "product_id", raw_products.select("product_id")
    )


def recommend(
    purchases: DataFrame,
    top_n: int = 5,
    model: SegmentationConfig = SegmentationConfig(),
) -> DataFrame:
    """Recommend ``top_n`` products to each customer from those only other customers bought."""
    pairs = pinned(purchases.select("customer_id", "product_id").distinct())
    assignments = _initialize_memberships(pairs, model.segments)
    tastes, weights = _compute_log_likelihoods(pairs, assignments, model)
    prev_likelihood, likelihood = None, None
    while (
        prev_likelihood is None
        or likelihood - prev_likelihood > model.tolerance * abs(prev_likelihood)
    ):
        stale_tables = (assignments, weights)
        prev_likelihood = likelihood
        assignments, likelihood = _best_segments(pairs, tastes, model.segments)
        tastes, weights = _compute_log_likelihoods(pairs, assignments, model)
        release(*stale_tables)
    return _select_top_unseen_products(pairs, assignments, tastes, top_n)


def _per_segment_array(template: str, segments: int) -> Column:
    """Build an array column by formatting the SQL ``template`` with each segment index."""
    return expr(f"array({', '.join(map(template.format, range(segments)))})")


def _initialize_memberships(pairs: DataFrame, segments: int) -> DataFrame:
    """Seed each segment with all buyers of one best seller; ``memberships`` is a bitmask."""
    buyer_counts = pairs.groupBy("product_id").count()
    seeds = get_top_n_rows(
        buyer_counts, [desc("count"), col("product_id")], segments, "seed_no"
    )
    # Safe to broadcast: one row per segment, regardless of catalog size.
    return (
        lookup_join(pairs, broadcast(seeds), ["product_id"])
        .groupBy("customer_id")
        .agg(
            expr("bit_or(1L << (seed_no - 1)) AS memberships"),
            count("*").alias("basket"),
        )
    )


def _compute_log_likelihoods(
    pairs: DataFrame, assignments: DataFrame, model: SegmentationConfig
) -> tuple[DataFrame, ...]:
    """Compute ``likelihoods``, the log of each product's smoothed share of each segment (M-step).

    Return the likelihoods and the materialized weights table they are derived from.
    """
    segments = model.segments
    purchase_weight = least(lit(1.0), model.full_basket / col("basket")) / bit_count(
        "memberships"
    )
    customer_weights = assignments.select(
        "customer_id",
        "memberships",
        ceil(purchase_weight * _FIXED_POINT_SCALE).alias("weight"),
    )
    segment_weights = _per_segment_array(
        "coalesce(sum(weight * getbit(memberships, {})), 0)", segments
    )
    product_weights, totals = pinned_with(
        lookup_join(pairs, customer_weights, ["customer_id"])
        .groupBy("product_id")
        .agg(segment_weights.alias("bought"), count("*").alias("buyers")),
        pairs=F.sum("buyers"),
        sizes=_per_segment_array("coalesce(sum(bought[{}]), 0)", segments),
    )
    prior = _FIXED_POINT_SCALE * model.prior_purchases
    pseudo_count = col("buyers") * (prior / (totals["pairs"] or 1))
    log_likelihoods = zip_with(
        "bought",
        lit(np.array(totals["sizes"], float) + prior),
        lambda weight, segment_total: floor(
            log((weight + pseudo_count) / segment_total) * _FIXED_POINT_SCALE
        ),
    )
    return (
        product_weights.select("product_id", log_likelihoods.alias("likelihoods")),
        product_weights,
    )


def _best_segments(
    pairs: DataFrame, tastes: DataFrame, segments: int
) -> tuple[DataFrame, int]:
    """Return each customer's most likely ``segment`` and the total log-likelihood (E-step)."""
    segment_scores = _per_segment_array("sum(likelihoods[{}])", segments)
    baskets = (
        balanced_lookup(pairs, tastes, ["product_id"])
        .groupBy("customer_id")
        .agg(segment_scores.alias("fits"), count("*").alias("basket"))
    )
    best_segment = (array_position("fits", array_max("fits")) - 1).cast("int")
    best_score = array_max("fits").alias("fit")
    assignments = baskets.select(
        "customer_id", "basket", best_segment.alias("segment"), best_score
    )
    assignments, totals = pinned_with(
        assignments.withColumn("memberships", expr("1L << segment")), fit=F.sum("fit")
    )
    return assignments, totals["fit"] or 0


def _select_top_unseen_products(
    pairs: DataFrame, assignments: DataFrame, tastes: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products in each customer's segment that they have not bought.

    For a customer who bought n products, these fall within the first n + top_n ranks, so
    candidate generation stops there.
    """
    scores = tastes.select(
        "product_id", posexplode("likelihoods").alias("segment", "fit")
    )
    negated_scores = scores.withColumn("misfit", -col("fit"))
    rankings = add_row_numbers(negated_scores, ["segment"], ["misfit", "product_id"])
    rankings = rankings.select(
        "segment", col("row_number").alias("place"), "product_id"
    )
    candidate_ranks = assignments.withColumn(
        "place", explode(sequence(lit(1), col("basket") + top_n))
    )
    candidates = balanced_lookup(
        candidate_ranks, pinned_for_lookup(rankings), ["segment", "place"], "inner"
    )
    unseen_products = candidates.join(pairs, ["customer_id", "product_id"], "left_anti")
    recommendation_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("place")
    )
    ranked_products = unseen_products.select(
        "customer_id", recommendation_rank.alias("pick_no"), "product_id"
    )
    return ranked_products.filter(col("pick_no") <= top_n)
