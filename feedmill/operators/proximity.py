"""Exact single-linkage clustering with a distance threshold, without an all-pairs comparison.

Space is divided into cubic grid cells small enough that any two points in a cell are within the
threshold. Each cell is therefore one graph node, however many points it contains. Two nearby cells
share an edge if any point in one is within the threshold of any point in the other. Their bounding
boxes and one probe point each usually decide this; otherwise both boxes are split and retested.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from feedmill.functions.geo import chord_length_metres, to_cartesian
from feedmill.operators.columns import all_not_null, build_struct, union_by_name
from feedmill.operators.components import connected_components
from feedmill.operators.joins import balanced_lookup, lookup_join
from feedmill.running import pinned, pinned_with

_AXES = ("x", "y", "z")
# Neighbour search joins on blocks of this many cells per side, which bounds the rows per join key.
_BLOCK_CELLS = 8
# A box with at most this many points is split into individual points instead of octants.
_SMALL_BOX_THRESHOLD = 16


def cluster_by_proximity(points: DataFrame, radius_metres: float) -> DataFrame:
    """Cluster rows of (id, kind, latitude, longitude), returning (id, cluster_id, cluster_size).

    Points of the same ``kind`` are linked if their great-circle distance is at most
    ``radius_metres``. Each connected component is a cluster, and ``cluster_id`` is its smallest id.
    Ids must be unique and coordinates valid. ``points`` is read several times.
    """
    max_distance = chord_length_metres(radius_metres)
    cell_size = 0.999 * max_distance / math.sqrt(3)
    cartesian_df = points.select(
        "id", "kind", to_cartesian(col("latitude"), col("longitude")).alias("point")
    )
    cell_coords = {axis: floor(col("point")[axis] / cell_size) for axis in _AXES}
    cartesian_df = cartesian_df.select(
        "id",
        "point",
        build_struct(kind=col("kind"), **cell_coords).alias("cell"),
        lit("").alias("path"),
    )
    cells = pinned(
        cartesian_df.groupBy("cell", "path").agg(
            _bounding_box_agg(), F.min("id").alias("first_id")
        )
    )

    edges = _find_cell_edges(
        cartesian_df,
        _find_nearby_cell_pairs(cells, max_distance, cell_size * _BLOCK_CELLS),
        max_distance,
    )
    labelled_cells = lookup_join(
        cells, connected_components(edges).toDF("cell", "component"), ["cell"]
    )
    members = pinned(
        labelled_cells.filter(
            all_not_null("component") | (col("box.points") > 1)
        ).select(
            "cell",
            "first_id",
            "box.points",
            coalesce("component", "cell").alias("component"),
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"), F.sum("points").alias("cluster_size")
    )
    cell_clusters = balanced_lookup(
        members.select("cell", "component"), clusters, ["component"]
    )
    return balanced_lookup(
        cartesian_df, cell_clusters.drop("component"), ["cell"]
    ).select(
        "id",
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _bounding_box_agg() -> Column:
    """Aggregate the points of a (cell, path) group into their bounds, count and a probe point."""
    point = col("point")
    return build_struct(
        cell=col("cell"),
        path=col("path"),
        points=count("*"),
        low=build_struct(**{axis: F.min(point[axis]) for axis in _AXES}),
        high=build_struct(**{axis: F.max(point[axis]) for axis in _AXES}),
        probe=F.min(point),
    ).alias("box")


def _find_nearby_cell_pairs(
    cells: DataFrame, max_distance: float, block_size: float
) -> DataFrame:
    """Find candidate box pairs (a, b) by joining each cell to at most eight blocks in range."""
    box, cell = col("box"), col("cell")
    cells_by_block = cells.select(
        box.alias("b"),
        cell["kind"].alias("kind"),
        *[floor(cell[axis] / _BLOCK_CELLS).alias(axis) for axis in _AXES],
    )
    replicated_cells = cells
    margin = 1.001 * max_distance
    for axis in _AXES:
        first_block = floor((box["low"][axis] - margin) / block_size)
        last_block = floor((box["high"][axis] + margin) / block_size)
        replicated_cells = replicated_cells.withColumn(
            axis, explode(sequence(first_block, last_block))
        )
    replicated_cells = replicated_cells.select(
        box.alias("a"), cell["kind"].alias("kind"), *_AXES
    )
    pairs = replicated_cells.join(cells_by_block, ["kind", *_AXES])
    return pairs.filter(col("a.cell") < col("b.cell")).select("a", "b")


def _find_cell_edges(
    points: DataFrame, pairs: DataFrame, max_distance: float
) -> DataFrame:
    """Find the cell pairs (a, b) whose closest points are at most ``max_distance`` apart."""
    a, b = col("a"), col("b")

    def is_within_distance(low: str, high: str) -> Column:
        gaps = [
            greatest(
                a[low][axis] - b[high][axis], b[low][axis] - a[high][axis], lit(0.0)
            )
            for axis in _AXES
        ]
        return reduce(add, [gap * gap for gap in gaps]) <= max_distance * max_distance

    is_candidate = is_within_distance("low", "high")
    is_linked = is_within_distance("probe", "probe")
    cell_pair = build_struct(a=a["cell"], b=b["cell"])
    edge_dfs = []
    while True:
        candidates = pairs.filter(is_candidate).withColumns(
            {"linked": is_linked, "cells": cell_pair}
        )
        pairs, metrics = pinned_with(candidates, open=count_if(~col("linked")))
        edge_dfs.append(pairs.filter("linked").select("cells").distinct())
        if not metrics["open"]:
            return union_by_name(edge_dfs).select("cells.*")
        unresolved_pairs = lookup_join(pairs, edge_dfs[-1], ["cells"], "left_anti")
        points, pairs = _split_boxes(points, unresolved_pairs)


def _split_boxes(points: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split both boxes of every pair. Return their points, one level deeper, and the new pairs."""
    point = col("point")
    low = col("low")
    high = col("high")
    # Compare distances to the bounds, since the midpoint of adjacent doubles rounds to one of them.
    octant = struct(
        *[point[axis] - low[axis] > high[axis] - point[axis] for axis in _AXES]
    )
    path_suffix = when(
        col("points") <= _SMALL_BOX_THRESHOLD, point.cast("string")
    ).otherwise(octant.cast("string"))
    boxes = pairs.select(inline(array("a", "b"))).distinct()
    box_points = balanced_lookup(points, boxes, ["cell", "path"], "inner")
    parent = col("path").alias("parent")
    path = concat("path", path_suffix).alias("path")
    points = pinned(box_points.select("point", "cell", parent, path))
    child_boxes = (
        points.groupBy("cell", "parent", "path").agg(_bounding_box_agg()).drop("path")
    )
    for side in ("a", "b"):
        keyed_pairs = pairs.withColumns(
            {"cell": col(side)["cell"], "parent": col(side)["path"]}
        )
        pairs = lookup_join(keyed_pairs, child_boxes, ["cell", "parent"]).withColumn(
            side, col("box")
        )
        pairs = pairs.select("a", "b")
    return points, pairs
