"""Spatial proximity search using equi-joins on grid cells."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from stopclock.functions import geo
from stopclock.operators.relational import (
    skew_aware_join,
    repartition_for_parallelism,
    union_all,
)
from stopclock.sources.scratch import materialize

# Maximum pairwise point comparisons between two cells. Cell pairs that need more are subdivided.
MAX_DIRECT_COMPARISONS = 1024
# Dense cells are salted into groups of about this many points, and each group is joined independently.
GROUP_POINTS = 512


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    max_miles: float,
    group: int | None = GROUP_POINTS,
) -> DataFrame:
    """Join rows whose `point` columns are at most `max_miles` apart, and add `distance_miles`.

    Cells are twice as wide as the radius, so a left row's search area overlaps at most two cells per axis.
    Pass `group=None` to disable salting when the right side is known to be sparse.
    """
    radius = geo.chord_length(max_miles) * (1 + 1e-9)
    join_keys = [f"_cell_{axis}" for axis in geo.AXES]
    left = left.withColumnRenamed("point", "_left")
    right = right.withColumnRenamed("point", "_right")
    for name, axis in zip(join_keys, geo.AXES, strict=True):
        low, high = (
            floor((col("_left")[axis] + offset) / (2 * radius))
            for offset in (-radius, radius)
        )
        left = left.withColumn(name, explode(sequence(low, high)))
        right = right.withColumn(name, floor(col("_right")[axis] / (2 * radius)))
    if group:
        salt_counts_df = right.groupBy(join_keys).agg(
            ceil(F.count("*") / group).alias("_groups")
        )
        left = skew_aware_join(left, salt_counts_df, join_keys).withColumn(
            "_group", explode(sequence(lit(0), col("_groups") - 1))
        )
        right = skew_aware_join(right, salt_counts_df, join_keys).withColumn(
            "_group", pmod(xxhash64(*right.columns), "_groups")
        )
        join_keys = [*join_keys, "_groups", "_group"]
        left = repartition_for_parallelism(left, *join_keys)
        right = repartition_for_parallelism(right, *join_keys)
    pairs_df = left.join(right, join_keys).withColumn(
        "distance_miles", geo.great_circle_miles("_left", "_right")
    )
    return pairs_df.where(col("distance_miles") <= max_miles).drop(
        "_left", "_right", *join_keys
    )


def build_spanning_edges(
    points_df: DataFrame,
    max_miles: float,
    max_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Build a sparse edge set (`a`, `b`) with the same connected components as all pairs within `max_miles`.

    `points_df` has `node` and `point`. A dense cluster of n points has about n * n such pairs but needs only n edges.
    Cells are small enough that all points in a cell are within range, so each is connected to the cell's anchor.
    Two cells need one edge if any pair of their points is within range. When pairwise comparison is too expensive,
    the cells are subdivided until their subcells are either connected by sample points or provably out of range.
    """
    cell_size = geo.chord_length(max_miles) / 2
    gridded_df = points_df.withColumn("cell", _grid_cell(cell_size))
    anchors_df = gridded_df.groupBy("cell").agg(F.min("node").alias("anchor"))
    anchored_df = materialize(skew_aware_join(gridded_df, anchors_df, ["cell"]))
    edge_dfs = [anchored_df.select(col("node").alias("a"), col("anchor").alias("b"))]
    distinct_points_df = anchored_df.select("anchor", "point").distinct()

    unresolved_df = None
    for level in count():
        members_df = distinct_points_df.withColumn(
            "cell", _grid_cell(cell_size / 2**level)
        )
        pairs_df = materialize(
            _find_candidate_box_pairs(
                _compute_bounding_boxes(members_df), unresolved_df, max_miles
            )
        )
        is_connected = geo.great_circle_miles("a.sample", "b.sample") <= max_miles
        is_cheap = col("a.size") * col("b.size") <= max_comparisons
        matches_df = _find_nearby_member_pairs(
            pairs_df.where(~is_connected & is_cheap), members_df, max_miles
        )
        new_edges_df = (
            union_all([pairs_df.where(is_connected), matches_df])
            .select(*_anchor_columns())
            .distinct()
        )
        edge_dfs.append(new_edges_df.toDF("a", "b"))
        expensive_pairs_df = pairs_df.where(~is_connected & ~is_cheap)
        if expensive_pairs_df.isEmpty():
            return union_all(edge_dfs)
        unresolved_df = expensive_pairs_df.select("*", *_anchor_columns()).join(
            new_edges_df, new_edges_df.columns, "left_anti"
        )


def _grid_cell(cell_size: float) -> Column:
    return struct(
        *(floor(col("point")[axis] / cell_size).alias(axis) for axis in geo.AXES)
    )


def _anchor_columns() -> list[Column]:
    return [col(side)["anchor"].alias(f"anchor_{side}") for side in "ab"]


def _compute_bounding_boxes(members_df: DataFrame) -> DataFrame:
    """Return one `box` struct per cell with its anchor, point count, a sample point and coordinate bounds."""
    bounds = [
        agg_func(col("point")[axis]).alias(f"{prefix}_{axis}")
        for axis in geo.AXES
        for prefix, agg_func in (("low", F.min), ("high", F.max))
    ]
    boxes_df = members_df.groupBy("anchor", "cell").agg(
        F.count("*").alias("size"), F.min("point").alias("sample"), *bounds
    )
    return boxes_df.select(struct("*").alias("box"))


def _find_candidate_box_pairs(
    boxes_df: DataFrame, unresolved_df: DataFrame | None, max_miles: float
) -> DataFrame:
    """Return box pairs that may have points in range. Later passes search only the subcells of unresolved pairs."""
    if unresolved_df is None:
        left, right = (
            boxes_df.select(col("box").alias(side), col("box.sample").alias("point"))
            for side in "ab"
        )
        # Every point is within `max_miles` of its cell's sample, so three times that radius covers all candidates.
        pairs_df = join_within_distance(left, right, 3 * max_miles, group=None).where(
            col("a.anchor") < col("b.anchor")
        )
    else:
        parent_cell = struct(
            *(shiftright(col("box.cell")[axis], 1).alias(axis) for axis in geo.AXES)
        )
        pairs_df = unresolved_df.select(
            *(col(side)["cell"].alias(f"cell_{side}") for side in "ab")
        )
        for side in "ab":
            pairs_df = pairs_df.join(
                boxes_df.select(
                    parent_cell.alias(f"cell_{side}"), col("box").alias(side)
                ),
                f"cell_{side}",
            )
    axis_gaps = [
        greatest(
            expr(f"a.low_{axis} - b.high_{axis}"),
            expr(f"b.low_{axis} - a.high_{axis}"),
            lit(0.0),
        )
        for axis in geo.AXES
    ]
    return pairs_df.where(
        geo.length(axis_gaps) <= geo.chord_length(max_miles) * (1 + 1e-12)
    ).select("a", "b")


def _find_nearby_member_pairs(
    pairs_df: DataFrame, members_df: DataFrame, max_miles: float
) -> DataFrame:
    for side in "ab":
        cell_points_df = members_df.select(
            col("cell").alias(f"cell_{side}"), col("point").alias(f"point_{side}")
        )
        pairs_df = pairs_df.join(
            cell_points_df, col(side)["cell"] == col(f"cell_{side}")
        )
    return pairs_df.where(
        geo.great_circle_miles("point_a", "point_b") <= max_miles
    ).select("a", "b")
