"""Graph algorithms using iterative joins. Each step is materialized to scratch storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stopclock.sources.scratch import materialize, release

# Pointer jumps between checkpoints. Each step multiplies the distance covered by JUMPS_PER_STEP + 1.
JUMPS_PER_STEP = 3


def find_forest_roots(edges_df: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of every `node` that has a `parent`. The graph must be acyclic.

    Uses pointer jumping, so the number of steps is logarithmic in the tree depth.
    """
    initial_state = {
        "root": col("parent"),
        "depth": lit(1).cast("long"),
        "settled": lit(False),
    }
    pointers_df = checkpoint_df = materialize(
        edges_df.withColumns(initial_state).select("node", *initial_state)
    )
    while True:
        next_hop_df = pointers_df.select(
            col("node").alias("root"), struct(*initial_state).alias("next")
        )
        for _ in range(JUMPS_PER_STEP):
            pointers_df = pointers_df.join(next_hop_df, "root", "left").selectExpr(
                "node",
                "coalesce(next.root, root) AS root",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.settled, true) AS settled",
            )
        pointers_df = materialize(pointers_df)
        release(checkpoint_df)
        checkpoint_df = pointers_df
        if pointers_df.where("NOT settled").isEmpty():
            return pointers_df.drop("settled")


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable over the undirected edges (`a`, `b`).

    Each step attaches nodes to their smallest neighbour, then contracts the resulting trees to their roots.
    """
    components_df = nodes_df.select("node", col("node").alias("component"))
    edges_df = materialize(_deduplicate_edges(edges_df))
    while not edges_df.isEmpty():
        roots_df = find_forest_roots(
            edges_df.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        components_df = _replace_with_roots(components_df, "component", roots_df)
        previous_df = edges_df
        edges_df = materialize(
            _deduplicate_edges(
                _replace_with_roots(
                    _replace_with_roots(edges_df, "a", roots_df), "b", roots_df
                )
            )
        )
        release(previous_df)
    return components_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots_df.select(col("node").alias(column), "root"), column, "left"
    )
    return joined_df.withColumn(column, coalesce("root", column)).select(df.columns)
