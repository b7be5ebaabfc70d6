"""Weighted PageRank using iterative joins, accelerated by reduced rank extrapolation (Eddy, 1979).

Dangling nodes distribute their score uniformly over all nodes. This only rescales the solution of the simpler
equation score = 1 + damping * inflow, so that equation is solved instead and the result normalised once.

Each node has a `score` and a residual, `flow`, which is what the next iteration would add to the score. Plain
iteration reduces residuals only by the damping factor and needs well over a hundred shuffles. Each batch of
iterations therefore ends by replacing the last iterate with the linear combination that minimises the residual.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from stopclock.sources.scratch import materialize, release

# Iterations between checkpoints to scratch storage.
ITERATIONS_PER_STEP = 10
# A node's outgoing edges are salted into parts of about this size, and its residual is replicated to each part. This
# spreads the join for a high-degree node across tasks while keeping each iteration to a single shuffle.
PART_LINKS = 1_000_000

_FLOW_COLUMNS = [f"flow_{index}" for index in range(ITERATIONS_PER_STEP + 1)]


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the `score` of every `node` from edges with `source`, `target` and `weight`. Scores sum to 1.

    Stops when another iteration would change no score by more than the relative `tolerance`.
    """
    outflow_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow"), ceil(count("*") / PART_LINKS).alias("parts")
    )
    node_stats_df = materialize(
        nodes_df.select("node").join(outflow_df, "node", "left").fillna({"parts": 1})
    )
    salted_nodes_df = node_stats_df.selectExpr(
        "node", "explode(sequence(0, parts - 1)) AS part"
    )
    transitions_df = (
        edges_df.withColumnRenamed("source", "node")
        .join(node_stats_df, "node")
        .withColumn("part", pmod(xxhash64("target"), "parts"))
        .select(
            "node",
            "part",
            "target",
            (damping * col("weight") / col("outflow")).alias("share"),
        )
        .join(salted_nodes_df.toDF("target", "target_part"), "target")
    )
    # Self-loops with a null share preserve each node's own columns across iterations.
    self_loops_df = salted_nodes_df.selectExpr(
        "*", "node AS target", "part AS target_part", "double(NULL) AS share"
    )
    transitions_df = materialize(transitions_df.unionByName(self_loops_df))

    checkpoint_df = node_stats_df
    state_df = salted_nodes_df.selectExpr("*", "0D AS score", "1D AS flow_0")
    while not state_df.where(F.abs("flow_0") > tolerance * col("score")).isEmpty():
        for iteration, flow_col in enumerate(_FLOW_COLUMNS[1:], start=1):
            state_cols = ["score", *_FLOW_COLUMNS[:iteration]]
            state_exprs = [
                expr(f"sum({name}) FILTER (WHERE share IS NULL) AS {name}")
                for name in state_cols
            ]
            inflow = expr(
                f"coalesce(sum(share * {_FLOW_COLUMNS[iteration - 1]}), 0) AS {flow_col}"
            )
            messages_df = transitions_df.join(
                state_df.hint("shuffle_hash"), ["node", "part"]
            )
            state_df = messages_df.groupBy(
                expr("target AS node"), expr("target_part AS part")
            ).agg(*state_exprs, inflow)
        previous_df = checkpoint_df
        checkpoint_df = materialize(state_df)
        release(previous_df)
        state_df = _extrapolate(checkpoint_df)
    release(transitions_df)
    state_df = state_df.where("part = 0")
    total_score = state_df.agg(F.sum("score")).first()[0]
    return state_df.select("node", (col("score") / total_score).alias("score"))


def _extrapolate(iterates_df: DataFrame) -> DataFrame:
    """Return the extrapolated state or the last iterate, whichever has the smaller residual, to ensure convergence."""
    inner_products_sql = ", ".join(
        f"sum({min(a, b)} * {max(a, b)})" for a in _FLOW_COLUMNS for b in _FLOW_COLUMNS
    )
    gram = np.reshape(
        iterates_df.selectExpr(f"array({inner_products_sql})").first()[0],
        (len(_FLOW_COLUMNS), -1),
    )
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-14 * np.eye(len(_FLOW_COLUMNS)),
        np.ones(len(_FLOW_COLUMNS)),
    )
    weights /= weights.sum()
    extrapolated_residual, last_residual = iterates_df.selectExpr(
        f"sum(abs({_weighted_sum_sql(weights)}))", f"sum(abs({_FLOW_COLUMNS[-1]}))"
    ).first()
    if not extrapolated_residual < last_residual:
        weights = np.eye(len(_FLOW_COLUMNS))[-1]
    # Each iteration's score includes the residuals of all previous iterations.
    score_sql = f"score + {_weighted_sum_sql(1 - weights.cumsum())} AS score"
    return iterates_df.selectExpr(
        "node", "part", score_sql, f"{_weighted_sum_sql(weights)} AS flow_0"
    )


def _weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e}D * {flow_col}"
        for weight, flow_col in zip(weights, _FLOW_COLUMNS, strict=True)
    )
