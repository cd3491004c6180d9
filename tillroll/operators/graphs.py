"""Graph algorithms implemented as iterative joins and aggregations.

Neighbours are never collected into a list, and minima and sums are partially aggregated before the shuffle.
Every iteration is checkpointed to shared storage, so losing an executor recomputes only part of one iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import weighted_sum
from tillroll.operators.frames import explode_rows, union_by_name
from tillroll.operators.skew import skew_safe_join, with_group_totals
from tillroll.sources.folders import IterationState, materialise

_WALKS_PER_STEP = 12


def build_star_edges(
    df: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges (`high`, `low`) from each node to the smallest node in its group, rather than between all pairs."""
    bounds = {"low": F.min(node_col), "top": F.max(node_col)}
    multi_node_df = with_group_totals(
        df, group_cols, bounds, keep=F.col("low") < F.col("top")
    )
    return multi_node_df.select(F.col(node_col).alias("high"), "low").where(
        F.col("high") > F.col("low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `high` > `low` with its `component`, the smallest node reachable from it.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    never increase the edge count, and they collapse a chain in a roughly logarithmic number of iterations.
    """
    high = F.col("high")
    low = F.col("low")
    smallest = F.col("smallest")
    bidirectional = explode_rows(
        {"node": high, "neighbour": low}, {"node": low, "neighbour": high}
    )
    node = F.col("node")
    neighbour = F.col("neighbour")
    state = IterationState(edges.sparkSession, "components")
    edges = state.save(edges.select(high, low, F.lit(True).alias("moved")).distinct())
    while edges.agg(F.bool_or("moved")).first()[0]:
        large_stars = (
            with_group_totals(
                edges.select(bidirectional),
                ["node"],
                {"smallest": F.min(F.least(node, neighbour))},
            )
            .where(neighbour > node)
            .select(
                neighbour.alias("high"),
                smallest.alias("low"),
                (smallest < node).alias("moved"),
            )
        )
        small_stars = with_group_totals(
            large_stars, ["high"], {"smallest": F.min(low)}
        ).select(
            F.when(low == smallest, high).otherwise(low).alias("high"),
            smallest.alias("low"),
            (F.col("moved") | (smallest < low)).alias("moved"),
        )
        edges = state.save(
            small_stars.groupBy(high, low).agg(F.bool_or("moved").alias("moved"))
        )
    return edges.select(
        F.explode(F.array(high, low)).alias("node"), low.alias("component")
    ).distinct()


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root ancestor of every `node` by following `parent` pointers.

    Takes one row per node that has a parent. Returns `node`, `parent`, `root` and `depth` for those nodes and
    for the roots; `root` and `depth` are null where the path leads into a cycle. Pointer jumping doubles the
    distance covered each iteration. The join is skew-safe, so an ancestor with many descendants cannot overload a task.
    """
    endpoints = explode_rows(
        {"node": F.col("node"), "parent": F.col("parent")},
        {"node": F.col("parent"), "parent": None},
    )
    has_parent = F.col("parent").isNotNull()
    paths = (
        parents.select(endpoints)
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
        .withColumns(
            {
                "ancestor": F.coalesce("parent", "node"),
                "depth": has_parent.cast("bigint"),
                "open": has_parent,
            }
        )
    )
    state = IterationState(parents.sparkSession, "ancestry")
    prev_unresolved_count = None
    while True:
        paths = state.save(paths)
        unresolved_count = paths.where("open").count()
        # Depths are contiguous, so once an iteration resolves no paths, the remaining ones never reach a root.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        next_hops = paths.select("node", "ancestor", "depth", "open").toDF(
            "ancestor", "further", "links", "open"
        )
        active_paths = skew_safe_join(
            paths.where("open").drop("open"), next_hops, ["ancestor"], "inner"
        )
        depth = (F.col("depth") + F.col("links")).alias("depth")
        active_paths = active_paths.select(
            "node", "parent", F.col("further").alias("ancestor"), depth, "open"
        )
        paths = union_by_name([paths.where(~F.col("open")), active_paths])
    has_root = ~F.col("open")
    return paths.select(
        "node",
        "parent",
        F.when(has_root, F.col("ancestor")).alias("root"),
        F.when(has_root, F.col("depth")).alias("depth"),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with `origin`, `destination` and `weight`.

    Dangling nodes distribute their score evenly over all nodes. The scores are then proportional to the
    solution of x = 1 + Wx, where W is the transition matrix scaled by `damping`, so propagation
    needs no global sum.

    Each iteration propagates the residual along the edges several times and takes the best linear combination of
    the resulting vectors (restarted GMRES; Saad and Schultz, 1986), which needs about a third of the shuffles of
    power iteration. Iteration stops once the L1 error of the scores is below `tolerance`.
    """
    transitions = materialise(_build_transition_edges(edges, damping), "rank-links")
    krylov_cols = [f"walk{power}" for power in range(_WALKS_PER_STEP + 1)]
    state = IterationState(edges.sparkSession, "rank")
    nodes = transitions.where("own").select(
        "node", F.lit(0.0).alias("value"), F.lit(1.0).alias(krylov_cols[0])
    )
    total, error = 0.0, float(nodes.count())
    while 2 * error > tolerance * (1 - damping) * total:
        krylov_df = state.save(_run_power_iterations(nodes, transitions, krylov_cols))
        # Power iteration is guaranteed to reach this bound, so fall back to it when the GMRES weights do worse.
        error_bound = error * damping**_WALKS_PER_STEP
        for weights in (
            _solve_extrapolation_weights(_inner_products(krylov_df, krylov_cols)),
            np.ones(_WALKS_PER_STEP),
        ):
            value = F.col("value") + weighted_sum(map(F.col, krylov_cols), weights)
            residual = weighted_sum(
                map(F.col, krylov_cols), np.append(1, weights) - np.append(weights, 0)
            )
            nodes = krylov_df.select(
                "node", value.alias("value"), residual.alias(krylov_cols[0])
            )
            total, error = nodes.agg(
                F.sum("value"), F.sum(F.abs(krylov_cols[0]))
            ).first()
            if error <= error_bound:
                break
    return nodes.select("node", F.try_divide("value", F.lit(total)).alias("score"))


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return edges with their damped transition `share`, plus an `own` self-loop per node to carry its columns."""
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("leaving"))
    share = F.col("weight") / F.col("leaving") * damping
    nodes = edges.select(
        F.explode(F.array("origin", "destination")).alias("node")
    ).distinct()
    return union_by_name(
        [
            edges.join(out_weights, "origin").select(
                F.col("origin").alias("node"), "destination", share.alias("share")
            ),
            nodes.select(
                "node", F.col("node").alias("destination"), F.lit(True).alias("own")
            ),
        ]
    )


def _run_power_iterations(
    nodes: DataFrame, transitions: DataFrame, krylov_cols: Sequence[str]
) -> DataFrame:
    """Add the remaining `krylov_cols` to nodes that have the first, each by propagating the previous one a hop."""
    for power, column in enumerate(krylov_cols[1:], start=1):
        carried_exprs = [
            f"sum(if(own, {name}, 0)) AS {name}"
            for name in ("value", *krylov_cols[:power])
        ]
        propagated_expr = (
            f"sum(coalesce(share * {krylov_cols[power - 1]}, 0)) AS {column}"
        )
        nodes = (
            nodes.join(transitions, "node")
            .groupBy(F.col("destination").alias("node"))
            .agg(*map(F.expr, [*carried_exprs, propagated_expr]))
        )
    return nodes


def _inner_products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix (pairwise inner products) of a small number of `columns`."""
    entries = df.select(
        *columns, F.posexplode(F.array(*columns)).alias("position", "entry")
    )
    sums = entries.groupBy("position").agg(
        *(F.sum(F.col("entry") * F.col(column)) for column in columns)
    )
    return np.array([products for _, *products in sorted(sums.collect())])


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights of the Krylov vectors that minimise the residual, given their Gram matrix.

    Weights of 1 correspond to power iteration, whose residual is the last vector. The least-squares problem
    is solved as a correction to those weights, which keeps it stable when the vectors are nearly collinear.
    """
    differences = np.eye(len(gram_matrix))[:-1] - np.eye(len(gram_matrix))[1:]
    normal_matrix = differences @ gram_matrix @ differences.T
    scale = 1 / np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1))
    rhs = differences @ gram_matrix[-1] * scale
    return (
        1
        + np.linalg.lstsq(normal_matrix * np.outer(scale, scale), rhs, rcond=1e-13)[0]
        * scale
    )
