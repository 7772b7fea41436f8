"""Graph algorithms over an edge table with non-null ``source`` and ``target`` columns.

Each step is a join and an aggregation with map-side combining, and loops checkpoint their state to
shared scratch storage. Convergence is detected from row counts alone, with no iteration limit.
"""

from itertools import count

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns, records, union_all
from flightfold.storage.scratch import materialize, save_to_scratch

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for non-isolated nodes, using a member node as component ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node maps to the
    lowest-ranked of itself and its neighbours, and the edges between the resulting groups form the
    next, smaller graph. This takes a logarithmic number of steps, even for one long chain.
    """
    remaining_edges = save_to_scratch(
        edges_df.filter("source != target").select("source", "target")
    )
    contractions = []
    while remaining_edges.count:
        representatives_df = materialize(
            _select_representatives(remaining_edges.rows, step=len(contractions))
        )
        contractions.append(representatives_df)
        remaining_edges = save_to_scratch(
            remaining_edges.rows.join(
                representatives_df.toDF("source", "one"), "source"
            )
            .join(representatives_df.toDF("target", "other"), "target")
            .filter("one != other")
            .select(
                *aliased_columns(
                    source="least(one, other)", target="greatest(one, other)"
                )
            )
            .distinct()
        )
    if not contractions:
        return remaining_edges.rows.toDF("node", "component")
    components_df = contractions.pop().toDF("node", "component")
    for iteration, representatives_df in enumerate(reversed(contractions), start=1):
        components_df = representatives_df.join(
            components_df.toDF("leader", "later"), "leader", "left"
        ).selectExpr("node", "coalesce(later, leader) AS component")
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            components_df = materialize(components_df)
    return components_df


def _select_representatives(edges_df: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    The first step ranks by node ID, which immediately contracts stars around their smallest node.
    Later steps rank by a hash salted with the step, so a worst-case ordering does not persist.
    """

    def build_rank_expr(node: str) -> str:
        return f"struct({f'xxhash64({node}, {step})' if step else 0} AS rank, {node} AS id)"

    min_endpoint = (
        f"least({build_rank_expr('source')}, {build_rank_expr('target')}) AS lower_end"
    )
    return (
        edges_df.selectExpr("explode(array(source, target)) AS node", min_endpoint)
        .groupBy("node")
        .agg(*aliased_columns(leader="min(lower_end).id"))
    )


def find_nearest_targets(edges_df: DataFrame, goals_df: DataFrame) -> DataFrame:
    """Return ``(node, hops, goal)``: each node's shortest directed distance to any goal node.

    Ties resolve to the smallest ``goal``. ``hops`` and ``goal`` are null if no goal is reachable.
    """
    # Add zero-cost self-loops so one join both extends paths and retains existing results.
    transitions = [
        dict(source="source", node="target", cost="1"),
        dict(source="source", node="source", cost="0"),
        dict(source="target", node="target", cost="0"),
    ]
    transitions_df = materialize(
        edges_df.selectExpr(f"inline({records(transitions)})").distinct()
    )
    nodes_df = transitions_df.filter("cost = 0").select("node")
    distances_df = nodes_df.join(goals_df, "node", "left_semi").selectExpr(
        "node", "0 AS hops", "node AS goal"
    )
    for hops in count(1):
        distances_df = (
            transitions_df.join(distances_df, "node")
            .groupBy("source")
            .agg(*aliased_columns(best="min(struct(hops + cost AS hops, goal))"))
            .selectExpr("source AS node", "best.*")
        )
        if hops % _STEPS_PER_CHECKPOINT == 0:
            checkpoint = save_to_scratch(
                distances_df, frontier=f"count_if(hops = {hops})"
            )
            distances_df = checkpoint.rows
            if not checkpoint.totals["frontier"]:
                break
    return nodes_df.join(distances_df, "node", "left")


def pagerank(edges_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of iterations over edges with a ``weight``.

    Dangling nodes (no outgoing edges) distribute their score evenly to all nodes. Their total is
    tracked in a virtual *pool* node, which receives a copy of every edge into them and links to
    every node. Each iteration is then one join and one sum, with nothing collected to the driver.
    """
    edges_df = materialize(edges_df)
    endpoints = [
        dict(node="source", weight="weight"),
        dict(node="target", weight="0 * weight"),
    ]
    nodes = save_to_scratch(
        edges_df.selectExpr(f"inline({records(endpoints)})")
        .groupBy("node")
        .agg(*aliased_columns(outgoing="sum(weight)")),
        dead_ends="count_if(outgoing = 0)",
    )
    uniform_share = 1 / max(nodes.count, 1)
    # Wrap IDs in a struct so the pool node's null ID still matches as a join key.
    pool_id = "named_struct('id', IF(false, node, NULL))"
    direct_links_df = edges_df.join(
        nodes.rows.toDF("source", "outgoing"), "source"
    ).selectExpr(
        "named_struct('id', source) AS giver",
        "target AS node",
        "weight / outgoing AS share",
    )
    pool_links_df = nodes.rows.selectExpr(
        f"{pool_id} AS giver", "node", f"{uniform_share}D AS share"
    )
    target_ids = (
        f"slice(array(named_struct('id', node), {pool_id}), 1, IF(outgoing = 0, 2, 1))"
    )
    links_df = materialize(
        union_all([direct_links_df, pool_links_df])
        .join(nodes.rows, "node")
        .selectExpr("giver", f"explode({target_ids}) AS taker", "share")
    )

    initial_score = (
        f"IF(taker.id IS NULL, {nodes.totals['dead_ends']}, 1) * {uniform_share}D"
    )
    scores_df = links_df.selectExpr(
        "taker AS giver", f"{initial_score} AS score"
    ).distinct()
    for iteration in range(1, iterations + 1):
        scores_df = (
            links_df.join(scores_df, "giver")
            .groupBy("taker")
            .agg(
                *aliased_columns(
                    score=f"{1 - damping}D * {initial_score} + {damping}D * sum(score * share)"
                )
            )
            .toDF("giver", "score")
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
    return scores_df.filter("giver.id IS NOT NULL").selectExpr(
        "giver.id AS node", "score"
    )
