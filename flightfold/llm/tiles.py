"""Blocked pairwise comparison of each group's queries and members, with clustering of the matches.

Large groups are split along both axes, so each query-member pair falls in exactly one *tile* and a
task holds only one tile at a time. A tile emits only link counts and a spanning star per local
connected component, so a cluster of n near-duplicates never expands to n^2 rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns, union_all
from flightfold.operators.graph import connected_components
from flightfold.operators.joins import broadcast_if_small, splittable_join
from flightfold.session import get_parallelism
from flightfold.storage.scratch import materialize

CompareFn = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]
"""Takes a tile's queries, members and candidate pair mask, and returns the mask of linked pairs."""


def assign_tiles(df: DataFrame, keys: Sequence[str], max_weight: int) -> DataFrame:
    """Replicate each ``(*keys, id, weight, is_member)`` row to every ``tile`` it belongs to.

    The total weight of each side of a tile is capped at roughly ``max_weight``. Groups with no
    members or no queries are dropped.
    """

    def num_splits_expr(condition: str) -> str:
        return (
            f"ceil(sum(IF({condition}, least(weight, {max_weight}), 0)) / {max_weight})"
        )

    grid_sizes = (
        df.groupBy(*keys)
        .agg(
            *aliased_columns(
                across=num_splits_expr("is_member"),
                down=num_splits_expr("NOT is_member"),
            )
        )
        .filter("across > 0 AND down > 0")
    )
    tile_ids_expr = """IF(is_member,
        transform(sequence(0, down - 1), row -> row * across + pmod(xxhash64(id), across)),
        transform(sequence(0, across - 1), column -> pmod(xxhash64(id), down) * across + column))"""
    joined = splittable_join(df, broadcast_if_small(materialize(grid_sizes)), keys)
    return joined.selectExpr(*df.columns, f"explode({tile_ids_expr}) AS tile")


def _min_reachable_nodes(
    node: np.ndarray, other: np.ndarray, num_nodes: int
) -> np.ndarray:
    parent = np.arange(num_nodes)
    while len(node):
        np.minimum.at(parent, np.maximum(node, other), np.minimum(node, other))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        unmerged = parent[node] != parent[other]
        node = parent[node[unmerged]]
        other = parent[other[unmerged]]
    return parent


def _summarise_tile(tile: pa.Table, compare: CompareFn) -> pa.Table:
    members = tile.filter(tile["is_member"])
    queries = tile.filter(pc.invert(tile["is_member"]))
    ids = np.unique(tile["id"].to_numpy())
    query_idx, member_idx = (
        np.searchsorted(ids, side["id"].to_numpy()) for side in (queries, members)
    )
    # Members of the same group also query each other, so compare each such pair only once.
    candidate_mask = ~queries["is_home"].to_numpy()[:, None] | (
        query_idx[:, None] < member_idx
    )
    link_mask = (
        compare(queries, members, candidate_mask)
        if candidate_mask.any()
        else candidate_mask
    )
    rows, columns = np.nonzero(link_mask)
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, query_idx[rows], members["copies"].to_numpy()[columns])
    np.add.at(link_counts, member_idx[columns], queries["copies"].to_numpy()[rows])
    roots = _min_reachable_nodes(query_idx[rows], member_idx[columns], len(ids))
    summary = pa.table({"id": ids, "links": link_counts, "anchor": ids[roots]})
    return summary.filter(link_counts > 0)


def compare_tiles(
    tiles: DataFrame, keys: Sequence[str], compare: CompareFn
) -> DataFrame:
    """Return one ``(id, links, anchor)`` row per tile and linked id.

    ``anchor`` is the smallest id in the same connected component within the tile. In addition to
    the columns from ``assign_tiles``, each input row needs ``copies`` (the number of duplicates it
    represents) and ``is_home`` (whether this is its home group). If two ids have different home
    groups, at most one of them may query the other's group.
    """

    def summarise(tile: pa.Table) -> pa.Table:
        return _summarise_tile(tile, compare)

    # Tiles are expensive relative to their size, so repartition explicitly to avoid AQE coalescing.
    repartitioned = tiles.repartition(
        get_parallelism(tiles.sparkSession), *keys, "tile"
    )
    return materialize(
        repartitioned.groupBy(*keys, "tile").applyInArrow(
            summarise, "id long, links long, anchor long"
        )
    )


def link_tiles(tiles: DataFrame, keys: Sequence[str], compare: CompareFn) -> DataFrame:
    """Compare the pairs in each tile and merge the links into connected components."""
    return merge_tile_components(compare_tiles(tiles, keys, compare))


def merge_tile_components(summaries: DataFrame) -> DataFrame:
    """Return ``(id, links, component)`` per linked id, labelling components by their minimum id."""
    components = connected_components(
        summaries.selectExpr("id AS source", "anchor AS target")
    )
    linked_nodes = materialize(
        union_all([summaries.select("id", "links"), components.toDF("id", "label")])
        .groupBy("id")
        .agg(*aliased_columns(links="sum(links)", label="coalesce(min(label), id)"))
    )
    min_ids = linked_nodes.groupBy("label").agg(*aliased_columns(component="min(id)"))
    return splittable_join(linked_nodes, min_ids, ["label"]).drop("label")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id``. Each row is one of ``copies`` duplicates of ``id``."""
    joined = splittable_join(df.filter("id IS NOT NULL"), components, ["id"], "left")
    return union_all([joined, df.filter("id IS NULL")]).select(
        *df.columns,
        *aliased_columns(
            n_links="coalesce(links, 0) + copies - 1",
            component_id="coalesce(component, id)",
        ),
    )
