"""Finds near-duplicate embeddings with inverted lists and product quantisation (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is assigned to the list with the
nearest centroid and probes every list whose boundary is within the probe radius. Members are
shuffled as PQ codes and probes as int8 vectors, and their distances are estimated from lookup
tables. Only vectors that could be near another, allowing for both quantisation errors, are then
fetched in full and verified by exact cosine similarity. The lookup step therefore introduces no
false negatives, and no link is below the threshold.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type

from flightfold.functions.sql import aliased_columns, union_all
from flightfold.llm.quantiser import Quantiser, normalise_vectors
from flightfold.llm.sampling import bounded_sample
from flightfold.llm.tiles import CompareFn, assign_tiles, link_tiles, with_components
from flightfold.operators.joins import broadcast_if_small, splittable_join
from flightfold.session import get_parallelism
from flightfold.storage.scratch import WriteResult, materialize, save_to_scratch

_IS_COMPARABLE = """vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"""
_DIGEST_EXPR = "struct(xxhash64(embedding), xxhash64(1, embedding)) AS digest"
_INVERTED_LIST_KEY = ("label", "dimensions", "list")
_INDEX_ENTRY_TYPE = pa.struct(
    dict(
        home=pa.int64(),
        probes=pa.list_(pa.int64()),
        codes=pa.binary(),
        error=pa.float32(),
    )
    | dict(rounded=pa.binary(), step=pa.float32())
)
_SAMPLES_PER_LIST = 64
_ROUNDING_TOLERANCE = 5e-3


@dataclass(frozen=True)
class IndexOptions:
    """Options for the IVF-PQ index.

    ``lists`` defaults to a quarter of the square root of the number of distinct vectors. The index
    is trained on at most ``max_sample`` of those vectors.

    ``reach`` is the probe radius as a fraction of the link distance: a list is probed if its
    boundary is within that radius. At 1 no link can be missed. At 0.5 a link is missed only if the
    difference between the two vectors is within 60 degrees of a boundary's normal, which is rare in
    high dimensions.
    """

    lists: int | None = None
    subspace_size: int = 4
    reach: float = 0.5
    max_sample: int = 2**16
    tile_vectors: int = 1024


def _encode_index_entry(
    embedding: Column, quantiser: Quantiser, reach: float
) -> Column:
    def encode(vectors: pa.Array) -> pa.Array:
        entries = []
        for start in range(0, len(vectors), 1024):
            points = normalise_vectors(vectors[start : start + 1024], quantiser.width)
            list_ids, codes, errors = quantiser.encode(points)
            # Search each cross-list pair only once, from the list with the lower id.
            probe_mask = np.arange(len(quantiser.centres)) >= list_ids[:, None]
            probes = map(
                np.flatnonzero,
                quantiser.within_reach(points, list_ids, reach) & probe_mask,
            )
            scales = np.maximum(abs(points).max(axis=1) / 127, 1e-9).astype(np.float32)
            quantised = np.rint(points / scales[:, None]).astype(np.int8)
            codes, quantised = (
                map(np.ndarray.tobytes, matrix) for matrix in (codes, quantised)
            )
            entries += zip(list_ids, probes, codes, errors, quantised, scales)
        return pa.array(entries, _INDEX_ENTRY_TYPE)

    return arrow_udf(encode, from_arrow_type(_INDEX_ENTRY_TYPE))(embedding)


def _binary_to_matrix(values: pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(-1, width)


def _find_candidates(
    index_df: DataFrame, quantiser: Quantiser, max_distance: float, tile_size: int
) -> DataFrame:
    """Return ``(row, list, is_member, is_home)`` for each candidate in each list.

    A candidate is a vector that may be within ``max_distance`` of another.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        members = tile.filter(tile["is_member"])
        probes = tile.filter(pc.invert(tile["is_member"]))
        scales = probes["step"].to_numpy()[:, None]
        approx_distances = quantiser.distances(
            scales * _binary_to_matrix(probes["rounded"], np.int8, quantiser.width),
            tile["list"][0].as_py(),
            _binary_to_matrix(members["codes"], np.uint8, len(quantiser.codebooks)),
        )
        error_bound = (
            members["error"].to_numpy()
            + scales * sqrt(quantiser.width) / 2
            + _ROUNDING_TOLERANCE
        )
        is_distinct_pair = probes["id"].to_numpy()[:, None] != members["id"].to_numpy()
        is_candidate = is_distinct_pair & (
            approx_distances <= max_distance + error_bound
        )
        candidates = [
            probes.filter(is_candidate.any(axis=1)),
            members.filter(is_candidate.any(axis=0)),
        ]
        return pa.concat_tables(candidates).select(
            ["id", "list", "is_member", "is_home"]
        )

    common_exprs = ("row AS id", "label", "dimensions", "home", "1 AS weight")
    members_df = index_df.selectExpr(
        *common_exprs, "true AS is_member", "home AS list", "codes", "error"
    )
    probes_df = index_df.selectExpr(
        *common_exprs,
        "false AS is_member",
        "explode(probes) AS list",
        "rounded",
        "step",
    )
    combined_df = (
        union_all([members_df, probes_df])
        .withColumn("is_home", expr("list = home"))
        .drop("home")
    )
    candidates_df = (
        assign_tiles(combined_df, _INVERTED_LIST_KEY, tile_size)
        .drop("weight")
        .repartition(
            get_parallelism(index_df.sparkSession), *_INVERTED_LIST_KEY, "tile"
        )
        .groupBy(*_INVERTED_LIST_KEY, "tile")
        .applyInArrow(
            search_tile, "id long, list long, is_member boolean, is_home boolean"
        )
    )
    return materialize(candidates_df.distinct().withColumnRenamed("id", "row"))


def _make_cosine_comparator(threshold: float) -> CompareFn:
    def compare(
        queries: pa.Table, members: pa.Table, candidate_mask: np.ndarray
    ) -> np.ndarray:
        dimensions = members["dimensions"][0].as_py()
        query_vectors, member_vectors = (
            normalise_vectors(side["embedding"], dimensions)
            for side in (queries, members)
        )
        return candidate_mask & (query_vectors @ member_vectors.T >= threshold)

    return compare


def _find_similar_pairs(
    vectors: WriteResult, threshold: float, options: IndexOptions
) -> DataFrame:
    if not vectors.count:
        return vectors.rows.selectExpr("id", "0L AS links", "id AS component")
    num_lists = options.lists or ceil(sqrt(vectors.count) / 4)
    sample_size = min(
        max(num_lists, _SAMPLES_PER_LIST) * _SAMPLES_PER_LIST, options.max_sample
    )
    sample_df = bounded_sample(
        vectors.rows.select("id", "embedding"), "id", vectors.count, sample_size
    )
    quantiser = Quantiser.fit(
        sample_df.toArrow()["embedding"], num_lists, options.subspace_size
    )

    max_distance = sqrt(2 - 2 * threshold)
    entry = _encode_index_entry(
        col("embedding"), quantiser, options.reach * max_distance
    )
    entries_df = vectors.rows.withColumn("entry", entry)
    index_df = materialize(entries_df.select("row", "label", "dimensions", "entry.*"))
    candidates_df = _find_candidates(
        index_df, quantiser, max_distance, options.tile_vectors
    )
    candidate_vectors_df = vectors.rows.join(
        broadcast_if_small(candidates_df), "row"
    ).selectExpr("*", "1 AS weight")
    tiles_df = assign_tiles(
        candidate_vectors_df.drop("row"), _INVERTED_LIST_KEY, options.tile_vectors
    )
    return link_tiles(tiles_df, _INVERTED_LIST_KEY, _make_cosine_comparator(threshold))


def cluster_embeddings(
    embeddings: DataFrame, threshold: float, options: IndexOptions = IndexOptions()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same label and dimension, and their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and the row with that id is marked ``kept``. A row has no links if its id or label is
    null, or if its vector is null, empty, all zeros or contains a null or non-finite value.
    Duplicate rows link to each other. Other columns are ignored, and empty input produces empty
    output.
    """
    input_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    valid_df = input_df.where(_IS_COMPARABLE)
    vectors = save_to_scratch(
        valid_df.groupBy("label", "embedding")
        .agg(*aliased_columns(id="min(vec_id)", copies="count(1)"))
        .select(
            "*",
            *aliased_columns(
                dimensions="size(embedding)", row="monotonically_increasing_id()"
            ),
        )
    )
    canonical_ids_df = splittable_join(
        valid_df.selectExpr("vec_id", "label", _DIGEST_EXPR),
        vectors.rows.where("copies > 1").selectExpr(
            "id", "copies", "label", _DIGEST_EXPR
        ),
        ["label", "digest"],
        "left",
    )
    all_rows_df = union_all(
        [canonical_ids_df, input_df.where(f"({_IS_COMPARABLE}) IS NOT TRUE")]
    ).selectExpr(
        "vec_id", "coalesce(id, vec_id) AS id", "coalesce(copies, 1) AS copies"
    )
    return with_components(
        all_rows_df, _find_similar_pairs(vectors, threshold, options)
    ).selectExpr("vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept")
