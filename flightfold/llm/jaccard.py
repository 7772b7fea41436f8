"""Exact Jaccard self-join of documents using a token-group matrix (after Li, Yu and Koudas 2021).

1. Convert each text to a set of shingles (*tokens*) and deduplicate identical sets.
2. Apply prefix filtering: similar sets must share some of their rarest tokens (their *signatures*),
   so only those tokens are shuffled.
3. Group sets by their most frequent signature token. This puts near-duplicates in the same group,
   however many there are.
4. Build the matrix from each group's union of signatures, with one row per token and group. A
   frequent token therefore costs one row per group rather than one per document.
5. Prune groups: a set's overlap with a group's union is an upper bound on its overlap with any
   member. For the remaining candidate groups, fetch the texts, prune again using their full union,
   and compare exactly.
6. When only cluster assignments are needed, compare against a sample of each large group first.
   Sets connected through the sample need not be compared with each other, so a cluster of
   near-duplicates takes linear time.

Grouping and token order affect only performance, not which documents are linked.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest
from zstandard import compress, decompress

from flightfold.functions.sql import aliased_columns, union_all
from flightfold.llm.batches import bounded_slices
from flightfold.llm.shingles import JaccardSimilarity
from flightfold.llm.tiles import (
    compare_tiles,
    assign_tiles,
    merge_tile_components,
    with_components,
)
from flightfold.operators.graph import connected_components
from flightfold.operators.joins import (
    broadcast_if_small,
    semi_join_stored,
    splittable_join,
)
from flightfold.session import get_parallelism
from flightfold.storage.scratch import materialize, save_to_scratch

_COUNTER_STRIPES = 64
_TILE_SHINGLES = 2**18
# Minimum weight of a set in a tile, so that short texts do not produce too many pairs.
_MIN_WEIGHT = 2**8
_EXTRA_PROBES = 3
# Groups whose members fit in this many tiles are cheaper to compare in a single pass.
_LARGE_GROUP_TILES = 2
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "least_hits": pa.int32(),
        "signature": pa.list_(pa.int64()),
    }
)


def _pack_stripe(stripe: int, values: np.ndarray) -> pa.RecordBatch:
    """Compress a counter stripe. Most values are small, so splitting into byte planes helps."""
    byte_planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    packed = compress(byte_planes.tobytes(), level=1)
    return pa.record_batch({"stripe": [np.int32(stripe)], "counts": [packed]})


def _unpack_stripe(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(decompress(packed), np.uint8).reshape(4, -1)
    return byte_planes.T.copy().view("<u4").ravel()


def _estimate_token_frequencies(
    texts: DataFrame, similarity: JaccardSimilarity, max_counters: int
) -> np.ndarray:
    """Return approximate log-scaled corpus token frequencies, indexed by token hash."""
    stripe_size = min(max(texts.count(), 1), -(-max_counters // _COUNTER_STRIPES))
    num_counters = stripe_size * _COUNTER_STRIPES

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for batch in batches:
            for tokens in similarity.shingles(batch["text"]):
                np.add.at(
                    counts,
                    (tokens % np.uint64(num_counters)).view(np.int64),
                    np.uint32(1),
                )
        for stripe, stripe_counts in enumerate(counts.reshape(_COUNTER_STRIPES, -1)):
            yield _pack_stripe(stripe, stripe_counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.ones(stripe_size))
        for batch in batches:
            for stripe, packed in zip(batch["stripe"].to_pylist(), batch["counts"]):
                totals[stripe] += _unpack_stripe(packed.as_py())
        for stripe, total in totals.items():
            yield _pack_stripe(stripe, 1024 * np.log2(total))

    schema = "stripe int, counts binary"
    num_partitions = min(get_parallelism(texts.sparkSession), _COUNTER_STRIPES)
    stripes = texts.mapInArrow(count_tokens, schema).repartitionById(
        num_partitions, "stripe"
    )
    frequencies = np.zeros((_COUNTER_STRIPES, stripe_size), np.uint16)
    for stripe, log_counts in stripes.mapInArrow(merge_counts, schema).collect():
        frequencies[stripe] = _unpack_stripe(log_counts)
    return frequencies.ravel()


def _compute_signatures(
    texts: DataFrame, similarity: JaccardSimilarity, frequencies: np.ndarray
) -> DataFrame:
    def build_signature_row(tokens: np.ndarray) -> tuple:
        size = len(tokens)
        rarest_first = frequencies[tokens % np.uint64(len(frequencies))].argsort(
            kind="stable"
        )
        signature = tokens[rarest_first[: similarity.signature_size(size)]].view(
            np.int64
        )
        return (
            size,
            xxh3_128_digest(tokens.tobytes()),
            similarity.least_hits(size),
            signature,
        )

    def to_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                columns = map(
                    list,
                    zip(
                        *map(build_signature_row, similarity.sets(batch["text"][rows]))
                    ),
                )
                yield pa.record_batch(
                    [batch["doc_id"][rows], *columns], schema=_SIGNATURE_SCHEMA
                )

    return texts.mapInArrow(to_signature_batches, from_arrow_schema(_SIGNATURE_SCHEMA))


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Add the minimum doc id (``id``) and row count (``copies``) of identical non-empty sets."""
    duplicates = (
        signatures.where("size > 0")
        .groupBy("digest")
        .agg(*aliased_columns(first="min(doc_id)", equal="count(1)"))
        .where("equal > 1")
    )
    lookup = broadcast_if_small(materialize(duplicates))
    return splittable_join(signatures, lookup, ["digest"], "left").select(
        *signatures.columns,
        *aliased_columns(id="coalesce(first, doc_id)", copies="coalesce(equal, 1)"),
    )


def _group_sets(sets: DataFrame) -> DataFrame:
    """Return sets with enough shared signature ``tokens`` (rarest first) and their ``home`` group."""
    set_columns = ("id", "size", "copies", "least_hits")
    postings = sets.select(*set_columns, explode("signature").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(*aliased_columns(holders="count(1)"))
        .where("holders > 1")
    )
    # Materializing the counts gives them their own shuffle, so a skewed join key can be split.
    return (
        postings.join(materialize(shared_tokens), "token")
        .groupBy(*set_columns)
        .agg(*aliased_columns(shared="sort_array(collect_set(struct(holders, token)))"))
        .where("size(shared) >= least_hits")
        .select(
            *set_columns,
            *aliased_columns(tokens="shared.token", home="element_at(shared, -1)"),
        )
    )


def _find_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the groups whose token union may contain enough of its signature.

    For each pair of groups, only members of the one with the less frequent token probe the other.
    A query's most frequent tokens are assumed to match and are not looked up, provided the overlap
    bound still requires a few actual matches.
    """
    token_group_matrix = (
        sets.selectExpr("explode(tokens) AS token", "home AS target", "size")
        .groupBy("token", "target")
        .agg(
            *aliased_columns(
                members="count(1)", smallest="min(size)", largest="max(size)"
            )
        )
    )
    probes = sets.selectExpr(
        "*", f"greatest(least_hits - {_EXTRA_PROBES}, 0) * 3 DIV 4 AS granted"
    ).selectExpr(
        "struct(id, size, copies, home, least_hits - granted AS needed) AS query",
        "explode(slice(tokens, 1, size(tokens) - granted)) AS token",
    )
    return (
        splittable_join(probes, token_group_matrix, ["token"])
        .where("query.home < target OR (query.home = target AND members > 1)")
        .where(f"smallest * {percent} <= query.size * 100")
        .where(f"query.size * {percent} <= largest * 100")
        .groupBy("query", "target")
        .agg(*aliased_columns(hits="count(1)"))
        .where("hits >= query.needed")
        .select("query.*", "target")
    )


def _build_members_and_queries(sets: DataFrame, percent: int) -> DataFrame:
    """Return each group's members and the queries to compare against them."""

    def project_side(df: DataFrame, group_column: str, is_member: bool) -> DataFrame:
        columns = aliased_columns(
            group=f"{group_column}.token",
            is_member=str(is_member),
            is_home=f"home = {group_column}",
            weight=f"greatest(size, {_MIN_WEIGHT})",
        )
        return df.select("id", "copies", *columns)

    queries = materialize(
        project_side(_find_candidate_groups(sets, percent), "target", False)
    )
    return union_all([queries, project_side(sets, "home", True)])


def _find_spanning_links(
    candidates: DataFrame, compare_groups: Callable[..., DataFrame]
) -> DataFrame:
    """Return a subset of the links that preserves the connected components.

    The first pass compares each group's queries with about one tile of its members, which for most
    groups is all of them. In a large group this produces one dominant component, the core. The
    second pass compares the remaining members, skipping pairs where both sides are in the core.
    """
    member_weight_expr = (
        f"sum(least(weight, {_TILE_SHINGLES})) FILTER (WHERE is_member)"
    )
    large_groups = save_to_scratch(
        candidates.groupBy("group")
        .agg(*aliased_columns(tiles=f"ceil({member_weight_expr} / {_TILE_SHINGLES})"))
        .where(f"tiles > {_LARGE_GROUP_TILES}")
    )
    if not large_groups.count:
        return compare_groups(candidates)
    candidates = splittable_join(
        candidates, broadcast_if_small(large_groups.rows), ["group"], "left"
    )
    is_deferred = "is_member AND pmod(hash(id), coalesce(tiles, 1)) > 0"
    initial_links = compare_groups(
        candidates.where(f"NOT ({is_deferred})").withColumn(
            "is_home", expr("is_home AND tiles IS NULL")
        )
    )
    labels = connected_components(
        initial_links.selectExpr("id AS source", "anchor AS target")
    )
    pending = materialize(
        candidates.where(f"tiles IS NOT NULL AND (NOT is_member OR {is_deferred})")
        .join(labels.toDF("id", "label"), "id", "left")
        .withColumn("label", coalesce("label", "id"))
    )
    component_sizes = pending.groupBy("group", "label").count()
    cores = materialize(
        component_sizes.groupBy("group").agg(
            *aliased_columns(core="max(struct(count, label)).label")
        )
    )
    subgroups_expr = """CASE WHEN is_member THEN array(label = core)
        WHEN label = core THEN array(false) ELSE array(false, true) END"""
    with_cores = splittable_join(pending, broadcast_if_small(cores), ["group"])
    return initial_links.union(
        compare_groups(
            with_cores.selectExpr("*", f"explode({subgroups_expr}) AS half"), "half"
        )
    )


def cluster_by_jaccard(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    max_counters: int = 2**22,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` row.

    ``n_links`` is the number of other similar rows, and ``component_id`` is the smallest id in the
    connected component. Null and blank texts have no links. Rows with the same id form one node.
    A row with a null id is clustered only if it exactly duplicates a row with an id; otherwise its
    component is null. ``max_counters`` limits the token frequency table held by each task; a larger
    table identifies rarer tokens in a large corpus. Long texts are not truncated, other columns are
    not read, and empty input produces empty output.

    Counting links is quadratic in the cluster size. With ``count_links=False`` the clusters are the
    same, but ``n_links`` is omitted.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    signatures = _compute_signatures(
        texts, similarity, _estimate_token_frequencies(texts, similarity, max_counters)
    )
    document_sets = _with_representatives(materialize(signatures))
    grouped_sets = materialize(_group_sets(document_sets.where("doc_id = id")))
    candidates = _build_members_and_queries(grouped_sets, similarity.percent)

    def compare(
        queries: pa.Table, members: pa.Table, pending_pairs: np.ndarray
    ) -> np.ndarray:
        token_sets = list(
            similarity.sets(
                pa.concat_tables([queries, members])["text"].combine_chunks()
            )
        )
        return similarity.links(
            token_sets[: len(queries)], token_sets[len(queries) :], pending_pairs
        )

    def compare_groups(df: DataFrame, *subgroup_keys: str) -> DataFrame:
        keys = ["group", *subgroup_keys]
        projected = df.select(*candidates.columns, *subgroup_keys)
        tiles = materialize(assign_tiles(projected, keys, _TILE_SHINGLES))
        candidate_texts = semi_join_stored(
            texts.toDF("id", "text"), tiles, "id"
        ).distinct()
        tiled_texts = splittable_join(
            candidate_texts, broadcast_if_small(tiles), ["id"]
        )
        return compare_tiles(tiled_texts, keys, compare)

    links = (
        compare_groups(candidates)
        if count_links
        else _find_spanning_links(candidates, compare_groups)
    )
    return with_components(document_sets, merge_tile_components(links)).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per ``cluster_by_jaccard`` cluster, choosing the smallest id. All columns are
    preserved regardless of name, and rows with a null id are always kept."""
    duplicates = save_to_scratch(
        cluster_by_jaccard(documents, similarity, count_links=False)
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                is_kept="bool_or(doc_id = component_id)", repeats="count(1) > 1"
            )
        )
        .where("doc_id IS NOT NULL AND (repeats OR NOT is_kept)"),
        repeated="count_if(is_kept)",
    )
    duplicate_ids = broadcast_if_small(duplicates.rows)
    deduplicated = documents.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")
    if duplicates.totals["repeated"]:
        repeated_id_rows = documents.join(
            duplicate_ids.where("is_kept").select("doc_id"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_id_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select(*(f"`{name}`" for name in documents.columns))
