"""Merkle manifest for a dataset: one root hash over all rows, and an inclusion proof per row.

Each source's rows are the leaves of one tree, and the roots of those trees are the leaves of a
top-level tree. Instead of pointers, each node stores the interval ``[lo, hi)`` of leaf ranks it
covers. Its ancestors are the nodes whose intervals contain its own, and its siblings cover the rest
of its parent's interval, so a single join produces all proofs regardless of tree height. Document
text is read once and never shuffled.

Digests are lowercase hex SHA-256. A parent hashes the concatenated hex digests of its children.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
)

from flightfold.functions.sql import aliased_columns, record, union_all
from flightfold.operators.joins import (
    broadcast_if_small,
    semi_join_stored,
    splittable_join,
)
from flightfold.operators.ordered import Ordered, preceding
from flightfold.storage.scratch import materialize, save_to_scratch

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_LEAF_ORDER = ("doc_id", "digest")

# Maximum consecutive nodes per block. A single shuffle builds all the levels within each block.
_BLOCK_NODES = 1000
# Nodes covering more leaves than this are replicated across buckets to avoid hot join keys.
_BUCKET_LEAVES = 50_000


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    strings = (field.cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in strings
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.left, digest, step.right), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    siblings = transform(proof, lambda step: concat(step.left, step.right))
    return sha2(array_join(siblings, ""), 256)


def _sibling_digests(rank: str) -> str:
    """Return SQL for a proof step: the ``children`` digests on each side of the one at ``rank``."""

    def concat_digests(predicate: str) -> str:
        return f"array_join(filter(children, child -> {predicate}).digest, '')"

    return record(
        left=concat_digests(f"child.hi <= {rank}"),
        right=concat_digests(f"child.lo > {rank}"),
    )


def _max_levels_within(nodes: int, fan_out: int) -> int:
    return max(level for level in range(1, 64) if level == 1 or fan_out**level <= nodes)


def _build_parent_nodes(nodes: str, level: int, fan_out: int) -> str:
    """Return SQL for the parents of an array of consecutive nodes. A root is not rehashed."""
    starts = f"sequence(1, size({nodes}), {fan_out})"
    projection = "node -> struct(node.lo, node.hi, node.digest)"
    groups = f"transform({starts}, start -> transform(slice({nodes}, start, {fan_out}), {projection}))"
    needs_parent = "(run[0].lo > 0 OR size(run) > 1)"
    parent = record(
        level=str(level),
        lo="run[0].lo",
        hi="element_at(run, -1).hi",
        digest=f"IF({needs_parent}, sha2(array_join(run.digest, ''), 256), run[0].digest)",
        children=f"IF({needs_parent}, run, NULL)",
    )
    return f"transform({groups}, run -> {parent})"


@dataclass(frozen=True)
class Forest:
    """One Merkle tree per ``tree`` key.

    ``leaves`` have a zero-based ``rank`` within their tree. ``nodes`` has columns ``(tree, level,
    lo, hi, digest, children)``. Shorter trees are padded with childless copies of their root.
    """

    leaves: DataFrame
    nodes: DataFrame
    height: int
    fan_out: int

    @classmethod
    def grow(cls, leaves: DataFrame, order_by: Sequence[str], fan_out: int) -> "Forest":
        """Build the trees from ``(tree, digest)`` rows, sorting leaves by ``order_by``."""
        if fan_out < 2:
            raise ValueError("a node needs room for two children or more")
        ranked = Ordered.of(leaves, ["tree"], order_by).add(rank=preceding("sum", "1L"))
        leaves = materialize(ranked.rows)
        top_nodes = leaves.selectExpr("tree", "rank AS lo", "rank + 1 AS hi", "digest")
        tiers, top_level, max_leaves = [], 0, None
        while not tiers or max_leaves > fan_out**top_level:
            levels = range(
                top_level + 1, top_level + 1 + _max_levels_within(_BLOCK_NODES, fan_out)
            )
            blocks = top_nodes.groupBy(
                "tree", *aliased_columns(block=f"lo DIV {fan_out ** levels[-1]}")
            ).agg(
                expr(
                    f"sort_array(collect_list(struct(lo, hi, digest))) AS level_{top_level}"
                )
            )
            for top_level in levels:
                parents = _build_parent_nodes(
                    f"level_{top_level - 1}", top_level, fan_out
                )
                blocks = blocks.selectExpr("*", f"{parents} AS level_{top_level}")
            level_cols = ", ".join(f"level_{level}" for level in levels)
            tier = save_to_scratch(
                blocks.selectExpr("tree", f"inline(concat({level_cols}))"),
                widest="max(hi)",
            )
            tiers.append(tier.rows)
            top_nodes, max_leaves = (
                tier.rows.filter(f"level = {top_level}"),
                tier.totals["widest"] or 0,
            )
        height = next(
            level for level in range(1, top_level + 1) if fan_out**level >= max_leaves
        )
        return cls(
            leaves, union_all(tiers).filter(f"level <= {height}"), height, fan_out
        )

    def roots(self) -> DataFrame:
        """Return ``(tree, digest, leaves)`` with each tree's root digest and leaf count."""
        top_nodes = self.nodes.filter(f"level = {self.height}")
        return top_nodes.selectExpr("tree", "digest", "hi AS leaves")

    def with_trees(self, keys: DataFrame, rebuilt: "Forest") -> "Forest":
        """Return a copy with the trees in the materialized ``keys`` replaced by ``rebuilt``."""
        keys, height = broadcast_if_small(keys), max(self.height, rebuilt.height)
        leaves, nodes = (
            splittable_join(df, keys, ["tree"], "left_anti")
            for df in (self.leaves, self.nodes)
        )
        padded_roots = (
            forest.roots().select(
                "tree",
                "digest",
                *aliased_columns(level=str(height), lo="0L", hi="leaves"),
            )
            for forest in (replace(self, nodes=nodes), rebuilt)
            if forest.height < height
        )
        all_nodes = union_all([nodes, rebuilt.nodes, *padded_roots])
        return Forest(
            union_all([leaves, rebuilt.leaves]), all_nodes, height, self.fan_out
        )

    def paths(self) -> DataFrame:
        """Return the leaves, each with the ``path`` of sibling digests up to its tree's root.

        Leaves with the same parent share all higher steps, so only parents are joined to their
        ancestors. At each level, a parent probes the one rank bucket that contains its ancestor.
        """
        max_bucket_level = _max_levels_within(_BUCKET_LEAVES, self.fan_out)
        widths = (
            f"{self.fan_out ** min(level, max_bucket_level)}L"
            for level in range(self.height + 1)
        )
        width = f"array({', '.join(widths)})[level]"
        internal_nodes = self.nodes.filter("children IS NOT NULL")
        ancestors = internal_nodes.selectExpr(
            "*", f"explode(sequence(lo DIV {width}, (hi - 1) DIV {width})) AS bucket"
        )
        probes = (
            internal_nodes.filter("level = 1")
            .selectExpr(
                "tree", "lo AS run", f"explode(sequence(1, {self.height})) AS level"
            )
            .selectExpr("*", f"run DIV {width} AS bucket")
        )
        step = f"struct(level, {_sibling_digests('run')} AS step)"
        parent_paths = (
            probes.join(ancestors, ["tree", "level", "bucket"])
            .filter("lo <= run AND run < hi")
            .groupBy("tree", "run")
            .agg(
                *aliased_columns(
                    children="any_value(children) FILTER (WHERE level = 1)",
                    above=f"sort_array(collect_list({step}) FILTER (WHERE level > 1)).step",
                )
            )
        )
        path = f"IF(children IS NULL, array(), concat(array({_sibling_digests('rank')}), above))"
        return (
            self.leaves.selectExpr("*", f"rank - rank % {self.fan_out} AS run")
            .join(parent_paths, ["tree", "run"], "left")
            .selectExpr(*self.leaves.columns, f"{path} AS path")
        )


def _build_leaves(
    rows: DataFrame, fields: Sequence[str], extra_columns: Mapping[str, Column]
) -> DataFrame:
    extras = (column.alias(name) for name, column in extra_columns.items())
    return materialize(
        rows.select(
            *aliased_columns(
                tree="coalesce(concat(':', source), '-')", doc_id="doc_id"
            ),
            leaf_digest([rows[field] for field in fields]).alias("digest"),
            struct("source", *extras).alias("details"),
        )
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's per-source trees (``sources``) and the ``top`` tree over their subroots."""

    sources: Forest
    top: Forest
    fields: Sequence[str]

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        fields: Sequence[str] = LEAF_FIELDS,
        fan_out: int = 3,
        extra_columns: Mapping[str, Column] | None = None,
    ) -> "Manifest":
        """Build a manifest over each row's ``fields``, passing ``extra_columns`` on to the proofs.

        A source's leaves are sorted by ``doc_id`` (nulls first), then by digest. Duplicate rows
        each get a leaf. Subroots are sorted bytewise by ``source``, null first. A trailing partial
        group of nodes is always hashed, but a single-leaf tree uses that leaf as its subroot. Null
        and empty fields hash differently, and long fields are not truncated. Other columns are not
        read. Empty input has no root and no proofs.
        """
        leaves = _build_leaves(documents, fields, extra_columns or {})
        return cls._over(Forest.grow(leaves, _LEAF_ORDER, fan_out), fields)

    @classmethod
    def _over(cls, sources: Forest, fields: Sequence[str]) -> "Manifest":
        subroots = sources.roots().selectExpr(
            "tree AS source_tree", "'' AS tree", "digest"
        )
        return cls(
            sources, Forest.grow(subroots, ["source_tree"], sources.fan_out), fields
        )

    def revised(
        self, documents: DataFrame, removed: DataFrame | None = None
    ) -> "Manifest":
        """Return the manifest after deleting the ids in ``removed`` and upserting ``documents`` by
        ``doc_id``. The result matches a full rebuild with ``of``.

        Only the upserted documents are hashed, and only sources that gain or lose a row are
        rebuilt, using their digests. A null id never replaces or deletes a row, and unknown or
        duplicate ids in ``removed`` are ignored. Extra columns are null for the new rows.
        """
        added = _build_leaves(documents, self.fields, {})
        leaves = self.sources.leaves.drop("rank")
        id_dfs = (df.select("doc_id") for df in (added, removed) if df is not None)
        changed_ids = broadcast_if_small(materialize(union_all(id_dfs).distinct()))
        deleted = leaves.join(changed_ids, "doc_id", "left_semi")
        changed_trees = materialize(
            added.select("tree").union(deleted.select("tree")).distinct()
        )
        retained = semi_join_stored(leaves, changed_trees, "tree").join(
            changed_ids, "doc_id", "left_anti"
        )
        rebuilt = Forest.grow(
            union_all([retained, added]), _LEAF_ORDER, self.sources.fan_out
        )
        return self._over(self.sources.with_trees(changed_trees, rebuilt), self.fields)

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return ``(doc_id, rows_lost, rows_gained, change)`` for each id whose rows differ.

        ``change`` is ``added``, ``removed``, or ``altered`` if the id both lost and gained a row.
        Null ids form one group. No text is read, and sources with an unchanged subroot are skipped.
        """
        if tuple(self.fields) != tuple(previous.fields):
            raise ValueError("the manifests commit to different fields")
        subroots = (
            self.sources.roots()
            .union(previous.sources.roots())
            .groupBy("tree", "digest")
        )
        changed_trees = materialize(
            subroots.count().filter("count = 1").select("tree").distinct()
        )
        signed_leaves = union_all(
            manifest.sources.leaves.selectExpr(
                "tree", "doc_id", "digest", f"{sign} AS sign"
            )
            for manifest, sign in ((self, 1), (previous, -1))
        )
        change = "IF(rows_lost = 0, 'added', IF(rows_gained = 0, 'removed', 'altered')) AS change"
        return (
            semi_join_stored(signed_leaves, changed_trees, "tree")
            .groupBy("doc_id", "digest")
            .agg(*aliased_columns(net="sum(sign)"))
            .filter("net != 0")
            .groupBy("doc_id")
            .agg(
                *aliased_columns(
                    rows_lost="sum(greatest(-net, 0))",
                    rows_gained="sum(greatest(net, 0))",
                )
            )
            .selectExpr("*", change)
        )

    def root(self) -> str | None:
        """Return the root digest to publish, or None if the dataset is empty."""
        return next((row.digest for row in self.top.roots().collect()), None)

    def subroots(self) -> DataFrame:
        """Return ``(source, subroot, documents)``, used to find which sources have changed."""
        source = "IF(tree = '-', NULL, substr(tree, 2)) AS source"
        return self.sources.roots().selectExpr(
            source, "digest AS subroot", "leaves AS documents"
        )

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, source, leaf, subroot, root, proof)`` and any extra columns per row.

        A proof lists the sibling digests to the ``left`` and ``right`` of the path, bottom-up.
        """
        top_paths = materialize(
            self.top.paths().selectExpr(
                "source_tree AS tree", "digest AS subroot", "path AS upper"
            )
        )
        return splittable_join(
            self.sources.paths(), broadcast_if_small(top_paths), ["tree"]
        ).select(
            "doc_id",
            "details.*",
            *aliased_columns(leaf="digest", subroot="subroot"),
            lit(self.root()).cast("string").alias("root"),
            *aliased_columns(proof="concat(path, upper)"),
        )


def verify_documents(
    documents: DataFrame,
    proofs: DataFrame,
    root: str | None,
    fields: Sequence[str] = LEAF_FIELDS,
) -> DataFrame:
    """Verify a dataset against stored ``Manifest.proofs``, trusting only the ``root``.

    Returns ``(leaf, doc_id, held, proven, status)`` per distinct row, where ``held`` counts its
    occurrences and ``proven`` counts its distinct valid proofs. The status is ``intact`` if the
    counts match, ``missing`` or ``surplus`` if there are too few or too many occurrences, and
    ``unproven`` if there is no valid proof. A modified row is therefore unproven, and its original
    missing. Use ``find_missing_subtrees`` to detect rows deleted together with their proofs.

    Null, empty and long fields are handled as in ``Manifest.of``, and other columns are not read.
    Both sides are aggregated rather than joined, so duplicates cannot cause a join explosion.
    """
    leaf = leaf_digest([documents[field] for field in fields]).alias("leaf")
    actual_leaves = documents.select(leaf, "doc_id", *aliased_columns(is_held="true"))
    proven_leaves = (
        proofs.filter(compute_root_from_proof(proofs.leaf, proofs.proof) == lit(root))
        .groupBy("leaf", sha2(to_json("proof"), 256))
        .agg(*aliased_columns(doc_id="min(doc_id)", is_held="false"))
        .select(*actual_leaves.columns)
    )
    status = """CASE WHEN proven = 0 THEN 'unproven' WHEN held < proven THEN 'missing'
        WHEN held > proven THEN 'surplus' ELSE 'intact' END"""
    counts = aliased_columns(
        doc_id="max_by(doc_id, is_held)",
        held="count_if(is_held)",
        proven="count_if(NOT is_held)",
    )
    return (
        actual_leaves.union(proven_leaves)
        .groupBy("leaf")
        .agg(*counts)
        .selectExpr("*", f"{status} AS status")
    )


def find_missing_subtrees(proofs: DataFrame, root: str | None) -> DataFrame:
    """Return ``(place, digest)`` for the maximal subtrees under ``root`` with no valid proof.

    Every proof lists the siblings along its path, so rows deleted together with their proofs leave
    a sibling that no path visits. ``place`` lists the zero-based child indices from the root, and
    is empty if no proof is valid. A copy is complete if no subtree is missing and
    ``verify_documents`` reports every row intact. Duplicate proofs count once, and a null root
    returns no rows.
    """
    child_indices = (
        f"transform(reverse(proof), step -> int(length(step.left) DIV {_DIGEST_CHARS}))"
    )
    siblings = (
        f"regexp_extract_all(concat(step.left, step.right), '.{{{_DIGEST_CHARS}}}', 0)"
    )
    sibling_node = record(
        place="array_append(slice(path, 1, depth), n + int(n >= path[depth]))",
        digest="digest",
    )
    valid_proofs = proofs.filter(
        compute_root_from_proof(proofs.leaf, proofs.proof) == lit(root)
    )
    paths = valid_proofs.selectExpr("proof", f"{child_indices} AS path")
    visited_node = record(place="slice(path, 1, depth)", digest="string(NULL)")
    referenced_nodes = f"""concat(
        transform(sequence(0, size(path)), depth -> {visited_node}),
        flatten(transform(
            reverse(proof), (step, depth) -> transform({siblings}, (digest, n) -> {sibling_node}))))"""
    root_df = proofs.sparkSession.range(int(root is not None)).select(
        array().cast("array<int>").alias("place"),
        lit(root).cast("string").alias("digest"),
    )
    return (
        paths.selectExpr(f"inline({referenced_nodes})")
        .union(root_df)
        .groupBy("place")
        .agg(*aliased_columns(digest="IF(bool_or(digest IS NULL), NULL, max(digest))"))
        .dropna()
    )


def audit_copy(
    documents: DataFrame,
    received_columns: Mapping[str, str],
    fields: Sequence[str] = LEAF_FIELDS,
    fan_out: int = 3,
) -> DataFrame:
    """Verify a received copy of each row against the manifest of the originals.

    ``received_columns`` maps a field to the column with its received value. Unmapped fields are
    assumed unchanged. Returns ``Manifest.proofs`` plus ``folded_root``, recomputed from the
    received row and the original proof, and ``verified``, which is true if it matches the root.
    """
    received_leaf = leaf_digest(
        [documents[received_columns.get(field, field)] for field in fields]
    )
    proofs = Manifest.of(
        documents, fields, fan_out, {"received_leaf": received_leaf}
    ).proofs()
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof(proofs.received_leaf, proofs.proof)
    )
    return recomputed.drop("received_leaf").selectExpr(
        "*", "folded_root = root AS verified"
    )
