"""Test manifests and proofs against reference Merkle trees built level by level in Python."""

from collections import Counter
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql.functions import expr

from flightfold.llm import merkle
from flightfold.llm.manifest_files import read_manifest, write_manifest
from flightfold.llm.merkle import (
    LEAF_FIELDS,
    Manifest,
    audit_copy,
    proof_digest,
    verify_documents,
    find_missing_subtrees,
)
from tests.compare import assert_same_rows, rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, table
from tests.plans import assert_scalable, watching_plans


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    texts = (None if row[field] is None else str(row[field]) for field in LEAF_FIELDS)
    return digest(
        *("-" if text is None else f"{len(text.encode())}:{text}" for text in texts)
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    """Return the root hash and each leaf's proof path (its sibling hashes at each level)."""
    paths, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for leaf, path in enumerate(paths):
            group, index = groups[leaf // width // fan_out], leaf // width % fan_out
            path.append(
                dict(left="".join(group[:index]), right="".join(group[index + 1 :]))
            )
        nodes, width = [digest(*group) for group in groups], width * fan_out
    return nodes[0], paths


def compute_root_from_proof(leaf: str, proof: list[dict]) -> str:
    for step in proof:
        leaf = digest(step["left"], leaf, step["right"])
    return leaf


def reference_proofs(records: list[tuple], fan_out: int = 3) -> list[dict]:
    documents = [
        row | {"leaf": leaf_of(row)} for row in table("documents", records).to_pylist()
    ]
    documents.sort(
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, row["leaf"])
    )
    sources = {row["source"] for row in documents}
    sources = sorted(
        sources, key=lambda source: (source is not None, (source or "").encode())
    )
    source_groups = [
        [row for row in documents if row["source"] == source] for source in sources
    ]
    trees = [
        build_merkle_tree([row["leaf"] for row in group], fan_out)
        for group in source_groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        row | dict(subroot=subroot, root=root, proof=path + upper_path)
        for group, (subroot, paths), upper_path in zip(
            source_groups, trees, upper_paths
        )
        for row, path in zip(group, paths)
    ]


def normalize_proofs(proofs) -> list[dict]:
    return [row | {"proof": str(row["proof"])} for row in rows(proofs)]


def make_edge_case_documents() -> list[tuple]:
    """Build sources sized around full-tree boundaries, one skewed source, and edge-case rows."""
    sizes = {
        None: 4,
        "": 1,
        "-": 2,
        "B": 3,
        "a": 9,
        "é": 10,
        "～": 27,
        "😀": 28,
        "hot": 250,
    }
    records = [
        (7 * index - 50, f"{source} {index}", "aa", source, index)
        for source, size in sizes.items()
        for index in range(size)
    ]
    records += [
        (index, text, None, "odd", None) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return records + [
        records[-1],
        records[-1],
        (None, "nameless", "aa", "a", 8),
        (None,),
    ]


@pytest.mark.parametrize("fan_out", [2, 3])
def test_proofs_match_reference_across_blocks_and_buckets(
    scattered, monkeypatch, fan_out
):
    monkeypatch.setattr(merkle, "_BLOCK_NODES", 10)
    monkeypatch.setattr(merkle, "_BUCKET_LEAVES", 30)
    expected = reference_proofs(make_edge_case_documents(), fan_out)
    with watching_plans(scattered):
        manifest = Manifest.of(
            create_df(scattered, "documents", make_edge_case_documents()),
            fan_out=fan_out,
        )
        assert_same_rows(
            normalize_proofs(assert_scalable(manifest.proofs())),
            normalize_proofs(expected),
        )
    assert manifest.root() == expected[0]["root"]
    subroots = manifest.subroots()
    assert set(values(subroots, "source", "subroot")) == set(
        values(expected, "source", "subroot")
    )


def test_only_changed_rows_fail_the_audit(spark):
    # Deliberately corrupt the copy: modify a text and replace nulls with empty strings.
    corrupted = expr(
        "CASE WHEN doc_id = 13 THEN concat(text, '.') ELSE coalesce(text, '') END"
    )
    documents = create_df(spark, "documents", make_edge_case_documents()).withColumn(
        "copy", corrupted
    )
    audited = audit_copy(documents, {"text": "copy"})
    originals = {
        row["leaf"]: row for row in reference_proofs(make_edge_case_documents())
    }
    for row in rows(audited.withColumn("siblings", proof_digest(audited.proof))):
        original = originals[row["leaf"]]
        text = f"{original['text']}." if row["doc_id"] == 13 else original["text"] or ""
        assert row["folded_root"] == compute_root_from_proof(
            leaf_of(original | {"text": text}), row["proof"]
        )
        assert row["verified"] == (text == original["text"])
        assert row["siblings"] == digest(
            *(step["left"] + step["right"] for step in row["proof"])
        )


def test_verifies_copy_using_only_stored_proofs_and_root(spark, tmp_path):
    def count_leaves(records: list[tuple]) -> Counter:
        return Counter(map(leaf_of, table("documents", records).to_pylist()))

    originals = [*make_edge_case_documents(), *[(900, "a frequent row")] * 200]
    manifest = Manifest.of(create_df(spark, "documents", originals))
    folder = str(tmp_path / "proofs")
    manifest.proofs().write.parquet(folder)
    stored_proofs = spark.read.parquet(folder)
    root = manifest.root()
    # Deliberately corrupt the copy, then duplicate the proofs and forge one of them.
    dropped, changed, duplicated, *unchanged = originals
    altered = (changed[0], "another text", *changed[2:])
    corrupted, [old_leaf], [new_leaf] = (
        [altered, duplicated, duplicated],
        count_leaves([changed]),
        count_leaves([altered]),
    )
    tampered_proofs = stored_proofs.union(
        stored_proofs.replace(old_leaf, new_leaf, "leaf")
    )
    documents = create_df(spark, "documents", corrupted + unchanged)

    actual = rows(assert_scalable(verify_documents(documents, tampered_proofs, root)))
    copy_counts = count_leaves(corrupted + unchanged)
    original_counts = count_leaves(originals)
    assert values(actual, "leaf", "held", "proven") == sorted(
        (leaf, copy_counts[leaf], original_counts[leaf])
        for leaf in copy_counts | original_counts
    )
    assert values(
        [row for row in actual if row["status"] != "intact"], "doc_id", "status"
    ) == [
        (dropped[0], "missing"),
        (changed[0], "missing"),
        (changed[0], "unproven"),
        (duplicated[0], "surplus"),
    ]
    wrong_root_result = verify_documents(documents, stored_proofs, digest(root))
    assert set(values(wrong_root_result, "status")) == {("unproven",)}
    assert verify_documents(documents.limit(0), stored_proofs.limit(0), None).isEmpty()


def test_detects_missing_subtrees_when_rows_and_proofs_are_dropped(spark):
    def find_missing(*dropped: int, root: str | None) -> list[tuple]:
        remaining = [row for index, row in enumerate(proofs) if index not in dropped]
        # Replace each dropped proof with a deliberately forged one.
        forged = [proofs[index] | {"leaf": digest("forged")} for index in dropped]
        records = [(row["leaf"], row["proof"]) for row in remaining * 2 + forged] + [
            (None, None)
        ]
        schema = "leaf string, proof array<struct<left: string, right: string>>"
        actual = assert_scalable(
            find_missing_subtrees(spark.createDataFrame(records, schema), root)
        )
        return sorted((row["place"], row["digest"]) for row in rows(actual))

    duplicates = [(1, "a copy", "aa", "a")] * 9
    proofs = reference_proofs(
        [*duplicates, (2, "two", "aa", "b"), (3, "three", "aa", "b")]
    )
    root, leaf = proofs[0]["root"], proofs[0]["leaf"]
    assert find_missing(root=root) == find_missing(root=None) == []
    assert find_missing(1, 6, 7, 8, 9, 10, root=root) == [
        ([0, 0, 1], leaf),
        ([0, 2], digest(leaf, leaf, leaf)),
        ([1], proofs[9]["subroot"]),
    ]
    assert find_missing(*range(11), root=root) == [([], root)]


def test_incremental_update_of_stored_manifest_matches_full_rebuild(
    scattered, tmp_path
):
    def update_and_check(
        manifest: Manifest,
        records: list[tuple],
        upserts: list[tuple],
        deleted_ids: list,
    ):
        stale_ids = {*deleted_ids, *(row[0] for row in upserts)} - {None}
        records = [row for row in records if row[0] not in stale_ids] + upserts
        changes = (
            create_df(scattered, "documents", batch)
            for batch in (upserts, [*zip(deleted_ids)])
        )
        with watching_plans(scattered):
            manifest = manifest.revised(*changes)
        assert_same_rows(
            normalize_proofs(manifest.proofs()),
            normalize_proofs(reference_proofs(records)),
        )
        return manifest, records

    sources = ["kept"] * 5 + ["thinned"] * 4 + ["emptied", "lone", None, None]
    records = [(n, f"text {n}", "aa", source) for n, source in enumerate(sources)]
    records += [records[8], (None, "nameless", "aa", "thinned")]
    write_manifest(
        Manifest.of(create_df(scattered, "documents", records)),
        folder := f"{tmp_path}/[1]",
    )
    original = read_manifest(scattered, folder)

    inserts = [(n, None, "aa", "new") for n in range(100, 130)]
    upserts = [
        (6, "edited", "aa", "thinned"),
        (11, "text 11", "aa", "new"),
        records[8],
        *inserts,
    ]
    updated, records = update_and_check(
        original, records, upserts, deleted_ids=[5, 9, 9, 999, None]
    )
    assert values(assert_scalable(updated.changes_since(original))) == [
        (5, 1, 0, "removed"),
        (6, 1, 1, "altered"),
        (8, 1, 0, "removed"),
        (9, 1, 0, "removed"),
        (11, 1, 1, "altered"),
        *((n, 0, 1, "added") for n in range(100, 130)),
    ]
    write_manifest(updated, folder := f"{tmp_path}/2")
    update_and_check(
        read_manifest(scattered, folder),
        records,
        [(None, "", None, "lone")],
        deleted_ids=[],
    )
    assert original.changes_since(original).isEmpty()


def test_empty_manifest_supports_write_insert_and_delete(spark, tmp_path):
    empty_df = create_df(spark, "documents", [])
    single_row_df = create_df(spark, "documents", [(1, "alone")])
    write_manifest(Manifest.of(empty_df), str(tmp_path))
    updated = read_manifest(spark, str(tmp_path)).revised(single_row_df)
    assert updated.root() == reference_proofs([(1, "alone")])[0]["root"]
    assert updated.revised(empty_df, removed=single_row_df).root() is None


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    [row] = rows(Manifest.of(create_df(spark, "documents", [(1, "alone")])).proofs())
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    empty = Manifest.of(create_df(spark, "documents", []))
    assert empty.root() is None and empty.proofs().isEmpty()
