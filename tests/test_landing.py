"""Test scans of real landing folders: file discovery, reads and scan cost."""

import os
from datetime import date
from pathlib import Path

import pytest

from flightfold.defaults import NOW, utc
from flightfold.sources.file_store import list_directory
from flightfold.storage import paths
from flightfold.storage.scratch import new_scratch_path
from tests.compare import values
from tests.made_up import (
    LOOKUP_TABLES,
    write_tables,
)


def write_landing_file(
    folder: Path, name: str, text: str = "", marker: str | None = ".done"
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode(errors="surrogateescape"))
    if marker:
        (folder / f"{name}{marker}").touch()


def list_scratch_names(spark) -> set[str]:
    return set(
        paths.SharedPath(spark, new_scratch_path(spark).rpartition("/")[0]).names()
    )


def test_recursive_listing_matches_on_local_and_mounted_storage(
    spark, tmp_path, mounted, monkeypatch
):
    monkeypatch.setattr(paths, "_ENTRIES_AT_ONCE", 2)
    for folder, name in (("a", "_one"), ("a/b c/é", ".two"), ("", "three")):
        write_landing_file(tmp_path / folder, name, name)
    (tmp_path / "a/empty").mkdir()
    expected = sorted(
        (
            str("top" / path.parent.relative_to(tmp_path)),
            path.name,
            path.is_file() * path.stat().st_size,
        )
        for path in tmp_path.rglob("*")
    )
    for root in (str(tmp_path), mounted):
        listing_df = list_directory(spark, root, "top")
        assert values(listing_df, "folder", "file_name", "size_bytes") == expected
