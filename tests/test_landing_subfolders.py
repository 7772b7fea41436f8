"""Test which daily landing subfolders are listed, and that no file is missed."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from flightfold.defaults import NOW
from flightfold.functions.sql import create_local_df
from flightfold.storage.paths import SharedPath
from flightfold.storage.real_files import list_subfolders
from tests.compare import values
from tests.made_up import LOOKUP_TABLES


def name(day: int) -> str:
    return f"SLOTROLL3_202404{day:02}.CSV"


def set_mtime(path: Path, modified_at: datetime) -> None:
    os.utime(path, (modified_at.timestamp(),) * 2)


def test_missing_subfolder_returns_empty_listing(spark, tmp_path, mounted):
    for root in (SharedPath(spark, str(tmp_path)), SharedPath(spark, mounted)):
        missing_folder_df = create_local_df(
            spark, {"location": "string"}, [[f"{root}/gone"]]
        )
        assert list_subfolders(root, missing_folder_df).isEmpty()
