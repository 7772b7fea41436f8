"""List physical directories and scan their files on any file system that Spark can access.

Spark's own listings omit directories, empty files and names starting with ``_`` or ``.``, all of
which feeds need. Names therefore come from the file system, and content from Spark's file sources.
Those sources plan every file on the driver, so for large backlogs tasks open the files directly.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from flightfold.functions.sql import create_local_df, union_all
from flightfold.schemas import columns
from flightfold.session import get_parallelism
from flightfold.storage.paths import SharedPath, escape_glob
from flightfold.storage.scratch import new_scratch_path, save_to_scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decoded source file path of a scanned row. Spark reports it percent-encoded.
SCANNED_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# File names that Spark's file sources treat as hidden or cannot open.
_UNSUPPORTED_NAME_PATTERN = re.compile(r"\A[_.]|:|\._COPYING_\Z")
# Hadoop cannot match a glob with a colon in its path, and escaped locations are treated as globs.
_COLON_IN_PATH_PATTERN = re.compile(r"[^/]*+(?://[^/]*)?+[^:]*:")

_MAX_PAGE_ENTRIES = 20_000
_MAX_PAGE_BYTES = 8 * 2**20
_ENTRY_SCHEMA = pa.schema(
    {
        "parent": pa.string(),
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "millis": pa.int64(),
    }
)
_LISTING_EXPRS = (
    "parent",
    "file_name",
    "is_folder",
    "IF(is_folder, 0, size) AS size_bytes",
    "timestamp_millis(millis) AS modified_at",
    "concat(parent, '/', file_name) AS location",
)


def _build_listing_from_pages(
    spark: SparkSession, folders: Iterable[SharedPath], staging_dir: SharedPath
) -> DataFrame:
    """List folders on the driver and stage the entries as JSON pages for tasks to read, since a
    single directory listing cannot be split across clients."""
    entries = (
        (str(folder), *entry) for folder in folders for entry in folder.entries()
    )
    staging_dir.create_folder()
    for page_number, page in enumerate(batched(entries, _MAX_PAGE_ENTRIES)):
        lines = (json.dumps(dict(zip(_ENTRY_SCHEMA.names, entry))) for entry in page)
        (staging_dir / f"{page_number}.json").create("\n".join(lines))
    return spark.read.json(
        escape_glob(str(staging_dir)), from_arrow_schema(_ENTRY_SCHEMA)
    ).selectExpr(*_LISTING_EXPRS)


@contextmanager
def listed_folder(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield a snapshot of the folder's direct children, valid until the context exits."""
    with SharedPath(spark, new_scratch_path(spark)).passing_folder() as staging_dir:
        yield _build_listing_from_pages(spark, [SharedPath(spark, folder)], staging_dir)


def resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, safe='/:@')}"
    )


def is_executor_accessible(folder: SharedPath) -> bool:
    """Return whether PyArrow can access the folder without the session's Hadoop configuration."""
    try:
        fs, path = resolve(str(folder))
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_folders_on_executor(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for parent in (
        location for batch in batches for location in batch["location"].to_pylist()
    ):
        fs, path = resolve(parent)
        entries = (
            (
                parent,
                info.base_name,
                not info.is_file,
                info.size or 0,
                (info.mtime_ns or 0) // 10**6,
            )
            for info in fs.get_file_info(FileSelector(path, allow_not_found=True))
            if info.type in (FileType.File, FileType.Directory)
        )
        for page in batched(entries, _MAX_PAGE_ENTRIES):
            yield pa.RecordBatch.from_struct_array(
                pa.array(page, pa.struct(_ENTRY_SCHEMA))
            )


def list_subfolders(root: SharedPath, subfolders_df: DataFrame) -> DataFrame:
    """List the direct children of each ``location`` under ``root``, skipping missing folders.

    Listing is distributed across executors unless access needs the session's Hadoop configuration.
    """
    spark = subfolders_df.sparkSession
    locations_df = subfolders_df.select("location")
    if is_executor_accessible(root):
        repartitioned_df = locations_df.repartition(get_parallelism(spark), "location")
        return repartitioned_df.mapInArrow(
            _list_folders_on_executor, from_arrow_schema(_ENTRY_SCHEMA)
        ).selectExpr(*_LISTING_EXPRS)
    folders = (
        SharedPath(spark, location) for (location,) in locations_df.toLocalIterator()
    )
    return _build_listing_from_pages(
        spark,
        filter(SharedPath.exists, folders),
        SharedPath(spark, new_scratch_path(spark)),
    )


def list_tree(spark: SparkSession, root: SharedPath) -> DataFrame:
    """List all entries under ``root`` using a breadth-first traversal."""
    entries_df = _build_listing_from_pages(
        spark, [root], SharedPath(spark, new_scratch_path(spark))
    )
    levels = []
    while True:
        levels.append(save_to_scratch(entries_df, folders="count_if(is_folder)"))
        if not levels[-1].totals["folders"]:
            return union_all(level.rows for level in levels)
        entries_df = list_subfolders(root, levels[-1].rows.where("is_folder"))


def _read_files_on_executor(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cached_resolve = cache(resolve)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, location in enumerate(batch["location"].to_pylist(), 1):
            parent, _, name = location.rpartition("/")
            fs, path = cached_resolve(parent)
            with fs.open_input_stream(f"{path}/{name}", compression=None) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _MAX_PAGE_BYTES or files_read == len(batch):
                page = batch.slice(files_read - len(contents), len(contents))
                yield page.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def with_contents(files_df: DataFrame, total_bytes: int) -> DataFrame:
    """Add the ``content`` of each ``location``. The folder must pass ``is_executor_accessible``."""
    repartitioned_df = files_df.repartition(
        get_parallelism(files_df.sparkSession, total_bytes), "location"
    )
    return repartitioned_df.mapInArrow(
        _read_files_on_executor, StructType([*files_df.schema]).add("content", "binary")
    )


def scan_files(
    spark: SparkSession, file_format: str, locations: Sequence[str], **options: str
) -> DataFrame:
    """Read the given files, adding each row's ``file_name`` and input ``split`` offset.

    Files whose name or folder Spark does not support are read from a renamed temporary copy.
    """
    staging_dir = SharedPath(spark, new_scratch_path(spark))
    original_names = {}

    def ensure_readable(location: str) -> str:
        name = location.rpartition("/")[2]
        is_unsupported_glob = escape_glob(
            location
        ) != location and _COLON_IN_PATH_PATTERN.match(location)
        if not (is_unsupported_glob or _UNSUPPORTED_NAME_PATTERN.search(name)):
            return location
        original_names[alias := uuid4().hex] = name
        SharedPath(spark, location).copy(staged_path := staging_dir / alias)
        return str(staged_path)

    df = spark.read.load(
        [escape_glob(ensure_readable(path)) for path in locations],
        file_format,
        **options,
    )
    file_name_expr = f"substring_index({SCANNED_PATH_EXPR}, '/', -1) AS file_name"
    df = df.selectExpr(file_name_expr, "_metadata.file_block_start AS split", "*")
    if not original_names:
        return df
    # Safe to broadcast: the lookup table is no larger than the scan's own file list.
    name_lookup_df = create_local_df(
        spark, columns("file_name, own_name"), list(original_names.items())
    )
    joined_df = df.join(name_lookup_df.hint("broadcast"), "file_name", "left")
    return joined_df.withColumn("file_name", coalesce("own_name", "file_name")).drop(
        "own_name"
    )
