"""Distributed listing and selective reading of files in a landing directory.

Spark's file sources don't fit this use case: they skip empty files, hold the full listing on the
driver, and cannot use a DataFrame to select which files to open. Instead, tasks list directories
and read files through Arrow filesystems. Only paths are shuffled, and unselected files are never
opened. Listing a single directory cannot be parallelized, so it runs in one task.

Storage that only the Hadoop client can access uses a slower fallback with the same results. The
driver lists it page by page. Spark's reader then lists it again, and a Bloom filter on the selected
paths prunes that listing, so very few other files are opened.
"""

import posixpath
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import chain, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.parsing import percent_decode
from ebbline.operators.sieve import Sieve
from ebbline.sources import filesystem
from ebbline.sources.filesystem import FileEntry
from ebbline.workspace import create_scratch_dir, stage

# Spark stores each row in a single array, which must be under 2 GiB.
MAX_FILE_BYTES = 2_000_000_000

_TARGET_TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10
# Concurrent storage requests per task, and bytes read before a task emits an output batch.
_IO_THREADS = 8
_PORTION_BYTES = 8 << 20
_PAGE_ENTRIES = 50_000
# The file-pruning Bloom filter is embedded in the query plan. At this size it holds a million
# paths with a false positive rate under 1%.
_MAX_PRUNING_WORDS = 1 << 18

_ENTRY_SCHEMA = "path string, is_folder boolean, length bigint, modified_ms bigint"
_ENTRY_ARROW_TYPES = (pa.string(), pa.bool_(), pa.int64(), pa.int64())
# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3"}


@dataclass(frozen=True)
class _PathFilter:
    """Glob filter for listings. Like Spark, skips files and directories starting with `.` or `_`."""

    pattern: str
    recursive: bool

    def among(
        self, entries: Iterable[FileEntry], directory: str
    ) -> Iterator[FileEntry]:
        for entry in entries:
            segments = entry.path[len(directory) :].split("/")
            is_match = (
                self.recursive
                if entry.is_folder
                else fnmatchcase(segments[-1], self.pattern)
            )
            if is_match and not any(
                segment.startswith((".", "_")) for segment in segments
            ):
                yield entry


@dataclass(frozen=True)
class _ArrowStore:
    """Arrow filesystem wrapper for use in tasks. Maps `<origin>/x` to `<base>/x` in `system`."""

    system: fs.FileSystem
    origin: str
    base: str

    @classmethod
    def holding(cls, directory: str) -> "_ArrowStore | None":
        """Return the store for a fully qualified directory, or None if Arrow cannot access it."""
        scheme, _, rest = directory.partition("://")
        authority = rest.partition("/")[0]
        try:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            arrow_fs, base = fs.FileSystem.from_uri(uri)
            store = cls(arrow_fs, f"{scheme}://{authority}", base.rstrip("/"))
            info = arrow_fs.get_file_info(store._inner(directory))
        except (pa.ArrowException, OSError, ValueError):
            return None
        return store if info.type == fs.FileType.Directory else None

    def _inner(self, path: str) -> str:
        return self.base + path.removeprefix(self.origin)

    def entries(self, directory: str, *, recursive: bool) -> Iterator[FileEntry]:
        selector = fs.FileSelector(
            self._inner(directory), allow_not_found=True, recursive=recursive
        )
        for info in self.system.get_file_info(selector):
            path = self.origin + info.path.removeprefix(self.base)
            if info.is_file:
                yield FileEntry(path, False, info.size, info.mtime_ns // 1_000_000)
            elif info.type == fs.FileType.Directory and not recursive:
                yield FileEntry(path, True, 0, 0)

    def read(self, path: str, length: int) -> bytes | None:
        if not 0 < length <= MAX_FILE_BYTES:
            return None if length else b""
        try:
            with self.system.open_input_stream(
                self._inner(path), compression=None
            ) as stream:
                return stream.readall()
        except FileNotFoundError:
            return None


class LandedFiles:
    """Snapshot, taken at construction, of the files matching a glob such as `downloads/*.csv`.

    `listing` is a materialized table of `path`, `length` and `modified_at` (UTC), built without
    opening any file. It includes empty files and, if `recursive`, files in subdirectories. A missing
    directory raises `FileNotFoundError`; one with no matching files produces an empty listing.
    """

    def __init__(
        self, spark: SparkSession, pattern: str, *, recursive: bool = False
    ) -> None:
        dir_glob, file_glob = posixpath.split(pattern)
        self._spark = spark
        self._selection = _PathFilter(file_glob, recursive)
        self._folder_pattern = dir_glob or "."
        directories = filesystem.glob_folders(spark, self._folder_pattern)
        if not directories:
            raise FileNotFoundError(f"there is no folder {self._folder_pattern}")
        self._store = _ArrowStore.holding(directories[0])
        entries = (
            self._list_in_tasks(directories)
            if self._store
            else self._list_in_pages(directories)
        )
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        modified_at = F.timestamp_add("MILLISECOND", F.col("modified_ms"), epoch)
        self.listing = entries.select(
            "path", "length", modified_at.alias("modified_at")
        )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add file contents as a `body` column to rows with a listed file's `path` and `length`.

        Rows are first repartitioned according to total file size. `body` is null if the file was
        deleted after the listing or exceeds the row size limit.
        """
        if self._store is None:
            return self._with_scanned_bodies(files)
        (cost_bytes,) = files.agg(F.sum(F.col("length") + _OPEN_COST_BYTES)).first()
        num_partitions = max(
            ceil((cost_bytes or 0) / _TARGET_TASK_BYTES),
            self._spark.sparkContext.defaultParallelism,
        )
        return files.repartition(num_partitions, "path").withColumn(
            "body", _read_file_body(self._store)
        )

    def _list_in_tasks(self, directories: list[str]) -> DataFrame:
        store, path_filter = self._store, self._selection

        def list_children(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for directory in chain.from_iterable(
                batch["path"].to_pylist() for batch in batches
            ):
                yield from _to_record_batches(
                    path_filter.among(
                        store.entries(directory, recursive=False), directory
                    )
                )

        def list_leaf_files(directory: str) -> list[FileEntry]:
            return [
                *path_filter.among(store.entries(directory, recursive=True), directory)
            ]

        def expand_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(_IO_THREADS) as pool:
                for batch in batches:
                    is_dir = batch["is_folder"].to_numpy(zero_copy_only=False)
                    yield batch.filter(~is_dir)
                    chunks = _chunked(
                        batch["path"].filter(is_dir).to_pylist(), _IO_THREADS
                    )
                    listings = chain.from_iterable(
                        pool.map(list_leaf_files, chunk) for chunk in chunks
                    )
                    yield from _to_record_batches(chain.from_iterable(listings))

        root_dirs = self._spark.createDataFrame(pa.table({"path": directories}))
        entries = root_dirs.mapInArrow(list_children, _ENTRY_SCHEMA)
        if path_filter.recursive:
            parallelism = self._spark.sparkContext.defaultParallelism
            entries = entries.repartition(parallelism, "path").mapInArrow(
                expand_directories, _ENTRY_SCHEMA
            )
        return stage(entries)

    def _list_in_pages(self, directories: list[str]) -> DataFrame:
        spark = self._spark

        def list_leaf_files(directory: str) -> Iterator[FileEntry]:
            for entry in self._selection.among(
                filesystem.entries(spark, directory), directory
            ):
                yield from list_leaf_files(entry.path) if entry.is_folder else [entry]

        listing_path = create_scratch_dir(spark, "listing")
        for page in _to_record_batches(
            chain.from_iterable(map(list_leaf_files, directories))
        ):
            spark.createDataFrame(pa.table(page)).write.mode("append").parquet(
                listing_path
            )
        return spark.read.schema(_ENTRY_SCHEMA).parquet(listing_path)

    def _with_scanned_bodies(self, files: DataFrame) -> DataFrame:
        scan = self._spark.read.load(
            self._folder_pattern,
            "binaryFile",
            pathGlobFilter=self._selection.pattern,
            recursiveFileLookup=self._selection.recursive,
            ignoreMissingFiles=True,
        )
        files = stage(files)
        num_words = min(16 * files.count() + 1, _MAX_PRUNING_WORDS)
        bloom_filter = Sieve(files, "path", words=num_words, reused=False)
        is_candidate = bloom_filter.condition(
            _normalize_uri(percent_decode(F.col("_metadata.file_path")))
        )
        bodies = scan.filter(is_candidate & (F.col("length") <= MAX_FILE_BYTES)).select(
            _normalize_uri(F.col("path")).alias("path"),
            F.col("content").cast("string").alias("body"),
        )
        filtered_bodies = Sieve(files, "path", reused=False).keep(bodies, "path")
        body = F.when(F.col("length") == 0, "").otherwise(F.col("body"))
        return files.join(filtered_bodies, "path", "left").withColumn("body", body)


def _normalize_uri(path: Column) -> Column:
    """Rewrite Hadoop's authority-less `scheme:/path` to the listing's `scheme:///path` form."""
    return F.regexp_replace(path, "^([^:/]+):/(?!/)", "$1:///")


def _read_file_body(store: _ArrowStore) -> Column:
    @F.arrow_udf("binary")
    def read_file(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(_IO_THREADS) as pool:
            for paths, lengths in batches:
                chunk_ids = np.cumsum(lengths.to_numpy()) // _PORTION_BYTES
                for indices in np.split(
                    np.arange(len(paths)), np.flatnonzero(np.diff(chunk_ids)) + 1
                ):
                    read_args = (
                        paths.take(indices).to_pylist(),
                        lengths.take(indices).to_pylist(),
                    )
                    yield pa.array([*pool.map(store.read, *read_args)], pa.binary())

    # Mark the UDF nondeterministic so Spark doesn't reread a file for each expression using its body.
    return read_file.asNondeterministic()("path", "length").cast("string")


def _chunked(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while chunk := [*islice(items, size)]:
        yield chunk


def _to_record_batches(entries: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
    for page in _chunked(entries, _PAGE_ENTRIES):
        yield pa.record_batch(
            [*map(pa.array, zip(*page), _ENTRY_ARROW_TYPES)], names=FileEntry._fields
        )
