"""A raw area stored as a tree of files (local disk, HDFS or object storage).

Listing is spread over tasks: the driver walks only the first levels of the
tree (the prefix and the session folders), and each task lists its share of
those folders recursively. Zero-byte sidecars are listed like any other file,
and names starting with ``.`` or ``_`` are not skipped. Bytes are read by
tasks for the keys they are handed, so deciding what to read happens before
any bytes move.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sidecar_lake.session import configure

_LISTING = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
# Storage calls a task keeps in flight when listing folders or reading files.
_IO_THREADS = 16

_CONTENT = T.StructType([T.StructField("key", T.StringType()), T.StructField("content", T.BinaryType())])


class FileTree:
    """The objects of a folder tree, keyed by their path relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str, fan_out_depth: int = 2) -> None:
        configure(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.fan_out_depth = fan_out_depth
        self._known: DataFrame | None = None

    def restricted(self, listing: DataFrame) -> FileTree:
        """The same tree seen through a given listing (key, size, modified_at).

        Used when the objects to consider are already known, for instance the
        files a stream has just seen arrive.
        """
        view = FileTree(self.spark, self.root, self.fan_out_depth)
        view._known = listing.select("key", "size", "modified_at")
        return view

    def base_path(self) -> str:
        """The tree's root as a path of its file system (no scheme)."""
        return self._fs()[1]

    def _fs(self):
        fs, base = pafs.FileSystem.from_uri(self.root)
        return fs, base.rstrip("/")

    def listing(self) -> DataFrame:
        """key, size and modified_at of every file, contents unread."""
        if self._known is not None:
            return self._known
        fs, base = self._fs()
        shallow: list = []
        folders = [base]
        for _ in range(self.fan_out_depth):
            deeper = []
            for folder in folders:
                for info in fs.get_file_info(pafs.FileSelector(folder, recursive=False)):
                    if info.type == pafs.FileType.Directory:
                        deeper.append(info.path)
                    elif info.type == pafs.FileType.File:
                        shallow.append((_relative(info.path, base), info.size, info.mtime))
            folders = deeper
        files = self.spark.createDataFrame(shallow, _LISTING)
        if not folders:
            return files
        root = self.root
        tasks = max(1, min(len(folders), self.spark.sparkContext.defaultParallelism * 4))
        dirs = self.spark.createDataFrame([(f,) for f in folders], "folder string").repartition(tasks)

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs_, base_ = pafs.FileSystem.from_uri(root)
            base_ = base_.rstrip("/")

            def list_one(folder: str) -> list:
                return fs_.get_file_info(pafs.FileSelector(folder, recursive=True))

            for batch in batches:
                keys, sizes, times = [], [], []
                # Listing calls wait on storage, so a task overlaps several.
                with ThreadPoolExecutor(_IO_THREADS) as pool:
                    listings = list(pool.map(list_one, batch.column("folder").to_pylist()))
                for infos in listings:
                    for info in infos:
                        if info.type == pafs.FileType.File:
                            keys.append(_relative(info.path, base_))
                            sizes.append(info.size)
                            times.append(info.mtime)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), pa.array(sizes, pa.int64()), pa.array(times, pa.timestamp("us", tz="UTC"))],
                    names=["key", "size", "modified_at"],
                )

        return files.unionByName(dirs.mapInArrow(list_folders, _LISTING))

    def read(self, keys: DataFrame) -> DataFrame:
        """key and content of the given keys only; a missing file has null content."""
        root = self.root

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs_, base_ = pafs.FileSystem.from_uri(root)
            base_ = base_.rstrip("/")

            def read_one(key: str) -> bytes | None:
                try:
                    with fs_.open_input_file(f"{base_}/{key}") as fh:
                        return fh.read()
                except FileNotFoundError:
                    return None

            for batch in batches:
                names = batch.column("key").to_pylist()
                # Reads wait on storage, so a task overlaps several.
                with ThreadPoolExecutor(_IO_THREADS) as pool:
                    blobs = list(pool.map(read_one, names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(blobs, pa.binary())], names=["key", "content"]
                )

        return keys.select("key").mapInArrow(read_files, _CONTENT)


def _relative(path: str, base: str) -> str:
    return path[len(base) + 1 :] if path.startswith(base + "/") else path
