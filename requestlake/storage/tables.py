"""Atomic publishing of plain Parquet tables.

Data is always written to a new, immutable folder. It becomes visible once a small, numbered release
file references that folder, so a job that fails before then leaves readers on the previous release.
A layer supports a single writer at a time and any number of concurrent readers.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from hashlib import sha256
from typing import Any, Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from requestlake.errors import ConcurrentModificationError
from requestlake.operators.skew import skew_join
from requestlake.session import default_settings, create_literal_df
from requestlake.storage.location import Location

# Partition name for data written without a layout. It may contain rows of any partition.
UNPARTITIONED = "all"

# Each append adds a folder to a partition. Above this limit, the folders are compacted into one.
MAX_FOLDERS = 16

_PARTITION_COLUMN = "part"

# Compaction should produce a few large files, so it uses larger shuffle partitions than usual.
_LARGE_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g"}


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme and the sort order within its files.

    `partition` returns the partition expression: a non-null, low-cardinality integer such as a
    month. The `unstored` columns are used only to compute it and are not written. `extras` returns
    columns that are written in addition to the table schema, so that readers can skip pages.
    """

    partition: Callable[[], Column]
    order: tuple[str, ...] = ()
    unstored: tuple[str, ...] = ()
    extras: Callable[[], dict[str, Column]] = dict

    def partitions_of(self, *dfs: DataFrame) -> list[int]:
        """Return the distinct partition values across all of `dfs`."""
        values_df, *other_dfs = (df.select(self.partition()) for df in dfs)
        for other_df in other_dfs:
            values_df = values_df.union(other_df)
        return [value for (value,) in values_df.distinct().collect()]


@dataclass(frozen=True)
class Table:
    """The Parquet folders of a staged or published table, grouped by partition."""

    spark: SparkSession
    schema: StructType
    partitions: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return sorted(path for paths in self.partitions.values() for path in paths)

    @property
    def version(self) -> str:
        """A fingerprint of the content. Files are immutable, so equal paths imply equal rows."""
        return sha256(json.dumps(self.paths).encode()).hexdigest()

    def read(self) -> DataFrame:
        if not self.partitions:
            return create_literal_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*self.paths)

    def __add__(self, other: Self) -> Self:
        names = {**self.partitions, **other.partitions}
        merged = {
            n: self.partitions.get(n, ()) + other.partitions.get(n, ()) for n in names
        }
        return replace(self, partitions=merged)

    def split(self, partitions: Iterable[int]) -> tuple[Self, Self]:
        """Split the table into the folders that may contain rows of `partitions`, and the rest."""
        targets = {UNPARTITIONED, *map(str, partitions)}
        selected = {
            name: paths for name, paths in self.partitions.items() if name in targets
        }
        remaining = {
            name: paths
            for name, paths in self.partitions.items()
            if name not in targets
        }
        return replace(self, partitions=selected), replace(self, partitions=remaining)

    def split_for_merge(
        self, batch_df: DataFrame, key: str, layout: Layout
    ) -> tuple[Self, Self]:
        """Split on the partitions that contain a key from `batch_df` or will receive its rows."""
        if not self.partitions.keys() - {UNPARTITIONED}:
            return self.split([])
        matched_df = skew_join(
            self.read(), batch_df.select(key).distinct(), [key], "left_semi"
        )
        return self.split(layout.partitions_of(matched_df, batch_df))


@dataclass(frozen=True)
class Release:
    """A snapshot of a layer's tables and the metadata (`notes`) published with them."""

    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Layer:
    """A folder of named tables, any number of which can be replaced in one atomic commit."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    def current(self) -> Release:
        """Return the latest release as a stable snapshot, or an empty release 0 if none exists."""
        number = self._latest_number()
        if not number:
            return Release()
        manifest = json.loads(self._release_file(number).read_text())
        tables = {
            name: Table(
                self.spark,
                StructType.fromJson(table["schema"]),
                {
                    partition: tuple(paths)
                    for partition, paths in table["partitions"].items()
                },
            )
            for name, table in manifest["tables"].items()
        }
        return Release(number, tables, manifest["notes"])

    def table(self, name: str, if_missing: StructType | None = None) -> Table:
        """Return a published table, falling back to an empty one if `if_missing` gives a schema."""
        tables = self.current().tables
        if name in tables:
            return tables[name]
        if if_missing is None:
            raise FileNotFoundError(
                f"no table '{name}' is published in {self.folder.path}"
            )
        return Table(self.spark, if_missing)

    def read_table(self, name: str) -> DataFrame:
        """Read a published table. Later releases don't affect the returned DataFrame."""
        return self.table(name).read()

    def stage(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        gather: bool = False,
    ) -> Table:
        """Write `df` to a new folder where it can be inspected, without publishing it.

        A `layout` adds no shuffle: each task writes one file per partition that it has rows for.
        If that would create too many files, set `gather` to rebalance by partition first. Spark
        then splits large partitions across multiple normal-sized tasks.
        """
        folder = self.folder / "data" / f"{name}-{uuid4().hex}"
        if layout is None:
            df.write.parquet(folder.path)
            return Table(self.spark, df.schema, {UNPARTITIONED: (folder.path,)})
        prepared_df = df.withColumn(_PARTITION_COLUMN, layout.partition()).drop(
            *layout.unstored
        )
        rebalanced_df = (
            prepared_df.hint("rebalance", _PARTITION_COLUMN) if gather else prepared_df
        )
        sorted_df = rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *layout.order)
        output_df = sorted_df.withColumns(layout.extras())
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        partition_folders = folder.children(f"{_PARTITION_COLUMN}=*")
        partitions = {
            child.name.partition("=")[2]: (child.path,) for child in partition_folders
        }
        return Table(self.spark, prepared_df.drop(_PARTITION_COLUMN).schema, partitions)

    def stage_all(
        self, dfs: Mapping[str, DataFrame], **layouts: Layout
    ) -> dict[str, Table]:
        """Stage several tables concurrently, so that small ones don't leave the cluster idle."""
        with ThreadPoolExecutor(len(dfs)) as pool:
            futures = {}
            for name, df in dfs.items():
                stage = inheritable_thread_target(self.spark)(self.stage)
                futures[name] = pool.submit(stage, name, df, layouts.get(name))
        return {name: future.result() for name, future in futures.items()}

    def appended(self, name: str, new: Table) -> Table:
        """Return the published table plus the staged table `new`, using the schema of `new`."""
        table = new + self.table(name, if_missing=new.schema)
        partitions = dict(table.partitions)
        for partition, paths in table.partitions.items():
            if len(paths) > MAX_FOLDERS:
                fragmented = replace(table, partitions={partition: paths})
                partitions[partition] = tuple(self.stage(name, fragmented.read()).paths)
        return replace(table, partitions=partitions)

    def publish(
        self, tables: Mapping[str, Table], based_on: Release | None = None, **notes: Any
    ) -> None:
        """Atomically publish the given tables and notes, leaving all others unchanged.

        A job that derived its tables from this layer passes the release it read as `based_on`. If
        a newer release exists, `ConcurrentModificationError` is raised to prevent a lost update.
        """
        previous = self.current()
        if based_on is not None and based_on.number != previous.number:
            raise ConcurrentModificationError(
                f"{self.folder.path} went from release {based_on.number} to {previous.number}"
            )
        manifest = {
            "tables": {
                name: {
                    "schema": table.schema.jsonValue(),
                    "partitions": table.partitions,
                }
                for name, table in {**previous.tables, **tables}.items()
            },
            "notes": {**previous.notes, **notes},
        }
        self._release_file(previous.number + 1).write_text(json.dumps(manifest))

    def replace_table(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Replace one table's rows and schema with those of `df`, and read it back."""
        staged = self.stage(name, df, layout)
        self.publish({name: staged})
        return staged.read()

    def create_empty_like(self, name: str, df: DataFrame) -> None:
        """Publish an empty table with the schema of `df`, unless the table already exists."""
        if name not in self.current().tables:
            self.publish({name: Table(self.spark, df.schema)})

    def compact(self, name: str, layout: Layout) -> DataFrame:
        """Rewrite a whole table into well-sized files using `layout`, and read it back."""
        release = self.current()
        with default_settings(self.spark, _LARGE_PARTITION_SETTINGS):
            compacted = self.stage(name, self.read_table(name), layout, gather=True)
        self.publish({name: compacted}, based_on=release)
        return compacted.read()

    def unused_folders(self) -> list[Location]:
        """List data folders not referenced by the current release, for a retention job to expire.

        Readers of earlier releases and in-progress writes may still need the recent ones.
        """
        live_paths = {
            path for table in self.current().tables.values() for path in table.paths
        }
        live_parents = {path.rpartition("/")[0] for path in live_paths}
        unused = []
        for folder in (self.folder / "data").children("*"):
            has_live_child = folder.path in live_parents
            candidates = (
                folder.children(f"{_PARTITION_COLUMN}=*")
                if has_live_child
                else [folder]
            )
            unused += [
                candidate
                for candidate in candidates
                if candidate.path not in live_paths
            ]
        return unused

    def _release_file(self, number: int) -> Location:
        return self.folder / "releases" / f"{number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest release number by exponential search.

        Release numbers are contiguous, so no directory listing is needed.
        """

        def is_missing(number: int) -> bool:
            return not self._release_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
