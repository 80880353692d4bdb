"""Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes before it writes, so a failure loses data, and it cannot write
to a path that it reads. Here each write goes to a new folder and is committed by a small version
file that lists the folders in the table::

    table/write=3f2a.../event_date=2025-03-03/part-....parquet
    table/_version-000000000007.json

Readers use the latest version, so they never see a partial write, and a stream can append while
a batch job rewrites older dates. Replaced folders are retained for in-flight readers;
:meth:`Table.unused_paths` lists them for the storage retention policy.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_list, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from aisleflow.schema import LONG, TEXT, record
from aisleflow.session import create_small_dataframe, with_settings
from aisleflow.sources.files import ConflictingWrite, Folder

MAX_FILE_ROWS = 2_000_000
VERSION_FILES = "_version-*.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default a task sorts its rows by partition before writing, which spills a whole input split.
# With one writer per partition, it sorts only the rows that remain once it reaches this limit.
MAX_OPEN_FILES = 32
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
}
# Maximum input scans a load may use to stay below MAX_OPEN_FILES before falling back to a shuffle.
MAX_SCANS = 8

FILES = record(
    write=TEXT, partition=TEXT, file_path=TEXT, file_bytes=LONG, row_count=LONG
)


class MicroBatch(NamedTuple):
    """A streaming micro-batch identifier. A table commits each batch once, even if retried."""

    query_id: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot: its folders and the last batch committed by each streaming query.

    For a derived table, ``absorbed`` lists the source table folders already processed.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    absorbed: list[str] = field(default_factory=list)


def get_write_id(folder: str) -> str:
    """Return the ID of the write that created a folder."""
    return folder.partition("/")[0].removeprefix("write=")


def partition_of(folder: str) -> str | None:
    """Return a folder's partition value, or None if it is null or the table is unpartitioned."""
    value = unquote(folder.partition("/")[2].partition("=")[2])
    return None if value in ("", NULL_PARTITION) else value


def _format_version_filename(number: int) -> str:
    return VERSION_FILES.replace("*", f"{number:012d}")


def _plan_partition_groups(
    task_partitions: Collection[set[str]],
) -> list[list[str]] | None:
    """Assign partition values round-robin to groups that keep each task below ``MAX_OPEN_FILES``.

    Return None if more than ``MAX_SCANS`` groups are needed.
    """
    partitions = sorted(set().union(*task_partitions))
    for num_groups in range(1, MAX_SCANS + 1):
        groups = [partitions[offset::num_groups] for offset in range(num_groups)]
        if all(
            len(values.intersection(group)) < MAX_OPEN_FILES
            for values in task_partitions
            for group in groups
        ):
            return groups
    return None


@dataclass
class Table:
    """A versioned Parquet table at ``path``.

    ``partition_by`` names a string column in the schema, or a hidden column derived by the SQL
    expression ``partition_from``. With ``rebalance``, a shuffle before each write coalesces a
    small partition into one file and splits a large one across many tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    partition_from: str | None = None
    max_file_rows: int = MAX_FILE_ROWS
    rebalance: bool = True
    compression: str = "snappy"

    def __post_init__(self):
        self._last_seen = Version()
        self._own_folders, self._own_replaced = set(), set()

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return expr(f"string({self.partition_from or self.partition_by or 'NULL'})")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value, for writing alongside already clustered rows."""
        keyed_df = df.withColumn("_partition", self.partition())
        return keyed_df.hint("rebalance", "_partition").drop("_partition")

    def version(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed.

        A stream adds thousands of versions a day, so version files are listed only if the cached
        version has been superseded or has expired.
        """
        current = self._last_seen
        exists = self._root.exists
        if exists(_format_version_filename(current.number + 1)) or not exists(
            _format_version_filename(current.number)
        ):
            name = self._root.last_name(VERSION_FILES)
            current = (
                Version(**json.loads(self._root.read_text(name))) if name else Version()
            )
            self._last_seen = current
        return current

    def folders(self, partitions: Collection[str | None] | None = None) -> list[str]:
        """List the current folders, optionally restricted to the given partitions."""
        folders = self.version().folders
        return [
            name
            for name in folders
            if partitions is None or partition_of(name) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted folders, including those of in-progress writes."""
        all_folders = {
            name
            for write_dir in self._root.names("write=*")
            for name in self._folders_of(write_dir)
        }
        return sorted(all_folders.difference(self.folders()))

    def unused_paths(self) -> list[str]:
        """List the paths of older version files and unused folders.

        Expire them by age, oldest first, to avoid deleting paths that active jobs still use.
        """
        unused = self._root.names(VERSION_FILES)[:-1] + self.unused_folders()
        return [f"{self.path}/{name}" for name in unused]

    def discard_own_replaced(self) -> None:
        """Delete only the folders that this instance both wrote and replaced."""
        for folder in self._own_replaced.difference(self.folders()):
            self._root.discard(folder)
            self._own_replaced.remove(folder)

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot or the given folders. A missing table reads as empty."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        return self._scan(folders).selectExpr(*self.schema.names)

    def files(self, folders: Collection[str] | None = None) -> DataFrame:
        """Return one row per non-empty data file in the table or the given folders."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return create_small_dataframe(self.spark, [], FILES)
        file_columns = [
            "write",
            self.partition(),
            "_metadata.file_path",
            "_metadata.file_size",
        ]
        return self._scan(folders).groupBy(*file_columns).count().toDF(*FILES.names)

    def locate(self, keys: DataFrame) -> dict[str, int]:
        """Map each folder with rows matching ``keys`` to its number of matching rows."""
        return self.holding(lambda df: df.join(keys, keys.columns, "left_semi"))

    def holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> dict[str, int]:
        """Map each folder with rows passing ``filter_fn`` to its number of matching rows."""
        folders = {
            (get_write_id(name), partition_of(name)): name for name in self.folders()
        }
        if not folders:
            return {}
        matched_df = filter_fn(self._scan(folders.values()))
        counts = matched_df.groupBy("write", self.partition()).count().collect()
        return {
            folders[write_id, partition]: count for write_id, partition, count in counts
        }

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self.publish(self.write(df), batch=batch)

    def load(self, df: DataFrame) -> None:
        """Bulk :meth:`append` persisted rows, which are cheaper to rescan than to sort or shuffle.

        If an input split spans more partitions than a task can keep files open for, several tasks
        read it, each writing one group of partitions. Rows are shuffled only if that would take
        too many scans. ``df`` must return the same rows on every scan.
        """
        partition = coalesce(self.partition(), lit(NULL_PARTITION))
        task_df = df.select(spark_partition_id().alias("task"), partition.alias("name"))
        task_partitions = (
            task_df.distinct().groupBy("task").agg(collect_list("name")).collect()
        )
        if groups := _plan_partition_groups(
            [set(values) for _, values in task_partitions]
        ):
            output_df = reduce(
                DataFrame.union, [df.filter(partition.isin(group)) for group in groups]
            )
        else:
            output_df = self.arrange(df)
        self.publish(self.write(output_df, arranged=True))

    def replace(
        self, folders: Collection[str], df: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Atomically replace ``folders`` with ``df``, which may be derived from those folders."""
        self.publish(self.write(df), folders, batch)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self.replace(self.folders(), df)

    def overwrite_partitions(
        self, df: DataFrame, also: Collection[str | None] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df`` or listed in ``also``."""
        added = self.write(df)
        self.publish(added, self.folders({*map(partition_of, added), *also}))

    def write(self, df: DataFrame, arranged: bool = False) -> list[str]:
        """Stage rows in new folders, which readers ignore until :meth:`publish` commits them.

        Set ``arranged`` to skip rebalancing when the caller has already distributed the rows.
        Rows that are not rebalanced use concurrent output writers to avoid a sort.
        """
        write_dir = f"write={uuid4().hex}"
        df = df.selectExpr(*self.schema.names).to(self.schema)
        partition_by = [self.partition_by] if self.partition_by else []
        if partition_by:
            df = df.withColumn(self.partition_by, self.partition())
            if self.rebalance and not arranged:
                df = df.hint("rebalance", self.partition_by)
            else:
                df = with_settings(df, _CONCURRENT_WRITER_SETTINGS)
        df.write.option("maxRecordsPerFile", self.max_file_rows).parquet(
            f"{self.path}/{write_dir}",
            partitionBy=partition_by,
            compression=self.compression,
        )
        folders = self._folders_of(write_dir)
        self._own_folders.update(folders)
        return folders

    def publish(
        self,
        added: Collection[str],
        retired: Collection[str] = (),
        batch: MicroBatch | None = None,
        absorbed: list[str] | None = None,
    ) -> None:
        """Commit the next version, retrying if a concurrent writer commits that number first."""
        while True:
            current = self.version()
            if batch and current.batches.get(batch.query_id, -1) >= batch.number:
                return
            if not set(retired) <= set(current.folders):
                raise ConflictingWrite(f"{self.path} was rewritten by another job")
            version = Version(
                current.number + 1,
                sorted(set(current.folders).difference(retired).union(added)),
                current.batches | ({batch.query_id: batch.number} if batch else {}),
                current.absorbed if absorbed is None else absorbed,
            )
            if self._root.create_text(
                _format_version_filename(version.number), json.dumps(asdict(version))
            ):
                self._last_seen = version
                self._own_replaced.update(self._own_folders.intersection(retired))
                return

    def _scan(self, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema, FILES["write"]]))
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.option("basePath", self.path).parquet(*paths)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        partitions = self._root.names(f"{write_dir}/{self.partition_by}=*")
        return [f"{write_dir}/{partition}" for partition in partitions]
