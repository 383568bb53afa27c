"""Versioned Parquet tables with atomic writes.

Every write goes to a new folder, `<root>/<layer>/<table>/data/<id>`. Once Spark finishes, a numbered
commit file in `<table>/commits` records the folders in the new version. As a result, a failed write
leaves the table unchanged, a table can be overwritten from its own data, and a DataFrame stays pinned
to the snapshot it was read from. Concurrent writes to the same table are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from posixpath import basename, dirname
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsieve.functions.times import utc_now
from fundsieve.operators.ranking import first_per_key
from fundsieve.schemas import SOURCES, get_layer
from fundsieve.sources.files import Folder
from fundsieve.sources.scratch import CODEC

# The partition that holds row updates, and the sequence column that identifies the latest update.
REVISIONS = "revisions"
REVISION_NUMBER = "revision_number"

_PART = "part"
_COMMIT_FILE = "{:010d}.json"

# Once a partition has this many folders in one tier, they are compacted into one folder in the next tier.
_COMPACTION_FAN_IN = 8
_ADOPTED_TIER = -1


class Label(NamedTuple):
    """An idempotency key: a writer name and its monotonically increasing run or micro-batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """Table metadata at a commit: data folders, their compaction tiers and each writer's last write number."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, int] = field(default_factory=dict)
    writers: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    key: Sequence[str] = ()

    def folders_in(self, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _get_partition_value(folder) in partitions
        ]

    @property
    def partitions(self) -> set[str]:
        return set(map(_get_partition_value, self.folders))


class Warehouse:
    """A collection of versioned tables under one root folder.

    Writes with a `Label` are idempotent, so they are safe to retry after a crash. `partition_by` is a SQL
    expression for a non-null partition value, such as a day. Cluster the rows by it first, or each task
    writes a small file to every partition.

    Folders and commits written by this instance are deleted by a later write once unreferenced for `grace`.
    Those from other runs are never deleted; `unused_folders` lists their unreferenced data folders.
    """

    def __init__(
        self, spark: SparkSession, root: str, grace: timedelta = timedelta(hours=1)
    ):
        self.spark = spark
        self.root = Folder(spark, root).qualified_path()
        self._grace = grace
        self._unused_since: dict[str, dict[str, datetime | None]] = defaultdict(dict)

    def get(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Read a table's current version, optionally pruned to `partitions`. Return None if it was never written."""
        version = self.version(name)
        return self._read(version, partitions) if version.number else None

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's current version. A source table that was never written is returned as an empty DataFrame."""
        table = self.get(name)
        if table is not None:
            return table
        if name in SOURCES:
            return self._read(TableVersion(schema=SOURCES[name].schema.jsonValue()))
        raise KeyError(f"{self.root} holds no table {name}")

    def version(self, name: str) -> TableVersion:
        """Return the table metadata from the latest commit."""
        commits = self._folder(name, "commits")
        latest_commit = commits.last_name()
        return (
            TableVersion(**json.loads(commits.read(latest_commit)))
            if latest_commit
            else TableVersion()
        )

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a source table without copying it. No-op if the table exists."""
        if not self.version(name).number:
            folder = Folder(self.spark, path).qualified_path()
            self._publish(
                name,
                TableVersion(
                    1, SOURCES[name].schema.jsonValue(), {folder: _ADOPTED_TIER}
                ),
            )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        label: Label | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows`."""
        return self._read(
            self._write(name, rows, label, None, partition_by=partition_by, key=())
        )

    def append(
        self, name: str, rows: DataFrame, label: Label | None = None
    ) -> DataFrame:
        """Append `rows`, creating the table if it does not exist."""
        return self._read(self._write(name, rows, label, ()))

    def append_partitioned(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        label: Label | None = None,
        drop: Collection[str] = (),
    ) -> None:
        """Append `rows` to their partitions and remove existing data from the `drop` partitions in one commit."""
        self._write(name, rows, label, drop, partition_by=partition_by)

    def revise(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        label: Label | None = None,
        is_new: str = "false",
    ) -> DataFrame:
        """Upsert `rows` by `key` without rewriting existing files.

        Updates are merged on read. Rows matching the `is_new` predicate are plain inserts, so their keys must be new.
        """
        versioned_df = rows.withColumn(
            REVISION_NUMBER, F.lit(self.version(name).number)
        )
        partition_by = f"if({is_new}, 'originals', '{REVISIONS}')"
        return self._read(
            self._write(
                name, versioned_df, label, (), partition_by=partition_by, key=key
            )
        )

    def unused_folders(self) -> list[str]:
        """List data folders that no current version references. They are safe to delete while no job is running."""

        def find_unused_folders(name: str) -> list[str]:
            data_folder = self._folder(name, "data")
            referenced_paths = {
                path
                for folder in self.version(name).folders
                for path in (folder, dirname(folder))
            }
            return sorted(
                {
                    f"{data_folder.qualified_path()}/{child}"
                    for child in data_folder.names()
                }
                - referenced_paths
            )

        layers = Folder(self.spark, self.root).names()
        table_names = {
            name
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        }
        return [
            folder
            for name in sorted(table_names)
            for folder in find_unused_folders(name)
        ]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        label: Label | None,
        drop: Collection[str] | None,
        **layout: object,
    ) -> TableVersion:
        """Commit `rows`, replacing the partitions in `drop`, or the entire table if `drop` is None."""
        base = self.version(name)
        if (
            label
            and label.writer in base.writers
            and label.number <= base.writers[label.writer]
        ):
            return base
        writers = base.writers | dict([label] if label else [])
        pending_version = replace(
            base, schema=rows.schema.jsonValue(), writers=writers, **layout
        )
        version = self._commit(
            name,
            pending_version,
            rows,
            base.folders if drop is None else base.folders_in(drop),
            tier=0,
        )
        while folders_to_compact := _select_folders_to_compact(version):
            next_tier = version.folders[folders_to_compact[0]] + 1
            version = self._commit(
                name,
                version,
                self._scan(version, folders_to_compact),
                folders_to_compact,
                next_tier,
            )
        self._expire(name, version)
        return version

    def _commit(
        self,
        name: str,
        base: TableVersion,
        rows: DataFrame,
        dropped_folders: Collection[str],
        tier: int,
    ) -> TableVersion:
        path = self._folder(name, f"data/{uuid4().hex}").qualified_path()
        if base.partition_by:
            rows.withColumn(_PART, F.expr(base.partition_by)).write.parquet(
                path, partitionBy=_PART, compression=CODEC
            )
            new_folders = [
                f"{path}/{partition}" for partition in Folder(self.spark, path).names()
            ]
        else:
            rows.write.parquet(path, compression=CODEC)
            new_folders = [path]
        retained_folders = {
            folder: folder_tier
            for folder, folder_tier in base.folders.items()
            if folder not in dropped_folders
        }
        version = replace(
            base,
            number=base.number + 1,
            folders=retained_folders | dict.fromkeys(new_folders, tier),
        )
        self._unused_since[name] |= dict.fromkeys(new_folders or [path])
        self._publish(name, version)
        self._unused_since[name][self._commit_path(name, version)] = None
        return version

    def _expire(self, name: str, version: TableVersion) -> None:
        now = utc_now()
        unused_since = self._unused_since[name]
        for folder in unused_since.keys() - {
            *version.folders,
            self._commit_path(name, version),
        }:
            unused_since[folder] = unused_since[folder] or now
            if now - unused_since[folder] >= self._grace:
                del unused_since[folder]
                is_last_partition = _get_partition_value(folder) and dirname(
                    folder
                ) not in map(dirname, unused_since)
                Folder(
                    self.spark, dirname(folder) if is_last_partition else folder
                ).remove()

    def _read(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        selected_partitions = (
            version.partitions if partitions is None else set(partitions)
        )
        rows = self._scan(
            version, version.folders_in(selected_partitions - {REVISIONS})
        )
        if REVISIONS in selected_partitions:
            revisions = self._scan(version, version.folders_in([REVISIONS]))
            rows = revisions.unionByName(
                rows.join(revisions, list(version.key), "left_anti")
            )
        return rows.drop(REVISION_NUMBER) if version.key else rows

    def _scan(self, version: TableVersion, folders: list[str]) -> DataFrame:
        rows = self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *folders
        )
        has_revisions = REVISIONS in map(_get_partition_value, folders)
        return (
            first_per_key(rows, version.key, f"{REVISION_NUMBER} DESC")
            if has_revisions
            else rows
        )

    def _publish(self, name: str, version: TableVersion) -> None:
        self._folder(name, "commits").publish(
            _COMMIT_FILE.format(version.number), json.dumps(asdict(version))
        )

    def _commit_path(self, name: str, version: TableVersion) -> str:
        return self._folder(
            name, f"commits/{_COMMIT_FILE.format(version.number)}"
        ).qualified_path()

    def _folder(self, name: str, child: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{get_layer(name)}/{name}/{child}")


def _get_partition_value(folder: str) -> str:
    column, _, value = basename(folder).partition("=")
    return value if column == _PART else ""


def _select_folders_to_compact(version: TableVersion) -> list[str]:
    """Select the next folders to compact. Tiering keeps folders per partition and write amplification logarithmic."""
    groups = defaultdict(list)
    for folder, tier in version.folders.items():
        groups[tier, _get_partition_value(folder)].append(folder)
    eligible_groups = {
        group: folders
        for group, folders in groups.items()
        if len(folders) >= _COMPACTION_FAN_IN
    }
    # Revisions are deduplicated on read and originals are not, so the two are never compacted together.
    if eligible_groups and version.key:
        return eligible_groups[min(eligible_groups)]
    return [
        folder
        for (tier, _), folders in eligible_groups.items()
        if tier == min(eligible_groups)[0]
        for folder in folders
    ]
