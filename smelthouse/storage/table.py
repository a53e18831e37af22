"""Versioned Parquet tables that never expose partial writes to readers.

Spark's overwrite mode deletes the old rows before the new ones are committed, and a merge has no
other copy of them. Each write therefore goes to a new version folder, and is committed once Spark
writes the ``_SUCCESS`` marker::

    crm_sales_details/dwh_version=00000001/order_month=2024-11-01/
    crm_sales_details/dwh_version=00000001/order_month=2024-12-01/   superseded
    crm_sales_details/dwh_version=00000002/order_month=2024-12-01/

The catalog entry is then pointed at the new folders. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smelthouse.storage import catalog
from smelthouse.storage.files import Location
from smelthouse.storage.parquet import HIGH_COMPRESSION_CODEC, write_parquet

PartitionValue = date | int | None

_VERSION_PREFIX = "dwh_version="

# Per-version manifest that records the schema, the run ID and the partitions carried over.
_LAYOUT_FILE = "_layout.json"


class TableNotFoundError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _Version:
    """A table snapshot: the metadata and data folders after a completed write."""

    folder: str
    run_id: str | None
    schema: StructType
    partition_by: str | None
    data_folders: list[str]
    changes_by: str | None

    def has_layout(self, schema: StructType, partition_by: str | None) -> bool:
        same_schema = self.schema.simpleString() == schema.simpleString()
        return same_schema and self.partition_by == partition_by

    def folders_other_than(self, partitions: Iterable[PartitionValue]) -> list[str]:
        excluded = {
            catalog.partition_folder(self.partition_by, value) for value in partitions
        }
        return [
            folder for folder in self.data_folders if basename(folder) not in excluded
        ]


class Table:
    """A versioned table, registered in the catalog as ``name`` and stored under ``path``."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.path = path
        self._own_versions: set[str] = set()
        self._own_superseded: list[str] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current_version(self._started_folders()) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. The result stays valid until the second subsequent write."""
        return self._rows_of(self._required_version())

    def columns(self) -> list[str]:
        """Return the stored column names, or an empty list if the table doesn't exist."""
        version = self._current_version(self._started_folders())
        return version.schema.names if version else []

    def partition_column(self) -> str | None:
        """Return the partition column, or ``None`` if the table is unpartitioned."""
        return self._required_version().partition_by

    def base_and_changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the base and change rows of an upsert table, including superseded rows."""
        return self._base_and_changes(self._required_version())

    def data_folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return self._required_version().data_folders

    def superseded_folders(self) -> list[str]:
        """List older folders that the current version doesn't use, for an operator to delete."""
        current = self._required_version()
        referenced_folders = {dirname(folder) for folder in current.data_folders}
        superseded = []
        for folder in self._started_folders():
            if folder in referenced_folders:
                partitions = self._partitions_in(folder, current.partition_by)
                superseded += sorted(set(partitions) - set(current.data_folders))
            elif folder < current.folder:
                superseded.append(folder)
        return superseded

    def run_id(self) -> str | None:
        """Return the run ID of the last full overwrite, if one was recorded."""
        version = self._current_version(self._started_folders())
        return version and version.run_id

    def resume(self, run_id: str) -> bool:
        """Return whether this run already committed the last write, so that a retry can skip it.

        If so, re-register the table in case that attempt stopped before updating the catalog.
        """
        is_committed = self.run_id() == run_id
        if is_committed:
            self.register()
        return is_committed

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        run_id: str | None = None,
        changes_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read it back.

        ``changes_by`` is the merge key of a table maintained by :mod:`smelthouse.storage.upserts`.
        """
        return self._rows_of(
            self._write(df, partition_by, run_id=run_id, changes_by=changes_by)
        )

    def stage(self, df: DataFrame, partition_by: str | None, run_id: str) -> DataFrame:
        """Like :meth:`replace`, but hidden from other readers until :meth:`release_path` exists."""
        return self._rows_of(
            self._write(df, partition_by, run_id=run_id, is_staged=True)
        )

    def release_path(self, run_id: str) -> str:
        """Return the path of the marker file that publishes a run's staged writes in this layer."""
        return f"{dirname(self.path)}/_releases/{run_id}"

    def remove_own_leftovers(self) -> None:
        """Immediately delete the superseded folders written by this run."""
        self._expire(self.superseded_folders())
        self._expire([])

    def replace_partitions(
        self, df: DataFrame, partition_by: str, partitions: Iterable[PartitionValue]
    ) -> None:
        """Overwrite partitions in a single commit, clearing those that have no rows in ``df``."""
        self._write(df, partition_by, list(partitions))

    def register(self) -> None:
        """Register the stored table in the session's catalog."""
        self._define(self._required_version())

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        partitions: list[PartitionValue] | None = None,
        run_id: str | None = None,
        changes_by: str | None = None,
        is_staged: bool = False,
    ) -> _Version:
        is_registered = catalog.is_registered(self.spark, self.name)
        version_folders = self._started_folders()
        old_version = self._current_version(version_folders)
        same_layout = old_version is not None and old_version.has_layout(
            df.schema, partition_by
        )
        retained_partitions = []
        if old_version is not None and partitions is not None:
            if not same_layout:
                raise ValueError(
                    f"{self.name} is stored with other columns or partitions"
                )
            retained_partitions = old_version.folders_other_than(partitions)
            run_id = old_version.run_id
            changes_by = old_version.changes_by

        version_number = (
            int(version_folders[-1].rpartition("=")[2]) + 1 if version_folders else 1
        )
        folder = f"{self.path}/{_VERSION_PREFIX}{version_number:08d}"
        layout = {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "run_id": run_id,
            "changes_by": changes_by,
            "is_staged": is_staged,
            "kept": [
                partition.removeprefix(f"{self.path}/")
                for partition in retained_partitions
            ],
        }
        Location(self.spark, f"{folder}/{_LAYOUT_FILE}").create(json.dumps(layout))
        self._own_versions.add(folder)
        # Upsert tables use the session codec: sorted by key and highly compressed, a large table
        # would be mistaken for a small one and get a full scan.
        write_parquet(
            df,
            folder,
            "append",
            partition_by,
            None if changes_by else HIGH_COMPRESSION_CODEC,
        )

        new_version = self._version(folder, layout)
        if is_staged:
            return new_version
        superseded = set(old_version.data_folders if old_version else ()) - set(
            new_version.data_folders
        )
        if is_registered and same_layout:
            self._repoint(new_version, superseded)
        else:
            self._define(new_version)
        if old_version is not None and old_version.changes_by and not changes_by:
            catalog.drop_entry(self.spark, self._files_entry(old_version))
        self._expire(superseded)
        return new_version

    def _repoint(self, version: _Version, superseded: Collection[str]) -> None:
        """Update an existing catalog entry, using a single statement where possible."""
        if version.partition_by is None:
            catalog.set_table_location(self.spark, self.name, version.folder)
        elif superseded:
            self._define(version)
        else:
            new_paths = [
                path for path in version.data_folders if dirname(path) == version.folder
            ]
            catalog.add_partitions(self.spark, self._files_entry(version), new_paths)

    def _define(self, version: _Version) -> None:
        catalog.register_table(
            self.spark,
            self._files_entry(version),
            version.schema,
            version.folder,
            version.partition_by,
            version.data_folders,
        )
        if key := version.changes_by:
            catalog.create_latest_rows_view(
                self.spark, self.name, self._files_entry(version), key
            )

    def _files_entry(self, version: _Version) -> str:
        return f"{self.name}__batches" if version.changes_by else self.name

    def _expire(self, superseded: Iterable[str]) -> None:
        """Delete folders written by this run, one write after they were superseded."""
        for folder in self._own_superseded:
            Location(self.spark, folder).remove()
        self._own_superseded = [
            folder
            for folder in superseded
            if self._own_versions & {folder, dirname(folder)}
        ]

    def _rows_of(self, version: _Version) -> DataFrame:
        if version.changes_by is None:
            return self._rows_in(version, version.data_folders)
        base_df, changes_df = self._base_and_changes(version)
        query = catalog.build_latest_rows_query(
            "{base}", "{changes}", version.changes_by
        )
        return self.spark.sql(query, base=base_df, changes=changes_df)

    def _base_and_changes(self, version: _Version) -> tuple[DataFrame, DataFrame]:
        change_folders = version.folders_other_than([0])
        base_folders = [
            folder for folder in version.data_folders if folder not in change_folders
        ]
        return self._rows_in(version, base_folders), self._rows_in(
            version, change_folders
        )

    def _rows_in(self, version: _Version, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(version.schema)
        if version.partition_by is None or not folders:
            return reader.parquet(*folders)
        df = reader.option("basePath", self.path).parquet(*folders)
        return df.selectExpr(*(f"`{name}`" for name in version.schema.names))

    def _started_folders(self) -> list[str]:
        names = Location(self.spark, self.path).children(_VERSION_PREFIX)
        return [f"{self.path}/{name}" for name in names]

    def _partitions_in(self, folder: str, column: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, folder).children(f"{column}=")
        ]

    def _required_version(self) -> _Version:
        version = self._current_version(self._started_folders())
        if version is None:
            raise TableNotFoundError(
                f"{self.name} has not been loaded into {self.path}"
            )
        return version

    def _current_version(self, version_folders: list[str]) -> _Version | None:
        for folder in reversed(version_folders):
            if Location(self.spark, f"{folder}/_SUCCESS").exists():
                layout = json.loads(
                    Location(self.spark, f"{folder}/{_LAYOUT_FILE}").text()
                )
                release_marker = self.release_path(layout["run_id"])
                if (
                    not layout.get("is_staged")
                    or Location(self.spark, release_marker).exists()
                ):
                    return self._version(folder, layout)
        return None

    def _version(self, folder: str, layout: dict) -> _Version:
        column = layout["partition_by"]
        data_folders = [folder]
        if column is not None:
            retained = [f"{self.path}/{partition}" for partition in layout["kept"]]
            latest = {
                basename(p): p for p in retained + self._partitions_in(folder, column)
            }
            data_folders = list(latest.values())
        schema = StructType.fromJson(layout["schema"])
        changes_by = layout.get("changes_by")
        return _Version(
            folder, layout["run_id"], schema, column, data_folders, changes_by
        )
