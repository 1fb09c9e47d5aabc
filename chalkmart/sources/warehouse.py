"""A Parquet warehouse with atomic, manifest-based commits.

Overwriting in place would expose partial loads to readers and restarted jobs. Each write therefore
goes to a new folder, `<layer>/<table>/<id>`, and a job commits by adding a small manifest that
lists the active folders. A failure before the commit leaves the published tables unchanged.

Only one writer is supported at a time. This module never deletes data; see `unused_folders`.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import count
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from chalkmart.functions.expressions import is_in
from chalkmart.operators.reshape import union_by_name
from chalkmart.sources.folders import Folder, new_shared_folder

LAYERS = ("stg", "dim", "fact")
YEAR_COLUMN = "school_year"
MAX_FOLDERS = 16

Rewrite = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


@dataclass(frozen=True)
class Table:
    """A manifest entry: the table schema, its active folders and the years to read from each."""

    columns: dict[str, str]
    by_year: bool
    folders: dict[str, list[int]]


class Snapshot:
    """A view of the tables at one manifest version, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict[str, Table]
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table by its qualified name, `<layer>.<table>`."""
        if name not in self:
            raise MissingTableError(f"{self.root} has no table {name}")
        if name not in self._opened:
            self._opened[name] = self._open(self.tables[name])
        return self._opened[name]

    def read_years(self, name: str, years: Collection[int]) -> DataFrame:
        """Read the given years of a year-partitioned table, pruning all other partitions."""
        return self.read(name).filter(is_in(YEAR_COLUMN, years))

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read only the given folders of a table."""
        table = self.tables[name]
        return self._open(
            replace(
                table, folders={folder: table.folders[folder] for folder in folders}
            )
        )

    def _open(self, table: Table) -> DataFrame:
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in table.columns.items()
        )
        reader = self.spark.read.schema(schema)
        if not table.by_year:
            return reader.parquet(
                *(f"{self.root}/{folder}" for folder in table.folders)
            )
        folder_dfs = (
            reader.parquet(f"{self.root}/{folder}").filter(is_in(YEAR_COLUMN, years))
            for folder, years in table.folders.items()
        )
        return union_by_name(folder_dfs).selectExpr(*table.columns)


class Draft(Snapshot):
    """An uncommitted snapshot that reads its own writes. Writes return the rows as stored."""

    def replace(self, name: str, df: DataFrame, by_year: bool = False) -> DataFrame:
        """Overwrite the table with `df`."""
        self._enter(name, self._write(name, df, by_year))
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        by_year: bool = False,
        condense: Rewrite | None = None,
    ) -> DataFrame:
        """Append `df` as a new folder, creating the table if it does not exist.

        Above `MAX_FOLDERS`, the smallest folders are compacted into one. `condense` may merge rows
        during compaction, but must preserve the table's logical contents.
        """
        new_table = self._write(name, df, by_year)
        written_df = self._open(new_table)
        folders = self._folders_to_extend(name, new_table) | new_table.folders
        if name not in self or not written_df.isEmpty():
            self._enter(name, Table(new_table.columns, by_year, folders))
            if len(folders) > MAX_FOLDERS:
                self.rewrite(name, self._smallest(folders), condense)
        return written_df

    def rewrite(
        self, name: str, folders: Collection[str], transform: Rewrite | None = None
    ) -> None:
        """Compact the given folders into one, optionally applying `transform` to their rows."""
        table = self.tables[name]
        df = self.read_folders(name, folders)
        df = (transform(df) if transform else df).selectExpr(*table.columns)
        rebalanced_df = (
            df.hint("rebalance", YEAR_COLUMN) if table.by_year else df.hint("rebalance")
        )
        compacted = self._write(name, rebalanced_df, table.by_year)
        existing = self._folders_to_extend(name, compacted)
        retained = {
            folder: years for folder, years in existing.items() if folder not in folders
        }
        self._enter(name, replace(table, folders=retained | compacted.folders))

    def replace_years(
        self, name: str, df: DataFrame, years: Collection[int]
    ) -> DataFrame:
        """Overwrite the partitions for `years`, clearing any that have no rows in `df`."""
        new_table = self._write(
            name, df.filter(is_in(YEAR_COLUMN, years)), by_year=True
        )
        remaining = {
            folder: [year for year in folder_years if year not in years]
            for folder, folder_years in self._folders_to_extend(name, new_table).items()
        }
        retained = {
            folder: folder_years
            for folder, folder_years in remaining.items()
            if folder_years
        }
        self._enter(name, Table(new_table.columns, True, retained | new_table.folders))
        return self._open(new_table)

    def forget(self, name: str) -> bool:
        """Drop a table from the next manifest and return whether it existed."""
        self._opened.pop(name, None)
        return self.tables.pop(name, None) is not None

    def _enter(self, name: str, table: Table) -> None:
        self.tables[name] = table
        self._opened.pop(name, None)

    def _write(self, name: str, df: DataFrame, by_year: bool) -> Table:
        folder = f"{name.replace('.', '/')}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        df.write.parquet(path, partitionBy=YEAR_COLUMN if by_year else None)
        entries = Folder(self.spark, path).names() if by_year else []
        years = [
            int(entry.split("=")[1])
            for entry in entries
            if entry.startswith(f"{YEAR_COLUMN}=")
        ]
        return Table(dict(df.dtypes), by_year, {folder: sorted(years)})

    def _smallest(self, folders: Collection[str]) -> list[str]:
        """Select the two smallest folders, plus each next one at most twice the total so far.

        This limits write amplification: a large folder is compacted only once smaller ones catch up.
        """
        sizes = {
            folder: Folder(self.spark, f"{self.root}/{folder}").size()
            for folder in folders
        }
        selected, total_size = [], 0
        for folder in sorted(folders, key=sizes.get):
            if len(selected) >= 2 and sizes[folder] > 2 * total_size:
                break
            selected.append(folder)
            total_size += sizes[folder]
        return selected

    def _folders_to_extend(self, name: str, new_table: Table) -> dict[str, list[int]]:
        if name not in self:
            return {}
        table = self.tables[name]
        if (table.columns, table.by_year) != (new_table.columns, new_table.by_year):
            raise ValueError(f"rows with columns {new_table.columns} don't fit {name}")
        return table.folders


class Warehouse:
    """A set of versioned tables stored under `root`, which need not exist yet."""

    _followers: ClassVar[dict[SparkSession, tuple[str, Callable[[Snapshot], None]]]] = (
        {}
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_shared_folder(spark, "warehouse"))

    def create_layers(self) -> None:
        """Create the staging, dimension and fact folders if they do not exist."""
        for layer in LAYERS:
            Folder(self.spark, f"{self.root}/{layer}").create()

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self._newest_version()
        return (
            self._snapshot(version)
            if version
            else Snapshot(self.spark, self.root, 0, {})
        )

    def follow(self, listener: Callable[[Snapshot], None]) -> None:
        """Call `listener` with the current snapshot, now and after each commit by this application.

        A session has one view namespace, so registering a listener replaces its previous one.
        """
        self._followers[self.spark] = (self.root, listener)
        listener(self.current())

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Commit all writes in the block atomically, or none if it raises.

        Raises `FileExistsError` if another job has committed in the meantime.
        """
        base = self.current()
        draft = Draft(self.spark, self.root, base.version + 1, dict(base.tables))
        yield draft
        if draft.tables != base.tables:
            entries = {name: asdict(table) for name, table in draft.tables.items()}
            manifest = json.dumps(entries, indent=1).encode()
            self._manifests.create_file(f"{draft.version}.json", manifest)
            _log.info("published version %d of %s", draft.version, self.root)
            for session, (root, listener) in list(self._followers.items()):
                if (
                    root == self.root
                    and session.sparkContext is self.spark.sparkContext
                ):
                    listener(Snapshot(session, root, draft.version, dict(draft.tables)))

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders no recent manifest references. Delete them only while no job is writing."""
        snapshots = [
            self._snapshot(version) for version in range(1, self._newest_version() + 1)
        ]
        referenced = {
            folder
            for snapshot in snapshots[-keep_versions:]
            for table in snapshot.tables.values()
            for folder in table.folders
        }
        table_dirs = {
            name.replace(".", "/") for snapshot in snapshots for name in snapshot.tables
        }
        existing = {
            f"{table_dir}/{entry}"
            for table_dir in table_dirs
            for entry in Folder(self.spark, f"{self.root}/{table_dir}").names()
        }
        return [f"{self.root}/{folder}" for folder in sorted(existing - referenced)]

    def _newest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return f"{version}.json" not in self._manifests

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _snapshot(self, version: int) -> Snapshot:
        manifest = json.loads(self._manifests.read_file(f"{version}.json"))
        tables = {name: Table(**entry) for name, entry in manifest.items()}
        return Snapshot(self.spark, self.root, version, tables)
