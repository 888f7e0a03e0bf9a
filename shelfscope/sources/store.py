"""A store of Parquet tables with atomic multi-table commits.

Parquet has no cross-table transactions, so a job writes each table's new rows to a new folder
and then publishes one small manifest that lists the folders of every table::

    <root>/<table>/<folder>/*.parquet       immutable data files
    <root>/_versions/<n>.json               manifest of the folders or files in version n
    <root>/_progress/<attempt>/*.json       completed writes of an uncommitted transaction
    <root>/_streams/<stream>/               checkpoints of streams that write to the store

Readers use the latest version, so a job that fails midway leaves the existing tables intact.
A store supports one writer at a time; a concurrent writer fails when it publishes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfscope.plans.buckets import BucketedTable, all_rows
from shelfscope.plans.compose import run_concurrently, union_all
from shelfscope.plans.ordering import max_id
from shelfscope.plans.scratch import shared_folder
from shelfscope.schema import SERIAL_IDS, STORE_TABLES, TABLES
from shelfscope.sources import layout
from shelfscope.sources.files import Folder, OwnedFolder, folders_above, unique_name
from shelfscope.sources.tables import LazyTables, Tables, to_ddl, table_path

Rows = DataFrame | Callable[[], DataFrame]
"""Rows to write. A callable is not invoked if an earlier attempt already completed the write."""


class Store:
    """The six catalogue tables under one root, plus the auxiliary tables that jobs maintain.

    A root with no data yet is treated as an empty store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Store:
        """Open the store at ``root``. It must exist, so a mistyped path is not read as empty."""
        store = cls(spark, root)
        if not store.listing()["version"]:
            raise FileNotFoundError(f"no store at {root}")
        return store

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Store:
        """Create a store of six empty, typed tables at ``root``, dropping any existing tables."""
        store = cls(spark, root)
        store.publish(_empty_manifest(store.listing()["version"] + 1))
        return store

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, root: str) -> Store:
        """Create a writable shallow clone of the store tables in ``data_dir``.

        Data files are immutable, so the clone references the originals and never modifies them.
        """
        store = cls(spark, root)
        source = Folder(spark, data_dir)
        manifest = _empty_manifest(store.listing()["version"] + 1)
        for name, entry in manifest["tables"].items():
            path = table_path(source.path(), name)
            entry["folders"] = [path] if source.exists(path) else []
        store.publish(manifest)
        return store

    def tables(self) -> Tables:
        """Return a snapshot of the current tables, unaffected by later commits."""
        return self.tables_of(self.listing())

    def has_applied(self, name: str, batch_id: int = 0) -> bool:
        """Return whether transaction ``name``, or the given batch of it, has been committed."""
        return self.listing()["applied"].get(name, -1) >= batch_id

    def change(
        self, name: str | None = None, batch_id: int = 0, inputs: str = ""
    ) -> Transaction:
        """Begin a transaction. A named transaction is recorded on commit and can be resumed.

        ``inputs`` identifies its input data; an attempt with different inputs starts from scratch.
        """
        return Transaction(self, name, batch_id, inputs)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location. A recreated store uses new checkpoints."""
        return self.root.path(f"_streams/{self.listing()['created']}-{name}")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders and files left by overwrites and abandoned attempts.

        They can be deleted once no reader is using them.
        """
        used = [
            path
            for entry in self.listing()["tables"].values()
            for path in entry["folders"]
        ]
        tables = [name for name in self.root.entries() if not name.startswith("_")]
        existing = [
            f"{table}/{folder}"
            for table in tables
            for folder in self.root.entries(table)
        ]
        return list(map(self.root.path, self.root.without(existing, used)))

    def listing(self) -> dict:
        """Return the latest manifest: version, table schemas and folders, applied transactions."""
        latest = self.root.last_numbered(_version_file)
        return (
            self.root.read_json(_version_file(latest)) if latest else _empty_manifest(0)
        )

    def publish(self, manifest: dict) -> None:
        """Publish ``manifest`` as the current version; fail if that version already exists."""
        self.root.publish_json(_version_file(manifest["version"]), manifest)

    def tables_of(self, manifest: dict) -> Tables:
        return LazyTables(lambda name: self.read(manifest["tables"][name]))

    def full_tables_of(self, manifest: dict, with_file: bool = False) -> Tables:
        """Return the manifest's tables with both their declared and provenance columns."""
        return LazyTables(
            lambda name: self.read(
                _get_entry_with_provenance(manifest, name), with_file
            )
        )

    def read(self, entry: dict, with_file: bool = False) -> DataFrame | BucketedTable:
        """Read a table from its manifest entry; ``with_file`` adds ``layout.FILE_COLUMN``."""
        schema = entry["schema"]
        paths = list(map(self.root.path, entry["folders"]))
        if entry.get("buckets"):
            return layout.read_buckets(
                self.spark, schema, paths, entry["buckets"], with_file
            )
        return layout.read_files(self.spark, schema, paths, with_file)

    def read_with(self, name: str, provenance_ddl: str) -> DataFrame:
        """Read a table with the given provenance columns, which are null where not written."""
        entry = self.listing()["tables"][name]
        return all_rows(
            self.read(entry | {"schema": f"{entry['schema']}, {provenance_ddl}"})
        )


@dataclass(frozen=True)
class WriteResult:
    """Metadata for a completed write to one table."""

    table: str
    folder: str
    schema: str
    row_count: int
    last_id: int | None


class Transaction:
    """A set of writes, at most one per table, that become visible atomically on commit.

    Columns outside a table's declared schema are stored as provenance columns. A job that rewrites
    a table preserves them by reading from ``before_in_full`` instead of ``before``. ``notes`` holds
    job metadata that is stored in the manifest and committed with the tables.
    """

    def __init__(self, store: Store, name: str | None, batch_id: int, inputs: str):
        self.store = store
        self.batch = batch_id
        self._base = store.listing()
        self._next = deepcopy(self._base)
        self._next["version"] += 1
        self.version: int = self._next["version"]
        self.notes: dict[str, int] = self._next.setdefault("notes", {})
        self.before = store.tables_of(self._base)
        self.before_in_full = store.full_tables_of(self._base)
        self.row_counts: dict[str, int] = {}
        self.written: dict[str, DataFrame] = {}
        self._own_folders: list[OwnedFolder] = []
        self._progress: OwnedFolder | None = None
        self._finished: dict[str, WriteResult] = {}
        if name is not None:
            self._next["applied"][name] = batch_id
            # The label includes the version, so an intervening commit invalidates earlier attempts.
            fingerprint = sha256(f"{name}/{batch_id}/{inputs}".encode()).hexdigest()[
                :16
            ]
            label = f"{self.version}-{fingerprint}"
            self._finished = _find_completed_writes(store.root, label)
            self._progress = OwnedFolder(
                store.spark, store.root.path("_progress"), label
            )
            self._own_folders.append(self._progress)

    @property
    def is_resumed(self) -> bool:
        """Whether an earlier attempt completed any of this transaction's writes."""
        return bool(self._finished)

    def has_finished(self, table: str) -> bool:
        """Return whether an earlier attempt completed the write to ``table``."""
        return table in self._finished

    def append(self, table: str, rows: Rows) -> DataFrame:
        """Append rows to a table, creating an auxiliary table if needed. Return the written rows."""
        return self._add(table, rows, kept=self._folders(table))

    def replace(self, table: str, rows: Rows, file_rows: int = 0) -> DataFrame:
        """Overwrite a table with ``rows``, which may be derived from its current contents.

        ``file_rows`` limits the number of rows per file.
        """
        return self._add(table, rows, kept=[], file_rows=file_rows)

    def rewrite(
        self,
        table: str,
        affected: Callable[[DataFrame], DataFrame],
        revised: Callable[[DataFrame], DataFrame],
        inserts: DataFrame | None = None,
    ) -> Callable[[], DataFrame]:
        """Rewrite only the files of a table that contain ``affected`` rows (copy-on-write).

        All rows in those files are replaced by the output of ``revised``, plus ``inserts``. Finding
        the files reads only the columns that ``affected`` uses, and collects one path per file.
        Returns a function that reads the rows in the untouched files.
        """
        entry = _get_entry_with_provenance(self._base, table)
        affected_df = affected(all_rows(self.store.read(entry, with_file=True)))
        files = sorted(
            unquote(uri)
            for (uri,) in affected_df.select(layout.FILE_COLUMN).distinct().collect()
        )
        manifest_paths = set(map(self.store.root.path, entry["folders"]))
        for path in map(self.store.root.path, files):
            if manifest_paths.isdisjoint({path, *folders_above(path)}):
                raise ValueError(
                    f"{table} holds {path} under another name, and cannot replace it"
                )
        dfs = (
            [revised(all_rows(self.store.read(entry | {"folders": files})))]
            if files
            else []
        )
        dfs += [] if inserts is None else [inserts]
        retained_paths = self.store.root.without(entry["folders"], files)
        if dfs:
            self._add(table, union_all(dfs), retained_paths)
        if files:
            self._next["last_ids"].pop(table, None)
        return lambda: all_rows(self.store.read(entry | {"folders": retained_paths}))

    def rearrange(
        self, table: str, buckets: layout.Buckets | None, file_rows: int = 0
    ) -> None:
        """Rewrite a table into ``buckets`` (unbucketed if None). Later writes keep that layout."""
        self._next["tables"][table]["buckets"] = buckets
        self.replace(table, self.before_in_full[table], file_rows)

    def buckets(self, table: str) -> layout.Buckets | None:
        return self._next["tables"].get(table, {}).get("buckets")

    def write_together(
        self,
        append: Mapping[str, Rows] | None = None,
        replace: Mapping[str, Rows] | None = None,
    ) -> None:
        """Append to and overwrite several tables concurrently."""
        writes = [partial(self.append, *write) for write in (append or {}).items()]
        writes += [partial(self.replace, *write) for write in (replace or {}).items()]
        run_concurrently(self.store.spark, writes)

    def stage(self, step: str, rows: Rows) -> DataFrame:
        """Materialize an expensive intermediate result in the shared folder until commit."""
        spark = self.store.spark
        folder = OwnedFolder(spark, shared_folder(spark), step)
        self._own_folders.append(folder)
        return self._read(self._write_once(step, rows, folder.path(), is_table=False))

    def with_stored(self, table: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with an auxiliary table's pre-transaction rows, if the table exists."""
        return self.before[table].unionByName(rows) if self.has_table(table) else rows

    def last_id(self, table: str) -> int:
        """Return the maximum stored ID of ``reviews`` or ``categories``, or 0 if there is none.

        Each write records its maximum ID, so only a cloned or partly rewritten table is scanned.
        """
        last_ids = self._base["last_ids"]
        if table not in last_ids and self.folder_count(table):
            last_ids[table] = max_id(self.before[table], SERIAL_IDS[table])
        return last_ids.get(table, 0)

    def has_table(self, table: str) -> bool:
        return table in self._base["tables"]

    def folder_count(self, table: str) -> int:
        """Return the number of folders or individual files the table had before this transaction."""
        return len(self._folders(table))

    def after(self, in_full: bool = False) -> Tables:
        """Return a snapshot of the tables that includes this transaction's uncommitted writes."""
        manifest = self._next | {"tables": dict(self._next["tables"])}
        return (
            self.store.full_tables_of(manifest)
            if in_full
            else self.store.tables_of(manifest)
        )

    def commit(self) -> None:
        self.store.publish(self._next)
        for folder in self._own_folders:
            folder.remove()

    def _folders(self, table: str) -> list[str]:
        return self._base["tables"][table]["folders"] if self.has_table(table) else []

    def _add(
        self, table: str, rows: Rows, kept: list[str], file_rows: int = 0
    ) -> DataFrame:
        folder = f"{table}/{unique_name(str(self.version))}"
        result = self._write_once(
            table, rows, folder, is_table=True, file_rows=file_rows
        )
        entry = self._next["tables"].get(table, {"schema": result.schema})
        new_folders = [result.folder] if result.row_count else []
        self._next["tables"][table] = entry | {"folders": kept + new_folders}
        self.row_counts[table] = result.row_count
        self._note_last_id(result, has_old_rows=bool(kept))
        self.written[table] = self._read(result)
        self._note_provenance(table, has_old_rows=bool(kept))
        return self.written[table]

    def _note_provenance(self, table: str, has_old_rows: bool) -> None:
        if table in TABLES:
            provenance = self._next.setdefault("provenance", {})
            provenance[table] = (provenance.get(table, {}) if has_old_rows else {}) | {
                name: f"`{name}` {data_type}"
                for name, data_type in self.written[table].dtypes
                if name not in TABLES[table].columns
            }

    def _note_last_id(self, result: WriteResult, has_old_rows: bool) -> None:
        """Record a table's maximum ID if it is known for both the existing and the new rows."""
        max_ids = [result.last_id] if result.row_count else []
        max_ids += [self._base["last_ids"].get(result.table)] if has_old_rows else []
        self._next["last_ids"].pop(result.table, None)
        if max_ids and None not in max_ids:
            self._next["last_ids"][result.table] = max(max_ids)

    def _write_once(
        self, table: str, rows: Rows, folder: str, is_table: bool, file_rows: int = 0
    ) -> WriteResult:
        if table in self._finished:
            return self._finished[table]
        rows = rows if isinstance(rows, DataFrame) else rows()
        metrics = Observation()
        buckets = self.buckets(table)
        observed_df = (
            layout.prepare_for_write(rows, buckets) if is_table else rows
        ).observe(
            metrics,
            expr("count(*) AS row_count"),
            expr(f"max({SERIAL_IDS.get(table, 'bigint(NULL)')}) AS last_id"),
        )
        options = {"maxRecordsPerFile": file_rows} if file_rows else {}
        options |= layout.BLOOM_FILTER if table in TABLES else {}
        layout.write_files(
            observed_df, self.store.root.path(folder), buckets, **options
        )
        result = WriteResult(table, folder, to_ddl(rows), **metrics.get)
        if self._progress:
            self._progress.publish_json(f"{table}.json", asdict(result))
        return result

    def _read(self, result: WriteResult) -> DataFrame:
        entry = {
            "schema": result.schema,
            "folders": [result.folder] if result.row_count else [],
        }
        return all_rows(
            self.store.read(entry | {"buckets": self.buckets(result.table)})
        )


def _get_entry_with_provenance(manifest: dict, name: str) -> dict:
    """Return a table's manifest entry with its provenance columns added to the schema."""
    entry = manifest["tables"][name]
    provenance = manifest.get("provenance", {}).get(name, {})
    return entry | {"schema": ", ".join([entry["schema"], *provenance.values()])}


def _find_completed_writes(root: Folder, label: str) -> dict[str, WriteResult]:
    """Return the writes completed by a transaction's earlier attempts whose output still exists."""
    attempts = [
        f"_progress/{name}"
        for name in root.entries("_progress")
        if name.startswith(label)
    ]
    paths = [
        f"{attempt}/{name}" for attempt in attempts for name in root.entries(attempt)
    ]
    writes = [
        WriteResult(**root.read_json(path)) for path in paths if path.endswith(".json")
    ]
    return {write.table: write for write in writes if root.exists(write.folder)}


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _empty_manifest(version: int) -> dict:
    tables = {
        table.name: {"schema": table.ddl, "folders": []} for table in STORE_TABLES
    }
    return {
        "version": version,
        "created": version,
        "tables": tables,
        "last_ids": {},
        "applied": {},
    }
