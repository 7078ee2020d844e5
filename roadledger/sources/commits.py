"""A directory of tables that a load replaces atomically.

A load first writes all of its tables to staging. A small commit record then publishes it, and readers get
the new rows from the staged copies. The table directories are replaced next, and a second commit record
points readers back to them. Wherever a load is interrupted, readers see either the previous load or the
new one in full, and the next writer completes or overwrites the partial work.

Merges update tables in place, so there is no previous snapshot to serve. A multi-table change therefore
writes an in-progress marker to the commit log directory, and reads fail while that marker is open.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.cleaning import TableSpec
from roadledger.operators.dedupe import dedupe
from roadledger.operators.frames import MAX_CONCURRENT_JOBS, run_concurrently, union_all
from roadledger.operators.joins import join_null_safe
from roadledger.sources import files
from roadledger.sources.merge import KeyedTable
from roadledger.sources.parquet import scan_table, write_table
from roadledger.sources.sizing import bounded_plans

_COMMIT_LOG_DIR = "_commits"
_SCOPE = "scope"
_BEGUN = "begun"
_CLOSED = "closed"


@dataclass(frozen=True)
class Commit:
    """A commit log entry: its `number`, each loaded table's layout, and the tables still in staging (`aside`).

    `whole_since` is the commit number of the last full load, one that replaced every previously loaded table.
    """

    number: int = 0
    layouts: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    aside: Sequence[str] = ()
    whole_since: int = 0


@dataclass(frozen=True, eq=False)
class TableFolder:
    """A directory of tables, each in a subdirectory named after it. Supports one writer at a time."""

    spark: SparkSession
    path: str

    def last_commit(self) -> Commit:
        """Return the latest commit. A directory that was never loaded is at commit 0, and its tables are used as is."""
        names = [
            name
            for name in files.list_names(self.spark, f"{self.path}/{_COMMIT_LOG_DIR}")
            if name[0].isdigit()
        ]
        if not names:
            return Commit()
        return Commit(
            **json.loads(
                files.read_text(
                    self.spark, f"{self.path}/{_COMMIT_LOG_DIR}/{names[-1]}"
                )
            )
        )

    def load(
        self,
        tables: Mapping[TableSpec, DataFrame],
        buckets: int | None = None,
        max_concurrency: int = MAX_CONCURRENT_JOBS,
        audit: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> None:
        """Atomically replace the given tables, evaluating each DataFrame once.

        Tables are deduplicated by keeping the smallest row per key. Just before the commit, `audit` receives
        the staged tables by name, duplicates included, and can abort the load by raising.
        """
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        if buckets is not None and not 0 < buckets <= max_buckets:
            raise ValueError(f"a table cannot have {buckets} buckets")
        previous = self._finish(self.last_commit())
        with bounded_plans(self.spark), ExitStack() as rollback:

            def stage_table(spec: TableSpec) -> None:
                write = partial(
                    write_table,
                    tables[spec].select(*spec.clean_columns),
                    compression="zstd",
                )
                rollback.callback(
                    files.ManagedFolder(
                        self.spark, self._aside(spec.name), write
                    ).remove
                )

            run_concurrently(self.spark, stage_table, list(tables), max_concurrency)
            if audit:
                staged_tables = {spec.name: self._read_aside(spec) for spec in tables}
                with bounded_plans(self.spark, *staged_tables.values()):
                    audit(staged_tables)
            layouts = {
                **previous.layouts,
                **{spec.name: _layout(spec, buckets) for spec in tables},
            }
            # Once committed, the staged copies hold the live data, so an error must no longer delete them.
            staging_cleanup = rollback.pop_all()
        last_full_load = (
            previous.number + 1 if len(tables) == len(layouts) else previous.whole_since
        )
        self._finish(
            self._record(
                Commit(
                    previous.number + 1,
                    layouts,
                    [spec.name for spec in tables],
                    last_full_load,
                )
            )
        )
        staging_cleanup.close()

    def table(self, spec: TableSpec, create: bool = True) -> KeyedTable:
        """Open a table for writing, after completing any interrupted load or merge.

        A missing table is created empty if `create` is true.
        """
        table = self._table(spec, self._finish(self.last_commit()))
        if not (create or self.holds(spec)):
            raise FileNotFoundError(f"{self.path} has no table {spec.name}")
        table.recover()
        return table

    def holds(self, spec: TableSpec) -> bool:
        commit = self.last_commit()
        table = self._table(spec, commit)
        paths = table.path, table.state_dir
        return spec.name in commit.aside or any(
            files.exists(self.spark, path) for path in paths
        )

    @contextmanager
    def changing_together(
        self, name: str, scope: DataFrame | None = None
    ) -> Iterator[None]:
        """Guard a multi-table change so that readers cannot see it partially applied.

        If the block is interrupted, the directory stays unreadable until a retry completes, a load replaces
        the tables, or `accept_changes` accepts their current state. A retry is a block with the same `name`
        whose `scope` (e.g. the keys it writes) contains every row of the interrupted block's scope.
        """
        commit = self._finish(self.last_commit())
        stale_markers = [
            path
            for path, change_name in self._standing_notices(commit).items()
            if change_name == name
        ]
        marker = files.ManagedFolder.inside(self.spark, self._notices(commit), name)
        if scope is not None:
            write_table(scope, f"{marker.path}/{_SCOPE}")
        files.touch(self.spark, f"{marker.path}/{_BEGUN}")
        yield
        for path in stale_markers:
            if (
                scope is None
                or scan_table(self.spark, f"{path}/{_SCOPE}").subtract(scope).isEmpty()
            ):
                files.touch(self.spark, f"{path}/{_CLOSED}")
        marker.remove(_BEGUN)
        marker.remove()

    def unfinished_changes(self) -> list[str]:
        """Return the names of multi-table changes that are in progress or were interrupted."""
        return sorted(set(self._standing_notices(self.last_commit()).values()))

    def accept_changes(self) -> None:
        """Unblock reads, accepting the tables as the interrupted changes left them."""
        for marker_path in self._standing_notices(self.last_commit()):
            files.touch(self.spark, f"{marker_path}/{_CLOSED}")

    def read(
        self, spec: TableSpec, commit: Commit, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a table as of `commit` without writing anything. See `KeyedTable.rows` for `keys`.

        Raises RuntimeError if a newer load has committed or a multi-table change is unfinished.
        """
        if changes := sorted(set(self._standing_notices(commit).values())):
            raise RuntimeError(
                f"{', '.join(changes)} is under way in {self.path} or was stopped; run it again"
            )
        if spec.name in commit.aside:
            df = dedupe(self._read_aside(spec), spec.key)
            df = (
                df
                if keys is None
                else join_null_safe(df, keys, keys.columns, "left_semi")
            )
        else:
            df = self._table(spec, commit).rows(keys)
        if self.last_commit().number != commit.number:
            raise RuntimeError(
                f"{self.path} was loaded again after it was opened; open it anew"
            )
        return df

    def version(self, specs: Sequence[TableSpec]) -> str:
        """Return the latest commit number plus a hash of each table file's name, size and modification time.

        The version changes whenever any tool modifies a row, and is computed without opening a data file.
        """
        commit = self.last_commit()
        listings = [
            self._table(spec, commit).all_files()
            for spec in specs
            if spec.name not in commit.aside
        ]
        digest = (
            union_all(listings).agg(F.bit_xor(F.xxhash64("*"))).first()[0]
            if listings
            else None
        )
        return f"{commit.number}.{(digest or 0) % 2**64:016x}"

    def _table(self, spec: TableSpec, commit: Commit) -> KeyedTable:
        buckets = commit.layouts.get(spec.name, {}).get("buckets")
        return KeyedTable(
            self.spark, f"{self.path}/{spec.name}", **_layout(spec, buckets)
        )

    def _aside(self, name: str) -> str:
        return f"{self.path}/{name}.loading"

    def _read_aside(self, spec: TableSpec) -> DataFrame:
        return scan_table(self.spark, self._aside(spec.name), spec.clean_columns)

    def _notices(self, commit: Commit) -> str:
        return f"{self.path}/{_COMMIT_LOG_DIR}/changes-since-{commit.whole_since}"

    def _standing_notices(self, commit: Commit) -> dict[str, str]:
        """Map the path of each open in-progress marker to the name of its change."""
        markers_dir = self._notices(commit)
        return {
            f"{markers_dir}/{name}": name.rpartition("-")[0]
            for name in files.list_names(self.spark, markers_dir)
            if {_BEGUN, _CLOSED}
            & set(files.list_names(self.spark, f"{markers_dir}/{name}"))
            == {_BEGUN}
        }

    def _record(self, commit: Commit) -> Commit:
        files.create_atomically(
            self.spark,
            f"{self.path}/{_COMMIT_LOG_DIR}/{commit.number:010d}.json",
            json.dumps(asdict(commit)),
        )
        return commit

    def _finish(self, commit: Commit) -> Commit:
        """Write the staged tables to their final directories, sorted and keeping the smallest row per key."""

        def publish_table(name: str) -> None:
            table = KeyedTable(
                self.spark, f"{self.path}/{name}", **commit.layouts[name]
            )
            staged_df = scan_table(self.spark, self._aside(name), table.columns)
            with bounded_plans(self.spark, staged_df):
                table.replace_by_least(staged_df)

        run_concurrently(self.spark, publish_table, commit.aside)
        return (
            self._record(replace(commit, number=commit.number + 1, aside=()))
            if commit.aside
            else commit
        )


def _layout(spec: TableSpec, buckets: int | None) -> dict[str, object]:
    return {
        "columns": spec.clean_columns,
        "key": spec.key,
        "partition_by": spec.partition_by,
        "buckets": buckets,
    }
