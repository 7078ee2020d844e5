"""Upserts and deletes on a Parquet table, at a cost that scales with the changes rather than the table size."""

from __future__ import annotations

import dataclasses
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators import blocks
from roadledger.operators.frames import create_literal_df, run_concurrently, union_all
from roadledger.operators.joins import join_null_safe
from roadledger.operators.preceding import with_preceding
from roadledger.sources import files
from roadledger.sources.parquet import scan_table, table_writer, write_one_file
from roadledger.sources.ranges import COMPRESSION, FILE_COLUMN, SortedFiles
from roadledger.sources.sizing import bounded_plans
from roadledger.sources.workspace import staged

DELETED_COLUMN = "deleted"

# A file is worth rewriting if it has at least one change per ROWS_PER_CHANGE rows.
# Files with sparser changes are also rewritten if there are at most FEW_FILES of them.
ROWS_PER_CHANGE, FEW_FILES = 50, 2
MOST_PENDING_ROWS = 500_000

# Keys outside all existing ranges are split into files of about this many rows to parallelise the write.
NEW_FILE_ROWS = 400_000

_PENDING_CHANGES_DIR = "_pending/changes"
_JOURNAL = "merge"
_READY = "ready.json"
_APPLIED = "applied"

# Entry types for a key within a file: upsert, delete, existing row. The lowest value takes precedence.
_ARRIVES, _LEAVES, _STORED = range(3)


@dataclass
class _MergePlan:
    """The actions recorded in a journal: the `files` to move into the table and the partitions to rewrite."""

    files: dict[str, str] = field(default_factory=dict)
    ranges_by_partition: dict[str, int] = field(default_factory=dict)


class KeyedTable(SortedFiles):
    """A table of sorted files that supports upserts and deletes.

    A changed row is routed to the file whose key range covers it, and that file is rewritten under the same
    name (copy-on-write). Keys outside all ranges go to new files, so ranges never overlap. Sparse changes
    across many files are instead buffered in one small file until `fold` or `compact` runs, or until they
    exceed `MOST_PENDING_ROWS`. This class shows them immediately (merge-on-read); a plain Parquet reader
    sees them only after they are flushed.

    Replacing multiple files is not atomic, so they are written to a journal first, and an interrupted merge
    is replayed from it before the next write. A table supports one writer at a time, and its DataFrames
    must be reloaded after a change.
    """

    def rows(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those matching `keys`, whose columns must be a prefix of the table key.

        Matching is null-safe, and `keys` is evaluated several times. This method never writes to the table,
        so it raises if a merge is only partially applied.
        """
        if self._stopped_journals():
            raise RuntimeError(
                f"a merge into {self.path} is under way or was stopped; run it again to finish it"
            )
        stored = (
            self._scan()
            if keys is None
            else self._scan_keys(keys, self.ranges()).drop(FILE_COLUMN)
        )
        if (pending := self._pending()) is None:
            return stored
        if keys is not None:
            pending = join_null_safe(pending, keys, keys.columns, "left_semi")
        return self._without(stored, pending).unionByName(
            pending.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def current(self) -> DataFrame:
        """Run `recover`, then return all rows."""
        self.recover()
        return self.rows()

    def matching(self, other_df: DataFrame) -> DataFrame:
        """Run `recover`, then return the rows whose key appears in `other_df`."""
        self.recover()
        return self.rows(other_df.select(*self.key))

    def recover(self) -> None:
        """Complete any interrupted merge. Create an empty table if none exists yet."""
        files.make_dir(self.spark, self.path)
        for journal in self._stopped_journals():
            self._publish(journal)
            files.touch(self.spark, f"{journal}/{_APPLIED}")

    def all_files(self) -> DataFrame:
        """Return `listing` plus the pending changes file. The result changes whenever the rows do."""
        if self._pending() is None:
            return self.listing()
        pending = self.spark.read.format("binaryFile").load(
            f"{self.path}/{_PENDING_CHANGES_DIR}"
        )
        return self.listing().union(pending.select(*self._identity()))

    def merge(self, changes: DataFrame) -> None:
        """Upsert full rows, or delete them where `deleted` is true. Expects at most one change per key.

        Only files whose ranges cover the keys are read. Merging the same changes again is a no-op.
        """
        self.recover()
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else F.lit(False)
        )
        typed_columns = (
            F.col(name).cast(sql_type) for name, sql_type in self.columns.items()
        )
        with staged(
            self.spark, changes.select(*typed_columns, is_deleted.alias(DELETED_COLUMN))
        ) as staged_changes:
            with bounded_plans(self.spark, staged_changes):
                self._apply(staged_changes, folding=False)
        if (
            pending := self._pending()
        ) is not None and pending.count() > MOST_PENDING_ROWS:
            self.fold()

    def fold(self) -> None:
        """Flush pending changes to the data files so that any Parquet reader sees the current rows."""
        self.recover()
        if (pending := self._pending()) is not None:
            with bounded_plans(self.spark, pending):
                self._apply(pending, folding=True)

    def compact(self, rows_per_file: int | None = None) -> None:
        """Flush pending changes, then rewrite each partition that has too many small files or an oversized one.

        Afterwards n rows occupy at most 1 + 2n / `rows_per_file` files, plus one for each additional
        bucket, and compacting again is a no-op.
        """
        if rows_per_file:
            return dataclasses.replace(self, rows_per_file=rows_per_file).compact()
        self.fold()
        partitions = self.ranges(remember=True).groupBy(
            self._partition_of_file().alias("part")
        )
        partition_stats = partitions.agg(F.count("*"), F.sum("n_rows"), F.max("n_rows"))
        partitions_to_compact = {
            value: max(1, -(-n_rows // self.rows_per_file))
            for value, n_files, n_rows, max_rows in partition_stats.collect()
            if n_files > (self.buckets or 1) + 2 * n_rows / self.rows_per_file
            or max_rows > 2 * self.rows_per_file
        }
        if partitions_to_compact:
            df = scan_table(self.spark, self.path, self.columns)
            df = (
                df.filter(F.col(self.partition_by).isin(*partitions_to_compact))
                if self.partition_by
                else df
            )
            with self._journal() as (journal, plan):
                table_writer(df, self.partition_by).parquet(f"{journal}/rows")
                plan.ranges_by_partition = {
                    str(value): n_ranges
                    for value, n_ranges in partitions_to_compact.items()
                }
            self.ranges(remember=True)

    def _replace(self, partitioned_df: DataFrame) -> None:
        """Overwrite the whole table, discarding its pending changes and any interrupted merge."""
        for journal in self._stopped_journals():
            files.touch(self.spark, f"{journal}/{_APPLIED}")
        super()._replace(partitioned_df)

    def _pending(self) -> DataFrame | None:
        path = f"{self.path}/{_PENDING_CHANGES_DIR}"
        if not files.size(self.spark, path):
            return None
        return scan_table(self.spark, path, {**self.columns, DELETED_COLUMN: "boolean"})

    def _without(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        return join_null_safe(rows, other_df.select(*self.key), self.key, "left_anti")

    def _apply(self, changes: DataFrame, folding: bool) -> None:
        """Rewrite the files whose changes justify the cost, and buffer the remaining changes as pending."""
        ranges = self.ranges(remember=True)
        pending = None if folding else self._pending()
        with self._located(changes, ranges, pending) as routed:
            affected_file = F.explode(
                F.array_distinct(F.array_compact(F.array("_from", "_to")))
            ).alias(FILE_COLUMN)
            changes_per_file = routed.select(affected_file).groupBy(FILE_COLUMN).count()
            file_stats = changes_per_file.join(
                ranges.select(FILE_COLUMN, "n_rows"), FILE_COLUMN, "left"
            ).collect()
            if not (file_stats or folding):
                return
            deferred_files = {
                name: count
                for name, count, rows in file_stats
                if (rows or 0) > ROWS_PER_CHANGE * count
            }
            if (
                folding
                or len(deferred_files) <= FEW_FILES
                or sum(deferred_files.values()) > MOST_PENDING_ROWS
            ):
                deferred_files = {}
            rewrites = {
                name: (count, rows)
                for name, count, rows in file_stats
                if name not in deferred_files
            }
            should_apply = F.lit(True)
            for file_col in ("_from", "_to") if deferred_files else ():
                should_apply &= F.isnull(file_col) | F.col(file_col).isin(*rewrites)
            pending_dfs = (
                [routed.filter(~should_apply).drop("_from", "_to")]
                if deferred_files
                else []
            )
            pending_dfs += [] if pending is None else [self._without(pending, routed)]

            with self._journal() as (journal, plan):
                plan.files = (
                    self._new_versions(routed.filter(should_apply), rewrites, journal)
                    if rewrites
                    else {}
                )
                written_files = list(plan.files.values())
                if pending_dfs:
                    pending_path = write_one_file(
                        union_all(pending_dfs), f"{journal}/pending"
                    )
                    plan.files[pending_path.removeprefix(journal)] = (
                        _PENDING_CHANGES_DIR
                    )
                elif folding:
                    files.touch(self.spark, f"{journal}/pending")
                    plan.files["/pending"] = _PENDING_CHANGES_DIR
        if written_files:
            self._remeasured(written_files, remember=True)

    @contextmanager
    def _located(
        self, changes: DataFrame, ranges: DataFrame, pending: DataFrame | None
    ) -> Iterator[DataFrame]:
        """Yield the changes, excluding no-ops, with their source file (`_from`) and target file (`_to`).

        If a key sorts before or after all files in its partition and bucket, `_to` is a placeholder for a new file.
        """
        partition = F.col(self.partition_by) if self.partition_by else F.lit(0)
        position = self._position(self.key)
        new_row = F.when(~F.col(DELETED_COLUMN), F.struct(*self.columns))
        nonempty = ranges.filter("n_rows > 0").withColumn(
            "part", self._partition_of_file()
        )
        starts = nonempty.select(
            "part",
            F.col("low").alias("position"),
            F.lit(False).alias("is_end"),
            FILE_COLUMN,
        )
        ends = nonempty.groupBy("part", "high.bucket").agg(
            F.max("high").alias("position"), F.lit(True).alias("is_end")
        )
        boundaries = union_all([starts, ends]).select(
            F.struct("part", "position").alias("at"), "is_end", FILE_COLUMN
        )

        prefix = F.concat(
            F.lit(f"{self.partition_by}="), partition.cast("string"), F.lit("/")
        )
        prefix = prefix if self.partition_by else F.lit("")
        same_bucket = (F.col("_mark.at.part") == partition) & (
            F.col("_mark.at.position.bucket") == position["bucket"]
        )
        new_file = F.format_string(
            "%s%s_%05d",
            prefix,
            F.when(same_bucket, "after").otherwise("before"),
            position["bucket"],
        )
        current_file = F.when(F.col("_from").startswith(prefix), F.col("_from"))
        target = F.coalesce(
            current_file, F.when(same_bucket, F.col(f"_mark.{FILE_COLUMN}")), new_file
        )

        stored = self._scan_keys(changes.select(*self.key), ranges)
        stored = stored.select(
            *self.key,
            F.struct(*self.columns).alias("_old"),
            F.col(FILE_COLUMN).alias("_from"),
        )
        sort_key = F.struct(partition.alias("part"), position.alias("position"))
        with with_preceding(
            changes, sort_key, boundaries, "_mark"
        ) as changes_with_boundary:
            routed, old_row = join_null_safe(
                changes_with_boundary, stored, self.key, "left"
            ), F.col("_old")
            if pending is not None:
                pending_rows = pending.select(
                    *self.key, F.struct(new_row.alias("row")).alias("_waiting")
                )
                routed = join_null_safe(routed, pending_rows, self.key, "left")
                old_row = F.when(F.isnull("_waiting"), old_row).otherwise(
                    F.col("_waiting.row")
                )
            # Deleting a pending insert has no source file, so it counts against the file the insert was routed to.
            target = F.when(~F.col(DELETED_COLUMN) | F.isnull("_from"), target).alias(
                "_to"
            )
            effective_changes = routed.filter(~new_row.eqNullSafe(old_row)).select(
                *changes.columns, "_from", target
            )
            with staged(self.spark, effective_changes) as staged_changes:
                yield staged_changes

    def _new_versions(
        self,
        changes: DataFrame,
        rewrites: Mapping[str, tuple[int, int | None]],
        journal: str,
    ) -> dict[str, str]:
        """Write new file versions to the journal, and return the destination of each written file.

        `rewrites` maps each target file to its change count and row count (None for a new file). A single
        shuffle co-locates a file's rows and changes in the task that writes it. Large inputs use the block
        shuffle, in which small files share a task.
        """
        existing_files = [
            name for name, (_, rows) in rewrites.items() if rows is not None
        ]
        targets = list(rewrites)
        *row_offsets, n_rows = accumulate(
            (count + (rows or 0) for count, rows in rewrites.values()), initial=0
        )
        task_ids = [offset // blocks.TASK_ROWS for offset in row_offsets]
        routes = list(zip(range(len(targets)), task_ids, targets))
        routes_df = create_literal_df(
            self.spark,
            routes,
            {"_to": "int", blocks.TASK_COLUMN: "int", FILE_COLUMN: "string"},
        )
        removals = changes.filter(
            f"_from IS NOT NULL AND ({DELETED_COLUMN} OR _from != _to)"
        )
        entries = union_all(
            [
                changes.filter(~F.col(DELETED_COLUMN)).select(
                    *self.columns, F.col("_to").alias(FILE_COLUMN), _entry(_ARRIVES)
                ),
                removals.select(
                    *self.key, F.col("_from").alias(FILE_COLUMN), _entry(_LEAVES)
                ),
                self._scan_files(existing_files).select("*", _entry(_STORED)),
            ]
        )
        entries = entries.join(F.broadcast(routes_df), FILE_COLUMN).drop(FILE_COLUMN)

        def resolve_entries(partitioned_df: DataFrame) -> DataFrame:
            min_entry = F.min("_entry").over(Window.partitionBy("_to", *self.key))
            df = partitioned_df.withColumn("_first", min_entry).filter(
                f"_entry = _first AND _entry != {_LEAVES}"
            )
            return df.select(*self.columns, "_to")

        new_file_rows = min(NEW_FILE_ROWS, self.rows_per_file)
        file_counts = (
            count / new_file_rows if n is None else (count + n) / self.rows_per_file
            for count, n in rewrites.values()
        )
        large_targets = {
            target_id: n_files
            for target_id, n_files in enumerate(file_counts)
            if n_files > 2
        }
        is_large = F.col("_to").isin(*large_targets)
        if blocks.should_use_block_shuffle(entries, self.key, n_rows):
            key, order = ["_to", *self.key], [F.col("_entry")]
            deduped = blocks.first_row_per_key(
                entries.filter(~is_large), key, order, task_ids[-1] + 1, ties="_entry"
            )
            merged = deduped.filter(F.col("_entry") != _LEAVES).select(
                *self.columns, "_to"
            )
        else:
            merged = resolve_entries(
                entries.filter(~is_large).repartitionById(len(targets), "_to")
            )
        if large_targets:
            n_ranges = int(sum(large_targets.values()))
            merged = merged.union(
                resolve_entries(
                    entries.filter(is_large).repartitionByRange(
                        n_ranges, "_to", *self.key
                    )
                )
            )
        sorted_df = merged.sortWithinPartitions("_to", *self.key).drop(
            *filter(None, [self.partition_by])
        )
        table_writer(sorted_df, "_to").parquet(
            f"{journal}/rows", compression=COMPRESSION
        )

        destinations, unwritten = {}, set(existing_files)
        for folder in files.list_names(self.spark, f"{journal}/rows"):
            target = targets[int(folder.removeprefix("_to="))]
            for name in files.list_names(self.spark, f"{journal}/rows/{folder}"):
                destinations[f"/rows/{folder}/{name}"] = (
                    target if target in unwritten else self._name_beside(target)
                )
                unwritten.discard(target)
        empty_file = (
            write_one_file(sorted_df.drop("_to").limit(0), f"{journal}/empty")
            if unwritten
            else None
        )
        for index, target in enumerate(unwritten):
            files.copy(self.spark, empty_file, f"{journal}/empty/{index}")
            destinations[f"/empty/{index}"] = target
        return destinations

    def _name_beside(self, name: str) -> str:
        """Generate a unique file name in the same partition and bucket as `name`."""
        bucket_suffix = re.findall(r"_\d+", name)[-1] if self.buckets else ""
        return f"{name[: name.rfind('/') + 1]}part-{uuid.uuid4().hex}{bucket_suffix}.parquet"

    @contextmanager
    def _journal(self) -> Iterator[tuple[str, _MergePlan]]:
        """Yield a journal directory and a plan to populate, then apply the plan if the block succeeds."""
        journal = files.ManagedFolder.inside(self.spark, self.state_dir, _JOURNAL)
        plan = _MergePlan()
        try:
            yield journal.path, plan
        except Exception:
            journal.remove()
            raise
        files.create_atomically(
            self.spark, f"{journal.path}/{_READY}", json.dumps(dataclasses.asdict(plan))
        )
        self._publish(journal.path)
        journal.remove(_READY)
        journal.remove()

    def _stopped_journals(self) -> list[str]:
        names = (
            name
            for name in files.list_names(self.spark, self.state_dir)
            if name.startswith(_JOURNAL)
        )
        journals = (f"{self.state_dir}/{name}" for name in names)
        return [
            path
            for path in journals
            if {_READY, _APPLIED} & set(files.list_names(self.spark, path)) == {_READY}
        ]

    def _publish(self, journal: str) -> None:
        """Apply a journal's plan, resuming it if it was partially applied."""
        plan = _MergePlan(
            **json.loads(files.read_text(self.spark, f"{journal}/{_READY}"))
        )
        destinations = {
            journal + name: f"{self.path}/{unquote(target)}"
            for name, target in plan.files.items()
        }
        files.update(self.spark, destinations)

        def rewrite_partition(value: str) -> None:
            df = scan_table(self.spark, f"{journal}/rows", self.columns)
            folder = self.path
            if self.partition_by:
                df = df.filter(F.col(self.partition_by) == int(value)).drop(
                    self.partition_by
                )
                folder = f"{self.path}/{self.partition_by}={value}"
            partitioned_df = df.repartitionByRange(
                plan.ranges_by_partition[value], *self._order(None)
            )
            self._write(partitioned_df, folder, None, 2 * self.rows_per_file)

        run_concurrently(self.spark, rewrite_partition, list(plan.ranges_by_partition))


def _entry(kind: int) -> Column:
    return F.lit(kind).alias("_entry")
