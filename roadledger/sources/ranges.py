"""Parquet tables range-partitioned by key, so that key lookups can skip most files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.operators import blocks
from roadledger.operators.bloom import BloomFilter
from roadledger.operators.dedupe import dedupe_stored
from roadledger.operators.frames import is_auto_broadcast, create_empty_df, union_all
from roadledger.operators.joins import join_null_safe
from roadledger.operators.preceding import with_count_preceding, with_preceding
from roadledger.sources import files
from roadledger.sources.buckets import scan_bucketed, write_bucketed
from roadledger.sources.parquet import (
    scan_table,
    to_ddl_schema,
    write_one_file,
    write_table,
)
from roadledger.sources.workspace import materialize, staged

FILE_COLUMN = "_file"
ROWS_PER_FILE = 4_000_000
COMPRESSION = "zstd"

_FILE_IDENTITY_COLUMNS = {
    FILE_COLUMN: "string",
    "bytes": "bigint",
    "modified": "timestamp",
}
_BUCKET_SKEW_FACTOR = 2
_SAMPLES_PER_RANGE = 32

# Minimum scanned rows, in total and per lookup key, for applying a Bloom filter before the join.
FILTERED_ROWS, _ROWS_PER_KEY = 200_000, 3


@dataclass(frozen=True, eq=False)
class SortedFiles:
    """The data files of a table with a unique key, optionally partitioned by a non-null integer column.

    The directory is plain Parquet with the declared schema. Within each partition, and within each
    bucket of the first key column if `buckets` is set, files hold non-overlapping key ranges. The ranges
    are recorded in a range index in a sibling directory. The index is only a cache: statistics are recomputed
    for any file that is not indexed or whose size or modification time has changed, regardless of the writer.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    partition_by: str | None = None
    buckets: int | None = None
    rows_per_file: int = ROWS_PER_FILE

    @property
    def state_dir(self) -> str:
        """The directory holding all table metadata. It is overwritten together with the table."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_{name}.state"

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. `rows` is read twice, the first time to sample the range boundaries."""
        self._replace(
            rows.select(*self.columns).repartitionByRange(
                *self._order(self.partition_by)
            )
        )

    def replace_by_least(self, rows: DataFrame) -> None:
        """Overwrite the table with the minimum row per key, as defined by `dedupe`. `rows` is read several times.

        Large inputs use a single block shuffle, range-partitioned by key only. All duplicates of a key then
        reach the task that writes it, even if their partition values differ.
        """
        rows = rows.select(*self.columns)
        if not blocks.should_use_block_shuffle(rows, self.key, rows.count()):
            return self.replace(dedupe_stored(rows, self.key))
        sort_key = self._position(self.key)
        is_sampled = (
            F.xxhash64(*self.key) % max(blocks.TASK_ROWS // _SAMPLES_PER_RANGE, 1) == 0
        )
        sample = rows.filter(is_sampled).select(sort_key.alias("at")).distinct()
        is_bound = F.row_number().over(Window.orderBy("at")) % _SAMPLES_PER_RANGE == 0
        with staged(
            self.spark,
            sample.withColumn("is_bound", is_bound).filter("is_bound").select("at"),
        ) as bounds:
            value_order = [
                F.asc_nulls_last(name) for name in self.columns if name not in self.key
            ]
            rows_with_task = with_count_preceding(
                rows, sort_key, bounds, blocks.TASK_COLUMN
            )
            self._replace(
                blocks.first_row_per_key(
                    rows_with_task, self.key, value_order, bounds.count() + 1
                )
            )

    def listing(self) -> DataFrame:
        """List each file's relative path, size (`bytes`) and modification time (`modified`) without opening it."""
        file_listing = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return file_listing.select(*self._identity())

    def ranges(self, remember: bool = False) -> DataFrame:
        """Return `listing` with each file's `n_rows` and `low` and `high` sort keys; `remember` updates the index."""
        index = self._noted()
        signed_files = (
            self.listing()
            .withColumn("sign", F.lit(1))
            .union(index.select(*_FILE_IDENTITY_COLUMNS, F.lit(-1)))
        )
        changes = (
            signed_files.groupBy(*_FILE_IDENTITY_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
            .collect()
        )
        return (
            self._remeasured(
                [row[FILE_COLUMN] for row in changes if row.sign > 0], remember
            )
            if changes
            else index
        )

    def _scan(self) -> DataFrame:
        """Scan all files. Bucketing is ignored if a bucket is skewed, because one task reads a whole bucket."""
        if self.buckets:
            bucket_sizes = (
                self._noted().groupBy("low.bucket").agg(F.sum("n_rows").alias("n_rows"))
            )
            max_bucket_rows, total_rows = (
                bucket_sizes.agg(F.max("n_rows"), F.sum("n_rows")).fillna(0).first()
            )
            if max_bucket_rows <= max(
                self.rows_per_file, _BUCKET_SKEW_FACTOR * total_rows / self.buckets
            ):
                return scan_bucketed(
                    self.spark,
                    self.path,
                    self.columns,
                    self.partition_by,
                    self.key[0],
                    self.buckets,
                )
        return scan_table(self.spark, self.path, self.columns)

    def _scan_files(self, names: Sequence[str]) -> DataFrame:
        """Scan the named files, adding the source file name to each row."""
        if not names:
            return create_empty_df(self.spark, {**self.columns, FILE_COLUMN: "string"})
        return self._open(names).select(*self.columns, self._identity()[0])

    def _scan_keys(self, keys: DataFrame, ranges: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, with their file names. The columns of `keys` must be a key prefix.

        A file is read only if a lookup key falls in its range. Files containing only that key bypass the
        join, so even for a hot key, one task joins rows from at most two files per partition.
        If `keys` is too large to broadcast, a Bloom filter drops most non-matching rows at the scan.
        """
        low, high = (
            self._position(keys.columns, F.col(bound)) for bound in ("low", "high")
        )
        lookup_keys = keys.select(self._position(keys.columns).alias("at"))
        with with_preceding(
            ranges.filter("n_rows > 0"), high, lookup_keys, "nearest"
        ) as probed_ranges:
            candidates = (
                probed_ranges.filter(F.col("nearest.at") >= low)
                .select(FILE_COLUMN, low == high, "n_rows")
                .collect()
            )
        multi_key_rows, single_key_rows = (
            self._scan_files(
                [name for name, is_single_key, _ in candidates if is_single_key == flag]
            )
            for flag in (False, True)
        )
        n_rows = sum(
            n_rows for _, is_single_key, n_rows in candidates if not is_single_key
        )
        if n_rows >= FILTERED_ROWS and not is_auto_broadcast(keys):
            if (n_keys := keys.count()) * _ROWS_PER_KEY <= n_rows:
                typed_keys = keys.select(
                    *(
                        F.col(name).try_cast(self.columns[name]).alias(name)
                        for name in keys.columns
                    )
                )
                multi_key_rows = BloomFilter.sized(
                    typed_keys, keys.columns, n_keys
                ).passing(multi_key_rows)
        return join_null_safe(
            multi_key_rows, keys, keys.columns, "left_semi"
        ).unionByName(single_key_rows)

    def _position(self, key: Sequence[str], within: Column | None = None) -> Column:
        """Build the sort key (bucket, then `key`) from a row's columns, or from the sort key struct `within`."""
        if within is not None:
            return F.struct(*(within[name].alias(name) for name in ("bucket", *key)))
        bucket = (
            F.pmod(F.hash(self.key[0]), F.lit(self.buckets))
            if self.buckets
            else F.lit(0)
        )
        return F.struct(bucket.alias("bucket"), *key)

    def _partition_of_file(self) -> Column:
        return (
            F.regexp_extract(FILE_COLUMN, r"=(-?\d+)/", 1).cast("int")
            if self.partition_by
            else F.lit(0)
        )

    def _order(self, partition_by: str | None) -> list[Column | str]:
        """Return the sort columns. They include the full key, so a skewed first column can still be split."""
        buckets = (
            [F.pmod(F.hash(self.key[0]), F.lit(self.buckets))] if self.buckets else []
        )
        return [*filter(None, [partition_by]), *buckets, *self.key]

    def _replace(self, partitioned_rows: DataFrame) -> None:
        self._write(partitioned_rows, self.path, self.partition_by, self.rows_per_file)
        write_table(
            self._measured(self._reader().parquet(self.path)).repartition(1),
            self.state_dir,
        )

    def _write(
        self,
        partitioned_rows: DataFrame,
        path: str,
        partition_by: str | None,
        max_rows_per_file: int,
    ) -> None:
        """Overwrite `path` with already range-partitioned rows, in files of at most `max_rows_per_file` rows."""
        options = {"maxRecordsPerFile": max_rows_per_file, "compression": COMPRESSION}
        if self.buckets:
            write_bucketed(
                partitioned_rows, path, partition_by, self.key, self.buckets, **options
            )
        else:
            write_table(
                partitioned_rows.sortWithinPartitions(*self._order(partition_by)),
                path,
                partition_by,
                **options,
            )

    def _reader(self):
        return self.spark.read.schema(to_ddl_schema(self.columns)).option(
            "basePath", self.path
        )

    def _open(self, names: Sequence[str]) -> DataFrame:
        return self._reader().parquet(
            *(f"{self.path}/{files.without_globs(unquote(name))}" for name in names)
        )

    def _identity(self) -> list[Column]:
        name = F.substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        )
        metadata = F.col("_metadata.file_size"), F.col(
            "_metadata.file_modification_time"
        )
        return [
            column.alias(alias)
            for column, alias in zip((name, *metadata), _FILE_IDENTITY_COLUMNS)
        ]

    def _measured(self, rows: DataFrame) -> DataFrame:
        sort_key = self._position(self.key)
        bounds = F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
        return rows.groupBy(*self._identity()).agg(
            F.count("*").alias("n_rows"), *bounds
        )

    def _note(self) -> str | None:
        names = (
            name
            for name in files.list_names(self.spark, self.state_dir)
            if name.startswith("part-")
        )
        return next((f"{self.state_dir}/{name}" for name in names), None)

    def _noted(self) -> DataFrame:
        sort_key_type = f"struct<bucket: int, {', '.join(f'`{name}`: {self.columns[name]}' for name in self.key)}>"
        columns = {
            **_FILE_IDENTITY_COLUMNS,
            "n_rows": "bigint",
            "low": sort_key_type,
            "high": sort_key_type,
        }
        return (
            scan_table(self.spark, index_path, columns)
            if (index_path := self._note())
            else create_empty_df(self.spark, columns)
        )

    def _remeasured(self, names: Sequence[str], remember: bool) -> DataFrame:
        """Return the key ranges of all files, recomputing them for the new or changed files in `names`."""
        file_stats = union_all(
            [self._noted(), *([self._measured(self._open(names))] if names else [])]
        )
        ranges = (
            self.listing()
            .join(file_stats, list(_FILE_IDENTITY_COLUMNS), "left")
            .fillna(0, ["n_rows"])
        )
        if not remember:
            return materialize(ranges)
        with files.temporary_folder(self.spark, self.state_dir, "ranges") as temp_dir:
            temp_file = write_one_file(ranges, f"{temp_dir}/rows")
            files.update(
                self.spark,
                {temp_file: self._note() or f"{self.state_dir}/part-ranges.parquet"},
            )
        return self._noted()
