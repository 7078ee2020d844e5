"""A common interface for reading the accident tables, independent of how they are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.cleaning import TableSpec, clean
from roadledger.operators.frames import run_concurrently
from roadledger.operators.joins import HOT_KEY_ROWS, HotKeys, find_hot_keys
from roadledger.sources.commits import TableFolder
from roadledger.sources.delimited import (
    STRICT,
    Dialect,
    base_name,
    scan_delimited,
    scan_with_origin,
)
from roadledger.sources.files import list_names
from roadledger.sources.parquet import scan_table
from roadledger.tables import ACCIDENTS, LOCATIONS, PEOPLE, REGISTER_TABLES, VEHICLES

# Matches `caract-2024.csv` as well as a `caract` directory of such files.
CSV_PATTERN = "{table}*"


def csv_glob(spec: TableSpec, raw_dir: str, pattern: str = CSV_PATTERN) -> str:
    """Return the glob pattern for a table's files in `raw_dir`."""
    return f"{raw_dir}/{pattern.format(table=spec.name)}"


class Register:
    """Provides cleaned tables. Silver tables are returned as stored; raw tables are cleaned on read.

    Tables are opened lazily. Callers specify the columns they need because column pruning makes
    cleaning much cheaper.
    """

    silver_dir: str | None = None

    def __init__(
        self, open_table: Callable[[TableSpec], DataFrame], *, cleaned: bool
    ) -> None:
        self.cleaned = cleaned
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(
        cls, frames: Mapping[str, DataFrame], *, cleaned: bool = False
    ) -> Register:
        """Create a register from DataFrames keyed by table name."""
        return cls(lambda spec: frames[spec.name], cleaned=cleaned)

    @classmethod
    def as_cleaned(cls, frames: Mapping[str, DataFrame]) -> Register:
        """Create a register from raw DataFrames keyed by table name, exposing only their cleaned rows."""
        return _CleanedRegister(frames)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        raw_dir: str,
        pattern: str = CSV_PATTERN,
        dialect: Dialect = STRICT,
        file_name_fn: Callable[[Column], Column] = base_name,
    ) -> Register:
        """Create a register from raw CSV files, using `file_name_fn` to map paths to file names.

        Reading a table with no matching files raises an error, so a typo cannot overwrite Silver with empty data.
        """
        return _CsvRegister(
            spark, lambda spec: csv_glob(spec, raw_dir, pattern), dialect, file_name_fn
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Register:
        """Create a register from typed raw tables, each a file or directory named `<table>.parquet`."""
        return cls(
            lambda spec: scan_table(
                spark, f"{data_dir}/{spec.name}.parquet", spec.columns
            ),
            cleaned=False,
        )

    @classmethod
    def from_silver(cls, spark: SparkSession, silver_dir: str) -> Register:
        """Create a register from the last completed Silver load, including all subsequent changes.

        Opening a table fails if a merge left it partially updated or a newer load has replaced it. No table
        can be opened while a delivery, withdrawal or reissue has been applied to only some of the tables.
        """
        return _SilverRegister(TableFolder(spark, silver_dir))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Register:
        """Open the typed raw tables in `data_dir`, falling back to its Silver tables if there are none."""
        has_raw = {f"{spec.name}.parquet" for spec in REGISTER_TABLES}.intersection(
            list_names(spark, data_dir)
        )
        return (
            cls.from_parquet(spark, data_dir)
            if has_raw
            else cls.from_silver(spark, data_dir)
        )

    def source(self, spec: TableSpec) -> DataFrame:
        """Return the source table as delivered or stored, opening it on first access."""
        if spec.name not in self._opened:
            self._opened[spec.name] = self._open_table(spec)
        return self._opened[spec.name]

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return the raw table, for analyses of the rows dropped during cleaning."""
        if self.cleaned:
            raise ValueError(
                f"this needs the raw {spec.name} table, but the register holds cleaned ones"
            )
        return self.source(spec)

    def by_file(self, spec: TableSpec) -> DataFrame:
        """Return the raw table with each row's source `file_name`, which is null for non-CSV sources."""
        return self.raw(spec).select(
            *spec.columns, F.lit(None).cast("string").alias("file_name")
        )

    def narrowed(
        self, filter_fn: Callable[[TableSpec, DataFrame], DataFrame]
    ) -> Register:
        """Return a register that applies `filter_fn` to each source table before any cleaning."""
        return Register(
            lambda spec: filter_fn(spec, self.source(spec)), cleaned=self.cleaned
        )

    def of_accidents(self, accident_ids_df: DataFrame) -> Register:
        """Return a register filtered to the `num_acc` values in `accident_ids_df`, which is read multiple times."""
        return self.narrowed(
            lambda _, df: df.join(accident_ids_df, "num_acc", "left_semi")
        )

    def table(self, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
        """Return a cleaned table with its key and `columns` (all columns by default)."""
        if not self.cleaned:
            return clean(self.source(spec), spec, columns)
        selected_columns = (
            spec.clean_columns
            if columns is None
            else dict.fromkeys([*spec.key, *columns])
        )
        return self.source(spec).select(*selected_columns)

    def accidents(self, *columns: str) -> DataFrame:
        return self.table(ACCIDENTS, columns)

    def locations(self, *columns: str) -> DataFrame:
        return self.table(LOCATIONS, columns)

    def vehicles(self, *columns: str) -> DataFrame:
        return self.table(VEHICLES, columns)

    def people(self, *columns: str) -> DataFrame:
        return self.table(PEOPLE, columns)

    def hot_keys(
        self, spec: TableSpec, *join_keys: str, hot_rows: int = HOT_KEY_ROWS
    ) -> HotKeys:
        """Detect skewed join keys in a table, such as a placeholder accident ID."""
        return find_hot_keys(
            self.source(spec).filter(spec.is_valid()), join_keys, hot_rows
        )


class _CsvRegister(Register):
    def __init__(
        self,
        spark: SparkSession,
        glob_fn: Callable[[TableSpec], str],
        dialect: Dialect,
        file_name_fn: Callable[[Column], Column],
    ) -> None:
        super().__init__(
            lambda spec: scan_delimited(spark, glob_fn(spec), spec.columns, dialect),
            cleaned=False,
        )
        self._with_origin = lambda spec: scan_with_origin(
            spark, glob_fn(spec), spec.columns, dialect
        )
        self._name_of = file_name_fn

    def by_file(self, spec: TableSpec) -> DataFrame:
        return self._with_origin(spec).select(
            *spec.columns, self._name_of(F.col("origin.path")).alias("file_name")
        )


class _CleanedRegister(Register):
    def __init__(self, frames: Mapping[str, DataFrame]) -> None:
        super().__init__(self.table, cleaned=True)
        self._frames = frames

    def table(self, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
        return clean(self._frames[spec.name], spec, columns)


class _SilverRegister(Register):
    def __init__(self, folder: TableFolder) -> None:
        self.silver_dir = folder.path
        self._folder = folder
        self._commit = folder.last_commit()
        super().__init__(lambda spec: folder.read(spec, self._commit), cleaned=True)

    def of_accidents(self, accident_ids_df: DataFrame) -> Register:
        def read_table(spec: TableSpec) -> tuple[str, DataFrame]:
            return spec.name, self._folder.read(
                spec, self._commit, accident_ids_df.select("num_acc")
            )

        return Register.from_frames(
            dict(run_concurrently(self._folder.spark, read_table, REGISTER_TABLES)),
            cleaned=True,
        )
