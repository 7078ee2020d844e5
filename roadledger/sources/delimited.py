"""Read delimited text files with a header line against a declared schema.

The first line of each file is always skipped, and fields map to the declared columns by position.
Malformed lines neither fail the job nor get dropped: empty, missing or unparsable fields become null, and
any number of extra fields is ignored. Blank lines are skipped, and a doubled quote inside a quoted field
is an escaped quote.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from roadledger.functions.numbers import to_float, to_int
from roadledger.sources.files import read_first_bytes, input_paths, without_globs
from roadledger.sources.parquet import to_ddl_schema

# With quoting disabled and a separator that never occurs, Spark's CSV reader returns whole lines.
_WHOLE_LINE_OPTIONS = {
    "sep": "\x01\x02no separator\x02\x01",
    "quote": "",
    "header": "true",
}
_NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Spark's parser fails on tens of thousands of fields, so longer lines are stripped of extra fields first.
_SHORT_LINE_LENGTH = 4096


@dataclass(frozen=True)
class Dialect:
    """The file format options of a source. `lenient` also accepts padded integers and decimal commas."""

    sep: str = ";"
    encoding: str = "utf-8"
    lenient: bool = False

    def fields(self, lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Split `line` into string columns, appended after any other columns."""
        line = F.col("line")
        sep = rf"\Q{self.sep}\E"
        field = rf'(?:"(?:[^"]++|"")*+"(?={sep}|\z)|.*?(?={sep}|\z))'
        truncated = F.regexp_extract(
            line, rf"(?s)\A(?>{field})(?>{sep}{field}){{0,{len(names) - 1}}}", 0
        )
        line = F.when(F.octet_length(line) > _SHORT_LINE_LENGTH, truncated).otherwise(
            line
        )
        options = {
            "sep": self.sep,
            "escape": '"',
            "maxColumns": str(_SHORT_LINE_LENGTH + len(names) + 1),
        }
        # Inside a generator, parsing runs once per line no matter how many filters and columns use the fields.
        parsed = F.from_csv(
            line, to_ddl_schema(dict.fromkeys(names, "string")), options
        )
        return lines_df.select(
            *lines_df.drop("line").columns, F.inline(F.array(parsed))
        )

    def typed(self, fields_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        return fields_df.withColumns(
            {
                name: self.parse(F.col(name), sql_type)
                for name, sql_type in columns.items()
            }
        )

    def decode(self, raw: Column) -> Column:
        """Decode the output of Spark's text reader, which assumes UTF-8, using this dialect's encoding."""
        return raw if self.encoding == "utf-8" else F.decode(raw, self.encoding)

    def parse(self, field: Column, sql_type: str) -> Column:
        """Cast a string field to its declared type."""
        if sql_type == "int":
            return to_int(F.trim(field) if self.lenient else field)
        if sql_type == "float":
            return to_float(
                F.trim(F.translate(field, ",", ".") if self.lenient else field)
            )
        return field.try_cast(sql_type)


STRICT = Dialect()
LENIENT = Dialect(lenient=True)


def scan_delimited(
    spark: SparkSession,
    path: str | list[str],
    columns: Mapping[str, str],
    dialect: Dialect = STRICT,
) -> DataFrame:
    """Read typed rows from `path`, which may be one or more files, directories or globs."""
    return dialect.typed(scan_fields(spark, path, columns, dialect), columns)


def scan_fields(
    spark: SparkSession,
    path: str | list[str],
    columns: Mapping[str, str],
    dialect: Dialect = STRICT,
) -> DataFrame:
    """Read rows like `scan_delimited`, but leave every field as a string."""
    return dialect.fields(_read_data_lines(spark, path, dialect), list(columns))


def scan_with_origin(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    dialect: Dialect = STRICT,
) -> DataFrame:
    """Read typed rows with a leading `origin` struct that holds the source file's `path` and sorts in line order."""
    return dialect.typed(
        dialect.fields(
            _read_data_lines(spark, path, dialect, with_origin=True), list(columns)
        ),
        columns,
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's `path`, formatted as in `origin`, without opening any file."""
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(_decode_path("_metadata.file_path"))
    )


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _decode_path(uri_col: str) -> Column:
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))).alias("path")


def _read_data_lines(
    spark: SparkSession,
    path: str | list[str],
    dialect: Dialect,
    with_origin: bool = False,
) -> DataFrame:
    """Read all non-blank lines after the first line of each file.

    Spark treats the first non-blank line as the header, so it drops a data line when line 1 is blank.
    Files that may be affected are detected from their leading bytes and rescanned as plain text to
    recover that line. All other files are scanned once.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, encoding=dialect.encoding, **_WHOLE_LINE_OPTIONS
    )
    lines_df = reader.schema("line string").csv(path)
    paths = input_paths(lines_df)
    rescan_paths = [
        name
        for name, head in zip(paths, read_first_bytes(spark, paths, len(BOM_UTF8) + 1))
        if _may_be_blank(head)
    ]
    if with_origin:
        origin = _origin_struct(
            "_metadata.file_path",
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        )
        lines_df = lines_df.select(origin, "line")
    if not rescan_paths:
        return lines_df
    return lines_df.union(
        _recover_skipped_lines(spark, rescan_paths, dialect).select(lines_df.columns)
    )


def _may_be_blank(head: bytes | None) -> bool:
    return head is None or b"" < head.removeprefix(BOM_UTF8)[:1] <= b" "


def _recover_skipped_lines(
    spark: SparkSession, paths: list[str], dialect: Dialect
) -> DataFrame:
    """Return the `origin` and first non-blank `line` of each file that starts with a blank line."""
    text_df = spark.read.text(list(map(without_globs, paths)), recursiveFileLookup=True)
    text_df = text_df.filter(F.col("_metadata.file_block_start") == 0)
    # Number the lines, because the aggregation sorts them by file and may lose their order when it spills.
    numbered_df = text_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    non_blank_id = F.when(F.col("value").rlike(_NON_BLANK_PATTERN), F.col("place"))
    first_lines_df = numbered_df.groupBy("file_path").agg(
        F.min_by("value", non_blank_id).alias("filled"),
        (F.min("place") < F.min(non_blank_id)).alias("starts_blank"),
    )
    origin = _origin_struct("file_path", F.lit(0), F.lit(-1))
    return first_lines_df.filter("starts_blank").select(
        origin, dialect.decode(F.col("filled")).alias("line")
    )


def _origin_struct(uri_col: str, split_offset: Column, line_id: Column) -> Column:
    return F.struct(
        _decode_path(uri_col), split_offset.alias("split"), line_id.alias("place")
    ).alias("origin")


def stream_delimited(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    dialect: Dialect = STRICT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed rows from files as they arrive under `path`. Each file is read once, regardless of age.

    A task holds a whole file in memory, so this suits small files. For files of any size, pass each
    micro-batch of `stream_file_paths` to `scan_delimited`.
    """
    files_df = _file_stream_reader(spark, files_per_batch).text(path, wholetext=True)
    lines_df = files_df.select(
        F.posexplode(F.split(dialect.decode(F.col("value")), r"\r\n?|\n")).alias(
            "no", "line"
        )
    )
    lines_df = lines_df.filter(
        (F.col("no") > 0) & F.col("line").rlike(_NON_BLANK_PATTERN)
    ).drop("no")
    return dialect.typed(dialect.fields(lines_df, list(columns)), columns)


def stream_file_paths(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each arriving file once, regardless of age, without opening the file."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        _file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(schema)
        .load(path)
        .select("path")
    )


def collect_escaped_paths(batch_df: DataFrame) -> list[str]:
    """Collect the paths in one micro-batch of `stream_file_paths`, with glob characters escaped."""
    return [without_globs(row.path) for row in batch_df.collect()]


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
