"""File operations missing from the DataFrame API, for any Hadoop file system that Spark can resolve."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Remote file system calls are I/O-bound, so large batches of files use a thread pool.
_MOST_THREADS, _FILES_PER_THREAD = 64, 8
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return a file's size in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.exists(hadoop_path) else 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Create or overwrite a small UTF-8 text file."""
    text = "".join(f"{line}\n" for line in lines)
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, written: str, path: str) -> None:
    """Move output written by this library to its final path, which must not already exist."""
    fs, source = _resolve(spark, written)
    _, target = _resolve(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{written} could not become {path}")


def create_atomically(spark: SparkSession, path: str, line: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_lines(spark, temp_path, [line])
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_first_bytes(
    spark: SparkSession, paths: Sequence[str], count: int
) -> list[bytes | None]:
    """Read the first `count` bytes of each file, decompressing if needed.

    The result is None for Zstandard files, which only Spark's readers can decompress.
    """
    hadoop = spark._jvm.org.apache.hadoop
    conf = _hadoop_conf(spark)
    as_path = hadoop.fs.Path
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)

    def read_head(path: str) -> bytes | None:
        hadoop_path = as_path(path)
        stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
        try:
            if (head := stream.readNBytes(count)).startswith(_ZSTD_MAGIC):
                return None
            if (codec := codecs.getCodec(hadoop_path)) is None or not head:
                return head
            stream.seek(0)
            stream = codec.createInputStream(stream)
            return stream.readNBytes(count)
        finally:
            stream.close()

    return _parallel_map(read_head, paths)


def copy(spark: SparkSession, original: str, path: str) -> None:
    """Copy a small file to a path that must not already exist."""
    (fs, source), (_, target) = _resolve(spark, original), _resolve(spark, path)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source, fs, target, False, False, _hadoop_conf(spark)
    )


def update(spark: SparkSession, versions: Mapping[str, str]) -> None:
    """Move files written by this library to the target paths they map to, overwriting any existing files.

    A missing source file is treated as already moved, so the call is safe to retry after an interruption.
    """
    hadoop = spark._jvm.org.apache.hadoop
    conf = _hadoop_conf(spark)
    as_path = hadoop.fs.Path
    rename_enum = hadoop.fs.Options.Rename
    overwrite_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    overwrite_options[0] = rename_enum.OVERWRITE

    def move_file(written: str) -> None:
        source = as_path(written)
        target = as_path(versions[written])
        fs = source.getFileSystem(conf)
        if not fs.exists(source):
            return
        if fs.exists(target):
            hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
                source, target, overwrite_options
            )
        elif not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
            raise OSError(f"{written} could not become {versions[written]}")

    _parallel_map(move_file, list(versions))


def input_paths(rows: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files."""
    return [unquote(uri) for uri in _input_uris(rows)]


def qualified_input_paths(rows: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files, normalised as in `qualify_path`."""
    return [re.sub(":/+", ":/", uri, count=1) for uri in _input_uris(rows)]


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a path as a URI with the scheme and host that Spark resolves it to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalised, fully qualified form of a path."""
    fs, hadoop_path = _resolve(spark, path)
    return re.sub(
        ":/+", ":/", fs.makeQualified(hadoop_path).toUri().toString(), count=1
    )


class ManagedFolder:
    """A directory created by the current run. This is the only kind of path that this library deletes."""

    def __init__(
        self, spark: SparkSession, path: str, make: Callable[[str], None]
    ) -> None:
        """Create a fresh directory with `make`. If that fails, no `ManagedFolder` exists, so nothing is deleted."""
        make(path)
        self._spark, self.path = spark, path

    @classmethod
    def inside(cls, spark: SparkSession, parent: str, label: str) -> ManagedFolder:
        """Create an empty, uniquely named directory under `parent`."""
        return cls(
            spark,
            f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}",
            lambda path: make_dir(spark, path),
        )

    def remove(self, name: str | None = None) -> None:
        """Delete the named entry, or the whole directory if no name is given."""
        fs, hadoop_path = _resolve(
            self._spark, f"{self.path}/{name}" if name else self.path
        )
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it when the block exits."""
    folder = ManagedFolder.inside(spark, parent, label)
    try:
        yield folder.path
    finally:
        folder.remove()


def _input_uris(rows: DataFrame) -> list[str]:
    """Fetch the input file URIs in bulk, because `DataFrame.inputFiles` makes one Py4J call per file."""
    return rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", rows._jdf.inputFiles()
    ).splitlines()


def _parallel_map(func: Callable[[str], object], paths: Sequence[str]) -> list:
    if len(paths) <= _FILES_PER_THREAD:
        return list(map(func, paths))
    with ThreadPoolExecutor(
        min(_MOST_THREADS, 1 + len(paths) // _FILES_PER_THREAD)
    ) as pool:
        return list(pool.map(func, paths))


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path
