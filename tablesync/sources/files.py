"""File readers: text lines and typed CSV, by path or pattern.

Both let Spark split large files (``spark.sql.files.maxPartitionBytes``), so a very
large file is read by many tasks.  Small files are read whole and cut into lines, since Spark's
line reader takes some milliseconds to open each.  Those of a local folder are also listed by tasks,
since the driver would have to hold a list of them (see ``folders``).  Schemas are always given, never inferred.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.dialects import csv_tokens, csv_typed_values
from tablesync.schemas import STAFF_CSV_SCHEMA
from tablesync.sources.folders import FileLines, line_batches, lines_of, on_files_below, spark_uri


def _qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a folder, spelled as Spark spells file paths in ``_metadata``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString().rstrip("/")


_SCHEME_AND_AUTHORITY = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def relative_path(spark: SparkSession, file_path, base: str):
    """Column: a file path from ``_metadata.file_path`` relative to the folder ``base``.

    Scheme and authority are compared away (``file:/x`` and ``file:///x`` are the
    same folder), and percent-escapes are decoded.
    """
    prefix = re.sub(_SCHEME_AND_AUTHORITY, "", _qualified(spark, base)) + "/"
    bare = F.regexp_replace(file_path, _SCHEME_AND_AUTHORITY, "")
    rel = F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(file_path)
    return F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))


#: Most tasks that read files, for each core. More would only add the cost of starting them.
TASKS_PER_CORE = 8


def in_few_tasks(lines: DataFrame) -> DataFrame:
    """``lines`` read in a bounded number of tasks, however many small files there are.

    Spark counts 4 MB for opening a file, so that a task gets some 30 small ones. Here, a task reads
    the files of many such tasks, one after the other.
    """
    return lines.coalesce(TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism)


#: Files of fewer bytes are read whole.
WHOLE_FILE_BYTES = 1 << 20
#: Names of files that Spark's line reader unpacks.
_PACKED = r"(?i)\.(gz|bz2|deflate|snappy|lz4|zst|zstd|passthrough)$"
#: Characters that make a path a pattern.
_PATTERN = r"[{}\[\]*?\\]"


def _cut_contents(skip: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts whole files into lines as Spark's line reader does, and leaves out the first ``skip`` of each."""

    def files(batches: Iterator[pa.RecordBatch]) -> FileLines:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield path.as_py(), lines_of(content.as_py(), skip)

    return lambda batches: line_batches(files(batches))


def _local(spark: SparkSession, path: str) -> str | None:
    """``path`` as executors open it, unless it is in another store."""
    uri = _qualified(spark, path)
    return "/" + unquote(uri.removeprefix("file:")).lstrip("/") if uri.startswith("file:") else None


def _lines_below(spark: SparkSession, folder: str, base: str | None, skip: int) -> tuple[DataFrame, list[str]]:
    """The lines of the small files below a local folder, and the paths of all other files."""
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    prefix = f"{(_local(spark, base) or '').rstrip('/')}/" if base else None

    def is_whole(file: os.DirEntry) -> bool:
        return not re.search(_PACKED, file.name) and file.stat().st_size < WHOLE_FILE_BYTES

    def named(path: str) -> str:
        if prefix is None:
            return spark_uri(path)
        return path.removeprefix(prefix) if path.startswith(prefix) else f"file:{path}"

    def contents(files: Iterator[os.DirEntry]) -> FileLines:
        for file in files:
            if is_whole(file):
                with open(file.path, "rb") as opened:
                    yield named(file.path), lines_of(opened.read(), skip)

    def others(files: Iterator[os.DirEntry]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"path": pa.array([f.path for f in files if not is_whole(f)], pa.string())})

    lines = on_files_below(spark, folder, tasks, lambda files: line_batches(contents(files)), "path string, value binary")
    # The bytes read bound the number of large files, unlike that of small ones.
    return lines, [row.path for row in on_files_below(spark, folder, tasks, others, "path string").collect()]


def _file_lines(
    spark: SparkSession, paths: str | Sequence[str], recursive: bool, base: str | None = None, header: bool = False
) -> DataFrame:
    """``path`` and ``value`` of every line of the files; with ``header``, the first line of each is left out."""
    paths = paths if isinstance(paths, str) else list(paths)
    recursion = {"recursiveFileLookup": "true" if recursive else "false"}
    path = relative_path(spark, F.col("_metadata.file_path"), base) if base else F.col("_metadata.file_path")
    folder = _local(spark, paths) if recursive and isinstance(paths, str) and not re.search(_PATTERN, paths) else None
    others = None
    if folder and os.path.isdir(folder):
        lines, large = _lines_below(spark, folder, base, int(header))
        if large:
            others = spark.read.text([re.sub(_PATTERN, r"\\\g<0>", f"file://{file}") for file in large])
    else:
        files = spark.read.format("binaryFile").options(**recursion).load(paths)
        whole = (F.col("_metadata.file_size") < WHOLE_FILE_BYTES) & ~F.col("_metadata.file_name").rlike(_PACKED)
        contents = in_few_tasks(files.where(whole).select(path.alias("path"), "content"))
        lines = contents.mapInArrow(_cut_contents(int(header)), "path string, value binary")
        if not files.where(~whole).select("path").isEmpty():
            others = spark.read.format("text").options(**recursion).load(paths).where(~whole)
    lines = lines.select("path", F.col("value").cast("string").alias("value"))
    if others is None:
        return lines
    others = in_few_tasks(others.select(path.alias("path"), "value", F.col("_metadata.file_block_start").alias("_split")))
    if header:
        others = others.mapInArrow(_without_first_lines, "path string, value string")
    return lines.union(others.select("path", "value"))


def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines without the first one of each file; a task sees the lines of a file split in a row and in order."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files, splits = batch["path"], batch["_split"].to_numpy()
        changes = np.ones(batch.num_rows, bool)
        changes[1:] = pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False) | (splits[1:] != splits[:-1])
        changes[0] = last != (files[0].as_py(), splits[0])
        last = (files[-1].as_py(), splits[-1])
        yield batch.select(["path", "value"]).filter(pa.array(~changes | (splits != 0)))


def read_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    base: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """One row per line of every matching file: ``path`` and ``value``.

    LF, CRLF and a lone CR end a line, and a byte-order mark opening a file is
    removed; nothing else changes, and blank lines are rows.  ``path`` is the
    file's path relative to ``base`` when given, else its full URI.
    """
    return _file_lines(spark, paths, recursive, base)


def read_csv_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = STAFF_CSV_SCHEMA,
    sep: str = ",",
    header: bool = True,
    recursive: bool = True,
) -> DataFrame:
    """Delimited files with a header line and a declared schema, bound by position.

    Each file's first line is dropped as its header, whatever it holds; blank lines
    are skipped, and every other line gives a row.  Fields split at separators
    outside double quotes; missing fields are null and extra ones ignored; text
    keeps its padding; an empty field is null.  An integer field is a value only
    if it is exactly an optional sign and ASCII digits within the column's width,
    otherwise null, and the row stays.
    """
    lines = _file_lines(spark, paths, recursive, header=header)
    tokens = lines.where(F.col("value").rlike(r"[^\x00-\x20]")).select(csv_tokens(F.col("value"), schema, sep).alias("_csv"))
    return tokens.select(*csv_typed_values(F.col("_csv"), schema))
