"""Folders with very many small files, listed and read by tasks.

Spark's own readers list all files on the driver and keep what they find there, about 1.5 KB a file.
Here, the driver only looks for enough folders to deal out, and never holds a list of their files.
This takes a folder that every executor sees under the same local path, as Spark does for ``file:`` paths.
"""

from __future__ import annotations

import codecs
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: The driver looks for so many folders; tasks visit those further inside.
DEALT_FOLDERS = 1000
#: Each folder is listed by so many tasks, which share its files, so that one large folder keeps many cores busy.
SHARES = 16
#: A batch of lines ends after the file with which it reaches one of these sizes.
_BATCH_BYTES = 4 << 20
_BATCH_LINES = 20_000

FileLines = Iterator[tuple[str, list[bytes]]]


def _is_hidden(name: str) -> bool:
    """Whether Spark's readers leave out a file or folder of this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _entries(folder: str) -> Iterator[os.DirEntry]:
    with os.scandir(folder) as found:
        yield from (entry for entry in found if not _is_hidden(entry.name))


def _dealt_folders(root: str) -> list[tuple[str, bool]]:
    """Folders that hold all files below ``root``, and whether the folders inside them are still to be visited."""
    visited: list[tuple[str, bool]] = []
    level = [root]
    while level and len(level) < DEALT_FOLDERS:
        visited += [(folder, False) for folder in level]
        level = [entry.path for folder in level for entry in _entries(folder) if entry.is_dir()]
    return visited + [(folder, True) for folder in level]


def _share(folder: str, deep: bool, share: int) -> Iterator[os.DirEntry]:
    open_folders = [folder]
    while open_folders:
        for entry in _entries(open_folders.pop()):
            if entry.is_dir():
                open_folders += [entry.path] * deep
            elif zlib.crc32(os.fsencode(entry.name)) % SHARES == share:
                yield entry


def on_files_below(
    spark: SparkSession, root: str, tasks: int, read: Callable[[Iterator[os.DirEntry]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """The rows that ``read`` makes of the files below a local folder, in ``tasks`` tasks.

    The files are looked up when the rows are read.
    """
    folders = _dealt_folders(root)

    def files(task: int) -> Iterator[os.DirEntry]:
        for (folder, deep), share in list(product(folders, range(SHARES)))[task::tasks]:
            yield from _share(folder, deep, share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch["id"].to_pylist():
                yield from read(files(task))

    return spark.range(0, tasks, 1, tasks).mapInArrow(run, schema)


def spark_uri(path: str) -> str:
    """A local ``path`` as Spark spells it in ``_metadata.file_path``."""

    def spelled(c: str) -> str:
        if c in '"#%<>?[\\]^`{|}' or unicodedata.category(c) in ("Cc", "Zs", "Zl", "Zp"):
            return "".join(f"%{byte:02X}" for byte in c.encode())
        return c

    return "file:" + "".join(map(spelled, path))


def lines_of(content: bytes, skip: int) -> list[bytes]:
    """The lines of a whole file as Spark's line reader cuts them, without the first ``skip``."""
    return content.removeprefix(codecs.BOM_UTF8).splitlines()[skip:]


def line_batches(files: FileLines) -> Iterator[pa.RecordBatch]:
    """``path`` and ``value`` of every line, in batches of bounded size."""
    paths: list[str] = []
    counts: list[int] = []
    lines: list[bytes] = []

    def cut() -> Iterator[pa.RecordBatch]:
        named = pa.array(paths, pa.string()).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        for start in range(0, len(lines), _BATCH_LINES):
            values = pa.array(lines[start : start + _BATCH_LINES], pa.binary())
            yield pa.RecordBatch.from_arrays([named[start : start + _BATCH_LINES], values], ["path", "value"])

    size = 0
    for path, found in files:
        paths.append(path)
        counts.append(len(found))
        lines += found
        size += sum(map(len, found))
        if size >= _BATCH_BYTES or len(lines) >= _BATCH_LINES:
            yield from cut()
            paths, counts, lines, size = [], [], [], 0
    yield from cut()
