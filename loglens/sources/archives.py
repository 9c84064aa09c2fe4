"""Zipped log archives: lines of their ``.log`` members, and unreadable archives.

Archives arrive as rows of a binary-file scan (``path, modificationTime,
length, content``).  Unpacking needs a zip reader, which Spark SQL lacks, so it
runs in ``mapInPandas``: each task opens the archives of its partition, one at
a time, and emits their lines in batches of bounded size.  Lines never travel
through the driver, and a damaged archive is skipped (and reported by
:func:`unreadable_archives`) instead of failing the job.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ZIP_LINES_SCHEMA = "path string, member string, line_no bigint, value string"
PROFILE_SCHEMA = "path string, member string, line_count bigint, error string"
# Bytes unpacked at a time; bounds what one task holds besides the archive.
PIECE_BYTES = 1 << 22
# What a damaged archive or member raises when it is read.
DAMAGE = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError)
LOG_SUFFIX = ".log"


def read_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Binary-file scan of zip archives (a folder, glob or list of paths).

    The scan packs files into partitions of at most
    ``spark.sql.files.maxPartitionBytes`` (a larger archive gets a partition
    of its own), which bounds the bytes one unpacking task holds.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.format("binaryFile").load(paths)


def _log_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [m for m in archive.infolist() if not m.is_dir() and m.filename.endswith(LOG_SUFFIX)]


def _inspect(path: str, content: bytes) -> Iterator[tuple[zipfile.ZipFile | None, str | None, int, str | None]]:
    """Archive, member, line count and error of each ``.log`` member, read piece by piece.

    An archive that cannot be opened gives one row without a member.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = _log_members(archive)
    except DAMAGE as exc:
        yield None, None, 0, f"{type(exc).__name__}: {exc}"
        return
    for member in members:
        lines, last = 0, b"\n"
        try:
            with archive.open(member) as file:
                while piece := file.read(PIECE_BYTES):
                    lines, last = lines + piece.count(b"\n"), piece[-1:]
        except DAMAGE as exc:
            yield archive, member.filename, 0, f"{type(exc).__name__}: {exc}"
        else:
            yield archive, member.filename, lines + (last != b"\n"), None


def _zip_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for archive, member, _, error in _inspect(path, content):
                if error is None:
                    yield from _member_batches(path, archive, member)


def _member_batches(path: str, archive: zipfile.ZipFile, member: str) -> Iterator[pd.DataFrame]:
    """Lines of one member in batches of about ``PIECE_BYTES``."""
    first, held, size = 1, [], 0

    def batch() -> pd.DataFrame:
        return pd.DataFrame({"path": path, "member": member, "line_no": range(first, first + len(held)), "value": held})

    with archive.open(member) as file:
        for line in file:
            held.append(line.removesuffix(b"\n").decode("utf-8", errors="replace"))
            size += len(line)
            if size >= PIECE_BYTES:
                yield batch()
                first, held, size = first + len(held), [], 0
    if held:
        yield batch()


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(path, member, lines, error) for path, content in zip(batch["path"], batch["content"])
                for _, member, lines, error in _inspect(path, content)]
        yield pd.DataFrame(rows, columns=["path", "member", "line_count", "error"])


def read_zip_lines(archives: DataFrame) -> DataFrame:
    """``path, member, line_no, value`` for every line of every ``.log`` member.

    Lines are split at ``\\n`` (a final empty piece after a closing newline is
    not a line; a carriage return stays in the value).  Folder entries, other
    members and empty members give no rows; unreadable archives give none.
    """
    return archives.select("path", "content").mapInPandas(_zip_lines, ZIP_LINES_SCHEMA)


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Archives (or members) that cannot be read, with the error text."""
    return archive_profile(archives).where("error is not null").select("path", "member", "error")


def archive_profile(archives: DataFrame) -> DataFrame:
    """``path, member, line_count, error`` of every ``.log`` member; each archive is opened once."""
    return archives.select("path", "content").mapInPandas(_profile, PROFILE_SCHEMA)
