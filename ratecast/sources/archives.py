"""Zip exports received from the rating service.

Each archive row carries a zip file's bytes. Spark has no zip reader, so the only
Python in this module is decompression and line splitting inside ``mapInPandas``:
archives are spread one per task, each member is streamed in chunks, and lines leave
in bounded batches. Everything after that (field splitting, typing, validation) is
Spark SQL on the JVM side.

Line rules: text is UTF-8 (undecodable bytes become U+FFFD), a leading byte-order mark
is dropped, lines end at LF, one trailing CR is removed from each line, and the empty
string after a final LF is not a line. Line numbers count every line from 1.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BOM = b"\xef\xbb\xbf"
CHUNK_BYTES = 8 * 1024 * 1024
LINES_PER_BATCH = 100_000

# The task functions below only need the standard library and pandas on executors, so
# they travel by value and executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "archive_id bigint, member string, line_no bigint, line string"
MEMBERS_SCHEMA = "archive_id bigint, member string, size_bytes bigint, n_lines bigint"


def member_line_batches(archive_id: int, z: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[pd.DataFrame]:
    line_no = 0
    carry = b""
    first = True
    out: list[str] = []

    def flush() -> pd.DataFrame:
        n = len(out)
        frame = pd.DataFrame(
            {
                "archive_id": [archive_id] * n,
                "member": [info.filename] * n,
                "line_no": range(line_no - n + 1, line_no + 1),
                "line": list(out),
            }
        )
        out.clear()
        return frame

    with z.open(info) as raw:
        while True:
            chunk = raw.read(CHUNK_BYTES)
            if first:
                chunk = chunk[len(BOM):] if chunk.startswith(BOM) else chunk
                first = False
            if not chunk:
                break
            pieces = (carry + chunk).split(b"\n")
            carry = pieces.pop()
            for piece in pieces:
                if piece.endswith(b"\r"):
                    piece = piece[:-1]
                out.append(piece.decode("utf-8", "replace"))
                line_no += 1
            if len(out) >= LINES_PER_BATCH:
                yield flush()
    if carry:
        if carry.endswith(b"\r"):
            carry = carry[:-1]
        out.append(carry.decode("utf-8", "replace"))
        line_no += 1
    if out:
        yield flush()


def _lines_of(suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if info.is_dir() or not info.filename.endswith(suffix):
                            continue
                        yield from member_line_batches(int(archive_id), z, info)

    return run


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for info in z.infolist():
                    n_lines = 0
                    if not info.is_dir():
                        with z.open(info) as raw:
                            while chunk := raw.read(CHUNK_BYTES):
                                n_lines += chunk.count(b"\n")
                    rows.append((int(archive_id), info.filename, int(info.file_size), n_lines))
        yield pd.DataFrame(rows, columns=["archive_id", "member", "size_bytes", "n_lines"])


def _one_archive_per_task(archives: DataFrame) -> DataFrame:
    n = max(1, archives.select("archive_id").count())
    return archives.select("archive_id", "content").repartition(n)


def member_lines(archives: DataFrame, member_suffix: str = "/ratings.dat") -> DataFrame:
    """Lines of every member whose path ends with ``member_suffix``, one row per line."""
    return _one_archive_per_task(archives).mapInPandas(_lines_of(member_suffix), LINES_SCHEMA)


def content_digests(archives: DataFrame) -> DataFrame:
    """Per archive: id, name, arrival time, SHA-256 of its bytes, and ``duplicate_of``.

    ``duplicate_of`` is the earliest-received archive (ties: lower id) with the same
    bytes, or null when this archive is that earliest one.
    """
    meta = archives.select(
        "archive_id", "file_name", "received_at", F.sha2(F.col("content"), 256).alias("digest")
    )
    first = Window.partitionBy("digest").orderBy(F.col("received_at").asc(), F.col("archive_id").asc())
    meta = meta.withColumn("__first", F.first("archive_id").over(first))
    return meta.select(
        "archive_id",
        "file_name",
        "received_at",
        "digest",
        F.when(F.col("__first") != F.col("archive_id"), F.col("__first")).alias("duplicate_of"),
    )


def distinct_archives(archives: DataFrame) -> DataFrame:
    """Archives whose content was not received before: (archive_id, received_at, digest)."""
    return (
        content_digests(archives)
        .where(F.col("duplicate_of").isNull())
        .select("archive_id", "received_at", "digest")
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive with its size, LF count and duplicate marker."""
    members = _one_archive_per_task(archives).mapInPandas(_members, MEMBERS_SCHEMA)
    digests = content_digests(archives).drop("digest")
    return members.join(digests, "archive_id").select(
        "archive_id", "file_name", "received_at", "member", "size_bytes", "n_lines", "duplicate_of"
    )
