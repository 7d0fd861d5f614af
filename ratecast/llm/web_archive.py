"""Write web pages to seekable, Zstandard-compressed WARC archives, and read them back.

Records are grouped into frames that decompress on their own. Each archive ends with a
seek table in the Zstandard seekable format, a frame that ordinary tools skip, and an index
maps every record to its archive, its frame and its offset in that frame. So single
records can be read without decompressing the rest.
"""

from __future__ import annotations

import re
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.workspace import folder_names, materialize

#: Bytes of records after which a frame is closed, and of an archive after which it is.
FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 16 << 20
#: Payloads of fewer bytes are always stored, as a revisit record would hardly be smaller.
REVISIT_FROM_BYTES = 1000

#: Fixed numbers of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_SCHEMA = "record_id string, archive string, frame int, offset long, length long"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def with_revisits(records: DataFrame, revisit_from_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """``records`` (id, uri, payload) with refers_to: the id of the record that holds the payload.

    Of equal payloads of at least ``revisit_from_bytes`` bytes the one with the largest id
    is stored, and the others refer to it. Records that repeat that id are stored again; a
    null id is the smallest. Null payloads are empty.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    content = F.when(F.octet_length(payload) >= revisit_from_bytes, F.sha2(payload, 256))
    known = records.select("id", "uri", payload.alias("payload"), content.alias("content"))
    shared = known.where("content is not null").groupBy("content").agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n"))
    shared = materialize(shared.where("n > 1 and stored is not null").drop("n"), columnar=True)
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored"))
    return known.join(shared, "content", "left").select("id", "uri", "payload", refers_to.alias("refers_to"))


def warc_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if uri is not None:
        header.append(f"WARC-Target-URI: {quote(uri, safe=URI_CHARACTERS)}")
    if refers_to is not None:
        header.append(f"WARC-Refers-To: <{refers_to}>")
        header.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join([*header, "", ""]).encode() + body + b"\r\n\r\n"


#: Characters that stay as they are in a target URI.
URI_CHARACTERS = "%:/?#[]@!$&'()*+,;=~"


class ArchiveWriter:
    """One archive: compresses frame by frame, and ends the file with the seek table."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder.rstrip('/')}/{uuid4().hex}.warc.zst"
        if re.match("[a-z0-9]+://", self.path) and not self.path.startswith("file:"):
            files, path = fs.FileSystem.from_uri(self.path)
        else:
            files, path = fs.LocalFileSystem(), re.sub("^file:(?://)?", "", self.path)
        files.create_dir(path.rpartition("/")[0])
        self._file = files.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._sizes: list[tuple[int, int]] = []
        self.bytes = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, offset in it, and length of the added record."""
        if len(self._frame) >= FRAME_BYTES:
            self._end_frame()
        place = len(self._sizes), len(self._frame), len(record)
        self._frame += record
        return place

    def _end_frame(self) -> None:
        packed = self._compressor.compress(bytes(self._frame))
        self._file.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self.bytes += len(packed)
        self._frame.clear()

    def close(self) -> None:
        if self._frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        table += struct.pack("<IBI", len(self._sizes), 0, SEEKABLE_MAGIC)
        self._file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._file.close()


def write_archives(records: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write ``records`` (id, uri, payload, refers_to) below ``folder``; returns the index.

    ids become record ids as they are. Every task writes archives of its own under new
    names. A task that is lost and run again writes new ones, and the index only ever
    names the archives of tasks that ended well, so read what the index names. The folder
    must be shared by all nodes, on any file system that pyarrow can write to.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for batch in batches:
            index = []
            for record_id, uri, payload, refers_to in batch.itertuples(index=False, name=None):
                if archive is None:
                    archive = ArchiveWriter(folder)
                place = archive.add(warc_record(record_id or "", uri, payload, refers_to, stamp))
                index.append((record_id, archive.path, *place))
                if archive.bytes >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
            yield pd.DataFrame(index, columns=["record_id", "archive", "frame", "offset", "length"])
        if archive is not None:
            archive.close()

    columns = records.select(F.col("id").cast("string"), "uri", "payload", F.col("refers_to").cast("string"))
    return materialize(columns.mapInPandas(write, INDEX_SCHEMA), columnar=True)


def frames(archive: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the seek table at the archive's end."""
    number, descriptor, magic = struct.unpack("<IBI", archive[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the archive has no seek table")
    width = 12 if descriptor & 0x80 else 8
    table = archive[-9 - number * width : -9]
    found, start = [], 0
    for at in range(0, len(table), width):
        (size,) = struct.unpack_from("<I", table, at)
        found.append((start, size))
        start += size
    return found


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA``, from one record.

    Length and digest of a stored payload are taken from the payload itself, those of a
    revisit from its headers.
    """
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "revisit":
        payload = None
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), sha1(payload).hexdigest()
    refers_to = fields.get("WARC-Refers-To")
    return (
        fields["WARC-Record-ID"][1:-1],
        fields["WARC-Type"],
        fields.get("WARC-Target-URI"),
        refers_to and refers_to[1:-1],
        size,
        digest,
        payload,
    )


def read_records(spark: SparkSession, folder: str, index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names, whole or filtered, as ``RECORD_SCHEMA``.

    Of each archive only the frames that hold wanted records are decompressed. Without
    ``payloads`` that column is null. Where nothing was archived there are no records.
    """
    if folder_names(spark, folder) is None:
        return spark.createDataFrame([], RECORD_SCHEMA)
    place = F.struct("frame", "offset", "length")
    wanted = index.groupBy(F.element_at(F.split("archive", "/"), -1).alias("name")).agg(
        F.sort_array(F.collect_list(place)).alias("places")
    )
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    named = archives.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for content, places in zip(batch["content"], batch["places"]):
                starts, current, data, rows, held = frames(content), None, b"", [], 0
                for place in places:
                    if place["frame"] != current:
                        current = place["frame"]
                        start, size = starts[current]
                        data = unpack(content[start : start + size])
                    fields = parse_record(data[place["offset"] : place["offset"] + place["length"]])
                    rows.append(fields if payloads else (*fields[:-1], None))
                    held += place["length"] if payloads else 100
                    if held >= ARCHIVE_BYTES:
                        yield pd.DataFrame(rows, columns=RECORD_COLUMNS)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=RECORD_COLUMNS)

    return named.join(wanted, "name").select("content", "places").mapInPandas(read, RECORD_SCHEMA)


RECORD_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
