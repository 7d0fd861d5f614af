"""Round trips through archives."""

from __future__ import annotations

import glob
import io
from hashlib import sha1

import pytest
import zstandard

from ratecast.llm import web_archive as W

SCHEMA = "id long, uri string, payload binary"


@pytest.fixture()
def small_frames(monkeypatch):
    monkeypatch.setattr(W, "FRAME_BYTES", 3000)


def test_archives_are_seekable_and_plain_zstandard(tmp_path, small_frames):
    writer = W.ArchiveWriter(str(tmp_path / "a b"))
    records = [W.warc_record(f"urn:x:{n}", "http://e.com/ä\r\nb", bytes([n]) * 900, None, "2020-01-01T00:00:00Z") for n in range(20)]
    places = [writer.add(record) for record in records]
    writer.close()
    with open(writer.path, "rb") as file:
        data = file.read()
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(records)
    frames = W.frames(data)
    assert len(frames) == places[-1][0] + 1 > 3
    for record, (frame, offset, length) in zip(records, places):
        start, size = frames[frame]
        assert zstandard.ZstdDecompressor().decompress(data[start : start + size])[offset : offset + length] == record
    assert W.parse_record(records[3])[2] == "http://e.com/%C3%A4%0D%0Ab"


def test_payloads_come_back_whole_and_once(spark, scratch):
    long = b"long \r\n\r\n payload " * 100
    rows = [(1, "http://a", long), (7, None, long), (3, "http://b", long), (4, "u", b"short"), (5, "u", b"short"), (6, "u", None), (8, "u", b""), (None, "u", long), (7, "again", long)]
    records = W.with_revisits(spark.createDataFrame(rows, SCHEMA).repartition(3), 1000)
    index = W.write_archives(records, f"{scratch}/archives")
    assert glob.glob(f"{scratch}/archives/*.warc.zst")
    read = W.read_records(spark, f"{scratch}/archives", index).collect()
    got = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in read)
    digest = sha1(long).hexdigest()
    nothing, short = sha1(b"").hexdigest(), sha1(b"short").hexdigest()
    assert got == sorted([
        ("", "revisit", "7", len(long), digest, None),
        ("1", "revisit", "7", len(long), digest, None),
        ("3", "revisit", "7", len(long), digest, None),
        ("7", "response", None, len(long), digest, long),
        ("7", "response", None, len(long), digest, long),
        ("4", "response", None, 5, short, b"short"),
        ("5", "response", None, 5, short, b"short"),
        ("6", "response", None, 0, nothing, b""),
        ("8", "response", None, 0, nothing, b""),
    ], key=lambda r: r[:2])
    one = W.read_records(spark, f"{scratch}/archives", index.where("record_id = '4'")).collect()
    assert [(r["record_id"], bytes(r["payload"])) for r in one] == [("4", b"short")]


def test_empty_table(spark, scratch):
    index = W.write_archives(W.with_revisits(spark.createDataFrame([], SCHEMA)), f"{scratch}/archives")
    assert index.count() == 0
    assert W.read_records(spark, f"{scratch}/archives", index).count() == 0
