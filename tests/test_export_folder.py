"""Folders of export files against a plain reading of the same zips.

All exports here are made up for the tests, some of them damaged on purpose.
"""

from __future__ import annotations

import io
import os
import re
import zipfile

from ratecast.plans import archives
from ratecast.sources.export_files import read_exports
from ratecast.sources.tables import Tables

MOVIES = "movie_id bigint, title string, genres string"


def zipped(**members: str) -> bytes:
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(f"export/{name}.dat", text)
    return held.getvalue()


def damaged(content: bytes) -> bytes:
    """The zip with some bytes of its last member changed, so that only its checksum tells."""
    at = content.index(b"movies.dat") + 30
    return content[:at] + bytes(255 - x for x in content[at : at + 8]) + content[at + 8 :]


def folder_of(scratch: str, files: dict[str, bytes]) -> str:
    os.makedirs(f"{scratch}/in")
    for name, content in files.items():
        with open(f"{scratch}/in/{name}", "wb") as f:
            f.write(content)
    return f"{scratch}/in"


def test_odd_folder(spark, scratch):
    many = "".join(f"{n}::5::4::100{n}\n" for n in range(2000))
    first = zipped(ratings="1::10::4::100\n1::10::4::100\nbad line\n\n2::11::9::100\n3::12::0.5::7\n", movies="10::Harbor, new ::Crime\n11::::\n")
    folder = folder_of(scratch, {
        "7.zip": first, "12.zip": first, "9.zip": zipped(ratings="4::10::5::8\r\n4::13::5::8", movies="10::Harbor again::A::B\n10:: Last :: \nx::y::z\n"),
        "8.zip": damaged(zipped(ratings=many, movies="".join(f"{n}::Broken {n * n}::None\n" for n in range(500)))), "3.zip": b"no zip at all", "4.zip": b"", "notes.txt": first,
        "late one.zip": zipped(ratings="5::14::3::1\n"), "10.zip": zipped(other="1::10::4::100\n"),
    })
    movies = spark.createDataFrame([(10, "Old", "Old"), (12, "Stone (1990)", None), (14, "Kept", "Drama")], MOVIES)
    rows = archives.load_export_folder(spark, folder, movies).collect()
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 6
    assert got["7.zip", 1] == got["7.zip", 2] == (1, 10, 4.0, 100, " Last ", " ")
    assert got["7.zip", 6] == (3, 12, 0.5, 7, "Stone (1990)", None)
    assert got["9.zip", 2] == (4, 13, 5.0, 8, None, None)
    assert got["late one.zip", 1] == (5, 14, 3.0, 1, "Kept", "Drama")
    exports = read_exports(spark, folder)
    assert {r["file_name"] for r in exports.unreadable.collect()} == {"3.zip", "4.zip", "8.zip"}
    assert [r["file_name"] for r in exports.repeated.collect()] == ["12.zip"]
    rejected = exports.ratings.where("reason IS NOT NULL").collect()
    assert {(r["file_name"], r["line_no"], r["reason"]) for r in rejected} == {("7.zip", 3, "field_count"), ("7.zip", 5, "bad_rating")}


def test_folder_without_exports(spark, scratch):
    folder = folder_of(scratch, {"notes.txt": b"none yet"})
    assert archives.load_export_folder(spark, folder, spark.createDataFrame([], MOVIES)).count() == 0


def test_received_exports_equal_a_plain_reading(spark, scratch, data_root):
    tables = Tables(spark, f"{data_root}/odd")
    received = {r["archive_id"]: bytes(r["content"]) for r in tables.rating_archives.collect()}
    folder = folder_of(scratch, {f"{k}.zip": v for k, v in received.items()})
    names = {r["movie_id"]: (r["title"], r["genres"]) for r in tables.movies.collect()}
    expected, seen = [], set()
    for archive_id in sorted(received):
        if received[archive_id] in seen:
            continue
        seen.add(received[archive_id])
        with zipfile.ZipFile(io.BytesIO(received[archive_id])) as z:
            for member in z.namelist():
                lines = [x.removesuffix("\r") for x in z.read(member).decode("utf-8-sig", "replace").split("\n")]
                for number, line in enumerate(lines, 1):
                    fields = [x.strip(" ") for x in line.split("::")]
                    if member.endswith("/movies.dat") and re.fullmatch("[0-9]+", fields[0]):
                        parts = line.split("::", 2) + ["", ""]
                        names[int(fields[0])] = (parts[1], parts[2])
                    if member.endswith("/ratings.dat") and len(fields) == 4 and all(re.fullmatch("[0-9]+", fields[k]) for k in (0, 1, 3)):
                        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", fields[2]) and float(fields[2]) in [k / 2 for k in range(1, 11)]:
                            expected.append((f"{archive_id}.zip", number, int(fields[0]), int(fields[1]), float(fields[2]), int(fields[3])))
    rows = [tuple(r) for r in archives.load_export_folder(spark, folder, tables.movies).collect()]
    assert sorted(r[:6] for r in rows) == sorted(expected) and len(rows) > 100
    assert all(r[6:] == names.get(r[3], (None, None)) for r in rows)
