"""Zip export reading, loading and merging against plain-Python brute force.

The brute force reads the same archive bytes with zipfile and applies the line rules
directly; the small zips built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from ratecast.sources import archives as A
from ratecast.sources import lines as L
from ratecast.sources import store as S

HALF_STARS = {k / 2 for k in range(1, 11)}


def brute_lines(content: bytes, suffix: str):
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for info in z.infolist():
            if not info.filename.endswith(suffix):
                continue
            data = z.read(info)
            if data.startswith(b"\xef\xbb\xbf"):
                data = data[3:]
            pieces = data.split(b"\n")
            if pieces and pieces[-1] == b"":
                pieces.pop()
            for i, p in enumerate(pieces, start=1):
                if p.endswith(b"\r"):
                    p = p[:-1]
                out.append((info.filename, i, p.decode("utf-8", "replace")))
    return out


def brute_valid_rating_line(line: str):
    parts = line.split("::")
    if len(parts) != 4:
        return None
    u, m, r, t = (p.strip(" ") for p in parts)
    if not (re.fullmatch(r"[0-9]+", u) and re.fullmatch(r"[0-9]+", m) and re.fullmatch(r"[0-9]+", t)):
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", r) or float(r) not in HALF_STARS:
        return None
    return int(u), int(m), float(r), int(t)


def archive_rows(data_dir):
    return pq.read_table(f"{data_dir}/rating_archives.parquet").to_pylist()


def first_deliveries(rows):
    seen = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["archive_id"])):
        seen.setdefault(r["content"], r["archive_id"])
    return seen


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_lines_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    archives = spark.read.parquet(f"{data_dir}/rating_archives.parquet")
    for suffix in ("/ratings.dat", "/movies.dat"):
        got = sorted(tuple(r) for r in A.member_lines(archives, suffix).collect())
        want = sorted((r["archive_id"], *x) for r in archive_rows(data_dir) for x in brute_lines(r["content"], suffix))
        assert got == want


def test_member_listing_and_duplicates(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = archive_rows(data_dir)
    firsts = first_deliveries(rows)
    got = {(r["archive_id"], r["member"]): r for r in A.list_members(spark.read.parquet(f"{data_dir}/rating_archives.parquet")).collect()}
    for r in rows:
        with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
            for info in z.infolist():
                g = got[(r["archive_id"], info.filename)]
                assert g["size_bytes"] == info.file_size
                assert g["n_lines"] == z.read(info).count(b"\n")
                first = firsts[r["content"]]
                assert g["duplicate_of"] == (None if first == r["archive_id"] else first)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark, items):
    return spark.createDataFrame(items, "archive_id bigint, file_name string, received_at timestamp, content binary")


def test_line_rules_on_made_up_zip(spark):
    ratings = b"\xef\xbb\xbf1::2::4::100\r\n\r\n 3 :: 4 ::4.0:: 200 \nbad\n5::6::4,5::300"
    content = _zip({"x/ratings.dat": ratings, "x/movies.dat": b"7::T (1999)::A|B\n", "x/README.txt": b"hi\n"})
    archives = _archives(spark, [(1, "x.zip", dt.datetime(2016, 1, 1), bytearray(content))])
    got = sorted(tuple(r) for r in A.member_lines(archives, "/ratings.dat").collect())
    assert got == [
        (1, "x/ratings.dat", 1, "1::2::4::100"),
        (1, "x/ratings.dat", 2, ""),
        (1, "x/ratings.dat", 3, " 3 :: 4 ::4.0:: 200 "),
        (1, "x/ratings.dat", 4, "bad"),
        (1, "x/ratings.dat", 5, "5::6::4,5::300"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_loads_each_content_once(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    archives = spark.read.parquet(f"{data_dir}/rating_archives.parquet")
    store = S.ArchiveStore(spark, f"{scratch}/store")
    got = sorted(tuple(r) for r in S.ingest_ratings(store, archives).collect())
    rows = archive_rows(data_dir)
    firsts = first_deliveries(rows)
    want = []
    for content, archive_id in firsts.items():
        for _, line_no, line in brute_lines(content, "/ratings.dat"):
            if line == "":
                continue
            parsed = brute_valid_rating_line(line)
            if parsed:
                want.append((archive_id, line_no, *parsed))
    assert got == sorted(want)
    # running again, or with the same bytes delivered once more, adds nothing
    again = sorted(tuple(r) for r in S.ingest_ratings(store, archives).collect())
    assert again == got
    redelivered = archives.unionByName(
        archives.limit(1).selectExpr("archive_id + 100000 AS archive_id", "file_name", "received_at + INTERVAL 30 DAYS AS received_at", "content")
    )
    assert sorted(tuple(r) for r in S.ingest_ratings(store, redelivered).collect()) == got
    assert store.stored_digests("ratings").select("batch").distinct().count() == 1
    quarantined = S.rating_quarantine(store, archives)
    assert quarantined.count() + len(got) == sum(
        1 for c in firsts for _, _, line in brute_lines(c, "/ratings.dat") if line != ""
    )


def test_store_resumes_after_partial_load(spark, scratch):
    a = _zip({"a/ratings.dat": b"1::2::4::100\n1::3::5::101\n", "a/movies.dat": b"2::New (2001)::X\n"})
    b = _zip({"b/ratings.dat": b"9::2::3::102\n", "b/movies.dat": b"2::Newer (2002)::Y\n"})
    store = S.ArchiveStore(spark, f"{scratch}/store")
    first = _archives(spark, [(1, "a.zip", dt.datetime(2016, 1, 1), bytearray(a))])
    both = _archives(
        spark, [(1, "a.zip", dt.datetime(2016, 1, 1), bytearray(a)), (2, "b.zip", dt.datetime(2016, 1, 2), bytearray(b))]
    )
    assert S.ingest_ratings(store, first).count() == 2
    # a later run sees a new archive: only that one is loaded, in a second batch
    assert S.ingest_ratings(store, both).count() == 3
    assert store.stored_digests("ratings").select("batch").distinct().count() == 2
    movies = spark.createDataFrame([(2, "Old (1990)", None), (5, "Other (1991)", "Z")], "movie_id bigint, title string, genres string")
    cat = {r["movie_id"]: (r["title"], r["genres"], r["changed_by"]) for r in S.upsert_catalog(movies, store, both).collect()}
    assert cat == {2: ("Newer (2002)", "Y", 2), 5: ("Other (1991)", "Z", None)}
    merged = S.merge_ratings(spark.createDataFrame([(1, 2, None, 5)], "user_id bigint, movie_id bigint, rating double, rated_at bigint"), store, both)
    assert merged.count() == 4 and merged.where("archive_id IS NULL").count() == 1


def test_scan_movies_of_exports(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    archives = spark.read.parquet(f"{data_dir}/rating_archives.parquet")
    got = sorted(tuple(r) for r in L.scan_movies(A.member_lines(archives, "/movies.dat")).collect())
    want = []
    for r in archive_rows(data_dir):
        for _, line_no, line in brute_lines(r["content"], "/movies.dat"):
            if line == "":
                continue
            parts = line.split("::", 2) + ["", ""]
            mid = parts[0].strip(" ")
            want.append((r["archive_id"], line_no, int(mid) if re.fullmatch(r"[+-]?[0-9]+", mid) else None, parts[1], parts[2]))
    assert got == sorted(want, key=lambda x: (x[0], x[1]))


def test_cast_columns_of_exports(spark, data_root):
    from ratecast.plans import archives as plans

    data_dir = f"{data_root}/odd"
    got = sorted(tuple(r) for r in plans.cast_columns(spark, data_dir).collect())
    want = []
    for r in archive_rows(data_dir):
        for _, line_no, line in brute_lines(r["content"], "/movies.dat"):
            if line == "":
                continue
            parts = line.split("::", 2) + ["", ""]
            try:
                number = float(parts[0].strip(" "))
            except ValueError:
                number = None
            want.append((r["archive_id"], line_no, number, parts[1], parts[2]))
    assert got == sorted(want)
