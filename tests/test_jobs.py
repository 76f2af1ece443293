"""Command-line jobs over comma-separated files: headers anywhere, quotes, CRLF, report layouts and write modes."""

import os

import pytest

from socialframe import jobs
from tests import fixture


def _write(folder, name, lines, crlf=False):
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(end.join(lines) + end)


def _read(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


@pytest.fixture()
def inputs(scratch):
    people = [",".join(map(str, r)) for r in fixture.PEOPLE]
    # a header in the middle, a quoted nationality with a comma and a code with leading zeros
    people = people[:3] + ["ID, Name, Nationality, Country Code, Hobby"] + people[3:] + ['8,Jo Kim,"North, Isles",003,Golf']
    edges = ["FriendRel,PersonA_ID,PersonB_ID,DateOfFriendship,Desc"] + [",".join(map(str, r)) for r in fixture.FRIENDSHIPS]
    acc = [f"{a},{b},{c},{d},{t:%Y-%m-%d %H:%M:%S}" for a, b, c, d, t in fixture.ACCESSES] + ["107,2,3,view,never", "9,Short"]
    _write(f"{scratch}/people", "p.csv", people, crlf=True)
    _write(f"{scratch}/friendships", "f.csv", edges)
    _write(f"{scratch}/accesses", "a.csv", acc)
    return scratch


def run(spark, *argv):
    assert jobs.main(list(argv), spark=spark) == 0


def test_people_per_country_report(spark, inputs):
    out = f"{inputs}/out/c"
    run(spark, "people-per-country", "--people", f"{inputs}/people", "--out", out)
    assert _read(out) == ["10\t2", "2\t2", "3\t1", "7\t3"]
    with pytest.raises(Exception):
        run(spark, "people-per-country", "--people", f"{inputs}/people", "--out", out)


def test_people_by_nationality_report(spark, inputs):
    out = f"{inputs}/out/n"
    run(spark, "people-by-nationality", "--people", f"{inputs}/people", "--nationality", "NATION_7", "--out", out)
    assert _read(out) == ["Ana Ray,Chess\t1", "Ana Ray,Chess\t1"]


def test_top_pages_report_has_banner(spark, inputs):
    out = f"{inputs}/out/t"
    run(spark, "top-pages", "--people", f"{inputs}/people", "--accesses", f"{inputs}/accesses", "--out", out)
    lines = _read(out)
    assert lines[0] == "Most Popular Pages after viewing 4 pages:"
    assert lines[1:3] == ["ID:3\tName:Ana Ray\tNationality:NATION_7", "ID:2\tName:Bo Lind\tNationality:NATION_2"]
    assert lines[-1] == "ID:98\tName:\tNationality:"


def test_friend_counts_overwrites(spark, inputs):
    out = f"{inputs}/out/f"
    for _ in range(2):
        run(spark, "friend-counts", "--people", f"{inputs}/people", "--friendships", f"{inputs}/friendships", "--out", out)
    assert _read(out)[:2] == ["Ana Ray\t3", "Bo Lind\t1"]
    assert len(_read(out)) == 8


def test_inactive_people_report(spark, inputs):
    out = f"{inputs}/out/i"
    run(spark, "inactive-people", "--people", f"{inputs}/people", "--accesses", f"{inputs}/accesses",
        "--as-of", fixture.AS_OF, "--out", out)
    assert _read(out) == ["2\tBo Lind", "4\tZoë Park", "5\tEli Moss", "7\tRen Ito", "8\tJo Kim"]


def test_degree_reports(spark, inputs):
    run(spark, "degree-above", "--friendships", f"{inputs}/friendships", "--out", f"{inputs}/out/d1")
    run(spark, "degree-above", "--friendships", f"{inputs}/friendships", "--above-average", "--out", f"{inputs}/out/d2")
    assert _read(f"{inputs}/out/d1") == ["1\t4", "2\t2", "3\t2", "5\t2"]
    assert _read(f"{inputs}/out/d2") == ["1\t4"]


def test_visit_reports(spark, inputs):
    run(spark, "visit-summary", "--people", f"{inputs}/people", "--accesses", f"{inputs}/accesses", "--out", f"{inputs}/out/v")
    run(spark, "visited-pages", "--people", f"{inputs}/people", "--accesses", f"{inputs}/accesses", "--out", f"{inputs}/out/p")
    assert _read(f"{inputs}/out/v")[0] == "Ana Ray\tUnique Pages: 2 Total Visits: 4"
    assert _read(f"{inputs}/out/p")[0] == "1\tUnique Pages: [2, 3] Total Visits: 4"


def test_export_generate_and_stream_jobs(spark, inputs):
    out = f"{inputs}/out"
    run(spark, "export", "--people", f"{inputs}/people", "--friendships", f"{inputs}/friendships",
        "--accesses", f"{inputs}/accesses", "--out", f"{out}/x", "--header")
    assert _read(f"{out}/x/people")[0] == "person_id,name,nationality,country_code,hobby"
    with pytest.raises(Exception):
        run(spark, "export", "--people", f"{inputs}/people", "--friendships", f"{inputs}/friendships",
            "--accesses", f"{inputs}/accesses", "--out", f"{out}/x")
    run(spark, "dedupe-people", "--people", f"{inputs}/people", "--out", f"{out}/d")
    assert spark.read.parquet(f"{out}/d").count() == 8
    with pytest.raises(Exception):
        run(spark, "orphans", "--people", f"{inputs}/people", "--friendships", f"{inputs}/friendships",
            "--accesses", f"{inputs}/accesses", "--out", f"{out}/o", "--on-orphans", "fail")


def test_stream_job_once(spark, inputs):
    from socialframe import schemas
    from socialframe.streaming import access_stream as S

    src = f"{inputs}/log"
    spark.createDataFrame(fixture.ACCESSES, schemas.ACCESSES).write.parquet(src)
    for _ in range(2):
        run(spark, "stream", "--view", "page-counts", "--source", src, "--table", f"{inputs}/counts",
            "--checkpoint", f"{inputs}/cp", "--once")
    got = {r.what_page: r.visits for r in S.read_page_visit_counts(spark, f"{inputs}/counts").collect()}
    assert got == {2: 3, 3: 3, 98: 1, 1: 1}


def test_inactive_from_stream(spark, inputs):
    from socialframe import schemas

    src = f"{inputs}/log2"
    spark.createDataFrame(fixture.ACCESSES, schemas.ACCESSES).write.parquet(src)
    run(spark, "stream", "--view", "last-seen", "--source", src, "--table", f"{inputs}/seen",
        "--checkpoint", f"{inputs}/cp2", "--once")
    run(spark, "inactive-from-stream", "--people", f"{inputs}/people", "--table", f"{inputs}/seen",
        "--as-of", fixture.AS_OF, "--out", f"{inputs}/out/si")
    assert _read(f"{inputs}/out/si") == ["2\tBo Lind", "4\tZoë Park", "5\tEli Moss", "7\tRen Ito", "8\tJo Kim"]
