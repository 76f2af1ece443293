"""Raw-line ingestion on invented dirty lines, and the raw-file reader's line numbers."""

import datetime as dt
import os

import pytest

from socialframe import schemas

P = "incoming/people/2025-01-01/a.csv"
F_ = "incoming/friendships/2025-01-01/b.csv"
A = "incoming/accesses/2025-01-01/c.csv"

# Lines invented for the test: headers in both spellings and mid-file, CRLF,
# quoted commas and quotes, leading zeros, bad numbers, short rows, empty lines.
LINES = [
    (P, 1, "ID,Name,Nationality,Country Code,Hobby\r"),
    (P, 2, "1,DAVID ID,Xian,007,Chess\r"),
    (P, 3, '8,Jo Kim,"North, Isles",3,"Golf ""pro"""\r'),
    (P, 4, "9,Short\r"),
    (P, 5, "\r"),
    (P, 6, "id, name, nationality, country code, hobby\r"),
    (P, 7, "10,Ann,Xian,n/a,Chess\r"),
    (P, 8, "x11,Bob,Xian,2,Chess"),
    (P, 9, "12,,,+4,"),
    (F_, 1, "FriendRel, PersonA_ID, PersonB_ID, DateOfFriendship, Desc"),
    (F_, 2, "5,1,1,7,self"),
    (F_, 3, "6,1,2,99999999999,too big"),
    (F_, 4, "7,01,02,3,met, online"),
    (F_, 5, '8,1,2,3,"met, online"'),
    (A, 1, "AccessId, ByWho, WhatPage, TypeOfAccess, AccessTime"),
    (A, 2, "1,2,3,view,2023-06-01 09:05:00"),
    (A, 3, "2,2,3,view,6/1/2023 9:05"),
    (A, 4, "3,2,3,view,  6/1/2023 9:05  "),
    (A, 5, "4,2,3,view,2/30/2023 1:00"),
    (A, 6, "5,2,3,view,never"),
    (A, 7, "6,2,3,view,"),
    (A, 8, "7,2,3,view,2023-06-01 24:00:00"),
    (A, 9, "8,,3,view,2023-06-01 09:05:00"),
    (A, 10, ""),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, schemas.LANDING_LINES)


def test_ingest_and_strip_header_jobs(spark, scratch):
    from socialframe import jobs

    root = os.path.join(scratch, "landing")
    by_file = {}
    for name, no, line in LINES:
        by_file.setdefault(name, []).append((no, line))
    for name, rows in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write("".join(line + "\n" for _, line in sorted(rows)))
    assert jobs.main(["ingest", "--landing", root, "--out", f"{scratch}/typed"], spark=spark) == 0
    people = {r.line_no for r in spark.read.parquet(f"{scratch}/typed/people").collect()}
    assert people == {2, 3, 9}
    rejects = {(r.file_name, r.line_no) for r in spark.read.parquet(f"{scratch}/typed/rejects").collect()}
    assert rejects == {(P, 4), (P, 7), (P, 8), (F_, 3), (F_, 4), (A, 9)}
    assert spark.read.parquet(f"{scratch}/typed/bad_access_times").count() == 4
    assert jobs.main(["strip-headers", "--landing", root, "--out", f"{scratch}/stripped"], spark=spark) == 0
    kept = spark.read.text(f"{scratch}/stripped").count()
    assert kept == len(LINES) - 4
