"""Convert ARC archives, the legacy format of web crawls, to WARC, and read WARC files.

An ARC archive starts with a version block; then each record has a header
line, whose fields depend on the version, and as many bytes as it declares.
A WARC record needs more than that: an identifier, a date with zone, a type
and a digest, which are derived from the record, so that converting an
archive twice gives the same records.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import join_measured, saved

#: Fields of a record's header line by version; the URL comes first and may hold blanks.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD = "url string, ip string, date string, mime string, head binary, payload binary, truncated boolean"
VERSION, BREAK = "WARC/1.1\r\n", "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def unpacked(archive: bytes) -> bytes:
    """The bytes of an archive that may be gzipped, as a whole or record by record; damaged ones end where the damage begins."""
    if archive[:2] != b"\x1f\x8b":
        return archive
    parts, packed = [], gzip.GzipFile(fileobj=io.BytesIO(archive))
    try:
        while part := packed.read1(1 << 20):
            parts.append(part)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        pass
    return b"".join(parts)


def arc_records(archive: bytes) -> Iterator[dict]:
    """Records of one archive; the version block itself is the first, with an URL of ``filedesc:``.

    A record cut off by the archive's end is marked truncated, and bytes that
    are no header line with a length end the archive there.
    """
    version, at = b"1", 0
    while at < len(archive):
        if archive[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = archive.find(b"\n", at)
        line = archive[at:end if end >= 0 else len(archive)].rstrip(b"\r")
        # The version block's own line has the fields of version 1 whatever follows.
        names = ARC_FIELDS[b"1" if line.startswith(b"filedesc:") else version]
        fields = dict(zip(names, line.rsplit(b" ", len(names) - 1)))
        if end < 0 or not fields.get("length", b"").isdigit():
            return
        body = archive[end + 1:end + 1 + int(fields["length"])]
        if fields["url"].startswith(b"filedesc:"):
            version = b"2" if body[:1] == b"2" else b"1"
        head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        yield {k: fields[k].decode("utf-8", "replace") for k in ("url", "ip", "date", "mime")} | {
            "head": head + gap, "payload": payload, "truncated": len(body) < int(fields["length"])}
        at = end + 1 + int(fields["length"])


def read_arc(archives: DataFrame) -> DataFrame:
    """All records of ``archives``, a table with one archive in each ``content`` (as the binaryFile reader gives).

    Archives may be gzipped, as they usually are. Null and empty ones have no records.
    """
    types = [("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("mime", pa.string()),
             ("head", pa.binary()), ("payload", pa.binary()), ("truncated", pa.bool_())]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for archive in b["content"]:
                rows, size = [], 0
                for r in arc_records(unpacked(archive.as_py() or b"")):
                    rows.append(r)
                    size += len(r["payload"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(types))
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    return archives.select("content").mapInArrow(parse, RECORD)


def with_identity(records: DataFrame) -> DataFrame:
    """Add the ``id``, ``digest`` and ``type`` that WARC wants to ARC ``records``; other columns stay."""
    h = F.md5(F.concat_ws(" ", "url", "date", F.md5("head"), F.sha1("payload")))
    uuid = F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    kind = F.when(F.col("url").startswith("filedesc:"), "warcinfo").when(F.length("head") > 0, "response").otherwise("resource")
    return records.withColumns({"id": F.concat(F.lit("urn:uuid:"), uuid), "digest": F.sha1("payload"), "type": kind})


def with_revisits(records: DataFrame, latest: str, least_bytes: int = 1000) -> DataFrame:
    """Of responses with equal payloads of ``least_bytes`` or more, all but that with the largest ``latest`` become revisits.

    ``refers_to`` is the id of the record that keeps the payload, else null.
    ``records`` is used twice: give a written table.
    """
    large = (F.col("type") == "response") & (F.length("payload") >= least_bytes)
    first = (records.where(large).groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(latest, "id")).alias("kept"))
             .where("n > 1").select("digest", F.col("kept.id").alias("kept")))
    joined = join_measured(records, saved(first, "revisits"), "digest", "left", rows=300_000)
    again = large & F.col("kept").isNotNull() & (F.col("kept") != F.col("id"))
    return joined.withColumns({"refers_to": F.when(again, F.col("kept")), "type": F.when(again, "revisit").otherwise(F.col("type"))}) \
        .drop("kept")


def warc_text(r: DataFrame) -> Column:
    """One WARC record (without the blank lines behind it) for each row; revisits keep only the HTTP head."""
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    date = F.rpad(F.regexp_extract("date", r"^[0-9]{4,14}", 0), 14, "00000101000000")
    date = F.regexp_replace(date, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    # A payload with the bytes between two records in it would be cut there, so it goes in base64.
    unsafe = F.contains(r["payload"], F.lit(BREAK + VERSION).cast("binary"))
    payload = F.when(r["type"] == "revisit", F.lit("").cast("binary")).when(unsafe, F.base64("payload").cast("binary")).otherwise(r["payload"])
    head = F.concat(
        F.lit(VERSION), field("WARC-Type", r["type"]), field("WARC-Record-ID", F.concat(F.lit("<"), r["id"], F.lit(">"))),
        field("WARC-Date", date), field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), field("WARC-IP-Address", r["ip"]),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), r["digest"])),
        field("WARC-Profile", F.when(r["type"] == "revisit", REVISIT)),
        field("WARC-Refers-To", F.concat(F.lit("<"), r["refers_to"], F.lit(">"))),
        field("WARC-Truncated", F.when(r["truncated"], "length")),
        field("X-Payload-Encoding", F.when(unsafe & (r["type"] != "revisit"), "base64")),
        field("Content-Type", F.when(r["type"] == "warcinfo", "application/warc-fields")
              .when(r["type"] == "resource", r["mime"]).otherwise("application/http; msgtype=response")),
        F.lit("Content-Length: "), (F.length("head") + F.length(payload)).cast("string"), F.lit(BREAK))
    return F.concat(head.cast("binary"), r["head"], payload).cast("string")


def write_warc(records: DataFrame, path: str, per_file: int = 50_000) -> None:
    """Write ``records`` as gzipped WARC files of at most ``per_file`` records into the new folder ``path``."""
    (records.select(warc_text(records).alias("value")).write.option("lineSep", BREAK).option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in ``path``: ``type, id, url, refers_to, digest, head, payload``."""
    raw = spark.read.option("lineSep", BREAK + VERSION).text(path)
    fields = F.regexp_replace(F.substring_index("value", BREAK, 1), "^" + VERSION, "")
    r = raw.select(fields.alias("fields"), F.col("value").cast("binary").alias("record"),
                   F.octet_length(F.substring_index("value", BREAK, 1)).alias("skip"))
    field = lambda name: F.nullif(F.regexp_extract("fields", rf"(?im)^{name}: *<?([^\r\n]*?)>?\r?$", 1), F.lit(""))
    r = r.withColumn("block", F.substring("record", F.col("skip") + len(BREAK) + 1, field("Content-Length").cast("int")))
    is_http = field("Content-Type").startswith("application/http")
    cut = F.when(is_http, F.octet_length(F.substring_index(F.col("block").cast("string"), BREAK, 1)) + len(BREAK)).otherwise(0)
    r = r.select(field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("id"), field("WARC-Target-URI").alias("url"),
                 field("WARC-Refers-To").alias("refers_to"), F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
                 field("X-Payload-Encoding").alias("encoding"), "block", cut.alias("cut"))
    payload = F.substring("block", F.col("cut") + 1, F.greatest(F.length("block") - F.col("cut"), F.lit(0)))
    return r.select("type", "id", "url", "refers_to", "digest", F.substring("block", F.lit(1), F.col("cut")).alias("head"),
                    F.when(F.col("encoding") == "base64", F.unbase64(payload.cast("string"))).otherwise(payload).alias("payload"))


def archive_digest(records: DataFrame, page_header: str = "X-Page-Id") -> DataFrame:
    """Per response or revisit, the page it is of and its full payload's size and digest, found by what it refers to.

    The page's number stands in the HTTP header ``page_header``.
    """
    page = F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{page_header}: *(-?[0-9]+)", 1)
    r = records.where("type in ('response', 'revisit')").select(
        F.nullif(page, F.lit("")).cast("bigint").alias("page_id"), "type", "id", "refers_to",
        F.length("payload").cast("bigint").alias("bytes"), F.sha1("payload").alias("sha1"))
    kept = r.where("type = 'response'").select(F.col("id").alias("refers_to"), F.col("page_id").alias("kept_page"),
                                               F.col("bytes").alias("kept_bytes"), F.col("sha1").alias("kept_sha1"))
    again = F.col("type") == "revisit"
    return r.join(kept, "refers_to", "left").select(
        "page_id", F.when(again, F.col("kept_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(again, F.col("kept_sha1")).otherwise(F.col("sha1")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("kept_page").alias("refers_to"))
