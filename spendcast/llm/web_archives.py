"""Convert legacy ARC web archives to WARC, and read WARC archives.

An archive is a row of (name, content), as Spark's binary file reader gives
it. ARC records are found by their header lines, whose fields depend on the
version that the archive declares, and by their declared lengths. The WARC
records get identifiers, timestamps, types and digests that ARC lacks; a
payload that the archives hold already is written as a revisit.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of an ARC record's header line by version of the archive.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, url string, ip string, date string, block binary, payload_digest string, problem string"
#: Start of a header line: URL, address and a date of 14 digits, after a line break.
HEADER = re.compile(rb"\n(?=\S+ \S+ \d{14} [^\n]* \d+\n)")
ARCHIVE_BYTES = 8 << 20
CHUNK_BYTES = 1 << 16


def payload_of(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with its blank line, and payload of a response block; all is payload without an HTTP header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_arc(content: bytes, skip_damage: bool = False) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of each record after the version record of one ARC archive.

    The version record's own header line has the fields of either version. A
    header line with the wrong number of fields or a length that passes the
    end of the archive raises an error that names the offset; to skip such
    damage gives empty fields for it, and goes on at the next header line.
    """
    try:
        data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    except (EOFError, OSError, zlib.error):
        if not skip_damage:
            raise
        yield 0, {}, b""
        return
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)]
        if not line.strip():
            at += len(line) + 1
            continue
        first = at == 0 and line.startswith(b"filedesc://")
        values = line.decode("utf-8", "replace").split(" ")
        names = ARC_FIELDS[b"2"] if first and len(values) > len(ARC_FIELDS[b"1"]) else ARC_FIELDS[b"1"] if first else fields
        if len(values) != len(names) or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(data):
            if not skip_damage:
                raise ValueError(f"no ARC record at offset {at}")
            yield at, {}, b""
            following = HEADER.search(data, at + 1)
            at = following.end() if following else len(data)
            continue
        block = data[end + 1 : end + 1 + int(values[-1])]
        if first:
            fields = ARC_FIELDS.get(block.split(b" ", 1)[0], names)
        else:
            yield at, dict(zip(names, values, strict=True)), block
        at = end + 1 + len(block)


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC archives with what WARC needs: record_id, url, ip, date, block and payload_digest.

    Identifiers follow from the archive's name and the record's offset, so a
    repeated run gives the same ones. Archives with null content have no records.
    A damaged stretch of an archive is one row, with ``problem`` set and no
    block; the records after it are read like any others.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["name"], pdf["content"], strict=True):
                rows = []
                for offset, fields, block in read_arc(content or b"", skip_damage=True):
                    if not fields:
                        rows.append((None,) * 6 + (f"no ARC record in {name} at offset {offset}",))
                        continue
                    d = fields["date"]
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}>"
                    rows.append((record_id, fields["url"], fields["ip"], date, block, digest(payload_of(block)[1]), None))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return archives.select("name", "content").mapInPandas(read, RECORD)


def mark_revisits(records: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add refers_to: the record in ``firsts`` (payload_digest, first_id) with the same payload, null for that record itself."""
    joined = records.join(firsts, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))).drop("first_id")


def first_records(digests: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """(payload_digest, first_id): of records that share a payload of at least ``least_bytes``, the one with the smallest ``order``.

    ``digests`` holds record_id, payload_digest and payload_bytes; payloads that occur once are left out.
    """
    shared = digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    return shared.agg(F.min(F.struct(order.alias("order"), "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1").select("payload_digest", F.col("first.record_id").alias("first_id"))


def warc_record(record_id: str, url: str, ip: str, date: str, block: bytes, payload_digest: str, refers_to: str | None) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header and the length of the payload it leaves out."""
    head, payload = payload_of(block)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
    }
    if refers_to:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": refers_to, "Payload-Length": str(len(payload))}
        block = head
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def warc_archives(records: DataFrame) -> DataFrame:
    """(name, content) of WARC archives of about ARCHIVE_BYTES each that hold all ``records`` with refers_to.

    Rows without a block, which stand for damage, are left out.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0

        def archive() -> pd.DataFrame:
            content = b"".join(parts)
            return pd.DataFrame({"name": [f"{hashlib.sha1(content).hexdigest()}.warc.gz"], "content": [content]})

        for pdf in batches:
            for row in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
                parts.append(warc_record(*row))
                size += len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    parts, size = [], 0
        if parts:
            yield archive()

    columns = ["record_id", "url", "ip", "date", "block", "payload_digest", "refers_to"]
    return records.where("block is not null").select(*columns).mapInPandas(write, "name string, content binary")


def _members(content: bytes) -> Iterator[bytes]:
    """The records of a WARC archive, each of which is compressed on its own."""
    rest = memoryview(content)
    while rest:
        member, parts = zlib.decompressobj(31), []
        while rest and not member.eof:
            parts.append(member.decompress(rest[:CHUNK_BYTES]))
            rest = rest[min(CHUNK_BYTES, len(rest)) - len(member.unused_data) :]
        yield b"".join(parts)


def read_warc(archives: DataFrame) -> DataFrame:
    """The records of WARC archives: record_id, record_type, url, refers_to, http_header, payload_bytes and payload_digest.

    The payload's size and digest are measured where the record holds the
    payload, and taken from the record's header for revisits.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                rows = []
                for record in _members(content):
                    header, _, rest = record.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in header.decode("utf-8", "replace").split("\r\n")[1:])
                    head, payload = payload_of(rest[: int(fields["Content-Length"])])
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(fields["Payload-Length"]) if revisit else len(payload)
                    of = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload)
                    rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields.get("WARC-Refers-To"), head.decode("latin-1"), size, of))
                yield pd.DataFrame(rows, columns=["record_id", "record_type", "url", "refers_to", "http_header", "payload_bytes", "payload_digest"])

    schema = "record_id string, record_type string, url string, refers_to string, http_header string, payload_bytes long, payload_digest string"
    return archives.select("content").mapInPandas(read, schema)


def http_field(header: Column, name: str) -> Column:
    """Value of a field of an HTTP header, null if it has none."""
    return F.nullif(F.regexp_extract(header, rf"(?i)(?:^|\n){name}: *([^\r\n]*)", 1), F.lit(""))
