"""ARC archives of both versions read, converted and read back."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from spendcast.llm import web_archives

ABOUT_1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
ABOUT_2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def archive(about: bytes, extra: str, payloads: list[bytes]) -> bytes:
    """An ARC archive made up for the test, a record per payload."""
    out = f"filedesc://a.arc 0.0.0.0 20240101000000 text/plain {extra}{len(about)}\n".encode() + about
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % i + payload
        out += f"\nhttp://example.com/{i} 192.0.2.1 20240203040506 text/html {extra}{len(block)}\n".encode() + block
    return out


def test_conversion_keeps_payloads_and_marks_repeats(spark):
    payloads = [b"<p>one</p>\r\n\r\nhttp://x 1 2 3 4\n", b"", "<p>drei \u00fc</p>".encode(), b"<p>one</p>\r\n\r\nhttp://x 1 2 3 4\n"]
    archives = spark.createDataFrame([("a", archive(ABOUT_1, "", payloads)), ("b", gzip.compress(archive(ABOUT_2, "200 - - 0 a.arc ", payloads))), ("c", None)], "name string, content binary")
    records = web_archives.arc_records(archives)
    assert records.count() == 8
    sizes = records.select("record_id", "payload_digest", "url", F.lit(1).alias("payload_bytes"))
    firsts = web_archives.first_records(sizes, F.col("url"))
    back = web_archives.read_warc(web_archives.warc_archives(web_archives.mark_revisits(records, firsts))).toPandas()
    assert sorted(back["payload_bytes"]) == sorted(len(p) for p in payloads * 2)
    assert set(back["payload_digest"]) == {web_archives.digest(p) for p in payloads}
    assert back["record_type"].value_counts().to_dict() == {"revisit": 5, "response": 3}
    responses = back[back["record_type"] == "response"].set_index("record_id")
    revisits = back[back["record_type"] == "revisit"]
    assert (responses.loc[revisits["refers_to"], "payload_digest"].to_numpy() == revisits["payload_digest"].to_numpy()).all()


def test_damage_is_reported_and_the_other_records_convert(spark):
    whole = archive(ABOUT_2, "200 - - 0 a.arc ", [b"first", b"second", b"third"])
    damaged = whole.replace(b"http://example.com/1 192.0.2.1", b"http://example.com/1 and more 192.0.2.1")
    archives = spark.createDataFrame([("a", damaged), ("b", whole), ("c", gzip.compress(whole)[:-20])], "name string, content binary")
    records = web_archives.arc_records(archives)
    assert sorted(r["problem"] for r in records.where("problem is not null").collect()) == [
        f"no ARC record in a at offset {damaged.index(b'http://example.com/1')}", "no ARC record in c at offset 0"]
    written = web_archives.warc_archives(records.withColumn("refers_to", F.lit(None).cast("string")))
    assert sorted(r["url"][-1] for r in web_archives.read_warc(written).collect()) == ["0", "0", "1", "2", "2"]


def test_the_first_line_may_have_the_fields_of_either_version():
    line = b"filedesc://x.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 x.arc %d\n" % len(ABOUT_2)
    record = b"\nhttp://a.example/ 192.0.2.1 19960923142103 text/html 200 - - 0 x.arc 2\nhi"
    assert [(r[1]["url"], r[2]) for r in web_archives.read_arc(line + ABOUT_2 + record)] == [("http://a.example/", b"hi")]


def test_a_damaged_archive_names_the_offset():
    good = archive(ABOUT_1, "", [b"x"])
    with pytest.raises(ValueError, match="offset"):
        list(web_archives.read_arc(good[:-3]))
