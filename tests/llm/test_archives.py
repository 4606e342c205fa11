"""Old archives converted and read back, with contents made up for the tests."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from boxset.llm import archives

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
LONG = b"the same long page, " * 9 + b"\r\n\r\nWARC/1.1\r\n"


def record(url, content, version=1, date=b"19970102030405", mime=b"text/html", length=None):
    more = b"200 abc - 12 old.arc " if version == 2 else b""
    size = str(len(content) if length is None else length).encode()
    return b" ".join([url, b"192.0.2.7", date, mime, more + size]) + b"\n" + content + b"\n"


def files():
    """Both versions, unpacked, packed as a whole and packed by record, with faults."""
    one = [record(b"filedesc://one.arc", V1, mime=b"text/plain"),
           record(b"http://a.example/with space", HTTP + LONG, date=b"19990101000000"),
           record(b"dns:a.example", b"a.example 60 IN A 192.0.2.7", mime=b"text/dns"),
           b"this line is no header\n",
           record(b"http://a.example/empty", b""),
           record(b"http://a.example/small", HTTP + b"small")]
    two = [record(b"filedesc://two.arc", V2, 2, mime=b"text/plain"),
           record(b"http://b.example/", HTTP + LONG, 2, date=b"19980101000000"),
           record(b"http://b.example/small", HTTP + b"small", 2, date=b"1998"),
           record("http://b.example/é".encode(), HTTP + bytes(range(256)), 2, b"19989999000000", b"a b; c")]
    three = [record(b"filedesc://three.arc", V1, mime=b"text/plain"),
             record(b"http://c.example/", HTTP + LONG, date=b"19980101000000"),
             record(b"http://c.example/cut", HTTP + b"only a part", length=900)]
    return {"one.arc": b"".join(one), "two.arc.gz": b"".join(map(gzip.compress, two)),
            "deeper/three.arc.gz": gzip.compress(b"".join(three)), "none.arc": b"", "torn.arc.gz": gzip.compress(V1)[:20]}


def converted(spark, tmp_path, **options):
    (tmp_path / "arc" / "deeper").mkdir(parents=True)
    for name, data in files().items():
        (tmp_path / "arc" / name).write_bytes(data)
    out = str(tmp_path / "warc")
    written = archives.convert_arc(spark, str(tmp_path / "arc"), out, **options).collect()
    return written, {r["url"] or r["record_id"]: r for r in archives.read_warc(spark, out).collect()}


def test_archives_convert_and_read_back(spark, tmp_path):
    written, rows = converted(spark, tmp_path)
    assert sorted(r["records"] for r in written) == [3, 4, 5]
    assert sum(r["record_type"] == "warcinfo" for r in rows.values()) == 3
    assert len({r["record_id"] for r in rows.values()}) == 12
    first = rows["http://b.example/"]
    assert (first["record_type"], bytes(first["payload"]), first["date"]) == ("response", LONG, "1998-01-01T00:00:00Z")
    for url in ("http://a.example/with space", "http://c.example/"):
        again = rows[url]
        assert again["record_type"] == "revisit" and again["payload"] is None
        assert (again["refers_to"], again["refers_to_url"]) == (first["record_id"], "http://b.example/")
        assert (again["payload_bytes"], again["payload_digest"]) == (len(LONG), hashlib.sha256(LONG).hexdigest())
    assert rows["dns:a.example"]["record_type"] == "resource"
    assert rows["http://a.example/empty"]["payload_bytes"] == 0
    assert rows["http://a.example/small"]["record_type"] == rows["http://b.example/small"]["record_type"] == "response"
    odd = rows["http://b.example/é"]
    assert bytes(odd["payload"]) == bytes(range(256))
    assert odd["date"] == "1997-01-02T03:04:05Z"  # an impossible time gives way to the file's own
    assert bytes(rows["http://c.example/cut"]["payload"]) == b"only a part\n"


def test_order_chooses_the_response(spark, tmp_path):
    _, rows = converted(spark, tmp_path, order=F.col("url"))
    assert rows["http://a.example/with space"]["record_type"] == "response"
    assert rows["http://b.example/"]["record_type"] == "revisit"


def test_no_archives(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect() == []
