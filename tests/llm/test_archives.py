import gzip
from hashlib import sha256

import pytest

from reviewlens.llm import archives

# All records below are made up for these tests.
V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
PAGE = b"<p>\xff\x00 not UTF-8\r\n\r\nhttp://trap/ 1.2.3.4 20010101000000 text/html 5\nWARC/1.1\r\n</p>\n\n" * 3


def record(version, url, date, kind, block, length=None):
    middle = b"" if version == 1 else b"200 abc - 17 file.arc "
    return b"%s 1.2.3.4 %s %s %s%d\n%s\n" % (url, date, kind, middle, len(block) if length is None else length, block)


def archive(path, version, *records):
    first = record(version, b"filedesc://" + path.name.encode(), b"20010101000000", b"text/plain", V1 if version == 1 else V2)
    path.write_bytes(b"".join(gzip.compress(r) for r in (first, *records)))


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arc").mkdir()
    archive(
        tmp_path / "arc" / "old.arc.gz", 1,
        record(1, b"http://a/ with space", b"20010102030405", b"text/html", HTTP + PAGE),
        record(1, b"dns:a", b"20010102030406", b"text/dns", b"a. 1.2.3.4"),
        record(1, b"http://b/", b"20010102030407", b"text/html", HTTP + b"short"),
        b"what a broken crawler left\nbehind\n",
        record(1, b"http://c/", b"20010102030408", b"text/html", HTTP + b"short"))
    archive(
        tmp_path / "arc" / "new.arc.gz", 2,
        record(2, b"http://d/", b"20000101000000", b"text/html", HTTP + PAGE),
        record(2, b"http://e/", b"20000101000000", b"text/html", HTTP + PAGE),
        record(2, b"http://f/", b"20020101000000", b"text/html", HTTP),
        record(2, b"http://g/", b"20020101000001", b"text/html", HTTP + b"cut", length=900))
    return tmp_path


def test_reads_both_versions_by_declared_lengths(spark, folder):
    got = {r.url: r for r in archives.read_arc(spark, f"{folder}/arc").collect()}
    assert {u: (r.type, r.date, r.payload) for u, r in got.items() if r.type != "warcinfo"} == {
        "http://a/ with space": ("response", "2001-01-02T03:04:05Z", PAGE), "dns:a": ("resource", "2001-01-02T03:04:06Z", b"a. 1.2.3.4"),
        "http://b/": ("response", "2001-01-02T03:04:07Z", b"short"), "http://c/": ("response", "2001-01-02T03:04:08Z", b"short"),
        None: ("metadata", None, b"what a broken crawler left\nbehind\n"),
        "http://d/": ("response", "2000-01-01T00:00:00Z", PAGE), "http://e/": ("response", "2000-01-01T00:00:00Z", PAGE),
        "http://f/": ("response", "2002-01-01T00:00:00Z", b""), "http://g/": ("response", "2002-01-01T00:00:01Z", b"cut\n")}
    assert [u for u, r in got.items() if r.truncated and u] == ["http://g/"]
    assert len({r.record_id for r in got.values()}) == len(got) == 11


def test_converted_archives_read_back(spark, folder):
    archives.convert(spark, f"{folder}/arc", f"{folder}/warc")
    got = {r.url: r for r in archives.read_warc(spark, f"{folder}/warc").where("type <> 'warcinfo'").collect()}
    first = got["http://d/"]
    assert (first.type, first.payload, first.payload_digest, first.intact) == ("response", PAGE, sha256(PAGE).hexdigest(), True)
    for again in ("http://a/ with space", "http://e/"):
        r = got[again]
        assert (r.type, r.refers_to, r.refers_to_url, r.refers_to_date) == ("revisit", first.record_id, "http://d/", first.date)
        assert (r.payload, r.payload_digest, r.payload_bytes) == (None, first.payload_digest, len(PAGE))
    assert (got["http://b/"].type, got["http://c/"].type, got["http://c/"].payload) == ("response", "response", b"short")
    assert got[None].payload == b"what a broken crawler left\nbehind\n" and len(got) == 9
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (folder / "warc").glob("*.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == 11


def test_long_records_come_in_many_pieces(spark, tmp_path):
    pages = [bytes([65 + i]) * 70 + b"\n" for i in range(3)]
    archive(tmp_path / "x.arc.gz", 1, *(record(1, b"http://%d/" % i, b"20010101000000", b"text/html", HTTP + p * 40000) for i, p in enumerate(pages)))
    got = archives.read_arc(spark, str(tmp_path)).where("type = 'response'").collect()
    assert {r.url: r.payload_digest for r in got} == {f"http://{i}/": sha256(p * 40000).hexdigest() for i, p in enumerate(pages)}


def test_empty_archives(spark, tmp_path):
    (tmp_path / "x.arc.gz").write_bytes(gzip.compress(b""))
    archives.convert(spark, str(tmp_path), f"{tmp_path}/warc")
    assert archives.read_warc(spark, f"{tmp_path}/warc").count() == 0
