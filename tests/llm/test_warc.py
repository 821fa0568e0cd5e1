"""Web archives: round trips, and reading at every cut of a file."""

import base64
import gzip
import hashlib
import random

from memberflow.llm.warc import list_archives, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, latest long, record string"


def made_up_pages():
    r = random.Random(4)
    texts = ["", None, "<p>é\r\n\r\nWARC/1.1</p>", "".join(chr(r.randrange(32, 0x2000)) for _ in range(300_000)), "same", "same", "same", None]
    texts += ["x" * r.randrange(50) for _ in range(80)]
    return [(i, None if i == 3 else f"http://a.example/{i} \r\nX: y", t, 5, "x") for i, t in enumerate(texts, start=-4)]


def digest(text):
    return "sha1:" + base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_survive_a_round_trip(spark, tmp_path):
    pages = made_up_pages()
    for least in (0, 5):
        files = write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), f"{tmp_path}/{least}", least)
        latest = {}
        for page_id, _, text, *_ in pages:
            latest[text or ""] = page_id
        want = {}
        for page_id, _, text, *_ in pages:
            last = latest[text or ""] if len((text or "").encode()) >= least else page_id
            want[f"<urn:page:{page_id}>"] = ("response", None, (text or "").encode()) if last == page_id else ("revisit", f"<urn:page:{last}>", None)
        for size in (9_973, 1 << 30):  # ranges shorter than a record, and one for each file
            got = read_archives(files, size).collect()
            assert len(got) == len(pages)
            assert {r.record_id: (r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload != b"" else b"") for r in got} == want
            assert {(r.record_id, r.payload_digest, r.payload_bytes) for r in got} == {
                (f"<urn:page:{i}>", digest(t), len((t or "").encode())) for i, _, t, *_ in pages}
            assert all("\n" not in (r.target_uri or "") for r in got)


def test_files_of_others_and_damaged_ones(spark, tmp_path):
    """Other gzip members, bytes between members and a cut end are passed over."""
    record = lambda n: gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % n)
    data = record(1) + gzip.compress(b"no record") + b"\x1f\x8b\x08junk" + record(2) + record(3) + record(4)[:-20]
    (tmp_path / "some.warc.gz").write_bytes(data)
    (tmp_path / "none.warc.gz").write_bytes(b"")
    for size in (10, 100, 10_000):
        got = read_archives(list_archives(spark, f"{tmp_path}/*.warc.gz"), size).collect()
        assert sorted((r.record_id, r.record_type, bytes(r.payload)) for r in got) == [(f"<urn:{i}>", "resource", b"abc") for i in (1, 2, 3)]


def test_odd_rows(spark, tmp_path):
    rows = [(None, None, "a", None, None), (None, "u", "a", None, None), (1, "u", "a", 9, "x"), (1, "u", "a", 9, "x"), (0, "u", "a", 9, "x")]
    got = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/odd")).collect()
    assert sorted((r.record_id, r.record_type, r.refers_to or "") for r in got) == sorted(
        [("<urn:page:>", "revisit", "<urn:page:1>")] * 2 + [("<urn:page:1>", "response", "")] * 2 + [("<urn:page:0>", "revisit", "<urn:page:1>")])
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/empty")).count() == 0
