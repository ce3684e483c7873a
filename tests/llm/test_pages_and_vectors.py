"""URL rules, archives and vector search against plain statements of their rules."""

import gzip
import hashlib
import io
import re

import numpy as np

from rivulet.llm import archives, url_rules


def test_url_rules(spark):
    urls = {
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/porn": ("x.com", "/fr/porn", "com/fr/", "allow"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
        "http://freedom.net/winter": ("freedom.net", "/winter", None, "allow"),
        "http://x.org?q": ("x.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(rows).collect()}
    assert got == dict(enumerate(urls.values()))


def test_both_arc_versions_are_read():
    content = b"HTTP/1.1 200 OK\r\n\r\nbody\n\nwith WARC/1.0 lines"
    for version in (1, 2):
        data = archives.arc_version_block(version) + b"\n" + archives.arc_record("http://a b/", content, version) + b"\n"
        (record,) = archives.read_arc(io.BytesIO(data))
        assert record.content == content and record.fields["URL"] == "http://a%20b/"


def test_archives_round_trip(spark, tmp_path):
    big = "é\r\n\r\n" * 400
    pages = [(1, "http://a/", big), (2, None, big), (3, "x y", "small"), (4, "", "small"), (5, "u", None), (None, "n", big)]
    arc, warc = str(tmp_path / "arc"), str(tmp_path / "warc")
    archives.write_arc(spark.createDataFrame(pages, "page_id long, url string, html string"), arc)
    archives.convert_archives(spark, arc, warc)
    got = {r.page_id: r for r in archives.read_archives(spark, warc).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2}
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got.values())
    files = [gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.gz")]
    assert sum(f.count(b"WARC-Type: revisit") for f in files) == 2
