import hashlib
import io

import pytest

from quillspark.llm import warc

DATE = "2024-01-01T00:00:00Z"


def sha(text):
    return hashlib.sha1(text.encode()).hexdigest()


def test_pages_come_back(spark):
    long, other = "é" * 600, "x\r\n\r\nWARC/1.1\r\n" * 100
    pages = {1: long, 2: long, 9: long, 3: "short", 4: "short", 5: None, 6: "", 7: other}
    rows = [(i, f"http://a/{i}\r\nb", html, "x") for i, html in pages.items()]
    table = spark.createDataFrame(rows + [rows[-1], (None, None, long, "x")],
                                  "page_id long, url string, html string, digest string")
    read = warc.read_archives(warc.write_archives(table.repartition(3), DATE)).collect()
    got = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read}
    assert len(read) == len(rows) + 2
    want = {(f"urn:page:{i}", "revisit" if i in (1, 2) else "response",
             "urn:page:9" if i in (1, 2) else None, len((html or "").encode()), sha(html or ""))
            for i, html in pages.items()}
    assert got == want | {("urn:page:", "revisit", "urn:page:9", 1200, sha(long))}
    assert all(r.verified and r.payload.decode() == (pages[int(r.record_id[9:])] or "")
               for r in read if r.record_type == "response")
    assert warc.read_archives(warc.write_archives(table.limit(0), DATE)).count() == 0


def test_damage_is_found():
    # Made-up records, one with a wrong digest and one cut short.
    good = warc.record("a", "u", DATE, b"text", hashlib.sha1(b"text").hexdigest(), None)
    wrong = warc.record("a", "u", DATE, b"text", hashlib.sha1(b"").hexdigest(), None)
    found = [warc.read_record(m)[6] for m in warc.members(io.BytesIO(good + wrong))]
    assert found == [True, False]
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(good + good[:-12])))
