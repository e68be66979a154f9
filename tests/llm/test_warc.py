"""Archives written by Spark, read back, and read by a plain gzip reader."""

from __future__ import annotations

import glob
import gzip
import hashlib
import io

import pytest

from starmart.llm import warc

PAGES = "page_id long, url string, html string, payload string"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Made-up pages: copies large and small, missing and empty ones, a very long one, odd addresses."""
    folder = str(tmp_path_factory.mktemp("archives") / "all")
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 100
    rows = [(n, f"http://x.test/{n}", page, "") for n in range(40)]
    rows += [(50, "http://x.test/a\r\nb c", "small", ""), (51, None, "small", None), (52, "u", None, ""), (53, "u", "", "")]
    rows += [(54, "u", "long text \n" * 400_000, ""), (None, "u", page, ""), (39, "again", page, ""), (60, "", "x" * 999, "")]
    rows += [(61, "", "x" * 999, ""), (62, "", "y" * 1000, ""), (63, "", "y" * 1000, "")]
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(5), folder)
    return rows, folder, warc.read_archives(spark, folder).collect()


def test_every_page_comes_back(archived):
    rows, _, records = archived
    assert len(records) == len(rows) and all(r.intact for r in records)
    payloads = {r.record_id: r.payload for r in records if r.record_type == "response"}
    by_id = {r.record_id: r for r in records}
    for page_id, url, html, _ in rows:
        if page_id is None:
            continue
        record, payload = by_id[f"urn:page:{page_id}"], (html or "").encode()
        revisit = page_id < 39 or page_id == 62
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("urn:page:63" if page_id == 62 else "urn:page:39" if revisit else None)
        assert payloads[record.refers_to or record.record_id] == payload
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_one_gzip_member_per_record(archived):
    _, folder, records = archived
    assert not glob.glob(f"{folder}/*{warc.OPEN}")
    for path in glob.glob(f"{folder}/*.warc.gz"):
        data = open(path, "rb").read()
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
        starts = sorted(r.position for r in records if r.archive == path)
        for start, stop in zip(starts, [*starts[1:], len(data)]):
            assert gzip.decompress(data[start:stop]).count(b"WARC-Record-ID") == 1


def test_damage_is_noticed():
    record = {"record_id": "urn:x", "target_uri": "u", "refers_to": None, "payload_bytes": 4, "payload": b"abcd"}
    record["payload_digest"] = hashlib.sha1(b"abcd").hexdigest()
    plain = gzip.decompress(warc.encoded_record(record, "2024-01-01T00:00:00Z"))
    archive = gzip.compress(plain) + gzip.compress(plain.replace(b"abcd", b"abxd"))
    assert [r["intact"] for r in warc.read_records(io.BytesIO(archive), "a")] == [True, False]
    for broken in (archive[:-20], gzip.compress(plain[:-9]), gzip.compress(plain[:-4] + b"more\r\n\r\n"), gzip.compress(b"x\r\n\r\n")):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(broken), "a"))


def test_no_pages_give_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
