import gzip
import hashlib
import os

import pytest

from parcelflow.llm import warc

LONG = "<p>Ärger & Ünsinn</p>" * 9000


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: equal, missing, empty, short and very long ones, and odd addresses."""
    texts = [LONG, None, "", "x" * 99, "x" * 99, "y" * 100, "y" * 100, LONG, "y" * 100, "\r\n\r\nWARC/1.1\r\n" * 20, "é" * 50]
    urls = ["https://example.org/a b", None, "", "http://x/\r\nWARC-Type: request", "é", *["http://y/"] * 6]
    rows = [(20 - i, u, t, "clash", i) for i, (u, t) in enumerate(zip(urls, texts))] + [(None, "u", LONG, "clash", 1)]
    return spark.createDataFrame(rows, "id bigint, url string, html string, digest string, size int").repartition(3)


@pytest.mark.parametrize("share", [0.001, 0.9])
def test_archives_read_back(spark, pages, tmp_path, monkeypatch, share):
    monkeypatch.setattr(warc, "_LARGE_SHARE", share)
    warc.write_archives(pages, str(tmp_path / "a"))
    got = {r.id: r for r in warc.read_records(spark, str(tmp_path / "a")).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for row in rows:
        data = (row.html or "").encode()
        same = [r.id for r in rows if r.id is not None and (r.html or "").encode() == data]
        first = min(same) if len(data) >= 100 else row.id
        record = got[None if row.id is None else str(row.id)]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert record.refers_to == (None if first == row.id else str(first))
        assert record.record_type == ("response" if first == row.id else "revisit")


def test_chunks_carry_running_digests(spark, pages, tmp_path):
    warc.write_archives(pages, str(tmp_path / "a"))
    rows = warc.read_chunks(spark, str(tmp_path / "a"), chunk_bytes=1000).where("id = '13'").orderBy("chunk").collect()
    data = LONG.encode()
    assert b"".join(r.data for r in rows) == data and len(rows) == -(-len(data) // 1000)
    assert all(r.payload_digest == hashlib.sha256(data[: r.payload_bytes]).hexdigest() for r in rows)
    assert [r.is_last for r in rows] == [False] * (len(rows) - 1) + [True]


def test_a_changed_payload_is_noticed(spark, pages, tmp_path):
    """The archive is corrupted on purpose."""
    folder = tmp_path / "a"
    warc.write_archives(pages.where("id = 15"), str(folder))
    (name,) = [n for n in os.listdir(folder) if n.endswith(".gz")]
    data = gzip.decompress((folder / name).read_bytes())
    (folder / name).write_bytes(gzip.compress(data.replace(b"yyyy", b"yyzy")))
    with pytest.raises(Exception, match="stated digest"):
        warc.read_records(spark, str(folder)).collect()


def test_no_pages(spark, pages, tmp_path):
    warc.write_archives(pages.limit(0), str(tmp_path / "a"))
    assert warc.read_records(spark, str(tmp_path / "a")).collect() == []
