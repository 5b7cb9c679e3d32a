"""Web archives: round trips and damaged archives, on pages made up for the tests."""

import io
import struct
import uuid
from hashlib import sha256

import pytest
import zstandard as zstd

from cohortframe.llm import warc
from cohortframe.session import run_folder

SCHEMA = "page_id long, url string, html string, id string, digest string"  # "id" and "digest" clash with names that the writer uses itself


def made_up():
    """Invented pages: copies, short copies, null and empty ones, a long one, a url with a line break."""
    copy, short = "<p>copied page</p>" * 20, "<p>short</p>"
    pages = [(i, f"http://example.com/{i}", copy if i % 3 == 0 else f"<html><body>page {i} {'text ' * (i % 50)}</body></html>") for i in range(5, 300)]
    pages += [(400, None, short), (401, "http://a.example/\r\nWARC-Type: resource", short), (402, "", None), (403, "é", "")]
    pages += [(404, "x", "中\r\n\r\n" * 300_000), (-5, "x", "negative id " * 20), (None, "x", "no id"), (6, "http://example.com/6", copy)]
    return [(i, url, html, "x", "y") for i, url, html in pages]


@pytest.mark.parametrize("archive_bytes", [1 << 30, 5000])
def test_round_trip(spark, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    folder = run_folder(spark, "archives_test")
    warc.write_archives(spark.createDataFrame(made_up(), SCHEMA), folder, "2024-05-06T07:08:09Z")
    expected, copies = [], "<p>copied page</p>" * 20
    for i, url, html, *_ in made_up():
        payload = (html or "").encode()
        revisit = html == copies and i != 6
        url = None if url is None else url.replace("\r\n", "%0D%0A")
        expected.append((str(i), url, "revisit" if revisit else "response", len(payload), sha256(payload).hexdigest(), 6 if revisit else None, None if revisit else payload))
    found = [(str(r[0]), *r[1:6], None if r.payload is None else bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    folder = run_folder(spark, "archives_test")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder, "2024-05-06T07:08:09Z")
    assert warc.read_archives(spark, folder).collect() == []


def archive(records, dictionary=b"", packed=False):
    content = zstd.compress(dictionary) if packed else dictionary
    lead = struct.pack("<II", warc.DICTIONARY_FRAME, len(content)) + content if dictionary else b""
    encoder = zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(dictionary) if dictionary else None)
    return lead + b"".join(encoder.compress(r) for r in records)


@pytest.mark.parametrize("kind", ["none", "plain", "compressed"])
def test_dictionary_frame(kind):
    samples = [f"<html><title>{uuid.UUID(int=i * 7**40 % 2**128)}</title><body class='main'>text {i}</body></html>".encode() for i in range(2000)]
    dictionary = b"" if kind == "none" else zstd.train_dictionary(4096, samples).as_bytes()
    records = [*samples[:50], b"long " * 100_000, b""]
    assert list(warc.frames(io.BytesIO(archive(records, dictionary, kind == "compressed")))) == records


def test_damaged_archives():
    good = warc.record(7, "http://example.com/", b"payload", "2024-05-06T07:08:09Z", None)
    assert warc.parsed(good)["payload"] == b"payload"
    damaged = [good[:-1], good + b"x", good.replace(b"payload\r", b"PAYLOAD\r"), good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"response\r", b"resource\r", 1), b""]
    for data in damaged:
        with pytest.raises(ValueError):
            warc.parsed(data)
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(archive([good])[:-3])))


@pytest.mark.parametrize("page", [0, 1, 2**63 - 1, -1, -(2**63)])
def test_record_id(page):
    assert warc.page_of(warc.record_id(page)) == page
    assert uuid.UUID(warc.record_id(page)[10:-1]).version == 8
