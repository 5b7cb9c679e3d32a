"""Web archives: WARC records in Zstandard frames with a shared dictionary.

An archive (``.warc.zst``) begins with a skippable frame that holds the
dictionary; each record follows as a frame of its own. A page whose payload an
earlier record already holds is a ``revisit``, which names that record and has
no payload itself, only the HTTP header with the payload's length.

Every writing task makes archives of about ARCHIVE_BYTES at most. A task that
runs twice writes archives under other names; a ``manifest`` (Parquet) lists
those of the attempt that Spark accepted, and readers go by it.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.groups import with_group
from cohortframe.llm.inputs import read, written
from cohortframe.session import run_folder

#: Uncompressed bytes of records after which a task starts another archive.
ARCHIVE_BYTES = 1 << 30
#: Payloads shorter than this are always stored.
LEAST_REVISITED = 100
#: The dictionary is trained on about this many pages, drawn by hash of their ids, and as many bytes of each.
SAMPLED_PAGES, SAMPLED_BYTES, DICTIONARY_BYTES = 2000, 16_384, 65_536
#: Marks the skippable frame with the dictionary, and a trained dictionary in it.
DICTIONARY_FRAME, DICTIONARY = 0x184D2A5D, 0xEC30A437
VERSION = b"WARC/1.1"
#: Bytes handed to the decoder at once.
STEP = 1 << 14
NULL_ID = -(1 << 63)


def record_id(page: int) -> str:
    """Record URI of a page: a custom (version 8) UUID around the page's 64-bit id."""
    h = f"{page & (1 << 64) - 1:016x}"
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15]}00-000000000000>"


def page_of(uri: str) -> int:
    """The page that :func:`record_id` made ``uri`` of."""
    found = re.fullmatch(r"<urn:uuid:(.{8})-(.{4})-8(.{3})-8(.)00-0{12}>", uri)
    if not found:
        raise ValueError(f"record {uri} does not belong to a page")
    number = int("".join(found.groups()), 16)
    return number - (1 << 64) if number >> 63 else number


def header(first: bytes, fields: dict[str, str | int | None]) -> bytes:
    """First line and fields. Control characters, which could start a new field, are percent-encoded."""
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', lambda c: f'%{ord(c[0]):02X}', str(v))}" for k, v in fields.items() if v is not None]
    return b"\r\n".join([first, *[line.encode() for line in lines], b"", b""])


def fields_of(head: bytes) -> dict[str, str]:
    """Fields of a header without its first line, by lower-case name."""
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"header line without a colon: {line[:80]!r}")
        fields[name.lower()] = value.strip()
    return fields


def record(page: int, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """A whole WARC record; with ``refers_to`` a revisit."""
    revisit = refers_to is not None
    block = header(b"HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + (b"" if revisit else payload)
    head = header(VERSION, {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return head + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The record in ``data``. Fails unless header, lengths and payload digest are right."""
    head, end, rest = data.partition(b"\r\n\r\n")
    fields = fields_of(head)
    name = fields.get("warc-record-id", "?")
    length = int(fields.get("content-length", -1))
    if not end or not head.startswith(b"WARC/1.") or rest[length:] != b"\r\n\r\n" or length < 0:
        raise ValueError(f"record {name}: {len(rest) - 4} bytes in the block, {length} in the header {head[:20]!r}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(fields_of(http).get("content-length", -1))
    digest, kind = fields.get("warc-payload-digest", "").removeprefix("sha256:"), fields.get("warc-type")
    if kind == "response" and (size != len(payload) or digest != hashlib.sha256(payload).hexdigest()):
        raise ValueError(f"record {name}: its payload of {len(payload)} bytes is not the one that the header names")
    if kind not in ("response", "revisit") or (kind == "revisit") != ("warc-refers-to" in fields):
        raise ValueError(f"record {name} of type {kind}")
    original = fields.get("warc-refers-to")
    return {
        "page_id": page_of(name), "url": fields.get("warc-target-uri"), "record_type": kind, "payload_bytes": size,
        "payload_digest": digest, "refers_to": page_of(original) if original else None, "payload": payload if kind == "response" else None,
    }


def frames(source: BinaryIO) -> Iterator[bytes]:
    """Content of each Zstandard frame of an archive, by the dictionary of its leading frame."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        content = source.read(struct.unpack("<II", start)[1])
        if not content.startswith(struct.pack("<I", DICTIONARY)):  # it may itself be compressed
            content = zstd.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, start = zstd.ZstdCompressionDict(content), b""
    decoder = zstd.ZstdDecompressor(dict_data=dictionary)
    rest = start
    while rest := rest or source.read(STEP):
        frame, parts = decoder.decompressobj(), []
        while rest:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            rest = source.read(STEP)
        if not frame.eof:
            raise ValueError("the archive ends within a record")
        rest = frame.unused_data
        yield b"".join(parts)


def trained_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of the pages' payloads; none if they are too few to train one."""
    share = SAMPLED_PAGES / max(pages.count(), 1)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)
    # The limit only matters where many rows have one id.
    rows = pages.where(F.col("payload").isNotNull() & drawn).select(F.substring("payload", 1, SAMPLED_BYTES)).limit(2 * SAMPLED_PAGES)
    samples = [bytes(r[0]) for r in rows.collect()]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:
        return b""


def originals(pages: DataFrame) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of all pages whose payload a page of a smaller id has too."""
    keyed = pages.where(F.octet_length("payload") >= LEAST_REVISITED).select("id", F.sha2("payload", 256).alias("digest"))
    groups = keyed.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("size")).where("size > 1")
    return with_group(keyed, written(groups, "repeated_payloads"), "digest", "size").where("id > refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write every page as a record of archives in ``folder``, which must be new and reachable by all executors.

    Of equal payloads of LEAST_REVISITED bytes or more, the page of the
    smallest id is stored and the others are revisits; rows that repeat that
    page with its id are stored again. A null payload counts as empty, a null
    url is left out, a null id is written as the smallest 64-bit integer. Other
    columns are ignored. An empty table gives an empty manifest.
    """
    rows = pages.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID)).alias("id"), F.col(url_column).cast("string").alias("url"), F.col(payload_column).cast("binary").alias("payload")
    )
    dictionary = trained_dictionary(rows)
    found = written(originals(rows), "revisited_pages")
    records = rows.withColumn("digest", F.sha2("payload", 256)).join(found, ["id", "digest"], "left").select("id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        encoder = zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(dictionary) if dictionary else None)
        out, name, count, size = None, None, 0, 0
        for batch in batches:
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, count, size = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{path}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                data = record(page, url, payload or b"", date, refers_to)
                out.write(encoder.compress(data))
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    records.mapInArrow(write, "name string, records long").write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, each archive by one task that holds single records.

    Fails on an archive that is cut off, lacks records, or holds one whose
    header, lengths or digest are wrong. Revisits have a null ``payload``.
    """
    archives = spark.read.schema("name string, records long").parquet(f"{folder}/manifest")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for archive in (row for batch in batches for row in batch.to_pylist()):
            some, size, count = [], 0, 0
            with store.open_input_stream(f"{path}/{archive['name']}") as source:
                for data in frames(source):
                    some.append(parsed(data))
                    count, size = count + 1, size + len(data)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(some, columns)
                        some, size = [], 0
            if count != archive["records"]:
                raise ValueError(f"archive {archive['name']} has {count} records of {archive['records']}")
            yield pa.RecordBatch.from_pylist(some, columns)

    found = archives.repartition(tasks, "name").mapInArrow(load, schema)
    return found.withColumns({c: F.nullif(c, F.lit(NULL_ID)) for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder; return how each one is stored, read back."""
    folder = run_folder(spark, "web_archives")
    write_archives(read(spark, data_dir, "pages"), folder, date="2000-01-01T00:00:00Z")
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
