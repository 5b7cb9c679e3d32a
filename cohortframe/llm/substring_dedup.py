"""Removal of byte strings that already stand earlier in the corpus.

A byte is removed if it lies in a string of LENGTH bytes that also starts
earlier: in a document of a smaller id, or before in the same one.

Texts are cut into runs of windows (strings of LENGTH bytes) that have their
smallest ANCHOR-byte hash at one place. Equal windows have it at equal
distance, so they lie in runs of one key, and never twice in one run:

- a run that is equal to an earlier run is repeated as a whole;
- where different runs have one key, each is taken where it first stands, and
  its windows are compared one by one.

Runs and windows are shuffled once each, equal runs of a batch of texts as one
row, and only those with company are written. Anchors are long enough that unrelated texts hardly ever share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortframe.llm.inputs import read, written

#: Bytes of a string that counts as repeated.
LENGTH = 100
#: Bytes of the string that a run is known by; a power of two.
ANCHOR = 32


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ANCHOR bytes and of the LENGTH bytes that start at each place, by doubling."""
    spans = {1: mixed(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1))}
    size = 1
    while size * 2 <= LENGTH:
        half = spans[size]
        spans[size * 2] = mixed(half[:-size] * np.uint64(3) + half[size:])
        size *= 2
    count = len(text) - LENGTH + 1
    whole, at = np.zeros(count, np.uint64), 0
    for size in sorted(spans, reverse=True):
        if at + size <= LENGTH:
            whole = mixed(whole * np.uint64(5) + spans[size][at : at + count])
            at += size
    return spans[ANCHOR], whole


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    rest = width - size
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes


def runs(text: bytes | None) -> tuple[np.ndarray, ...]:
    """First and last window, key and content hash of each run."""
    if text is None or len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    short, whole = window_hashes(text)
    low = np.uint64(0xFFFFFFFF)
    at = smallest(short & ~low | np.arange(len(short), dtype=np.uint64), LENGTH - ANCHOR + 1) & low  # the first of the smallest
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    key = short[at[first]]
    place = np.arange(len(whole)) - np.repeat(first, last - first + 1)
    content = np.add.reduceat(mixed(whole + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first)
    return first, last, key.view(np.int64), mixed(content + (last - first).astype(np.uint64)).view(np.int64)


def some_rows(batches: Iterator[pa.RecordBatch], count: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, count):
            yield batch.slice(at, count)


def spans_of(column: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """First and last windows of each row's spans; none for null."""
    first, last = (f.to_numpy() for f in column.flatten().flatten())
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())[:-1]
    return list(zip(np.split(first, ends), np.split(last, ends), strict=True))


def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of the given texts; equal ones of a batch are one row, with the later ones in ``copies``."""
    for some in some_rows(batches, 1000):
        found = [runs(text) for text in some.column(1).to_pylist()]
        first, last, key, content = (np.concatenate(c) for c in zip(*found, strict=True))
        docs = some.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
        doc = docs.fill_null(-(1 << 63)).to_numpy()
        order = np.lexsort((first, doc, content))
        starts = np.flatnonzero(np.append(True, np.diff(content[order]) != 0)[: len(order)])
        heads = order[starts]
        head = np.repeat(heads, np.diff(np.append(starts, len(order))))
        later = (doc[order] != doc[head]) | (first[order] != first[head])
        ends = np.append(0, np.cumsum(later))[np.append(starts, len(order))]
        places = pa.RecordBatch.from_arrays([docs, pa.array(first), pa.array(last)], ["doc", "first", "last"])
        copies = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places.take(pa.array(order[later])).to_struct_array())
        columns = [*places.take(pa.array(heads)).columns, pa.array(key[heads]), pa.array(content[heads]), copies]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "first", "last", "key", "content", "copies"])


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window in the given runs of a text."""
    for some in some_rows(batches):
        places, hashes = [], []
        for text, spans in zip(some.column(1).to_pylist(), spans_of(some.column(2)), strict=True):
            places.append(np.concatenate([np.arange(a, b + 1) for a, b in zip(*spans, strict=True)]))
            hashes.append(window_hashes(text)[1][places[-1]].view(np.int64))
        docs = some.column(0).take(pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places])))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), docs, pa.array(np.concatenate(places))], ["window", "doc", "first"])


def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of their repeated windows."""
    for some in some_rows(batches):
        kept, sizes, counts = [], [], []
        for text, (first, last) in zip(some.column(1).to_pylist(), spans_of(some.column(2)), strict=True):
            sizes.append(len(text))
            if not len(first):
                kept.append(text)
                counts.append(0)
                continue
            edges = np.bincount(first, minlength=len(text) + 1) - np.bincount(last + LENGTH, minlength=len(text) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            counts.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0]))
        yield pa.RecordBatch.from_arrays([some.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["id", "kept", "n_bytes", "n_spans"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``kept`` (the bytes that stay), ``n_bytes`` before, and ``n_spans`` removed.

    What is repeated is judged on the texts as they come in. Ids must be
    unique and not null. Null texts count as empty; texts shorter than LENGTH
    stay whole.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    found = texts.mapInArrow(run_rows, "doc long, first long, last long, key long, content long, copies array<struct<doc: long, first: long, last: long>>")
    one_key, one_content = Window.partitionBy("key"), Window.partitionBy("key", "content").orderBy("doc", "first")
    found = found.withColumn("mixed", F.min("content").over(one_key) < F.max("content").over(one_key)).withColumn("again", F.rank().over(one_content) > 1)
    found = found.select("doc", "first", "last", "again", F.expr("mixed and not again").alias("compared"), "copies")
    found = written(found.where("again or compared or size(copies) > 0"), "shared_runs")
    compared = found.where("compared").groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    windows = texts.join(compared, "doc").mapInArrow(window_rows, "window long, doc long, first long")
    later = windows.withColumn("place", F.rank().over(Window.partitionBy("window").orderBy("doc", "first"))).where("place > 1")
    again = found.where("again").select("doc", "first", "last").union(found.select(F.inline("copies")))
    again = again.union(later.select("doc", "first", F.col("first").alias("last")))
    spans = written(again.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeated_spans")
    kept = texts.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(remaining, "id long, kept binary, n_bytes long, n_spans long")
    return kept.withColumnRenamed("id", id_column)


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and removed bytes of every document, with a digest of what is left."""
    kept = without_repeats(read(spark, data_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return kept.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
