"""Exact Jaccard join of documents on word shingles, filtered by several global token orders.

Two sets can only be similar if they share tokens among the first ones of
each set, whatever order all tokens are put in. Two orders are used one after
the other:

1. by hash: only the first two fifths of each set go on, and similar sets share
   a known number of these;
2. by rarity among them: tokens that no other set has come first. A set made
   up of too many such tokens has no partner at all, which settles most
   documents; the others meet under their rarest shared tokens only.

Sets that meet under both orders, and whose sketches allow that they are similar,
are verified by comparing them whole. A sketch has a bit for each class of
tokens, set if the set holds an odd number of them, so the bits in which two
sketches differ number no more than the tokens that only one set has. Within
a large group under one token, members are compared with a few hubs; those
that a link has already connected need no comparison, and hubs are added until
nothing unconnected is left to compare. Equal sets are one class throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.components import connected, meetings
from cohortframe.llm.inputs import read, written

#: Words of a shingle. Sets are similar if 100 * intersection >= SIMILAR * union.
SHINGLE, SIMILAR = 5, 80
#: Numbers of 64 bits that make up the sketch of a set.
SKETCH = [f"bits{i}" for i in range(8)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None) -> np.ndarray:
    """Ascending hashes of the distinct shingles of a UTF-8 text.

    Words stand between ASCII white space, A to Z in lower case. A text of
    fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = hash_array(np.array(words, object), categorize=False)
    size = min(SHINGLE, len(words))
    whole = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        whole = mixed(whole + hashes[at : len(words) - size + 1 + at])
    return np.unique(whole)


def least_common(n: np.ndarray | int):
    """Tokens that a set of ``n`` shares at least with a similar one."""
    return -(-n * SIMILAR // 100)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each class of tokens, by their hash, whether their number is odd."""
    classes = 64 * len(SKETCH)
    odd = np.bincount((tokens % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def hashed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, a key that equal sets share, the first tokens in hash order, and the sketch of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            sets = [shingles(t) for t in some.column(1).to_pylist()]
            size = [len(s) for s in sets]
            same = [int((mixed(s + np.uint64(n))).sum().view(np.int64)) if n else None for s, n in zip(sets, size, strict=True)]
            first = [s[: n - least_common(n) + max(n // 5, 1)].view(np.int64) for s, n in zip(sets, size, strict=True)]
            ends = pa.array(np.cumsum([0, *map(len, first)]).astype(np.int32))
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(first)))
            bits = [pa.array(b) for b in np.array([sketch(s) for s in sets]).T.copy()]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(size, pa.int64()), pa.array(same, pa.int64()), tokens, *bits], ["id", "n", "same", "tokens", *SKETCH])


def meeting_tokens(sets: DataFrame) -> DataFrame:
    """``token``, ``same`` and ``n``: the tokens under which a class of equal sets can meet a similar one."""
    # Tokens that similar sets must have in common among those kept by hash order.
    due = F.greatest(F.floor(F.ceil(F.col("n") * SIMILAR / 100) / 5), F.lit(1))
    for _ in range(2):  # what only sets without a partner share does not count the second time
        rows = sets.select("same", F.explode("tokens").alias("token"))
        single = rows.groupBy("token").agg(F.min("same").alias("same"), F.max("same").alias("other")).where("same = other")
        alone = single.groupBy("same").agg(F.count("*").alias("alone"))
        classes = sets.groupBy("same").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first(F.size("tokens")).alias("kept"))
        classes = classes.join(alone, "same", "left").where(F.col("kept") - F.coalesce("alone", F.lit(0)) >= due)
        sets = written(sets.join(written(classes.select("id"), "classes_with_company"), "id"), "sets_with_company")
    rows = sets.select("same", "n", F.size("tokens").alias("kept"), F.explode("tokens").alias("token"))
    shared = rows.join(rows.groupBy("token").agg(F.count("*").alias("seen")).where("seen > 1"), "token")
    ranked = shared.groupBy("same", "n", "kept").agg(F.sort_array(F.collect_list(F.struct("seen", "token"))).alias("all"))
    # Unique tokens come first in the order by rarity and take up their part of the prefix.
    room = F.greatest((F.col("kept") - due + 1) - (F.col("kept") - F.size("all")), F.lit(0)).cast("int")
    return ranked.select("same", "n", F.explode(F.slice("all", F.lit(1), room)).alias("one")).select("one.token", "same", "n")


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets are similar."""
    for batch in batches:
        a, b, left, right = (c.to_pylist() for c in batch.columns)
        keep = []
        for x, y in zip(left, right, strict=True):
            common = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            keep.append(100 * common >= SIMILAR * ((len(x) + len(y)) // 8 - common))
        yield pa.RecordBatch.from_pydict({"a": pa.array([i for i, k in zip(a, keep, strict=True) if k], pa.int64()), "b": pa.array([i for i, k in zip(b, keep, strict=True) if k], pa.int64())})


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingles(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary())], ["same", "tokens"])


def similar_classes(met: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the classes that links connect.

    ``met`` has ``token``, ``same``, ``n`` and the sketch; ``texts`` has ``same`` and ``text``.
    """
    met = meetings(met)
    whole = written(texts.join(met.select("same").distinct(), "same", "left_semi").mapInArrow(whole_sets, "same long, tokens binary"), "whole_sets")

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
        return both.select("a", "b", "left", "right").mapInArrow(verified, "a long, b long")

    def near(one: Column, other: Column) -> Column:
        sizes = (one["n"] * SIMILAR <= other["n"] * 100) & (other["n"] * SIMILAR <= one["n"] * 100)
        apart = reduce(add, [F.bit_count(one[b].bitwiseXOR(other[b])) for b in SKETCH])
        # Of both sets together, so many tokens may be in one set only.
        return sizes & (apart * (100 + SIMILAR) <= (one["n"] + other["n"]) * (100 - SIMILAR))

    return connected(met.select("token", "same", "n", *SKETCH), similar, near)


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Documents whose shingle sets have a Jaccard similarity of SIMILAR percent
    are linked; the component is the smallest id that links lead to, or the own
    id. Null and empty texts, and texts of white space, have no shingles and are
    linked with nothing. Repeated rows come out as often as they go in.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    sets = written(texts.mapInArrow(hashed_sets, f"id long, n long, same long, tokens array<long>, {' long, '.join(SKETCH)} long"), "shingle_sets")
    met = meeting_tokens(sets.where("n > 0").select("id", "n", "same", "tokens"))
    met = written(met.join(sets.select("same", *SKETCH).dropDuplicates(["same"]), "same"), "meeting_tokens")
    first = written(sets.select("id", "same").join(met.select("same").distinct(), "same").groupBy("same").agg(F.min("id").alias("id")), "first_documents")
    roots = similar_classes(met, texts.join(first, "id").select("same", "text"))
    rows = sets.select("id", "n", "same").join(roots.withColumnRenamed("node", "same"), "same", "left").withColumn("root", F.coalesce("root", "same"))
    lowest = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    return rows.join(lowest, "root", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_components(read(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near duplicates, and of each group of near duplicates the one of the smallest id."""
    found = jaccard_components(docs)
    copies = written(found.where("component_id <> doc_id").select("doc_id"), "near_duplicates")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
