"""Token ids in flat binary files with 64-bit document offsets.

A set of token files is a folder. Each part holds the documents of one range
of ids, ascending:

- ``<part>.tokens``: the ids of all its documents, one after the other, as
  unsigned little-endian integers of 2 bytes (4 where the vocabulary needs it);
- ``<part>.offsets``: where each document starts in the part, and its end, as
  unsigned 64-bit little-endian integers;
- ``<part>.documents``: the documents' own ids as signed 64-bit integers.

``manifest`` (Parquet) lists the parts in order with the number of ids in all
parts before them (``base``), so a document's place in the whole is its part's
base plus its offset. A task that runs twice writes a second file under
another name; only the file of the attempt that Spark accepted is listed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortframe.llm.byte_bpe import cut_at_spaces
from cohortframe.llm.inputs import keyed_text, read, tokenizer_file
from cohortframe.session import run_folder

#: Documents that one reading task takes from a part.
DOCUMENTS_PER_READ = 20_000
#: Remembered words of a Python worker; beyond it the later half is forgotten, as frequent words come early.
REMEMBERED = 1_000_000
#: New words that are encoded as one text; longer texts take more time for each word.
WORDS_AT_ONCE = 500
#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"


class WordEncoder:
    """Packed ids of words that follow a space; unknown words of a batch are encoded together."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.number = number_type(self.tokenizer.get_vocab_size())
        self.begins = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.begins[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        # A plain dict: to take away the keys of any other mapping, a set walks through all of them.
        self.known: dict[str, bytes] = {}

    def packed(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.number).tobytes() for e in found]

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` as one text; each begins at a token that begins with a space.

        They have no space inside, and no white space at either end.
        """
        parts = [words[at : at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        for part, packed in zip(parts, self.packed([f" {' '.join(part)}" for part in parts]), strict=True):
            ids = np.frombuffer(packed, self.number)
            cuts = [*(np.flatnonzero(self.begins[ids]) * ids.itemsize).tolist(), len(packed)]
            self.known.update(zip(part, [packed[a:b] for a, b in pairwise(cuts)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. No piece goes on over a space after a word, so texts are cut there."""
        cut = [cut_at_spaces(text) for text in texts]
        firsts = self.packed([words.pop(0) for words in cut])
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        new = set().union(*cut).difference(self.known)
        plain = new.intersection(" ".join(new).split())  # neither empty nor with white space inside
        plain.update([w for w in new - plain if w and " " not in w and w == w.strip()])
        self.learn(list(plain))
        other = list(new - plain)
        self.known.update(zip(other, self.packed([f" {w}" for w in other]), strict=True))
        return [first + b"".join(map(self.known.__getitem__, words)) for first, words in zip(firsts, cut, strict=True)]


def number_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def encoder(tokenizer_json: bytes) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which encodes in one thread, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: bytes, folder: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, add ``end_id`` after each, and write token files below ``folder``.

    A null or empty text has the end id alone. Documents come in ascending
    order of their ids, repeated ids next to each other; a null id is written
    as the smallest 64-bit integer. ``folder`` must be new and reachable by all
    executors. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    rows = keyed_text(docs, id_column, text_column).withColumn("id", F.coalesce("id", F.lit(-(1 << 63)).cast("long")))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_json)
        end = np.array([end_id], own.number).tobytes()
        name, store, path = f"part-{uuid.uuid4().hex}", *fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        ids, lengths = [], [0]
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    some = batch.slice(at, 200)
                    for tokens in own.encode([t or "" for t in some.column(1).to_pylist()]):
                        out.write(tokens + end)
                        lengths.append((len(tokens) + len(end)) // len(end))
                    ids.append(some.column(0).to_numpy())
        if ids:
            offsets = np.cumsum(lengths, dtype=np.uint64)
            for kind, numbers in (("offsets", offsets), ("documents", np.concatenate(ids))):
                with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                    out.write(numbers.astype(f"<{numbers.dtype.str[1:]}").tobytes())
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "name": [name], "number_type": [own.number],
                "documents": [len(offsets) - 1], "tokens": [int(offsets[-1])],
            })

    schema = "part long, name string, number_type string, documents long, tokens long"
    written = sorted(rows.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(write, schema).collect())
    bases = accumulate((r.tokens for r in written), initial=0)
    manifest = [(*r, base) for r, base in zip(written, bases, strict=False)]
    spark.createDataFrame(manifest, f"{schema}, base long").coalesce(1).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of the token files: its id, ``start`` in the whole, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds unsigned 32-bit little-endian integers, whatever the
    width in the files. Files on a disk are memory-mapped.
    """
    steps = F.explode(F.sequence(F.lit(0), F.col("documents") - 1, F.lit(DOCUMENTS_PER_READ)))
    parts = spark.read.parquet(f"{folder}/manifest")
    tasks = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), 10_000)
    reads = parts.select("name", "number_type", "documents", "base", steps.alias("first")).repartition(tasks)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        opened = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file

        def numbers(file: str, kind: str, first: int, count: int) -> np.ndarray:
            width = np.dtype(kind).itemsize
            with opened(f"{path}/{file}") as source:
                source.seek(first * width)
                return np.frombuffer(source.read(count * width), kind)

        for read_ in (r for batch in batches for r in batch.to_pylist()):
            name, last = read_["name"], min(read_["first"] + DOCUMENTS_PER_READ, read_["documents"])
            for first in range(read_["first"], last, 500):
                count = min(500, last - first)
                offsets = numbers(f"{name}.offsets", "<u8", first, count + 1).astype(np.int64)
                tokens = numbers(f"{name}.tokens", read_["number_type"], int(offsets[0]), int(offsets[-1] - offsets[0])).astype("<u4")
                cuts = offsets - offsets[0]
                yield pa.RecordBatch.from_pydict({
                    "id": numbers(f"{name}.documents", "<i8", first, count),
                    "start": offsets[:-1] + read_["base"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.array([tokens[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                })

    return reads.mapInArrow(load, "id long, start long, n_tokens long, token_ids binary").withColumnRenamed("id", id_column)


def documents_in_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files in the shared folder; return each document's place and checksum, read back."""
    folder = run_folder(spark, "token_files")
    write_token_files(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
