"""Byte-level BPE encoding and decoding with a given table of ranks.

A piece of text is encoded left to right. An Aho-Corasick automaton over the
vocabulary (bytes mapped to Latin-1 characters) gives the longest token at
every position. The encoder takes it, and steps back to shorter tokens, or to
the token before, wherever two neighbours could not both survive the merges.
A sequence whose neighbours are all compatible is the one that the merges
produce, so the result is exact, in time linear in the length of the piece.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.inputs import keyed_text, read, tokenizer_file

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered words, pieces and token pairs of a Python worker, each; beyond it that memory starts anew.
REMEMBERED = 500_000
SPACE_AFTER_SPACE, SPACE_AFTER_WORD = re.compile(r"\s "), re.compile(r"(?<!\s) ")


class Remembered(dict):
    """Packed ids of words that follow a space; an unknown word is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self.encode(" " + word)
        if len(word) < 100:
            self[word] = packed
        return packed


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        by_bytes = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self.tokens = {r: t for t, r in by_bytes.items()}
        self.vocabulary = pa.array([self.tokens.get(r) for r in range(max(self.tokens) + 1)], pa.large_binary())
        self.ranks = {t.decode("latin-1"): r for t, r in by_bytes.items()}
        self.longest = max(map(len, self.ranks))
        self.pieces = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.starts = {"": ""}  # for all that a token can begin with, the longest token in it
        for token in self.ranks:
            for end in range(1, len(token) + 1):
                start = token[:end]
                self.starts[start] = start if start in self.ranks else self.starts[start[:-1]]
        self.shorter = {t: self.starts[t[:-1]] for t in self.ranks}
        self.known: dict[str, bytes] = {}
        self.words = Remembered(self.encode_word)
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, piece: str) -> list[str]:
        """The merges applied one by one, for the few bytes of a token pair."""
        parts = list(piece)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether the merges leave these two tokens side by side; remembered for the next time."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[pair] = self.merged("".join(pair)) == [*pair]
        return known

    def longest_token(self, text: str) -> str:
        """The longest token that ``text`` begins with; empty if there is none."""
        return self.starts[text[: self.automaton.longest_prefix(text)]]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as Latin-1 characters that stand for its bytes."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        pairs, shorter, size, reach = self.pairs, self.shorter, len(piece), self.longest
        found: list[str] = []
        dead = set()  # positions from which no encoding follows
        at, last, token = 0, "", self.longest_token(piece[:reach])
        while at < size:
            end = at + len(token)
            if token and end not in dead and (not last or (pairs[last, token] if (last, token) in pairs else self.compatible((last, token)))):
                found.append(token)
                at, last = end, token
                token = self.longest_token(piece[end : end + reach])
            elif len(token) > 1:
                token = shorter[token]
            else:
                dead.add(at)
                token = found.pop()
                at -= len(token)
                last = found[-1] if found else ""
                token = shorter[token]
        return [self.ranks[t] for t in found]

    def encode_word(self, word: str) -> bytes:
        """Ids of a part of a text as packed 32-bit integers. Its pieces recur in other words."""
        packed = []
        for piece in self.pieces.findall(word):
            ids = self.known.get(piece)
            if ids is None:
                ids = array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                if len(piece) < 100:
                    self.known[piece] = ids
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. No piece goes on over a space after a word, so it is cut there."""
        first, *words = cut_at_spaces(text)
        return self.encode_word(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """The bytes of each list of ids; none for a null."""
        flat = ids.flatten()
        tokens = self.vocabulary.take(flat)
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        starts = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1) if len(tokens) else np.zeros(1, np.int64)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = starts[np.concatenate([[0], np.cumsum(lengths)])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), tokens.buffers()[2]])


def cut_at_spaces(text: str) -> list[str]:
    """``text`` cut at each space that follows a word; all parts but the first lack that space.

    White space elsewhere stays inside the parts, since how it is split
    depends on what comes next.
    """
    return SPACE_AFTER_WORD.split(text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """One codec for all tasks of a Python worker."""
    return BytePairCodec(rank_file, pattern)


def packed_lists(rows: list[bytes]) -> pa.ListArray:
    """Rows of packed 32-bit integers as an Arrow list column."""
    ends = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def per_row(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield from work(batch.slice(at, 500))

    return run


def encode(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text", verified: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id and ``token_ids`` (array of int).

    A null or empty text has no tokens; every other text is encoded whole,
    without special tokens. Repeated rows are encoded again; other columns are
    ignored. If ``verified``, the ids are decoded, and the job fails where they
    do not give the text.
    """

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        rows = [own.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
        ids = packed_lists(rows)
        if verified:
            decoded = own.decode(ids).cast(pa.binary()).to_pylist()
            for doc, text, back in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), decoded):
                if (text or "").encode() != (back or b""):
                    raise ValueError(f"token ids of document {doc} do not decode to its text")
        yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "token_ids"])

    found = keyed_text(docs, id_column, text_column).mapInArrow(per_row(work), "id long, token_ids array<int>")
    return found.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, rank_file: bytes, id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """``encoded``'s ids and token ids with ``decoded``, the bytes that the tokens stand for.

    Null or empty token ids give empty bytes; an id outside the vocabulary
    fails the job.
    """

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        texts = own.decode(batch.column(1)).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "token_ids", "decoded"])

    rows = encoded.select(F.col(id_column).cast("long").alias("id"), F.col(ids_column).cast("array<int>").alias("token_ids"))
    found = rows.mapInArrow(per_row(work), "id long, token_ids array<int>, decoded binary")
    return found.withColumnRenamed("id", id_column).withColumnRenamed("token_ids", ids_column)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode(encode(read(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Id, ``token_ids`` and ``n_tokens`` of each document. Fails where ids do not decode to the text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = encode(docs, ranks, verified=True)
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))
