"""Token ids in a binary form: bit planes, compressed one by one.

A text corpus becomes one sequence of token ids, in the order of a key.  The
sequence is stored as a table of chunks.  A chunk holds the ids of some whole
documents in blocks of fixed size; each block is transposed into bit planes,
so that the rarely set high bits lie together, and each plane is compressed
with Zstandard.  The other columns are the chunk index: which documents a
chunk holds, how long they are, how many ids of its shard come first, and how
long its planes are.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledeworks.llm.annotate import slices
from ledeworks.session import fresh_dir
from ledeworks.sources.tables import read_table

BLOCK = 1 << 16
INDEX = "shard int, first long, width int, keys array<long>, lengths array<int>, planes array<int>, data binary"


def pack_planes(ids: np.ndarray, width: int) -> tuple[bytes, list[int]]:
    """Compressed bit planes of ids below 2**width, and their sizes."""
    squeeze, planes = zstandard.ZstdCompressor(level=1).compress, []
    for start in range(0, len(ids), BLOCK):
        block = ids[start : start + BLOCK]
        planes += [squeeze(np.packbits((block >> bit) & 1 == 1).tobytes()) for bit in range(width)]
    return b"".join(planes), list(map(len, planes))


def unpack_planes(data: bytes, sizes: list[int], width: int, count: int) -> np.ndarray:
    """The ids of ``pack_planes``."""
    expand, ids, at = zstandard.ZstdDecompressor().decompress, np.zeros(count, np.uint32), 0
    for k, size in enumerate(sizes):
        block = ids[k // width * BLOCK :][:BLOCK]
        bits = np.unpackbits(np.frombuffer(expand(data[at : at + size]), np.uint8), count=len(block))
        block |= bits.astype(np.uint32) << np.uint32(k % width)
        at += size
    return ids


# The normaliser, pre-tokenizer and word ending that ``WordIds.PARTS`` follows.
RULES = [
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "</w>",
]


class WordIds(dict):
    """Token ids of text parts by a tokenizer that drops white space, packed
    as 32-bit integers and remembered up to ``limit`` parts.  A tokenizer with
    other rules than ``RULES`` encodes each text as a whole."""

    # In texts of these characters, words and signs are encoded on their own.
    # U+001C to U+001F are white space in Python, but have tokens.
    PLAIN = re.compile(r"[\x00-\x1B\x20-\x7FÀ-ÖØ-öø-ÿŒœŸ]*")
    PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)|[A-Za-zÀ-ÖØ-öø-ÿŒœŸ]+|[0-9]|[^\sA-Za-z0-9À-ÖØ-öø-ÿŒœŸ]+", re.IGNORECASE)

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = self.tokenizer.get_vocab_size().bit_length()
        self.limit = limit
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.known = [spec["normalizer"], spec["pre_tokenizer"], spec["model"].get("end_of_word_suffix")] == RULES
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            ends[i] = token.endswith("</w>")
        self.ends = ends

    def _parts(self, text: str) -> list[str]:
        if not self.known or any(s in text for s in self.special):
            return [text]
        return self.PARTS.findall(text) if self.PLAIN.fullmatch(text) else [text]

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts.  Words go to the tokenizer as one text, whose ids
        are cut where a token ends a word."""
        if len(self) > self.limit:
            self.clear()
        words = [p for p in parts if p.isalpha()] if self.known else []
        for start in range(0, len(words), 1000):
            some = words[start : start + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(cuts) == len(some):
                whole = ids.tobytes()
                self.update(zip(some, [whole[a:b] for a, b in zip([0, *cuts], cuts)]))
        rest = [p for p in parts if p not in self]
        for part, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self[part] = np.array(found.ids, np.uint32).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self._parts(t or "") for t in texts]
        new = set().union(*split)
        if len(self) + len(new) > self.limit:
            self.clear()
        self._learn([p for p in new if p not in self])
        whole = [b"".join(map(self.__getitem__, parts)) for parts in split]
        for parts in split:
            if len(parts) == 1 and len(parts[0]) > 64:
                self.pop(parts[0], None)
        return whole


@cache
def word_ids(path: str) -> WordIds:
    """The tokenizer of a path, once in each process."""
    return WordIds(path)


def write_ids(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text_column: str = "text", end: int | None = None) -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of
    the integer ``key``.  ``end`` is an id to put after each text.  Null texts
    are empty; rows without a key come first; rows of one key stay together in
    any order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last, first = word_ids(tokenizer), b"" if end is None else np.uint32(end).tobytes(), 0
        shard = None
        for whole in batches:
            for batch in slices(whole, 2):
                shard = batch.column(0)[0].as_py() if shard is None else shard
                parts = [ids + last for ids in words.encode(batch.column(2).to_pylist())]
                data, planes = pack_planes(np.frombuffer(b"".join(parts), np.uint32), words.width)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first": first, "width": words.width, "keys": batch.column(1).to_pylist(),
                    "lengths": [len(p) // 4 for p in parts], "planes": planes, "data": data}],
                    pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("width", pa.int32()), ("keys", pa.list_(pa.int64())),
                               ("lengths", pa.list_(pa.int32())), ("planes", pa.list_(pa.int32())), ("data", pa.binary())]))
                first += sum(map(len, parts)) // 4

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text_column).alias("text")).repartitionByRange(parts, "key").sortWithinPartitions("key")
    numbered = ordered.select(F.spark_partition_id().alias("shard"), "key", "text")
    numbered.mapInArrow(run, INDEX).write.option("compression", "uncompressed").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: key, start (ids of all documents before it),
    n_tokens and crc32 (of its ids as little-endian 32-bit integers)."""
    chunks = spark.read.parquet(path)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = chunks.groupBy("shard").agg(F.max(F.col("first") + length).alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = unpack_planes(row["data"], row["planes"], row["width"], int(ends[-1])).astype("<u4").tobytes()
                cuts = [0, *ends.tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["keys"], pa.int64()), pa.array([row["before"] + row["first"] + a for a in cuts[:-1]], pa.int64()),
                    pa.array(row["lengths"], pa.int64()), pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:])], pa.int64())],
                    ["key", "start", "n_tokens", "crc32"])

    # One row for each shard, which is one task of the writing job: small enough to send to all.
    return chunks.join(F.broadcast(before), "shard").mapInArrow(run, "key long, start long, n_tokens long, crc32 long")


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write the documents' token ids, each text with an end id of 2, and read
    the files back."""
    path = fresh_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_ids(read_table(spark, base, "documents"), tokenizer, path, end=2)
    return read_ids(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))
