"""Secret scans: credentials and other random strings in texts.

Assignments, access keys and long hexadecimal runs are found by pattern.  A
token-efficiency test adds the rest: a tokenizer knows the strings that people
write, so random ones need many tokens for few characters.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.annotate import SPANS, annotate, cut_spans, free_name
from ledeworks.sources.tables import read_table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Long words and names of one case are as rare to a tokenizer as random letters, so a string needs one of these.
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
# Digests (32, 40, 56, 64, 96 or 128 hexadecimal digits), UUIDs, numbers and dates.
KNOWN = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+|[0-9-]{8,10}T[0-9]{6,}Z?)")


@cache
def vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, once in each process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_in(text: str, encoding: tiktoken.Encoding, least_ratio: float) -> list[tuple[int, int, int]]:
    """Secrets of a text as (start, number in KINDS, end), sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        if (
            MIXED.search(m[0]) and not KNOWN.fullmatch(m[0])
            and not any(a < m.end() and m.start() < b for a, _, b in known)
            and len(m[0]) < least_ratio * len(encoding.encode_ordinary(m[0]))
        ):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, ranks: str, text_column: str = "text", least_ratio: float = 2.0, into: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``into``: found (kind, start, end; in code
    points, by start) and cuts (the same places, merged where they overlap).

    ``ranks`` is the path, the same on every machine, of a tokenizer's rank
    file.  A string of 16 or more characters counts as random if it has a digit
    or a lower-case letter before an upper-case one, has fewer than
    ``least_ratio`` characters per token, and is not a digest, UUID, number or
    date.  Null and empty texts have no secrets."""
    span = [("start", pa.int32()), ("end", pa.int32())]
    kind = pa.struct([("found", pa.list_(pa.struct([("kind", pa.string()), *span]))), ("cuts", pa.list_(pa.struct(span)))])

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        encoding, rows = vocabulary(ranks), []
        for text in texts.to_pylist():
            found = find_in(text or "", encoding, least_ratio)
            cuts: list[dict] = []
            for start, _, end in found:
                if cuts and start < cuts[-1]["end"]:
                    cuts[-1]["end"] = max(end, cuts[-1]["end"])
                else:
                    cuts.append({"start": start, "end": end})
            rows.append({"found": [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found], "cuts": cuts})
        return pa.array(rows, kind)

    return annotate(docs, text_column, into, f"found array<struct<kind:string,start:int,end:int>>, cuts {SPANS}", compute)


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def redact_secrets(docs: DataFrame, ranks: str, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in a text replaced by ``mark``.  All columns
    stay."""
    into = free_name(docs, "secrets")
    found = find_secrets(docs, ranks, text_column, into=into)
    return found.withColumn(text_column, cut_spans(F.col(text_column), F.col(f"{into}.cuts"), mark)).drop(into)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each of the documents."""
    found = find_secrets(read_table(spark, base, "documents").select("doc_id", "text"), rank_file())
    spans = F.col("secrets.found")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    written = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(written(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"), written(spans).alias("spans"))
