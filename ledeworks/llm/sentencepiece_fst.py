"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model file is compiled into three parts: the normaliser (spaces become a
visible mark, one goes in front), the pieces with their weights, and the byte
fallback for characters without a piece.  Composed with a text this gives a
graph of pieces between text positions, and the encoding is its shortest path
in the tropical semiring.  A path's weight is the sum of its pieces' costs; in
a byte-pair model, two pieces that the merges would not leave side by side
have infinite weight together.

A text is cut where no piece of the model reaches over, such as before a space
or between a word and its comma, and the paths of its parts are remembered.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from ledeworks.llm.annotate import annotate
from ledeworks.llm.merges import Neighbours
from ledeworks.sources.tables import read_table

MARK = "▁"
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6
UNLIKELY = 1e6  # cost of a character without a piece

# Ways to cut a text, finest first: by letters and other characters, by spaces and line ends, not at all.
CUTS = [re.compile(p, re.DOTALL) for p in (r" *[^\W\d_²³¹¼½¾]+| *(?:[^\w \n]|[\d_²³¹¼½¾])+| +|\n", r" *[^ \n]+| +|\n", r".+")]


class Transducer(dict):
    """The compiled model; as a mapping, text parts to their ids, remembered
    up to ``limit`` parts."""

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        model = proto.ModelProto()
        model.ParseFromString(sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models whose normaliser keeps all characters are supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.names = [p.piece for p in model.pieces]
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER)}
        self.cost = [-p.score for p in model.pieces]
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.heads = {p[:i] for p in self.pieces for i in range(1, len(p))}
        self.parts = next(cut for cut in CUTS if all(cut.fullmatch(p.replace(MARK, " ")) for p in self.pieces))
        self.follow = None
        if model.trainer_spec.model_type == proto.TrainerSpec.BPE:
            rank = lambda a, b: self.cost[self.pieces[a + b]] if a + b in self.pieces else None
            self.follow = Neighbours(rank, lambda piece: piece)
        self.limit = limit

    def __missing__(self, part: str) -> np.ndarray:
        """Shortest path through the pieces of one part."""
        text = part.replace(" ", MARK)
        best: list = [(0.0, 0, "")] + [None] * len(text)
        for start in range(len(text)):
            if best[start] is None:
                continue
            weight, _, before = best[start]
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                number = self.pieces.get(piece)
                if number is not None or end == start + 1:
                    piece = piece if number is None else self.names[number]  # one copy of each piece in memory
                    if self.follow is None:
                        total = weight + (UNLIKELY if number is None else self.cost[number])
                        if best[end] is None or total < best[end][0]:
                            best[end] = total, start, piece
                    elif best[end] is None and (not before or self.follow[before, piece]):
                        best[end] = weight, start, piece
                if piece not in self.heads:
                    break
        ids, end = [], len(text)
        while end:
            _, start, piece = best[end]
            number = self.pieces.get(piece)
            ids += [number] if number is not None else [self.bytes[b] for b in reversed(piece.encode())] if self.bytes else [self.unknown]
            end = start
        if len(self) >= self.limit:
            self.clear()
        value = self[part] = np.array(ids[::-1], np.int32).tobytes()
        return value

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        parts = self.parts.findall(self.prefix + text.replace(MARK, " ")) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), np.int32)

    @cache
    def _spelled(self) -> list[bytes]:
        first = self.bytes[0] if self.bytes else len(self.names)
        return [bytes([i - first]) if 0 <= i - first < len(self.bytes) else n.replace(MARK, " ").encode() for i, n in enumerate(self.names)]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self._spelled().__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(self.prefix)

    __hash__ = object.__hash__


@cache
def transducer(path: str) -> Transducer:
    """The compiled model of a path, once in each process."""
    return Transducer(path)


def encode_pieces(docs: DataFrame, model: str, text_column: str = "text", into: str = "pieces") -> DataFrame:
    """``docs`` with an array column ``into`` of piece ids.

    ``model`` is the path, the same on every machine, of a SentencePiece
    model.  Null and empty texts have no pieces."""

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        encode = transducer(model).encode
        ids = [encode(t or "") for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))

    return annotate(docs, text_column, into, "array<int>", compute, lambda: transducer(model).clear())


def decode_pieces(rows: DataFrame, model: str, ids_column: str = "pieces", into: str = "text") -> DataFrame:
    """``rows`` with a text column ``into`` made from piece ids; null ids
    give an empty text."""

    def compute(batch: pa.RecordBatch, ids: pa.Array) -> pa.Array:
        decode, flat = transducer(model).decode, ids.flatten().to_numpy()
        ends = np.cumsum([0 if n is None else n for n in pa.compute.list_value_length(ids).to_pylist()]).tolist()
        return pa.array([decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

    return annotate(rows, ids_column, into, "string", compute)


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of each document, their number, and whether decoding them
    gives the text back."""
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = decode_pieces(encode_pieces(docs, piece_model()), piece_model(), into="decoded")
    return both.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", (F.col("decoded") == F.col("text")).alias("restored"))
