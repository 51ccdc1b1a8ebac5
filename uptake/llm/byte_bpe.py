"""Byte-level BPE: token ids of whole texts, and the bytes that ids stand for.

A split pattern cuts a text into pieces, and each piece becomes ids on its own. Where a piece ends
depends only on the text from its start on. So a long text can be read in overlapping chunks at
once: as soon as two neighbours both see a piece end at one place, they agree on all that follows.
The text is cut there, and its parts are encoded by different tasks.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize

#: What counts as a piece: contractions, then runs of letters, digits, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters at the end of a chunk that may belong to a longer match than the chunk shows.
LOOKAHEAD = 3
#: Longer pieces are rare, and remembering them would cost memory without a bound.
_KNOWN_LENGTH = 40


class PieceCodec:
    """Ids of pieces and bytes of ids, by a file of ranks (base64 bytes and id on each line)."""

    def __init__(self, ranks_path: str, pattern: str = PATTERN):
        with open(ranks_path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._encode = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known = lru_cache(1 << 16)(self._piece)
        self.pieces = regex.compile(pattern).findall

    def _piece(self, piece: str) -> bytes:
        return array("i", self._encode(piece)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, each as a 32-bit integer."""
        return b"".join([self._known(piece) if len(piece) < _KNOWN_LENGTH else self._piece(piece)
                         for piece in self.pieces(text)])

    def decode(self, ids) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(ranks_path: str, pattern: str) -> PieceCodec:
    """The codec of this worker process."""
    return PieceCodec(ranks_path, pattern)


def _with_ids(rows: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """``rows`` with the ids of their last column, ``text``, in its place."""
    def encoded(batches):
        encode = codec(ranks_path, pattern).encode
        for batch in batches:
            found = [encode(text.as_py()) for text in batch.columns[-1]]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(encoded, f"{kept}, ids array<int>")


def piece_ends(text: str, pattern: str) -> list[int]:
    """Where pieces of ``text`` end, but for its last characters, which a longer text may change.

    Ends after white space are left out: a text cut there would split in another way.
    """
    ends = (match.end() for match in regex.finditer(pattern, text))
    return [end for end in ends if end < len(text) - LOOKAHEAD and not text[end - 1].isspace()]


def _agreed_cuts(chunks: DataFrame, pattern: str, size: int, overlap: int) -> DataFrame:
    """``chunks`` with ``cut``: where a chunk falls in step with the one before; null where it doesn't."""
    def read(batches):
        for batch in batches:
            heads, tails = [], []
            for text in batch.columns[-1]:
                ends = piece_ends(text.as_py(), pattern)
                heads.append([0, *(end for end in ends if end < overlap)])
                tails.append([end - size for end in ends if end >= size])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                                             [*batch.schema.names, "head", "tail"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in chunks.dtypes)
    ends = chunks.mapInArrow(read, f"{kept}, head array<int>, tail array<int>")
    before = F.lag("tail").over(Window.partitionBy("row").orderBy("chunk"))
    return ends.withColumn("cut", F.array_min(F.array_intersect(before, "head"))).drop("head", "tail")


def text_segments(long: DataFrame, pattern: str, size: int, overlap: int) -> DataFrame:
    """row, doc_id, segment and text: long texts (doc_id, text) cut where pieces end.

    If a chunk doesn't fall in step, because one piece covers the overlap, the rest of its text stays
    one segment.
    """
    last = F.floor((F.char_length("text") - 1) / size).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("text", i * size + 1, F.lit(size + overlap)))
    # rows are numbered once and written, so a task that runs again finds the same numbers
    chunks = materialize(long.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.posexplode(parts).alias("chunk", "text")), work_dir(long.sparkSession, "text-chunks"))
    in_order = Window.partitionBy("row").orderBy("chunk")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    cuts = _agreed_cuts(chunks.repartition("row", "chunk"), pattern, size, overlap)
    in_step = F.bool_and((F.col("chunk") == 0) | F.col("cut").isNotNull()).over(so_far)
    cuts = cuts.withColumn("start", F.when(in_step, F.coalesce("cut", F.lit(0)))).withColumns({
        "segment": F.count("start").over(so_far), "next": F.lead("start").over(in_order)})
    start = F.coalesce("start", F.lit(0))
    part = F.substring("text", start + 1, F.lit(size) + F.coalesce("next", F.lit(0)) - start)
    # each segment goes to a task of its own, not to that of its document
    spread = cuts.select("row", "doc_id", "segment", "chunk", part.alias("part")).repartition("row", "segment")
    return spread.groupBy("row", "doc_id", "segment").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts")).select(
        "row", "doc_id", "segment", F.array_join("parts.part", "").alias("text"))


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, size: int = 1 << 16,
                     overlap: int = 1 << 10) -> DataFrame:
    """doc_id and ids of every whole text, as if each was encoded in one go without special tokens.

    Texts over ``size`` characters are read in chunks of that size that share ``overlap`` characters.
    A null text counts as empty and gives no ids, repeated rows each give theirs, and other columns
    are dropped. White space and letters may form pieces of any length.
    """
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > size
    short = _with_ids(slim.where(~is_long), ranks_path, pattern)
    parts = _with_ids(text_segments(slim.where(is_long), pattern, size, overlap), ranks_path, pattern)
    whole = parts.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("segment", "ids"))).alias("parts"))
    return short.unionByName(whole.select("doc_id", F.flatten("parts.ids").alias("ids")))


def decode_documents(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``ids``, one token after the other. They needn't be valid
    UTF-8 if ids were cut. An id that the ranks lack fails the job; null ids give null."""
    def decoded(batches):
        decode = codec(ranks_path, pattern).decode
        for batch in batches:
            texts = [decode(ids.values.to_pylist()) if ids.is_valid else None for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    kept = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decoded, f"{kept}, decoded binary")


def id_text(ids: Column) -> Column:
    """Decimal ids with one space between."""
    return F.array_join(ids.cast("array<string>"), " ")
