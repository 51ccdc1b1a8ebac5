"""Packs tokenized documents into training sequences of a fixed length with few gaps.

Only lengths decide what fits, and there are no more lengths than tokens in a sequence. So Spark
counts the pieces of each length, the packing is planned on those counts, and every piece then
finds its place by its rank among the pieces of its length. The plan doesn't grow with the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from uptake.llm.tokens import word_encoder
from uptake.session import work_dir
from uptake.sources.sinks import materialize


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text plus ``end_id``: doc_id, piece, start, length, ids.

    Only documents over ``size`` ids are cut, into pieces of ``size`` ids after a shorter first one.
    Null texts count as empty, repeated rows each give their pieces, other columns are dropped.
    """
    end = np.uint32(end_id).astype("<u4").tobytes()

    def pieces(batches):
        with word_encoder(tokenizer_path) as encoder:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.ids(text.as_py()) + end
                    cuts = [0, *range((len(ids) // 4 - 1) % size + 1, len(ids) // 4 + 1, size)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                if not rows:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])
    slim = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return slim.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], size: int) -> np.ndarray:
    """Best two-fit over ``counts`` (pieces of each length), one row per run of equal places.

    A sequence is filled with the longest pieces that fit. If a gap stays, its shortest piece gives
    way to the two free pieces that fill the widened gap best, if they fill it better. As pieces of
    a length are alike, a filling is repeated as often as its lengths last. Columns: length, rank of
    the first piece placed so, sequences of this filling, number of the first, place of the piece.
    """
    left = {n: c for n, c in counts.items() if c}
    free = sum(1 << n for n in left)  # bit n: pieces of length n are left

    def longest(most: int) -> int:
        return (free & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 else 0

    rows, ranks, sequences = [], Counter(), 0
    while free:
        filling, gap, n = Counter(), size, longest(size)
        while n > 0:
            filling[n] = min(gap // n, left[n])
            gap -= n * filling[n]
            n = longest(min(gap, n - 1))
        shortest = min(filling)
        room, best = gap + shortest, (shortest, 0, 0)
        if gap and sum(filling.values()) > 1:
            a = longest(room - 1)
            while 2 * a > best[0] and best[0] < room:
                if left[a] > filling[a]:
                    b = longest(min(a, room - a))
                    while b > 0 and left[b] - filling[b] - (a == b) < 1:
                        b = longest(b - 1)
                    if b > 0:
                        best = max(best, (a + b, a, b))
                a = longest(a - 1)
            if best[0] > shortest:
                filling[shortest] -= 1
                filling.update(best[1:])
        filling = +filling
        repeats, place = min(left[n] // c for n, c in filling.items()), 0
        for n, c in filling.items():
            rows.append((n, ranks[n], repeats, sequences, place))
            ranks[n] += c * repeats
            place += n * c
            left[n] -= c * repeats
            if not left[n]:
                free ^= 1 << n
        sequences += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length`` of 1 to ``size``; keeps other columns.

    Every sequence is filled from 0 without a gap inside. Sequences of one filling are numbered in
    a row.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    packed = pieces.select(F.spark_partition_id().alias("task"), F.col("length").cast("long").alias("length"),
                           F.struct(*columns).alias("row"))

    def numbered(batches):
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            lengths = batch.column(1).to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            nth = np.empty_like(lengths)
            nth[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=size + 1)
            yield batch.append_column("nth", pa.array(nth))

    kinds = f"task int, length long, row {packed.schema['row'].dataType.simpleString()}"
    rows = materialize(packed.mapInArrow(numbered, f"{kinds}, nth long"), work_dir(spark, "pieces"))
    by_task = rows.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, size)
    shift = 1 << 44  # more pieces than that of one length would take 2 to the power 44 documents
    keys = plan[:, 0] * shift + plan[:, 1]

    def placed(batches):
        for batch in batches:
            lengths, ranks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = plan[np.searchsorted(keys, lengths * shift + ranks, "right") - 1]
            slot, sequence = np.divmod(ranks - found[:, 1], found[:, 2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(found[:, 3] + sequence), pa.array(found[:, 4] + slot * lengths)],
                ["row", "sequence_id", "offset"])

    tasks = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    first = by_task.select("task", "length", F.coalesce(F.sum("n").over(tasks), F.lit(0)).alias("first"))
    ranked = rows.join(first, ["task", "length"]).select("length", (F.col("first") + F.col("nth")).alias("rank"), "row")
    kind = packed.schema["row"].dataType.simpleString()
    result = ranked.mapInArrow(placed, f"row {kind}, sequence_id long, offset long")
    return result.select(*[F.col("row")[c].alias(c) for c in columns], "sequence_id", "offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences: sequence_id and its ids, from placed pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part.ids)).alias("ids"))
