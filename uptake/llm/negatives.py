"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

All vectors are searched for every anchor, dimension by dimension. An anchor reads the dimensions in which
it is largest first. The least and greatest values of the dimensions still unread bound what a vector can
reach, and vectors that no longer fit any wanted range of scores leave. Few vectors are read to the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize

#: Vectors in a block and anchors in a pack, which a task meets in pairs.
BLOCK, PACK = 4096, 256
#: Dimensions read between two looks at the bounds.
STRIDE = 8


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector, its components times ``scale`` rounded down to whole numbers.

    Rows with a null label, a null vector, or a null or non-finite component are left out. Of rows that
    repeat an id the one with the smallest label, then vector, stays.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "vec_id").groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """part, ids, labels and columns: up to ``BLOCK`` vectors of a task, one dimension after the other."""
    def packed(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                ids, labels, rows = batch.slice(at, BLOCK).columns
                # vectors of another length have no inner product with the rest, so each length has its blocks
                lengths = rows.value_lengths().to_numpy()
                for n in np.unique(lengths):
                    own = np.flatnonzero(lengths == n)
                    matrix = rows.take(pa.array(own)).flatten().to_numpy().reshape(len(own), n)
                    yield pa.RecordBatch.from_arrays([pa.array([values], pa.binary()) for values in (
                        ids.to_numpy()[own].tobytes(), labels.to_numpy()[own].tobytes(), matrix.T.tobytes())],
                        ["ids", "labels", "columns"])

    blocks = vectors.select("vec_id", "label", "vector").mapInArrow(packed, "ids binary, labels binary, columns binary")
    return blocks.select(F.spark_partition_id().alias("part"), "*")


def scan(anchor: np.ndarray, columns: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], rows: np.ndarray, wanted):
    """Those of ``rows`` that stay wanted to the end, and their inner products with ``anchor``.

    ``wanted`` takes the least and greatest scores that rows can still reach, and says which to keep.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor[order] * np.stack(bounds)[:, order], axis=0)
    rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
    scores = np.zeros(len(rows))
    for at in range(0, len(order), STRIDE):
        read = order[at:at + STRIDE]
        scores = scores + anchor[read] @ columns[read[:, None], rows]
        low, high = rest[:, min(at + STRIDE, len(order))]
        keep = wanted(scores + low, scores + high)
        rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    return rows, scores


class Best:
    """The first ``k`` rows of each range of scores: higher scores first, then smaller ids."""

    def __init__(self, ranges: list[tuple[float, float]], k: int):
        self.k, self.ranges = k, ranges
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in ranges]

    def wanted(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), bool)
        for (low, high), (scores, _) in zip(self.ranges, self.found):
            # k rows that are surely in the range, or were found before, leave only better ones of interest
            sure = np.append(least[(least >= low) & (most <= high)], scores)
            floor = max(low, np.partition(sure, -self.k)[-self.k]) if len(sure) >= self.k else low
            keep |= (most >= floor) & (least <= high)
        return keep

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i, (low, high) in enumerate(self.ranges):
            fits = (scores >= low) & (scores <= high)
            all_scores, all_ids = (np.append(old, new[fits]) for old, new in zip(self.found[i], (scores, ids)))
            first = np.lexsort((all_ids, -all_scores))[:self.k]
            self.found[i] = all_scores[first], all_ids[first]


def first_in_ranges(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """anchor_id, at, vec_id, score and rank: for each anchor and range of scores the first ``k`` vectors.

    ``anchors`` has vec_id, label, vector and ranges, an array of (low, high), ends included. Candidates share
    the anchor's label or, if not ``same_label``, have another one. Packs of anchors go to every part
    of ``blocks``, so vectors are never shuffled again and each part gives k rows a range at most.
    """
    def packed(batches):
        for batch in batches:
            for at in range(0, len(batch), PACK):
                yield pa.RecordBatch.from_arrays([pa.array([batch.slice(at, PACK).to_pylist()], kind)], ["anchors"])

    def searched(batches):
        pack, best = None, {}
        for batch in batches:
            for row in range(len(batch)):
                number, anchors, ids, labels, columns = (column[row] for column in batch.columns)
                if number.as_py() != pack:
                    yield from results(best)
                    pack, best = number.as_py(), {}
                    known = [(a["vec_id"], a["label"], np.array(a["vector"]), [(r["low"], r["high"]) for r in a["ranges"]])
                             for a in anchors.as_py()]
                ids, labels = (np.frombuffer(value.as_buffer(), np.int64) for value in (ids, labels))
                columns = np.frombuffer(columns.as_buffer()).reshape(-1, len(ids))
                bounds = columns.min(axis=1), columns.max(axis=1)
                for anchor_id, label, vector, ranges in known:
                    if len(vector) == len(columns):
                        rows = np.flatnonzero(((labels == label) == same_label) & (ids != anchor_id))
                        top = best.setdefault(anchor_id, Best(ranges, k))
                        rows, scores = scan(vector, columns, bounds, rows, top.wanted)
                        top.add(scores, ids[rows])
        yield from results(best)

    def results(best):
        rows = [(anchor, at, vec_id, int(score)) for anchor, top in best.items()
                for at, (scores, ids) in enumerate(top.found) for score, vec_id in zip(scores, ids)]
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                                             ["anchor_id", "at", "vec_id", "score"])

    kind = pa.list_(pa.struct([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64())), (
        "ranges", pa.list_(pa.struct([("low", pa.float64()), ("high", pa.float64())])))]))
    row = "struct<vec_id:long,label:long,vector:array<double>,ranges:array<struct<low:double,high:double>>>"
    packs = materialize(anchors.select("vec_id", "label", "vector", "ranges").mapInArrow(packed, f"anchors array<{row}>")
                        .withColumn("pack", F.monotonically_increasing_id()), work_dir(anchors.sparkSession, "anchors"))
    parts = [F.lit(part) for (part,) in blocks.select("part").distinct().collect()]
    everywhere = packs.withColumn("part", F.explode(F.array(*parts).cast("array<int>")))
    # one pack's pairs mostly follow each other; if not, a part just returns more rows
    pairs = everywhere.join(blocks, "part")
    found = pairs.select("pack", "anchors", "ids", "labels", "columns").mapInArrow(
        searched, "anchor_id long, at int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "at").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores.

    Scores are inner products of ``scaled_vectors``, exact below 2 to the power 53. An anchor's positives are the
    best vectors of its label, and a positive's negatives the best of other labels that score between ``percent``
    of it and as much. ``anchors`` is a part of ``vectors``. Vectors of unlike lengths don't compare.
    """
    spark = vectors.sparkSession
    blocks = materialize(vector_blocks(vectors), work_dir(spark, "vector-blocks"))
    anywhere = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = materialize(first_in_ranges(anchors.withColumn("ranges", anywhere), blocks, True, positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("rank").alias("at"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), work_dir(spark, "positives"))
    score = F.col("positive_score")
    wanted = near.groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct(
        "at", F.ceil(score * percent / 100).cast("double").alias("low"), score.cast("double").alias("high")))).alias("r"))
    ranges = F.transform("r", lambda r: F.struct(r.low.alias("low"), r.high.alias("high")))
    found = first_in_ranges(anchors.join(wanted, "vec_id").withColumn("ranges", ranges), blocks, False, negatives)
    found = found.select("anchor_id", (F.col("at") + 1).alias("at"), "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
    return found.join(near.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "at"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
