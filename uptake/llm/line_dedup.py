"""Deletes passages of whole lines that stand earlier in the corpus already.

Every stretch of lines with at least ``min_words`` words is a window. The smallest line hash of a
window is its fingerprint, so equal stretches always share one. Only around fingerprints that occur
more than once are matches extended, line by line to both sides, to all windows they lie in.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize


def _windows(counts: list[int], min_words: int) -> list[tuple[int, int]]:
    """First and last line of each shortest window, from every line on and back from every line."""
    total, found, n = [0, *accumulate(counts)], set(), len(counts)
    last = first = 0
    for line in range(n):
        while last < n and total[last] - total[line] < min_words:
            last += 1
        if total[last] - total[line] >= min_words:
            found.add((line, last - 1))
        while total[line + 1] - total[first + 1] >= min_words:
            first += 1
        if total[line + 1] - total[first] >= min_words:
            found.add((first, line))
    return sorted(found)


def _lines(text: str) -> list[str]:
    return [line for line in map(str.strip, text.split("\n")) if line]


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, copy (hash of the text) and the numbers of its lines to delete, where there are any."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches):
        for batch in batches:
            rows = []
            for text in batch.column(2):
                lines = _lines(text.as_py())
                hashes = [xxhash.xxh3_128_digest(line.encode()) for line in lines]
                counts = [len(line.split()) for line in lines]
                marks = {min(hashes[a:b + 1]) for a, b in _windows(counts, min_words)}
                rows.append((hashes, counts, list(marks)))
            hashes, counts, marks = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hashes, pa.list_(pa.binary())),
                 pa.array(counts, pa.list_(pa.int32())), pa.array(marks, pa.list_(pa.binary()))],
                ["doc_id", "copy", "hashes", "counts", "marks"])

    texts = docs.where(F.length("text") > 0).select("doc_id", F.xxhash64("text").alias("copy"), "text")
    lines = materialize(texts.mapInArrow(hashed, f"doc_id {kind}, copy long, hashes array<binary>, counts array<int>, "
                                                 "marks array<binary>"), work_dir(spark, "lines"))
    marks = lines.select("doc_id", "copy", F.explode("marks").alias("mark"))
    repeated = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    # a document's own fingerprints are few; its lines come along once
    matched = marks.join(repeated, "mark").groupBy("doc_id", "copy").agg(F.collect_set("mark").alias("matched"))
    # a fingerprint also repeats inside one document
    own = lines.where(F.size(F.array_distinct("hashes")) < F.size("hashes")).select("doc_id", "copy", "marks")
    matched = matched.unionByName(own.withColumnRenamed("marks", "matched")).groupBy("doc_id", "copy").agg(
        F.array_distinct(F.flatten(F.collect_list("matched"))).alias("matched"))

    def extended(batches):
        for batch in batches:
            rows = []
            for doc_id, copy, hashes, counts, marks in zip(*(c.to_pylist() for c in batch.columns)):
                marks = set(marks)
                rows += [(doc_id, copy, a, b, xxhash.xxh3_128_digest(b"".join(hashes[a:b + 1])))
                         for a, b in _windows(counts, min_words) if not marks.isdisjoint(hashes[a:b + 1])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), [batch.schema[0].type, pa.int64(), pa.int32(), pa.int32(), pa.binary()])],
                    ["doc_id", "copy", "first", "last", "run"])

    matched = matched.withColumnsRenamed({"doc_id": "of", "copy": "of_copy"})
    around = lines.join(matched, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy"))).select(
        "doc_id", "copy", "hashes", "counts", "matched")
    runs = materialize(around.mapInArrow(extended, f"doc_id {kind}, copy long, first int, last int, run binary").distinct(),
                       work_dir(spark, "runs"))
    earliest = runs.groupBy("run").agg(F.min(F.struct("doc_id", "copy", "first", "last")).alias("e"), F.count("*").alias("n"))
    later = runs.join(earliest.where("n > 1").select("run", "e"), "run")
    within = F.col("doc_id").eqNullSafe(F.col("e.doc_id")) & (F.col("copy") == F.col("e.copy"))
    # where a run overlaps its own first occurrence, that one stays whole
    begin = F.when(within, F.greatest("first", F.col("e.last") + 1)).otherwise(F.col("first"))
    later = later.withColumn("first", begin).where("first <= last")
    return later.select("doc_id", "copy", F.explode(F.sequence("first", "last")).alias("line")).groupBy(
        "doc_id", "copy").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with their texts short of repeated passages, and n_deleted, the lines deleted.

    A line goes if it lies in a stretch of whole lines with ``min_words`` words or more that stands
    in a document with a smaller id, or earlier in its own. So the first occurrence of each line
    stays. Lines are compared without outer white space; blank ones are passed over and stay. Rows
    with equal id and text are one document. A column ``n_deleted`` of the input is replaced.
    """
    cuts = repeated_lines(docs, min_words).withColumnsRenamed({"doc_id": "_of", "copy": "_copy", "lines": "_lines"})

    @F.pandas_udf("string")
    def cut(texts, lines):
        return texts.combine(lines, _without)

    joined = docs.join(cuts, docs.doc_id.eqNullSafe(F.col("_of")) & (F.xxhash64(docs.text) == F.col("_copy")), "left")
    whole = F.col("_lines").isNull()
    text = F.when(whole, docs.text).otherwise(cut(F.when(whole, "").otherwise(docs.text), "_lines"))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_deleted"],
                         F.when(whole, 0).otherwise(F.size("_lines")).alias("n_deleted"))


def _without(text: str, numbers) -> str:
    """``text`` without its non-blank lines of these ``numbers``."""
    if numbers is None:
        return text
    gone, number, kept = set(numbers), -1, []
    for line in text.split("\n"):
        number += bool(line.strip())
        if not line.strip() or number not in gone:
            kept.append(line)
    return "\n".join(kept)
