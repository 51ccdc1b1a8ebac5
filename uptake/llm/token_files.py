"""Token-id files: one zstandard frame per document under a shared dictionary.

A folder written here holds three Parquet tables, so any store that Spark writes to will do:

* ``dictionary``: one row with the dictionary, its hash and the width of a stored id in bytes.
* ``blocks``: documents in ascending id order, a few megabytes of frames a row. Beside the frames
  lie the document ids, token counts and end offsets, so that one short document is read by
  decompressing its own frame alone.
* ``files``: how many ids stand before each file's first one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from uptake.llm.tokens import word_encoder

#: The dictionary is trained on at most this many documents of at most this many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 1_000, 8_000
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 4 * 1024 * 1024


def _train(docs: DataFrame, tokenizer_path: str, width: str, end_id: int) -> bytes:
    """A dictionary from a bounded sample of short documents, the ones that need it."""
    every = max(1, docs.count() // SAMPLE_DOCS)
    drawn = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) & F.length("text").between(1, SAMPLE_CHARS))
    sample = drawn.select("text").limit(SAMPLE_DOCS).collect()
    encoder = word_encoder(tokenizer_path)
    arrays = [_stored(encoder.ids(row.text), width, end_id) for row in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
        return b"".join(arrays)[:DICTIONARY_BYTES] or bytes(8)


def _stored(ids: bytes, width: str, end_id: int) -> bytes:
    return np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(width).tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id`` to each document and write the ids to ``path``, a new folder.

    Null texts count as empty. Rows with equal ids follow each other in any order, null ids come
    first, and other columns are not stored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = word_encoder(tokenizer_path).vocabulary
    width = "<u2" if max(vocabulary, end_id + 1) <= 2**16 else "<u4"
    dictionary = _train(docs, tokenizer_path, width, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches):
        frame = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        start, ids, counts, ends, frames = 0, [], [], [0], []

        def block():
            return pa.RecordBatch.from_pylist([{
                "file": part, "start": start, "ids": ids, "counts": counts, "ends": ends[1:],
                "frames": b"".join(frames), "dictionary": digest}], schema)

        with word_encoder(tokenizer_path) as encoder:
            for batch in batches:
                for part, doc_id, text in zip(*batch.columns):
                    part, stored = part.as_py(), _stored(encoder.ids(text.as_py()), width, end_id)
                    ids.append(doc_id.as_py())
                    counts.append(len(stored) // int(width[-1]))
                    frames.append(frame(stored))
                    ends.append(ends[-1] + len(frames[-1]))
                    if ends[-1] >= BLOCK_BYTES:
                        yield block()
                        start, ids, counts, ends, frames = start + sum(counts), [], [], [0], []
        if ids:
            yield block()

    schema = pa.schema([("file", pa.int32()), ("start", pa.int64()), ("ids", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                        ("frames", pa.binary()), ("dictionary", pa.string())])
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.select(F.spark_partition_id().alias("file"), "doc_id", "text").mapInArrow(
        blocks, "file int, start long, ids array<long>, counts array<long>, ends array<long>, "
                "frames binary, dictionary string")
    # the frames are compressed already
    written.write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("file").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = F.coalesce(F.sum("n").over(W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    sizes.select("file", before.alias("before")).coalesce(1).write.parquet(f"{path}/files")
    spark.createDataFrame([(digest, bytearray(dictionary), width)], "hash string, dictionary binary, width string") \
        .coalesce(1).write.parquet(f"{path}/dictionary")


def _decompressor(spark: SparkSession, path: str):
    row = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest, width = bytes(row.dictionary), row.hash, row.width

    def opened(found: str):
        if found != digest:
            raise ValueError(f"{path} was written with dictionary {found}, not {digest}")
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        return lambda frame: np.frombuffer(unpack(frame), width).astype("<u4").tobytes()
    return opened


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``path``: doc_id, start (ids of all documents before it), n_tokens and
    ids, as little-endian unsigned 32-bit integers."""
    opened = _decompressor(spark, path)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                unpack, frames, ends = opened(row["dictionary"]), row["frames"], row["ends"]
                starts = np.cumsum([row["before"] + row["start"], *row["counts"][:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(starts), pa.array(row["counts"], pa.int64()),
                     pa.array([unpack(frames[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/files")  # a row for each file written
    return spark.read.parquet(f"{path}/blocks").join(F.broadcast(files), "file").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, by its offset: only its own frame leaves the store."""
    blocks = spark.read.parquet(f"{path}/blocks").where(F.array_contains("ids", F.lit(doc_id).cast("long")))
    place = F.array_position("ids", F.lit(doc_id).cast("long")).cast("int")
    begin = F.when(place > 1, F.get("ends", place - 2)).otherwise(F.lit(0))
    frame = F.substring("frames", (begin + 1).cast("int"), (F.get("ends", place - 1) - begin).cast("int"))
    row = blocks.select("dictionary", frame.alias("frame")).first()
    if row is None:
        return None
    return np.frombuffer(_decompressor(spark, path)(row.dictionary)(bytes(row.frame)), "<u4").tolist()
