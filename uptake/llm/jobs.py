"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet``
(page_id, url) and ``benchmark.parquet`` (item_id, text). Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    line_dedup,
    manifest,
    near_duplicates,
    negatives,
    packing,
    text_quality,
    token_files,
    tokens,
    url_filter,
)
from uptake.session import work_dir
from uptake.sources.sinks import materialize


#: Hosts and starts of paths with the verdict on them and all below.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the corpus as token-id files and checks them: place, length and checksum per document."""
    path = output_dir or work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens, with its checksum."""
    return pack(table(spark, tables_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    pieces = packing.tokenized_pieces(docs, default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # written here, so that a task runs one Python worker at a time
    return packing.place_pieces(materialize(pieces, work_dir(docs.sparkSession, "tokenized-pieces")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return tokens.token_counts(table(spark, tables_dir, "documents"), default_tokenizer())


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest url rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), rules)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training and reads them back: turns, loss mask and checksums."""
    return chat_format.conversation_checksums(chat_format.format_conversations(conversations))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: shingles of three words, at most three bits apart."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), words=3, distance=3)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition and distance from ordinary prose of every document, with the verdict."""
    judged = text_quality.judge_documents(table(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "char_distance", "word_distance")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and similarity of the passage."""
    return decontamination.contaminated_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "n_deleted")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every whole text and the bytes they decode to, as counts and checksums."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode_documents(table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_documents(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.id_text(F.col("ids")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Every document's proof in the corpus manifest, and whether its leaf as ``received`` leads to the root."""
    proved = manifest.document_proofs(docs, ("received",))
    folded = manifest.folded_root(F.col("received"), F.col("proof"))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Five negatives for each of the five positives of every hundredth vector."""
    vectors = materialize(negatives.scaled_vectors(embeddings), work_dir(embeddings.sparkSession, "vectors"))
    return negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
