"""Whole-text tokenization at word speed, and token counts.

A byte-level BPE tokenizer never merges across the space in front of a word, so a text's ids are
the ids of its space-separated words in order. Words repeat far more often than texts do:
``WordEncoder`` runs the tokenizer once per distinct word and looks the rest up.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words a worker learns before the older half of its table goes, and their length at most. Together they
#: bound the table: 180 MB for ordinary words. Text without blanks is one long word, which isn't kept.
MAX_WORDS, MAX_LENGTH = 600_000, 40
#: Seconds without a task after which a worker forgets its words.
IDLE = 1.5
#: How a byte-level tokenizer splits ASCII text: each piece becomes ids on its own.
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Pieces of words that a worker remembers. They repeat more often than the words.
MAX_PIECES = 1 << 15
#: Marks words whose ids depend on their neighbours.
_NEEDS_CONTEXT = b"?"


class _ByteLetters(dict):
    """The tokenizer's byte alphabet for each letter met, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self._split(chr(code))[0][0]
        return self[code]


class WordEncoder:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    Ids come as little-endian unsigned 32-bit integers in one ``bytes`` object. Runs of white
    space around a space and the tokenizer's added tokens tie neighbouring words together, so texts
    that hold such a run are encoded whole; so is every text if the tokenizer isn't byte-level BPE.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        spec = json.loads(self._tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self._by_word = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex") is True and not split.get("add_prefix_space"))
        self._added = [token["content"] for token in spec.get("added_tokens", [])]
        self._by_word = self._by_word and not any(token.isalpha() for token in self._added)
        self._tokenize = self._tokenizer.model.tokenize
        self._letters = _ByteLetters(self._tokenizer) if self._by_word else {}
        self._space = " ".translate(self._letters)
        self._piece = lru_cache(MAX_PIECES)(self._model_ids)
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._idle: Timer | None = None

    def __enter__(self) -> WordEncoder:
        """Words stay known from task to task, but not while a worker has other work."""
        if self._idle:
            self._idle.cancel()
        return self

    def __exit__(self, *_) -> None:
        self._idle = Timer(IDLE, self.forget)
        self._idle.daemon = True
        self._idle.start()

    def forget(self) -> None:
        self._words, self._older = {}, {}
        self._piece.cache_clear()

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model_ids(self, piece: str) -> bytes:
        """Ids of what the tokenizer doesn't split."""
        return array("I", [token.id for token in self._tokenize(piece.translate(self._letters))]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word with the space before it."""
        letters = word.rstrip(".,")
        # a run of Latin, Greek or Cyrillic letters is one pre-token: the model alone will do
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0500"):
            spelled = letters if letters.isascii() else letters.translate(self._letters)
            ids = array("I", [piece.id for piece in self._tokenize(self._space + spelled)]).tobytes()
            return ids if letters == word else ids + self._piece(word[len(letters):])
        if not word or word[0].isspace() or any(token in word for token in self._added):
            return _NEEDS_CONTEXT
        if word.isascii() and len(word) <= MAX_LENGTH:
            return b"".join(map(self._piece, _PIECES.findall(" " + word)))
        return self._encode(" " + word)

    def _pieces(self, words) -> list[bytes]:
        """Ids of each word, encoded once per distinct word."""
        found = list(map(self._words.get, words))
        if None in found:
            if len(self._words) > MAX_WORDS:
                self._older, self._words = self._words, {}
            known = self._words
            for i, word in enumerate(words):
                if found[i] is None:
                    ids = known.get(word)
                    if ids is None:
                        ids = self._older.get(word) or self._word(word)
                        if len(word) <= MAX_LENGTH:
                            known[word] = ids
                    found[i] = ids
        return found

    def ids(self, text: str) -> bytes:
        """The ids of ``text``."""
        first, *words = text.split(" ")
        if self._by_word and first and not any(token in first for token in self._added):
            pieces = self._pieces(words)
            if _NEEDS_CONTEXT not in pieces:
                return self._encode(first) + b"".join(pieces)
        return self._encode(text)

    def count(self, text: str) -> int:
        """The number of ids of ``text``: pieces per distinct word, times the word's frequency."""
        first, *words = text.split(" ")
        if self._by_word and first and not any(token in first for token in self._added):
            frequency = Counter(words)
            pieces = self._pieces(list(frequency))
            if _NEEDS_CONTEXT not in pieces:
                total = sum(map(int.__mul__, map(len, pieces), frequency.values()))
                return (total + len(self._encode(first))) // 4
        return len(self._encode(text)) // 4


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process."""
    return WordEncoder(path)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per document: doc_id, UTF-8 bytes, tokens of its whole text, and whether they exceed ``limit``.

    Each task counts a distinct word's pieces once and joins them to the documents' word
    frequencies; no id list of a document is built and nothing is shuffled. A null text counts as
    empty, repeated rows stay, other columns are dropped.
    """
    def count(batches):
        with word_encoder(tokenizer_path) as encoder:
            for batch in batches:
                counts = [encoder.count(text.as_py()) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    counted = slim.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
