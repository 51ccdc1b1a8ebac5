"""Byte-level BPE, the corpus manifest and hard negatives against plain versions."""

import base64
import math
import os
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from uptake.llm import byte_bpe, manifest, negatives


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    with open(ranks, "rb") as lines:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=known, special_tokens={})


# texts made up for the test: long runs, contractions and white space where chunks meet
TEXTS = [None, "", " ", "we'll they're I'd've " * 20, "a" * 300, "  \n\n \t x" * 30, "word " * 60 + "b" * 90 + " end's" * 40,
         "日本語のテキスト、" * 25, "<|endoftext|> 12345 !?!? " * 12, " " * 200 + "x", "\r\n" * 80 + "é🙂" * 40, "short"]


@pytest.mark.parametrize(("size", "overlap"), [(7, 5), (40, 12), (64, 32), (1 << 16, 1 << 10)])
def test_chunked_encoding_equals_encoding_in_one_go(spark, ranks, plain, size, overlap):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS + TEXTS[3:5])], "doc_id long, text string, ids string")
    docs = docs.unionByName(docs.where("doc_id = 6"))
    encoded = byte_bpe.encode_documents(docs, ranks, size=size, overlap=overlap)
    rows = byte_bpe.decode_documents(encoded, ranks).collect()
    assert len(rows) == len(TEXTS) + 3 and sum(r.doc_id == 6 for r in rows) == 2
    for row in rows:
        text = (TEXTS + TEXTS[3:5])[row.doc_id] or ""
        assert list(row.ids) == plain.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_long_texts_are_cut_where_pieces_end(spark):
    text = "The quick brown fox doesn't jump. " * 50
    docs = spark.createDataFrame([(1, text), (2, "x" * 500 + " y" * 100)], "doc_id long, text string")
    rows = byte_bpe.text_segments(docs, byte_bpe.PATTERN, 100, 30).collect()
    parts = {i: [r.text for r in sorted(rows, key=lambda r: r.segment) if r.doc_id == i] for i in (1, 2)}
    assert len(parts[1]) == 17 and "".join(parts[1]) == text
    assert len(parts[2]) == 1, "a piece that covers the overlap keeps its text together"


def digest(*nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """Root and proofs, by the definition."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            beside = place ^ 1
            paths[leaf].append(nodes[beside] if beside < len(nodes) else "")
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], paths


@pytest.mark.parametrize("bits", [1, 2, 10])
def test_manifest_equals_its_definition(spark, bits):
    langs = [None] * 5 + ["en"] * 37 + ["é"] + ["de"] * 8 + [""] * 2
    rows = [(i * 7 % 101, None if i % 9 == 0 else f"text ü {i}", lang, None if i % 4 == 0 else "web", None if i % 5 == 0 else i)
            for i, lang in enumerate(langs)]
    rows.append(rows[8])  # a repeated row is one more leaf
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    def leaf(doc_id, text, lang, source, n_chars):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    order = sorted(set(langs), key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((row[0], leaf(*row)) for row in rows if row[2] == lang) for lang in order}
    lower = {lang: tree([node for _, node in leaves]) for lang, leaves in trees.items()}
    root, above = tree([lower[lang][0] for lang in order])
    want = sorted((doc_id, node, lower[lang][0], root, digest(*path, *above[at]), root)
                  for at, lang in enumerate(order) for (doc_id, node), path in zip(trees[lang], lower[lang][1]))
    proved = manifest.document_proofs(docs, bits=bits)
    got = proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")),
                        manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(tuple, got)) == want
    forged = proved.select(manifest.folded_root(F.sha2("leaf", 256), F.col("proof")).alias("r")).where(F.col("r") == root)
    assert forged.isEmpty()


def test_manifest_of_one_and_no_document(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    row = manifest.document_proofs(docs).first()
    assert row.leaf == row.subroot == row.root == digest("1:1----") and row.proof == []
    assert manifest.document_proofs(docs.limit(0)).isEmpty()


def test_a_range_of_leaves_asks_for_the_fewest_nodes():
    assert manifest.missing_nodes(range(4, 8), 16, 4) == [(2, 0), (3, 1)]
    assert sorted(manifest.missing_nodes(range(3, 5), 7, 3)) == [(0, 2), (0, 5), (1, 0), (1, 3)]


def mined(rows, every, percent=80, n=5):
    """Hard negatives by comparing every pair."""
    valid = {i: (label, np.floor(np.array(v, float) * 256)) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (i for i in valid if i % every == 0):
        near = sorted((-int(valid[a][1] @ v), i, label) for i, (label, v) in valid.items() if i != a)
        for score, positive, _ in [x for x in near if x[2] == valid[a][0]][:n]:
            fits = [x for x in near if x[2] != valid[a][0] and percent * -score <= 100 * -x[0] <= 100 * -score][:n]
            found |= {(a, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 64)
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=20) / 4 + draw.integers(0, 2)).tolist(), int(draw.integers(0, 3))) for i in range(700)]
    rows += [(i, rows[3][1], i % 3) for i in range(700, 900)]  # many equal vectors
    rows += [(900, None, 1), (901, [0.5] * 19 + [None], 1), (902, [float("nan")] * 20, 1), (903, [0.1] * 20, None), (910, [0.0] * 20, 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    vectors = negatives.scaled_vectors(table).cache()
    got = negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == mined(rows, 10)
    assert negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).isEmpty()
