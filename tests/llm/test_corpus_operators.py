"""Corpus operators on small rows made up for the tests, against plain versions of each."""

import hashlib
import os
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from uptake.llm import chat_format, decontamination, jobs, licenses, line_dedup, near_duplicates
from uptake.llm import packing, text_quality, token_files, tokens, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string"
ODD_TEXTS = [None, "", " ", "one", "two words", "a  b   c", "a \n b\t", "x <|endoftext|> y", "it's  'll, é ß.", "ab " * 3000,
             "\x1f  \x1f", "same text here", "same text here", "<|endoftext|>", "tail   "]
WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None, None, None, "clash") for i, t in enumerate(ODD_TEXTS)], DOCS)


def prose(start, n):
    return " ".join(WORDS[(start + i * i) % 400] for i in range(n))


def expected_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_words_of_several_pieces_encode_each_piece_once(tokenizer, monkeypatch):
    encoder, whole = tokens.WordEncoder(tokenizer), []
    monkeypatch.setattr(encoder, "_encode", lambda text, encode=encoder._encode: whole.append(text) or encode(text))
    text = "start it's x-ray's 12.5% a\n\nb end.\n\tNext 'll'd __init__() tab\t\n last\n"
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == expected_ids(tokenizer, text)
    assert whole == ["start"]


def test_word_encoder_equals_the_tokenizer(tokenizer):
    encoder = tokens.WordEncoder(tokenizer)
    for text in filter(None, ODD_TEXTS):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == expected_ids(tokenizer, text)
        assert encoder.count(text) == len(expected_ids(tokenizer, text))


def test_word_table_keeps_no_long_words_and_empties_when_idle(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "IDLE", 0.05)
    encoder = tokens.WordEncoder(tokenizer)
    # made up for the test: text without blanks
    texts = ["一二三四五六七八九十" * 300 + str(i) for i in range(50)] + ["a plain text of words"]
    with encoder:
        for text in texts:
            for _ in range(2):
                encoder.ids("x " + text)
        assert sorted(encoder._words) == ["a", "of", "plain", "text", "words"]
    time.sleep(0.5)
    assert not encoder._words and encoder.ids("x y") == encoder._encode("x y")


def test_word_encoder_forgets_words_and_learns_them_again(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 5)
    encoder = tokens.WordEncoder(tokenizer)
    for start in range(0, 60, 7):
        text = f"{prose(start, 9)}, l'été\u00a0 42% \u00a0y {prose(start + 3, 9)}.\n"
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == expected_ids(tokenizer, text)
        assert encoder.count(text) == len(expected_ids(tokenizer, text))


def test_token_counts(odd_docs, tokenizer):
    for row in tokens.token_counts(odd_docs, tokenizer).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(expected_ids(tokenizer, text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512)


def test_token_files_round_trip(spark, odd_docs, tokenizer, scratch):
    token_files.write_token_files(odd_docs, scratch, tokenizer)
    start = 0
    for row in sorted(token_files.read_token_files(spark, scratch).collect()):
        ids = [*expected_ids(tokenizer, ODD_TEXTS[row.doc_id]), 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert token_files.read_document(spark, scratch, 4) == [*expected_ids(tokenizer, ODD_TEXTS[4]), 0]
    assert token_files.read_document(spark, scratch, 99) is None


def test_packing_is_gapless_and_whole(odd_docs, tokenizer):
    placed = packing.place_pieces(packing.tokenized_pieces(odd_docs, tokenizer, size=64), size=64).collect()
    ids = {}
    for row in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids.get(row.doc_id, [])) and (row.length == 64 or row.piece == 0)
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert ids == {i: [*expected_ids(tokenizer, t), 0] for i, t in enumerate(ODD_TEXTS)}
    ends = Counter()
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64


def test_two_short_pieces_replace_one_that_leaves_a_gap():
    plan = packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)  # 6 + 3 leaves 1, 6 + 2 + 2 none
    assert {(n, first) for n, _, _, first, _ in plan.tolist()} == {(6, 0), (2, 0), (3, 1)}


def test_url_rules(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/x?q", "http://net/", "http://x.net", "http://a.net/p#f",
            "http://notnet/", "http://b.example.com/de/1", "http://w.org/fr/", "http://example.net.org/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(jobs.URL_RULES, "rule string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [found[i][2] for i in range(3, 10)] == ["net/", None, "net/", None, "example.com/de/", "org/fr/", None]


def test_long_url_lists_of_many_shapes(spark):
    rng = np.random.default_rng(3)

    def part(n):
        return "".join(rng.choice(["a", "b"], n))
    rules = {f"{'.'.join(part(1) for _ in range(rng.integers(1, 4)))}/{part(rng.integers(0, 40))}": str(rng.choice(["block", "allow"]))
             for _ in range(600)}
    urls = [f"x://{part(1)}.{rule}{part(3)}" for rule in list(rules)[:300]] + [f"x://{part(1)}.{part(1)}/{part(9)}" for _ in range(100)]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                  spark.createDataFrame(list(rules.items()), "rule string, verdict string"), "other").collect()
    assert len(found) == len(urls)
    for row in found:
        labels = row.host.split(".")
        fits = [rule for i in range(len(labels)) for end in range(len(row.path) + 1)
                if (rule := ".".join(labels[i:]) + row.path[:end]) in rules]
        best = max(fits, key=lambda rule: (len(rule), rule), default=None)
        assert (row.rule, row.verdict) == (best, rules.get(best, "other"))


def test_cascade_is_exact_over_many_keys(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) AS key")
    listed = universe.where("hash(key) % 5 = 0")
    cascade = url_filter.Cascade(listed, universe, 20_000)
    hashed = url_filter._hashed(universe)
    held = hashed.where(cascade.column(hashed["first"], hashed["second"])).select("key")
    assert len(cascade.levels) > 2
    assert held.exceptAll(listed).isEmpty() and listed.exceptAll(held).isEmpty()


def test_chat_format_round_trip(spark):
    said = ["", "### user: x</turn>\n", "\\", "\\### </turn>", "####  ##", "é</turn", None, "plain"]
    rows = [(c, i, role, said[(c + i) % len(said)]) for c in range(8)
            for i, role in enumerate(["user", "assistant", None, "a: b\\", "assistant"])]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for row in formatted.collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == row.conv_id]
        assert chat_format.read_turns(row.text) == turns
        raw = row.text.encode()
        learnt = [chat_format.plain(raw[a:b].decode()) for a, b in zip(row.loss_from, row.loss_to)]
        assert learnt == [text for role, text in turns if role == "assistant"]
    for row in chat_format.conversation_checksums(formatted).collect():
        turns = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in rows if c == row.conv_id)
        assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest() and row.n_turns == 5


def test_near_fingerprints_are_linked_with_and_without_hubs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63, 60, dtype=np.int64)
    flips = [np.bitwise_xor.reduce([np.int64(1) << np.int64(b) for b in rng.integers(0, 63, 3)]) for _ in range(300)]
    values = sorted({int(base[i % 60] ^ flip) for i, flip in enumerate(flips)} | set(base[:30].tolist()))
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    expected = {v: root(v) for v in values if any(root(v) == root(u) for u in values if u != v)}
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for dense in (5_000, 1):
        links = near_duplicates.linked_fingerprints(nodes, 3, dense)
        assert dict(near_duplicates.connected_components(links).collect()) == expected


def test_near_duplicate_groups(odd_docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(odd_docs).collect()}
    assert found[0].fingerprint == "0" * 16 and found[2].component_id == 0 and found[12].component_id == 11


def test_repeated_passages_go_and_first_ones_stay(spark):
    passage, short = prose(1, 60), prose(7, 12)
    texts = [f"{prose(30, 9)}\n{passage}\n{short}", f"{short}\n\n{passage}\n{prose(90, 8)}", short, None, "",
             "\n".join([prose(200, 10)] * 12), f"{prose(50, 30)}\n{prose(60, 30)}", f"x\n{prose(50, 30)}\n{prose(60, 30)}\ny"]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    cut = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert cut[1].text == f"{short}\n\n{prose(90, 8)}" and cut[1].n_deleted == 1
    assert cut[5].text == "\n".join([prose(200, 10)] * 5)
    assert cut[7].text == "x\ny"
    assert all(cut[i].text == texts[i] and not cut[i].n_deleted for i in (0, 2, 3, 4, 6))


def test_benchmark_passages_are_found_verbatim_and_edited(spark):
    item = prose(3, 40)
    edited = item.split()[:-2] + ["other", "end"]
    texts = [f"{prose(100, 50)} {item.upper()}, {prose(5, 9)}", " ".join(edited), item[:60], None, "", prose(11, 80)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated_passages(docs, items).collect()}
    assert found.keys() == {(0, 7), (1, 7)}
    assert (found[0, 7].start, found[0, 7].n_words, found[0, 7].similarity) == (50, 40, 1.0)
    assert found[1, 7].similarity == pytest.approx(34 / 38)


def test_license_notices_and_inheritance(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/x.txt", prose(1, 30)), ("a/b/COPYING", licenses.TEMPLATES[0][1]),
            ("a/b/c/y.txt", None), ("a/b/z.txt", f"{prose(2, 20)}\nLicensed under CC BY-NC 4.0.\n"), (None, "")]
    files = spark.createDataFrame([(p, t, "clash") for p, t in rows], "path string, text string, license string")
    found = {r.path: (r.license, r.origin) for r in licenses.scan_licenses(files).collect()}
    assert found == {"LICENSE": ("MIT", "file"), "a/x.txt": ("MIT", "directory"), "a/b/COPYING": ("Apache-2.0", "file"),
                     "a/b/c/y.txt": ("Apache-2.0", "directory"), "a/b/z.txt": ("CC-BY-NC-4.0", "file"), None: (None, None)}


def test_words_are_counted_before_they_are_joined(spark, monkeypatch):
    plans, write = {}, licenses.materialize

    def noted(df, root):
        plans[root.rsplit("/", 1)[-1].rsplit("-", 1)[0]] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, root)

    monkeypatch.setattr(licenses, "materialize", noted)
    files = spark.createDataFrame([("a", "Released under the MIT License"), ("b", prose(1, 30))], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(files).collect()} == {"a": "MIT", "b": None}
    assert "Join" in plans["word-weights"] and "Generate explode(array_distinct" not in plans["word-weights"]


def test_licences_are_told_apart(spark):
    # openings as licence files word them, with made-up text around
    bsd = ["Copyright (c) 2020, Someone\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted "
           "provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
           "list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n"
           "this list of conditions and the following disclaimer in the documentation\nand/or other materials provided with the distribution.\n\n",
           "3. Neither the name of the copyright holder nor the names of its contributors\nmay be used to endorse or promote products derived from "
           "this software without\nspecific prior written permission.\n\n",
           "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"\nAND ANY EXPRESS OR IMPLIED WARRANTIES"]
    texts = {"GPL-2.0": ["GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.,",
                         "# This work is licensed under the GNU General Public License,\n# version 2.",
                         " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version."],
             "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc."],
             "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc."],
             "Apache-2.0": ["Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/"],
             "MPL-2.0": ["Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n--------------"],
             "MIT": [f"{prose(1, 140)} Released under the MIT License. {prose(5, 140)}",
                     "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
                     "documentation files (the \"Software\"), to deal\nin the Software without restriction, including"],
             "BSD-2-Clause": [bsd[0] + bsd[2]], "BSD-3-Clause": ["".join(bsd)]}
    texts["GPL-2.0"][2] = (" * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public "
                           "License as published by\n" + texts["GPL-2.0"][2])
    rows = [(f"{name}/{i}.txt", f"{text}\n{prose(i, 50)}") for name, own in texts.items() for i, text in enumerate(own)]
    rows += [(f"none/{i}.txt", prose(i, 80) + " the version of this license and the software is free of charge for public use") for i in range(30)]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: None if path.startswith("none") else path.split("/")[0] for path, _ in rows}


def test_quality_counts(spark):
    texts = [None, "", "a b c a b c", "#x\n#x\n\n$ <y>", " ".join(WORDS[:40] * 3), prose(0, 300)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    for row in text_quality.judge_documents(docs).collect():
        words = (texts[row.row.doc_id] or "").split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.base_failed == (len(words) < 50 or len(inside) * 2 > len(words)) and not (row.kept and row.base_failed)


def english(seed, n):
    """Made-up words, every third a common English one."""
    rng, common = np.random.default_rng(seed), text_quality.COMMON_WORDS["en"].split()
    return " ".join(str(rng.choice(common if i % 3 == 0 else WORDS)) for i in range(n))


def kept_ids(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", None, None, None) for i, t in enumerate(texts)], DOCS)
    return sorted(r.row.doc_id for r in text_quality.judge_documents(docs).where("kept").collect())


@pytest.mark.parametrize("different", [1, 30])
def test_a_third_of_junk_does_not_move_the_verdicts(spark, different):
    # broken text made up for the test: copies of one, or as many different ones
    junk = [" ".join(f"#{word}|*$&" for word in english(100 + i % different, 150).split()) for i in range(30)]
    assert kept_ids(spark, [english(i, 150) for i in range(60)] + junk) == list(range(60))


def test_short_texts_are_judged_too(spark):
    # junk made up for the test: words without a sentence, and a table's cells
    junk = [prose(i, 60) for i in range(4)] + [" ".join(f"{word}|" for word in english(200 + i, 80).split()) for i in range(4)]
    kept = kept_ids(spark, [english(i, 55 + i % 40) for i in range(60)] + junk)
    assert len(kept) >= 58 and max(kept) < 60


def test_empty_tables(spark, odd_docs, tokenizer, scratch):
    none = odd_docs.limit(0)
    token_files.write_token_files(none, scratch, tokenizer)
    items = spark.createDataFrame([], "item_id long, text string")
    empty = [tokens.token_counts(none, tokenizer), token_files.read_token_files(spark, scratch),
             packing.place_pieces(packing.tokenized_pieces(none, tokenizer)), near_duplicates.near_duplicate_groups(none),
             line_dedup.remove_repeated_lines(none), text_quality.judge_documents(none),
             decontamination.contaminated_passages(odd_docs, items), decontamination.contaminated_passages(none, items),
             licenses.scan_licenses(none.selectExpr("source AS path", "text"))]
    assert all(df.isEmpty() for df in empty)


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, small_dir, scratch):
    import corpus_pipeline

    columns = ["doc_id", "text", "lang", "source"]
    given = spark.read.parquet(f"{small_dir}/documents.parquet").select(*columns)
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    item = max((row.text for row in benchmark.collect() if row.text), key=len)
    good = jobs.document_quality(spark, small_dir).where("kept AND n_words BETWEEN 150 AND 400").select("doc_id")
    clean = given.join(good, "doc_id").where("lang = 'en'").orderBy("doc_id").first()
    # made up for the test: a copy, a text around a benchmark item, noise and an empty text
    words = clean.text.split()
    rows = [(-1, clean.text, "en", "x"), (-2, " ".join(words[60:] + [item] + words[:60]), "en", "x"),
            (-3, "# $ % & | " * 80, "en", "x"), (-4, None, None, None)]
    given.where(f"doc_id != {clean.doc_id}").unionByName(spark.createDataFrame(rows, given.schema)).unionByName(
        spark.createDataFrame([(-5, clean.text, "en", "x")], given.schema)).write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    placed = corpus_pipeline.run(spark, scratch).collect()
    kept = {row.doc_id for row in placed}
    assert -5 in kept and not kept & {-1, -2, -3, -4}, "of copies the one with the smallest id stays"
    assert len(kept) > 0.5 * given.count()
    used = Counter()
    for row in placed:
        used[row.sequence_id] += row.length
    assert max(used.values()) <= 2048 and len(used) <= sum(used.values()) / 2048 * 1.05 + 1
