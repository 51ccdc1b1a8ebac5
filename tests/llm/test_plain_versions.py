"""Corpus operators against short plain versions of what they promise, on random texts made up for the tests."""

import random
import re
from collections import Counter

import pytest
import xxhash

from uptake.llm import decontamination, line_dedup, near_duplicates

DOCS = "doc_id long, text string"


def plain_cuts(texts: list[str], min_words: int) -> dict[int, set[int]]:
    """Lines to delete per text: those of any long stretch that stands earlier, but for the part that is that earlier one."""
    first, cuts = {}, {}
    for doc, text in enumerate(texts):
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                stretch = tuple(lines[a:b + 1])
                if sum(len(line.split()) for line in stretch) >= min_words:
                    where, start = first.setdefault(stretch, (doc, a))
                    if (where, start) != (doc, a):
                        begin = max(a, start + len(stretch)) if where == doc else a
                        cuts.setdefault(doc, set()).update(range(begin, b + 1))
    return cuts


@pytest.mark.parametrize("kinds", [2, 9, 40])
def test_deleted_lines_equal_those_of_all_stretches(spark, kinds):
    rng = random.Random(kinds)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) + f" {i}" for i in range(kinds)]
    texts = ["\n".join(rng.choice(["", " "]) + rng.choice(lines + [""]) for _ in range(rng.randint(0, 25))) for _ in range(40)]
    texts[20:25] = ["\n".join(texts[i].split("\n")[2:]) for i in range(5)]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS), 12).collect()
    assert {row.doc_id: set(row.lines) for row in found} == {doc: cut for doc, cut in plain_cuts(texts, 12).items() if cut}


def plain_fingerprint(text: str | None, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majorities_of_shingle_hashes(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É Ä  x\x1fy z", "a b c " * 50] + [
        " ".join(rng.choices(["the", "Of", "ß", "x-1", "\t"], k=rng.randint(1, 300))) for _ in range(60)]
    found = near_duplicates.fingerprints(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in found} == {i: plain_fingerprint(text, 3) for i, text in enumerate(texts)}


def _shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_benchmark_items_equal_those_of_all_windows(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [rng.choices(vocabulary, k=rng.randint(6, 90)) for _ in range(25)]
    docs = []
    for i in range(120):
        passage = list(items[i % 25])
        for _ in range(i // 25):  # from untouched to well below the limit
            passage[rng.randrange(len(passage))] = rng.choice(vocabulary)
        docs.append(rng.choices(vocabulary, k=95) + passage + rng.choices(vocabulary, k=95))
    expected = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            wanted = _shingles(item)
            for start in range(len(doc) - len(item) + 1):
                window = _shingles(doc[start:start + len(item)])
                if (both := (wanted & window).total()) and both >= 0.8 * (wanted | window).total():
                    expected.add((d, i))
                    break
    found = decontamination.contaminated_passages(
        spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(docs)], DOCS),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    assert 25 < len(expected) < 120 and {(row.doc_id, row.item_id) for row in found} == expected
