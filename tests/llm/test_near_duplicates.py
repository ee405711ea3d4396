"""Near duplicates against a comparison of all pairs in plain Python."""

import random
import re

from litsearch.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component string, side int"


def shingle_set(text, words):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def by_all_pairs(rows, words, percent):
    sets = [shingle_set(row[1], words) for row in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, row in enumerate(rows):
        least[top(i)] = min(least.get(top(i), row[0]), row[0])
    return sorted((row[0], len(sets[i]), least[top(i)], row[0] == least[top(i)]) for i, row in enumerate(rows))


def made_up_texts():
    """Invented word sequences: copies, edited copies, short, empty and long ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(3000)] + ["Then", "AND"]
    texts = []
    for length in (4, 30, 120, 400):
        for _ in range(4):
            base = [rng.choice(vocabulary) for _ in range(length)]
            for edits in (0, 0, 1, 2, length // 40, length // 12, length // 5):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, "", " \n\t", "one", "ONE", "one two", "word " * 5000, "WORD " * 7000]
    rng.shuffle(texts)
    return [(3 * i + 1, text, "extra column", 1) for i, text in enumerate(texts)]


def test_components_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for words in (4, 5):
        got = near_duplicates(docs, words=words)
        assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        assert sorted(map(tuple, got.collect())) == by_all_pairs(rows, words, 80)


def test_groups_larger_than_a_block_keep_every_link(spark):
    rows = made_up_texts()[:60]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates(docs, words=4, hubs=2, block=2)
    assert sorted(map(tuple, got.collect())) == by_all_pairs(rows, 4, 80)


def test_no_rows_and_nulls(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", None, None), (None, None, None, None), (2, "a b c d e f", None, None), (2, "x", None, None)]
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 2, 2, False), (None, 0, None, True), (2, 2, 2, True), (2, 1, 2, True)}


def test_rows_without_an_id_are_compared(spark):
    """Made-up texts that differ in one word of forty."""
    words = [f"w{i}" for i in range(40)]
    near = [" ".join([*words[:39], last]) for last in ("x", "y", "z")]
    rows = [(None, near[0], None, None), (5, near[1], None, None), (None, "p q r s t u", None, None), (5, "p q r s t v", None, None),
            (None, near[2], None, None), (None, near[2], None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 2, 0, True), (0, 36, 5, False), (0, 36, 5, False), (0, 36, 5, False), (5, 2, 5, True), (5, 36, 5, True)]


def test_large_key_sets_are_shuffled(spark):
    rows = made_up_texts()
    spark.conf.set("litsearch.broadcast.maxBytes", "0")
    try:
        assert sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())) == by_all_pairs(rows, 5, 80)
    finally:
        spark.conf.unset("litsearch.broadcast.maxBytes")
