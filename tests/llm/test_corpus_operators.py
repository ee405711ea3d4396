"""Corpus operators on small invented rows, against plain Python or an exact round trip.

All texts, chat turns and insults here are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litsearch.llm import chat_tree, compression, curriculum, packing, token_counts, top_products, weak_labels
from litsearch.llm.divergence import with_divergence
from litsearch.llm.weak_labels import with_quality

TOKENIZER = "byte_bpe_50k.json"
DOCS = "doc_id long, text string, lang string, source string, size int, kept string"
ODD = [None, "", " \n ", "one", "Ünï côde 中文 　 x's  y\n\n z ", "again " * 3000, "<|endoftext|> </s>", "a  <|endoftext|> b<|endoftext|><|endoftext", "|><|endoftext|>"]


def odd_docs(spark):
    rows = [(i, text, None if i % 2 else "en", None if i % 3 else "s", 1, "x") for i, text in enumerate(ODD * 2)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], DOCS)


def reference_ids(text):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_hold_all_ids_and_fill_sequences(spark):
    docs = odd_docs(spark)
    rows = packing.pack(packing.token_pieces(docs, TOKENIZER).checkpoint()).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.start)):
        ids.setdefault(r.doc_id, []).extend(r.ids)
    for doc_id, text in enumerate(ODD * 2):
        assert ids[doc_id] == (reference_ids(text) + [2]) * (2 if doc_id == 3 else 1)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack(packing.token_pieces(docs.limit(0), TOKENIZER).checkpoint()).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_fillings_use_every_length_and_are_no_worse_than_best_fit(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choice([rng.randint(1, 100), rng.randint(30, 60)]) for _ in range(rng.choice([3, 40, 3000])))
    for found in (packing.best_fit(counts, 100), packing.fillings(counts, 100)):
        used = Counter()
        for lengths, times in found:
            assert sum(lengths) <= 100
            used.update({length: times * n for length, n in Counter(lengths).items()})
        assert used == counts
    number = lambda found: sum(times for _, times in found)
    assert number(packing.fillings(counts, 100)) <= number(packing.best_fit(counts, 100))


def test_a_perfect_filling_that_best_fit_misses():
    counts = {4: 2, 3: 4}  # 4 + 3 + 3 twice; best fit begins with 4 + 4
    number = lambda found: sum(times for _, times in found)
    assert (number(packing.best_fit(counts, 10)), number(packing.fillings(counts, 10))) == (3, 2)


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), "en", rng.choice(["a", "b", "c", "ü", None, "a", "a"]), 9, "x") for i in range(3000)]
    placed = curriculum.training_positions(spark.createDataFrame(rows, DOCS)).cache()
    by_source = placed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                             F.sum("taken").alias("taken"), F.sum("size").alias("sum")).collect()
    assert abs(sum(r.target for r in by_source) - sum(r.sum for r in by_source)) < 1e-3
    weights = dict(zip(["a", "b", "c", "ü", None], [5, 2, 1, 5, 2]))
    level = max(r.target / weights[r.source] for r in by_source)
    for r in by_source:
        assert r["size"] == r.sum and abs(r.taken - r.target) <= 0.02 * r["size"]
        assert r.target == pytest.approx(min(3 * r["size"], level * weights[r.source]))
    order = [r.position for r in curriculum.in_training_order(placed).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    odd = curriculum.training_positions(odd_docs(spark))
    assert odd.count() == 2 * len(ODD) + 2 and odd.where("taken > 3 * size").count() == 0
    assert curriculum.training_positions(odd_docs(spark).limit(0)).count() == 0


def plain_targets(sizes, weights, most):
    """Shares by weight; whoever is above the limit stops there, and the rest is shared again."""
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * level > most * sizes[s]}
        if not over:
            return targets | {s: weights[s] * level for s in open_}
        for source in over:
            targets[source] = most * sizes[source]
            left -= targets[source]
        open_ -= over
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 1, 10, 200, 3000]) for name in "abcdefg"} | {"big": 4000}
    weights = {name: rng.choice([5.0, 2.0, 1.0]) for name in sizes}
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
    given = spark.createDataFrame([(s, w, 0.0) for s, w in weights.items()], "source string, weight double, ramp double")
    found = {r.source: r.target for r in curriculum.word_targets(table, given).collect()}
    assert found == pytest.approx(plain_targets(sizes, weights, 3))


def plain_counts(text):
    """Base counts of one text by the plain definitions."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_base_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    alphabet = ["a", "b", "é", "中", "#", "|x", "😀", "<b>", "\u00a0", "&"]
    texts = ["".join(rng.choice(alphabet[:size]) + rng.choice([" ", " ", "\n", "\t", "\r\n", "\n\n"]) for _ in range(length))
             for size in (1, 2, 4, 10) for length in (0, 1, 7, 8, 9, 16, 40, 300) for _ in range(3)]
    texts += [t for t in ODD if t is None or "|" not in t] + ["x\ny\nx", "x\ny\nx\n", "x \nx", "a b c d e f g h " * 2]
    measured = with_divergence(spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in enumerate(texts)], DOCS))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r)[1:] for r in measured.select("doc_id", *names).collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(texts)}


def test_posteriors_find_the_class_behind_the_votes():
    """Made-up votes (low, none, high) of labellers with known accuracies, for a hidden class."""
    rng = np.random.default_rng(6)
    high = rng.random(20000) < 0.8
    patterns = np.zeros(len(high), np.int64)
    for labeller in range(weak_labels.LABELLERS):
        right = rng.random(len(high)) < (0.97 if labeller % 2 else 0.9)
        # Labellers speak up against low texts only, as rules for junk do, and sometimes wrongly.
        votes = np.where(high, np.where(right, 1, 0), np.where(rng.random(len(high)) < 0.6, 0, 1))
        patterns += votes * 3 ** labeller
    found = weak_labels.estimate_posteriors(dict(Counter(patterns.tolist())))
    guess = np.array([found[p] for p in patterns.tolist()])
    for code in set(patterns.tolist()):
        members = patterns == code
        if members.sum() > 400:
            assert abs(found[code] - high[members].mean()) < 0.1
    assert ((guess >= 0.5) == high).mean() > 0.9
    assert abs(guess.mean() - high.mean()) < 0.05


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-50, 50, (400, 6)).astype(float)
    values[100:200] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = top_products.top_products(vectors, vectors.where("vec_id % 20 = 0"), 5, query_block=7, vector_block=90).collect()
    wanted = set()
    for i in range(0, 400, 20):
        best = sorted((-int(values[i] @ values[j]), j) for j in range(400) if j != i)[:5]
        wanted |= {(i, n + 1, j, -score) for n, (score, j) in enumerate(best)}
    assert set(map(tuple, found)) == wanted


def test_top_products_with_repeated_rows_and_empty_tables(spark):
    rows = [(1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products.top_products(vectors, vectors.where("vec_id = 1"), 3).collect()
    assert list(map(tuple, found)) == [(1, 1, 2, 6), (1, 2, 3, 3)]
    assert top_products.top_products(vectors.limit(0), vectors).count() == top_products.top_products(vectors, vectors.limit(0)).count() == 0


def test_top_products_stop_reading_where_few_vectors_stand_out():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 10, (2000, 4)).astype(float)
    vectors[:6] = 1000 + np.arange(6)[:, None]
    queries = np.array([[1.0, 2, 0, 1], [-1.0, 0, 0, 0]])
    maybe, share = top_products.candidates(queries, vectors, np.zeros((2000, 2), bool), 5)
    assert share[0] == top_products.DEPTHS[0] and np.flatnonzero(maybe[:, 0]).tolist() == [1, 2, 3, 4, 5]
    scores = vectors @ queries.T
    for i in range(2):
        assert set(np.argsort(-scores[:, i], kind="stable")[:5]) <= set(np.flatnonzero(maybe[:, i]))


def test_chat_tree_round_trip_and_shared_turns(spark):
    control = "</s>[INST] <|end|> <!|turn|> ok [/INST]"
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} " + ("same" if t < 2 else str(c % 7)))
            for c in range(40) for t in range(5)]
    rows += [(50, 0, "user", control), (50, 1, "assistant", control), (51, 0, None, None), (51, 0, None, None), (None, 3, "system", "x\ny")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    stream, members = chat_tree.prefix_tree(table, TOKENIZER)
    stream = stream.checkpoint()
    nodes = {r.node: r for r in stream.collect()}
    assert len(nodes) == 2 + 3 * 7 + 2 + 2 + 1
    end = 0
    for r in sorted(nodes.values(), key=lambda r: r.start):
        assert r.start == end
        end += len(r.ids)
        assert r.position == sum(s.end - s.start for s in r.attends) and all(s.end <= r.start for s in r.attends)
    for member in members.collect():
        before = []
        for node in member.path:
            assert [i for s in nodes[node].attends for i in range(s.start, s.end)] == sorted(before)
            before += range(nodes[node].start, nodes[node].start + len(nodes[node].ids))
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat_tree.read_back(stream, members, TOKENIZER).collect()}
    wanted = {}
    for conv, _, role, text in rows:
        wanted.setdefault(conv, []).append((role or "", text or ""))
    assert back == wanted
    for text in (control, "<!!|", "<<|</s>", "[!INST]"):
        assert chat_tree.unescape(chat_tree.escape(text)) == text and "<|" not in chat_tree.escape(text)


def test_token_totals_follow_signed_changes(spark, scratch):
    docs = odd_docs(spark)
    arrivals = docs.withColumn("sign", F.lit(1))
    gone = docs.where("doc_id < 5").withColumn("sign", F.lit(-1))
    count = lambda rows: token_counts.signed_counts(rows, TOKENIZER, "v1")
    assert token_counts.totals(spark, scratch).count() == 0
    assert token_counts.commit(scratch, "one", count(arrivals)) and not token_counts.commit(scratch, "one", count(arrivals))
    assert token_counts.commit(scratch, "two", count(gone))
    count(gone).write.parquet(f"{scratch}/batch=two/run=again")  # the same batch, run twice at once
    got = token_counts.totals(spark, scratch).agg(F.sum("documents"), F.sum("tokens"), F.sum("characters")).first()
    left = [t for i, t in enumerate(ODD * 2) if i >= 5] + ["no id"]
    assert tuple(got) == (len(left), sum(len(reference_ids(t)) for t in left), sum(len(t or "") for t in left))


def prose(rng, words, count):
    return " ".join(rng.choice(words) for _ in range(count)).capitalize() + "."


def test_texts_of_tables_are_unlike_prose_of_their_length(spark):
    """Invented prose, and tables of words that hold no common word."""
    rng = random.Random(5)
    common, rare = ["the", "of", "and", "to", "in"], ["".join(rng.choice("aeinorst") for _ in range(7)) for _ in range(400)]
    line = lambda size: " ".join(rng.choice(common if rng.random() < 0.3 else rare) for _ in range(size))
    prose_rows = [line(rng.randint(60, 900)) for _ in range(600)]
    tables = [" | ".join(rng.choice(rare) for _ in range(size)) for size in range(60, 460, 10)]
    few = [(-i, line(100), "xx", "s", 1, "x") for i in range(1, 4)]  # a language of three texts
    rows = [(i, text, "en", "s", 1, "x") for i, text in enumerate(prose_rows + tables + [prose_rows[0]] * 900)]
    usual = {r.doc_id: r.usual for r in with_divergence(spark.createDataFrame(rows + few, DOCS)).collect()}
    assert sum(usual[i] for i in range(600)) >= 594
    assert not any(usual[i] for i in range(600, 640))
    assert all(usual[i] for i in (640, -1, -2, -3))


def test_quality_toxicity_and_divergence_tell_texts_apart(spark):
    rng = random.Random(4)
    words = ["the", "of", "and"] * 12 + ["".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 9))) for _ in range(400)]
    clean = [prose(rng, words, rng.randint(80, 300)) for _ in range(300)]
    junk = [prose(rng, words, 150).upper().replace(" ", "!! ") for _ in range(30)] + [prose(rng, words, 150).replace(" ", "%% ") for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in enumerate(clean + junk)], DOCS)
    for verdict in (with_quality(docs).select("doc_id", "kept"), with_divergence(docs).select("doc_id", "usual")):
        kept = {r[0] for r in verdict.collect() if r[1]}
        assert len(kept & set(range(300))) >= 294 and len(kept - set(range(300))) <= 3

    def toxic(text):
        own = text.split()
        for _ in range(6):
            own.insert(rng.randrange(len(own)), rng.choice(["dunderhead", "nincompoop", "scoundrel"]))
        return " ".join(own)

    rows = [(toxic(prose(rng, words, 150)) if i % 3 == 0 else prose(rng, words, 150), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows[:600])], "doc_id long, text string, toxic int")
    model = compression.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    held_out = spark.createDataFrame(rows[600:], "text string, toxic int").select("toxic", compression.toxicity(F.col("text"), model).alias("s"))
    assert sum((r.s >= 0.5) == r.toxic for r in held_out.collect()) >= 270
    odd = odd_docs(spark)
    for result in (with_quality(odd), with_divergence(odd), odd.select(compression.toxicity(F.col("text"), model))):
        assert result.count() == 2 * len(ODD) + 2
        assert len(result.collect()) == 2 * len(ODD) + 2
    for result in (with_quality(odd.limit(0)), with_divergence(odd.limit(0))):
        assert result.collect() == []
