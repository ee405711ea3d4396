"""Url rules, lookup-table clustering and importance resampling against plain Python.

All texts, urls and rules here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from litsearch.llm.importance import resample
from litsearch.llm.lookup_clusters import cluster_vectors
from litsearch.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("EXAMPLE.net", None, "block"), ("b.example.net", "/en/private", "block"), ("a.b.example.net", "/e", "allow"),
    ("com", "/de/12345", "allow"), ("com", "/de/12345", "block"), (None, "/", "block"), ("x.org", "/", None), ("", "", "block"),
]
URLS = [
    None, "", "no scheme/en/", "http://", "http://example.net", "http://example.net/", "https://Example.NET/en/1?x#y",
    "https://b.example.net/en/private/1", "https://a.b.example.net/en/private/1", "http://xexample.net/en/", "http://net/en/",
    "http://example.com/de/12345/6", "http://example.com/de/1", "http://m.example.com/DE/1", "http://x.org/fr/", "http://x.org/fr",
    "http://x.org?q=/fr/", "http://x.org#/fr/", "ftp://a..net//en/", "http://e.net./a", "http://u@e.net/a://b\n/c", "http://中文.net/é?",
]


def plain_verdict(url, rules, default):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(h + p), len(h), v, h + p) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, default, None))
    return host, path, best[3], best[2]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_url_verdicts_equal_a_test_of_every_rule(spark, partitions):
    rng = random.Random(3)
    hosts = ["example.net", "b.example.net", "a.b.example.net", "example.com", "x.org", "other.io"]
    urls = URLS + [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'de', 'fr', 'e'])}/{rng.randrange(20000)}" for _ in range(300)]
    urls += ["http://b.example.net/en/1"] * 200
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(urls)] + [(None, URLS[6], None, None)],
                                  "page_id long, url string, host string, part int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    usable = [(h.lower(), p or "", v) for h, p, v in RULES if h is not None and v is not None]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = Counter(map(tuple, judge_urls(pages, rules, "unknown").collect()))
        assert judge_urls(pages.limit(0), rules).collect() == []
        assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = Counter((i, *plain_verdict(url, usable, "unknown")) for i, url in enumerate(urls))
    assert found == expected + Counter([(None, *plain_verdict(URLS[6], usable, "unknown"))])


def plain_clusters(vectors, clusters, rounds, seed):
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{'' if v[0] is None else v[0]}".encode()).hexdigest(), v[1]))
    centroids = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for _, v in vectors:
            own.setdefault(nearest(v)[1], []).append(v)
        for i, members in own.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    placed = [(i, *nearest(v)[::-1]) for i, v in vectors]
    per = Counter()
    for _, c, d in placed:
        per[c] += d
    most = 2**63 - 1
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, c, min(d, most), min(per[c], most), min(sum(per.values()), most), digest[c]) for i, c, d in placed)


@pytest.mark.parametrize("largest", [9, 2**62])
def test_clusters_equal_plain_k_means(spark, largest):
    rng = random.Random(5)
    vectors = [(i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(120)]
    vectors += [vectors[3], (None, vectors[4][1]), *[(1000 + i, vectors[5][1]) for i in range(60)]]
    unusable = [(1, None), (2, []), (3, [1, 2, 3]), (4, [1, None, 2, 3])]
    table = spark.createDataFrame([(*v, "x") for v in vectors + unusable], "vec_id long, embedding array<long>, cluster string")
    found = cluster_vectors(table.repartition(5), clusters=7, rounds=3, dimensions=4)
    assert Counter(map(tuple, found.collect())) == plain_clusters(vectors, 7, 3, 2)
    assert cluster_vectors(table.limit(0), dimensions=4).collect() == []
    few = cluster_vectors(table.where("vec_id in (7, 8)"), clusters=7, rounds=1, dimensions=4).collect()
    assert len(few) == 2 and {r.distance for r in few} == {0}


def plain_resample(docs, target, percent, least, buckets, seed):
    def features(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        every = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in every]

    own, wanted = [features(text) for _, text in docs], [features(text) for text in target]
    s, t = (Counter(b for _, found in side for b in found) for side in (own, wanted))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    rows = []
    for (doc_id, _), (n_words, found) in zip(docs, own):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, n_words))
    long = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = percent * len(long) // 100
    ranked = [(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(long)]
    return Counter(ranked + [(*r[:4], None) for r in rows if r[4] < least])


def test_resampling_equals_a_plain_count_of_all_features(spark):
    rng = random.Random(11)
    words = ["Alpha", "beta", "x1", "中文", "É", "éa", "it's", "--", "A_B", "\x7f", "delta"]
    line = "A common line, held by many texts"
    texts = [None, "", "\n\n", "one", "one\n\n  two\r\nthree", line, f"{line}\n{line}", "long " * 5000, "\u0085é\u00a0x\u2028y"]
    texts += ["\n".join([line, *(" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(rng.randint(0, 8)))]) for _ in range(150)]
    docs = list(enumerate(texts)) + [(5, texts[40]), (41, texts[41]), (None, texts[42])]
    target = [None, "alpha beta\ndelta beta", line, "x1 x1 中文"]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(table, wanted, percent=30, least_words=6, buckets=50, seed=7)
    assert Counter(map(tuple, found.collect())) == plain_resample(docs, target, 30, 6, 50, 7)
    assert resample(table.limit(0), wanted).collect() == []
    assert resample(table, wanted.limit(0)).count() == len(docs)
