"""A quality classifier trained without labels.

Simple labellers look at each text. Those for faults vote low or nothing, since a text without one
fault can have others; one for plain prose votes high where no measure is near its limit.
Expectation-maximisation over all votes estimates how often each labeller is right, without any
true label. The resulting posterior probabilities are the training labels of a linear model over
hashed byte trigrams and votes, which then scores every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.llm import hashing
from litsearch.llm.measures import character_classes, text_counts
from litsearch.llm.storage import stored

#: Measures of faults: a labeller votes low above the first limit; below the second, text is plain.
FAULTS = {
    "symbols a word": (0.25, 0.05),
    "capitals a letter": (0.5, 0.2),
    "other marks a word": (0.4, 0.1),
    "repeated words a word": (0.5, 0.3),
    "repeated lines a word": (0.15, 0.1),
    "characters a word": (14.0, 9.0),
}
LABELLERS = len(FAULTS) + 1
DIMENSIONS = 4096
SHORT_TEXT = 300
SCALE = 64


def _votes(block: hashing.Block) -> np.ndarray:
    """(texts, LABELLERS): 0 low, 1 nothing, 2 high. Wordless texts get no votes."""
    counts, classes = text_counts(block), character_classes(block)
    words = np.maximum(counts["n_words"], 1)
    letters = np.maximum(classes[:, [0, 1, 6, 7]].sum(axis=1), 1)
    measures = {
        "symbols a word": classes[:, 3] / words,
        "capitals a letter": classes[:, [1, 7]].sum(axis=1) / letters,
        "other marks a word": classes[:, 5] / words,
        "repeated words a word": counts["n_repeat_words"] / words,
        "repeated lines a word": counts["n_dup_lines"] / words,
        "characters a word": counts["word_chars"] / words,
    }
    columns = [np.where(measures[name] > low, 0, 1) for name, (low, _) in FAULTS.items()]
    plain = np.all([measures[name] < high for name, (_, high) in FAULTS.items()], axis=0)
    columns.append(np.where(plain, 2, 1))
    return np.where(counts["n_words"][:, None] > 0, np.stack(columns, 1), 1)


def vote_pattern(text: Column) -> Column:
    """The votes on a text as one number in base 3."""

    @F.arrow_udf("int")
    def run(texts: pa.Array) -> pa.Array:
        powers = 3 ** np.arange(LABELLERS)
        parts = [_votes(block) @ powers for block in hashing.blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0, int), *parts]), pa.int32())

    return run(text)


def estimate_posteriors(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The probability of high quality for each pattern of votes, from how often each occurs.

    Expectation-maximisation of a model in which each labeller votes independently, with its own
    probabilities for high and for low texts. It starts from low for every text with a vote for low.
    """
    codes = np.array(sorted(patterns), np.int64)
    weight = np.array([patterns[c] for c in codes.tolist()], float)
    votes = codes[:, None] // 3 ** np.arange(LABELLERS) % 3
    posterior = np.where((votes == 0).any(axis=1), 0.05, np.where((votes == 2).any(axis=1), 0.95, 0.8))
    for _ in range(rounds):
        total = np.zeros((len(codes), 2))
        for side, share in enumerate((1 - posterior, posterior)):
            mass = weight * share
            total[:, side] = np.log(mass.sum() + 1)
            for labeller in range(votes.shape[1]):
                seen = np.bincount(votes[:, labeller], mass, 3) + 0.1
                total[:, side] += np.log(seen / seen.sum())[votes[:, labeller]]
        posterior = 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -50, 50)))
    return dict(zip(codes.tolist(), posterior.tolist()))


def _buckets(block: hashing.Block) -> np.ndarray:
    """The hashed dimension of the trigram that begins at each byte but the last two."""
    data = block.data.astype(np.uint32)
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)).astype(np.int64)


def _length(block: hashing.Block) -> np.ndarray:
    """What trigram counts are divided by: the text's length, but more for a short text, whose
    few trigrams say little."""
    return np.diff(block.edges) + SHORT_TEXT


def _features(text: Column) -> Column:
    """Trigram shares by hashed dimension, then one entry for each labeller and vote."""

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for block in hashing.blocks(texts):
            buckets, length, votes = _buckets(block), _length(block), _votes(block)
            for i, (a, b) in enumerate(zip(block.edges[:-1], block.edges[1:])):
                share = np.bincount(buckets[a:max(a, b - 2)], minlength=DIMENSIONS) * (SCALE / length[i])
                out.append(np.concatenate([share, np.eye(3)[votes[i]].ravel()]).astype(np.float16).tobytes())
        return pa.array(out, pa.binary())

    return run(text)


def _fit(inputs: np.ndarray, labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression with soft labels, both classes weighing the same. The last column of
    ``inputs`` is 1, so the last weight is the bias."""
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = (labels / share + (1 - labels) / (1 - share)) / 2 / len(labels)
    weights, mean, square = np.zeros((3, inputs.shape[1]), np.float32)
    for step in range(1, steps + 1):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ ((guess - labels) * weight).astype(np.float32) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The model's probability that a text is of high quality."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        by_vote = weights[DIMENSIONS:-1].reshape(LABELLERS, 3)
        for block in hashing.blocks(texts):
            running = np.concatenate([[0.0], np.cumsum(weights[_buckets(block)], dtype=np.float64)])
            first = np.minimum(block.edges[:-1], len(running) - 1)
            last = np.minimum(np.maximum(block.edges[:-1], block.edges[1:] - 2), len(running) - 1)
            trigrams = (running[last] - running[first]) * SCALE / _length(block)
            votes = by_vote[np.arange(LABELLERS), _votes(block)].sum(axis=1)
            parts.append(trigrams + votes + float(weights[-1]))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -50, 50))))

    return run(text)


def with_quality(docs: DataFrame, threshold: float = 0.5, sample: int = 3000) -> DataFrame:
    """``docs`` with quality (double, 0 to 1) and kept (quality >= ``threshold``).

    Votes and labeller accuracies come from all texts. The linear model is fitted on at most
    ``sample`` texts of each likely class, those with the smallest hashes. Where a class has no
    text, there is nothing to tell apart and all are kept. Null and empty texts have neither
    trigrams nor votes and get the score of those. Existing columns named quality or kept are replaced.
    """
    docs = docs.drop("quality", "kept")
    order = F.xxhash64("doc_id", "text")
    voted = stored(docs.select(order.alias("order"), vote_pattern(F.col("text")).alias("pattern")), "quality-votes")
    posteriors = estimate_posteriors({r["pattern"]: r["count"] for r in voted.groupBy("pattern").count().collect()})
    picked = {}
    for high in (False, True):
        wanted = [code for code, p in posteriors.items() if (p >= 0.5) == high]
        rows = voted.where(F.col("pattern").isin(wanted)).dropDuplicates(["order"]).orderBy("order").limit(sample).collect()
        picked |= {r.order: posteriors[r["pattern"]] for r in rows}
    labels = np.array(list(picked.values()))
    if not (labels >= 0.5).any() or not (labels < 0.5).any():
        return docs.withColumns({"quality": F.lit(1.0), "kept": F.lit(True)})
    keys = docs.sparkSession.createDataFrame([(k,) for k in picked], "order long")
    chosen = docs.select("text", order.alias("order")).join(F.broadcast(keys), "order").dropDuplicates(["order"])
    # The sample is the largest thing that the driver holds, so it is converted row by row into one matrix.
    rows = chosen.select("order", _features(F.col("text")).alias("shares")).toArrow()
    inputs = np.ones((len(rows), DIMENSIONS + 3 * LABELLERS + 1), np.float32)
    for i, shares in enumerate(rows["shares"]):
        inputs[i, :-1] = np.frombuffer(shares.as_buffer(), np.float16)
    labels = np.array([picked[order] for order in rows["order"].to_pylist()], np.float32)
    del rows
    weights = _fit(inputs, labels)
    return docs.withColumn("quality", quality_score(F.col("text"), weights)).withColumn("kept", F.col("quality") >= threshold)
