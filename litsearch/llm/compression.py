"""Toxicity by compression: which of two dictionaries makes a passage shorter?

One zstandard dictionary is trained on toxic and one on ordinary text. Both share a base
trained on ordinary text, so that ordinary language costs the same with either. The rest of each holds the words that set
its class apart. A window that shrinks more with the toxic dictionary than with the other is
telling. How many such windows a text has, by how much they differ, is turned into a probability,
calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsearch.llm import hashing

WINDOW = 16
OWN_BYTES = 2048
STEPS = (1, 2, 3, 4)


def _document_counts(texts: list[bytes]) -> Counter:
    counts: Counter = Counter()
    for text in texts:
        counts.update(set(text.split()))
    return counts


def _unlike(texts: list[str], words: int = 5) -> list[str]:
    """The texts of which less than half stands in texts before them. Copies of one text would
    make all its words look telling."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        found = text.split()
        runs = {hash(tuple(found[i:i + words])) for i in range(max(1, len(found) - words + 1))}
        if 2 * len(runs & seen) < len(runs):
            kept.append(text)
        seen |= runs
    return kept


def _telling(own: Counter, other: Counter, n_own: int, n_other: int) -> list[bytes]:
    """Words that are more frequent in one class than chance allows, the most telling last."""
    found = []
    for word, a in own.items():
        b = other.get(word, 0)
        share = (a + b) / (n_own + n_other)
        spread = (share * (1 - share) * (1 / n_own + 1 / n_other)) ** 0.5
        if a >= 3 and spread and (score := (a / n_own - b / n_other) / spread) > 4:
            found.append((score, word))
    return [word for _, word in sorted(found)]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The dictionaries for toxic and for ordinary text, of equal size and with the same base."""
    classes = [[text.encode() for text in texts] for texts in (toxic, ordinary)]
    samples = [b" ".join(words[i:i + WINDOW]) for text in classes[1] or classes[0]
               for words in [text.split()] for i in range(0, len(words), WINDOW)]
    try:
        base = zstandard.train_dictionary(4 * OWN_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text for a trained base
        base = b" ".join(samples)[-3 * OWN_BYTES:].rjust(3 * OWN_BYTES)
    counts = [_document_counts(texts) for texts in classes]
    filler = b" ".join(classes[1])[:OWN_BYTES].rjust(OWN_BYTES)
    content = 3 * OWN_BYTES
    out = []
    for i in (0, 1):
        words = _telling(counts[i], counts[1 - i], max(1, len(classes[i])), max(1, len(classes[1 - i])))
        own = b" " + b" ".join(words) + b" "
        own = (filler + own)[-OWN_BYTES:]
        out.append(base[:len(base) - content] + own + base[len(base) - content + OWN_BYTES:])
    return out[0], out[1]


class Comparer:
    """Counts telling windows of texts with a pair of dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=5, search_log=5, window_log=14, chain_log=13, hash_log=13,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compressors = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=settings)
            for d in dictionaries]

    def _sizes(self, data: bytes, spans: np.ndarray) -> list[np.ndarray]:
        segments = zstandard.BufferWithSegments(data, spans.astype(np.uint64).tobytes())
        out = []
        for compressor in self.compressors:
            found = compressor.multi_compress_to_buffer(segments, threads=1)
            out.append(np.fromiter((len(found[i]) for i in range(len(found))), np.int64, len(found)))
        return out

    def features(self, texts: pa.Array) -> np.ndarray:
        """(texts, len(STEPS) + 2): log counts of windows that differ by each step or more, of
        windows that differ as much the other way, and of all windows. Windows begin at every half
        window, so each word stands well inside one of them."""
        parts = [np.zeros((0, len(STEPS) + 2))]
        for block in hashing.blocks(texts, hashed=False):
            out = np.zeros((len(block), len(STEPS) + 2))
            for shift in (0, WINDOW // 2):
                windows = -(-np.maximum(np.diff(block.words) - shift, 0) // WINDOW)
                row = np.repeat(np.arange(len(block)), windows)
                order = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                first = block.words[:-1][row] + shift + order * WINDOW
                last = np.minimum(first + WINDOW, block.words[1:][row]) - 1
                if not len(row):
                    continue
                begin = np.maximum(block.starts[first] - 1, 0)
                spans = np.stack([begin, np.minimum(block.ends[last] + 1, len(block.data)) - begin], 1)
                toxic, ordinary = self._sizes(block.data.tobytes(), spans)
                gain = ordinary - toxic
                for i, step in enumerate(STEPS):
                    out[:, i] += np.bincount(row[gain >= step], minlength=len(block))
                out[:, -2] += np.bincount(row[gain <= -STEPS[1]], minlength=len(block))
                out[:, -1] += windows
            parts.append(np.log1p(out))
        return np.concatenate(parts)


def calibrate(features: np.ndarray, labels: np.ndarray, share: float = 0.5, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, slightly drawn to 0; the last is the
    bias. ``share`` is that of toxic texts among all, which a sample may not have."""
    mass = np.where(labels > 0.5, share / max(1, labels.sum()), (1 - share) / max(1, (1 - labels).sum())) * len(labels)
    inputs = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (mass * (guess - labels)) + 0.1 * weights
        curve = (inputs * (mass * guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = 1500, longest: int = 20_000) -> tuple[tuple[bytes, bytes], np.ndarray]:
    """Dictionaries and calibration from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    Takes the texts of at most 3 * ``sample`` labels of each class, those whose ids have the
    smallest hashes, and of these at most 2 * ``sample`` that are not near copies or longer than
    ``longest`` characters: half for the dictionaries, half for the calibration. The chosen ids are
    few by that bound, so they are sent to the texts and no text is shuffled.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    total = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    order = F.xxhash64("doc_id").alias("order")
    chosen = [known.where(F.col("toxic") == value).select("doc_id", "toxic", order).orderBy("order", "doc_id").limit(3 * sample)
              for value in (1, 0)]
    rows = docs.select("doc_id", "text").where(F.length("text") <= longest).join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "order", "text").collect()
    rows.sort(key=lambda r: (r.order, r.text))
    texts = [_unlike([r.text for r in rows if r.toxic == value])[:2 * sample] for value in (1, 0)]
    dictionaries = train_dictionaries(texts[0][::2], texts[1][::2])
    rest = [own[1::2] for own in texts]
    labels = np.repeat([1.0, 0.0], [len(own) for own in rest])
    features = Comparer(dictionaries).features(pa.array([*rest[0], *rest[1]], pa.large_string()))
    return dictionaries, calibrate(features, labels, float(np.clip(total, 0.01, 0.99)))


def toxicity(text: Column, model: tuple[tuple[bytes, bytes], np.ndarray]) -> Column:
    """The probability, 0 to 1, that a text is toxic. A null or wordless text has no window and gets
    the score of a text without telling windows."""
    dictionaries, weights = model

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        raw = Comparer(dictionaries).features(texts) @ weights[:-1] + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(raw, -50, 50))))

    return run(text)
