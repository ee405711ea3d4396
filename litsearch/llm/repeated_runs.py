"""Removal of passages that documents repeat from each other or from themselves.

Passages start and end anywhere, so lines are taken at every word: a line is ``line`` words in a
row, and a text has one starting at each of its words. Of every ``window`` neighbouring line
hashes the smallest is a fingerprint (winnowing). Two texts that share line + window - 1 words in
a row are sure to share a fingerprint, however they continue.

1. Fingerprints of all documents are grouped by hash. Those of more than one document mark the
   places where a repeated passage may be.
2. All lines within ``window`` of such a place are grouped by hash, and the smallest doc_id of each
   is kept. Every line of a passage thus meets its first copy, whichever document holds that: a
   part of the passage or an edited copy in one document does not hide a whole one in the next.
3. Words in lines with a smaller doc_id are repeated. Runs of at least ``least`` are deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsearch.llm import hashing
from litsearch.llm.storage import stored, stored_meanwhile
from litsearch.operators.joins import join_keys


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over each run of ``size`` neighbours, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _lines(block: hashing.Block, line: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all lines that lie within one text, their rows, and their first words (in the block)."""
    hashes = hashing.windows(block.hashes, line)
    rows = block.row_of_word()
    whole = rows[:len(hashes)] == rows[line - 1:][:len(hashes)]
    at = np.flatnonzero(whole)
    return hashes[at], rows[at], at


def _fingerprints(hashes: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Which lines are the smallest of some window of neighbouring lines of their text."""
    chosen = np.zeros(len(hashes), bool)
    if len(hashes) >= window:
        least = _slide(hashes, window, np.minimum)
        least = np.where(rows[:len(least)] == rows[window - 1:], least, np.uint64(0))
        around = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
        chosen = _slide(around, window, np.maximum) == hashes
    return chosen


def _per_text(docs: DataFrame, choose: Callable[[pa.RecordBatch, hashing.Block], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(hash, doc_id): the line hashes that ``choose`` returns with their rows, each once per text."""
    schema = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column("text")):
                hashes, rows = choose(batch, block)
                new = ~hashing.seen_before(hashes, rows)
                ids = batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()).take(pa.array(rows[new]))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), ids], schema=schema)

    return docs.mapInArrow(run, "hash long, doc_id long")


def fingerprints(docs: DataFrame, line: int = 16, window: int = 32) -> DataFrame:
    """(hash, doc_id): fingerprints of every text, each hash once per text."""

    def choose(batch: pa.RecordBatch, block: hashing.Block) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows, _ = _lines(block, line)
        chosen = _fingerprints(hashes, rows, window)
        return hashes[chosen], rows[chosen]

    return _per_text(docs.select("doc_id", "text"), choose)


def _listed(hashes: np.ndarray, rows: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which hashes are in the list of their row; a null list is empty."""
    owners = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    keyed = lambda values, row: hashing.mix(values) + hashing.mix(row.astype(np.uint64), 1)
    return np.isin(keyed(hashes, rows), keyed(lists.flatten().to_numpy().view(np.uint64), owners))


def _lines_near(with_places: DataFrame, line: int, window: int) -> DataFrame:
    """(hash, doc_id): lines at most ``window`` words away from one whose hash is in ``places``."""

    def choose(batch: pa.RecordBatch, block: hashing.Block) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows, _ = _lines(block, line)
        at = np.flatnonzero(_listed(hashes, rows, batch.column("places").slice(block.first, len(block))))
        cover = np.zeros(len(hashes) + 1, np.int32)
        np.add.at(cover, np.maximum(at - window, np.searchsorted(rows, rows[at], "left")), 1)
        np.add.at(cover, np.minimum(at + window + 1, np.searchsorted(rows, rows[at], "right")), -1)
        near = np.cumsum(cover)[:-1] > 0
        return hashes[near], rows[near]

    return _per_text(with_places.select("doc_id", "text", "places"), choose)


def _without(text: bytes, block: hashing.Block, first: int, last: int, drop: np.ndarray) -> bytes:
    """``text`` without the words marked in ``drop``. Of the white space on both sides of a deleted
    run the part with a line break stays, else the part before it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], drop.astype(np.int8), [0]])))
    base = int(block.edges[np.searchsorted(block.words, first, "right") - 1])
    out, done = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        begin, end = int(block.starts[first + a]) - base, int(block.ends[first + b - 1]) - base
        before = int(block.ends[first + a - 1]) - base if a else 0
        after = int(block.starts[first + b]) - base if first + b < last else len(text)
        if b"\n" in text[end:after] and b"\n" not in text[before:begin]:
            out.append(text[done:before])
            done = end
        else:
            out.append(text[done:begin])
            done = after
    return b"".join([*out, text[done:]])


def _delete(docs: DataFrame, line: int, least: int) -> DataFrame:
    """``docs`` with a column ``matches`` of line hashes -> without repeated runs."""
    types = docs.drop("matches").schema.add("removed_words", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
            matches = batch.column("matches")
            for block in hashing.blocks(batch.column("text")):
                hashes, rows, at = _lines(block, line)
                cover = np.zeros(len(block.hashes) + 1, np.int32)
                found = _listed(hashes, rows, matches.slice(block.first, len(block)))
                again = at[found | hashing.seen_before(hashes, rows)]
                np.add.at(cover, again, 1)
                np.add.at(cover, again + line, -1)
                # Covered words in a row, within one text, of at least `least`.
                covered = np.cumsum(cover)[:-1] > 0
                owner = block.row_of_word()
                new = np.ones(len(covered), bool)
                new[1:] = (covered[1:] != covered[:-1]) | (owner[1:] != owner[:-1])
                run_of = np.cumsum(new) - 1
                drop = covered & (np.bincount(run_of)[run_of] >= least) if len(covered) else covered
                for row in np.unique(owner[drop]):
                    first, last = int(block.words[row]), int(block.words[row + 1])
                    own = drop[first:last]
                    text = texts[block.first + row].encode()
                    texts[block.first + row] = _without(text, block, first, last, own).decode()
                    removed[block.first + row] = own.sum()
            columns = {name: batch.column(name) for name in batch.schema.names if name != "matches"}
            columns |= {"text": pa.array(texts, columns["text"].type), "removed_words": pa.array(removed)}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, types)


def _in_several(hashes: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(hash, doc_id, low): the rows whose hash several documents have, with the smallest of their ids."""
    spread = hashes.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return hashes.join(keep(spread.where("low <> high").select("hash", "low"), "shared-hashes"), "hash")


def without_repeated_runs(docs: DataFrame, least: int = 50, line: int = 16, window: int = 32) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, and removed_words (long).

    Words in a row count as repeated where they also stand in a document with a smaller doc_id, or
    earlier in the same text. A stretch of ``least`` or more such words is deleted; any stretch
    that one earlier text holds whole is found, provided that least >= line + window - 1. All
    else stays as it is, byte for byte. A text that is repeated whole becomes empty; null texts stay null.
    Rows with the same doc_id count as one document and do not delete from each other; a row
    without doc_id loses only what it repeats from itself. All other columns are kept, apart from
    one named removed_words or matches.
    """
    docs = docs.drop("removed_words", "matches")
    with stored_meanwhile(docs.sparkSession) as keep:
        prints = keep(fingerprints(docs, line, window).where("doc_id is not null"), "fingerprints")
        places = keep(_in_several(prints, keep).groupBy("doc_id").agg(F.collect_list("hash").alias("places")), "repeated-places")
        texts = join_keys(docs.select("doc_id", "text"), places.select("doc_id"), "doc_id", "left_semi")
        lines = keep(_lines_near(texts.join(places, "doc_id"), line, window), "lines-near-places")

        later = _in_several(lines, keep).where("doc_id > low")
        matches = stored(later.groupBy("doc_id").agg(F.collect_list("hash").alias("matches")), "repeated-lines")
    ids = matches.select("doc_id")
    touched = join_keys(docs, ids, "doc_id", "left_semi").join(matches, "doc_id").select(*docs.columns, "matches")
    others = join_keys(docs, ids, "doc_id", "left_anti").withColumn("matches", F.lit(None).cast(touched.schema["matches"].dataType))
    return _delete(touched.unionByName(others), line, least)
