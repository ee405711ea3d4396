"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them. So the lengths are
counted over all pieces, a bin completion search finds the fillings for those counts, and each
piece looks up its place by its rank among the pieces of its length. The search sees a histogram
of bounded size; pieces stay where they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litsearch.llm.storage import stored
from litsearch.llm.tokens import PieceEncoder, encoded_blocks

Filling = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Each document's ids plus ``end_id``, cut only where it is longer than ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers) and, if asked for, ids. Of a
    cut document the first piece may be shorter, all others are full. A null or empty text is
    just ``end_id``.
    """
    schema = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer)
        for batch in batches:
            for block, ids, edges in encoded_blocks(batch.column("text"), encoder):
                ids = np.insert(ids, edges[1:], end_id).astype("<u4")
                edges = edges + np.arange(len(edges))
                total = np.diff(edges)
                count = -(-total // capacity)
                row = np.repeat(np.arange(len(block)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                short = total[row] - (count[row] - 1) * capacity
                start = np.where(piece == 0, 0, short + (piece - 1) * capacity)
                length = np.where(piece == 0, short, capacity)
                begin = edges[:-1][row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length)]
                doc = batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()).take(pa.array(row))
                columns = [doc, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(begin, len(ids)).astype(np.int32), ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(schema))

    types = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, types)


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing on counted lengths: (lengths in a sequence, how many such sequences)."""
    open_: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            while left and room >= length and open_.get(room):
                items, times = open_[room].pop()
                fit = min(room // length, max(1, left // times))
                used = min(times, left // fit)
                if used < times:
                    open_[room].append((items, times - used))
                open_.setdefault(room - fit * length, []).append((items + (length,) * fit, used))
                left -= used * fit
        each = capacity // length
        for fit, times in ((each, left // each), (left % each, 1)):
            if fit and times:
                open_.setdefault(capacity - fit * length, []).append(((length,) * fit, times))
    return [filling for fillings in open_.values() for filling in fillings]


def _completions(counts: np.ndarray, room: int, width: int, tries: int) -> list[tuple[int, tuple[int, ...]]]:
    """Up to ``width`` undominated fillings of ``room``, least waste first: (waste, lengths).

    The last length of a filling is the largest that fits: any smaller one would be dominated.
    An exact filling dominates all others.
    """
    largest = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))
    found: dict[tuple[int, ...], int] = {}
    budget = tries

    def extend(items: tuple[int, ...], room: int, most: int) -> bool:
        nonlocal budget
        length = int(largest[min(room, most)])
        while length and counts[length] <= items.count(length):
            length = int(largest[length - 1])
        if not length:
            found[items] = room
            return room == 0
        first = True
        while length and budget > 0:
            budget -= 1
            if first or room - length >= length or largest[room - length]:
                if counts[length] > items.count(length) and extend((*items, length), room - length, length):
                    return True
            first = False
            length = int(largest[length - 1])
        return False

    extend((), room, room)
    return sorted((waste, items) for items, waste in found.items())[:width]


def fillings(counts: dict[int, int], capacity: int, nodes: int = 20_000, width: int = 3, tries: int = 400) -> list[Filling]:
    """Fillings for all counted lengths in as few sequences as the search finds.

    Bin completion: take the largest length left, enumerate undominated fillings of the room
    beside it, apply one as often as the counts allow, and go on with the rest. A branch ends
    when its waste can no longer lead to fewer sequences than the incumbent, at first the
    best-fit solution; the search ends at the lower bound or after ``nodes`` steps.
    """
    total = sum(length * times for length, times in counts.items())
    bound = -(-total // capacity)
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    start = np.zeros(capacity + 1, np.int64)
    for length, times in counts.items():
        start[length] = times
    stack = [(start, 0, 0, None)]
    while stack and fewest > bound and nodes > 0:
        left, waste, used, path = stack.pop()
        nodes -= 1
        if waste > (fewest - 1) * capacity - total:
            continue
        if not left.any():
            fewest, best = used, []
            while path:
                filling, path = path
                best.append(filling)
            continue
        length = int(np.flatnonzero(left)[-1])
        left[length] -= 1
        options = _completions(left, capacity - length, width, tries)
        left[length] += 1
        for lost, items in reversed(options):
            full = (length, *items)
            times = min(int(left[x]) // full.count(x) for x in set(full))
            rest = left.copy()
            for x in full:
                rest[x] -= times
            stack.append((rest, waste + lost * times, used + times, ((full, times), path)))
    return best


def _places(found: list[Filling]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): where pieces of a rank go."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for items, times in found:
        offset = 0
        for length in items:
            rows.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return {length: np.array(places, np.int64) for length, places in rows.items()}


def pack(pieces: DataFrame, capacity: int = 1024, slices: int = 256) -> DataFrame:
    """``pieces`` (doc_id, piece, ids_crc32, length from 1 to ``capacity``, and any other columns)
    with sequence_id and offset: sequences of at most ``capacity``, filled without gaps from 0.

    ``pieces`` should be a stored table, since it is read twice. Ranks within a length are counted
    in ``slices`` parts, so a length that very many pieces share is spread over that many groups.
    """
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    counted = stored(sliced.groupBy("length", "_slice").agg(F.count("*").alias("_count")), "length-counts")
    counts = {int(r.length): int(r.n) for r in counted.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    places = _places(fillings(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for value in np.unique(lengths):
            own = np.flatnonzero(lengths == value)
            table = places[int(value)]
            row = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1]
            out[own, 0] = row[:, 1] + ranks[own] - row[:, 0]
            out[own, 1] = row[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = F.sum("_count").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_count")
    within = F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = sliced.withColumn("_rank", within).join(
        counted.select("length", "_slice", before.alias("_before")), ["length", "_slice"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
