"""An index of a long term list, so that a text is tested only for terms it may hold.

A text that holds a term holds all its runs of five characters. Each term is filed under the one of
its runs that the fewest terms have, and a text looks up its own runs: the work follows the length of
the text and the number of likely terms, not that of the list. Runs are filed by a hash, so the terms
found are candidates, and whoever asks still tests them. Terms under five characters are candidates
for every text.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 5
SLOTS = 1 << 16


def _slot(run: str) -> int:
    return zlib.crc32(run.encode()) % SLOTS


def _filed(terms: Sequence[str]) -> tuple[list[list[int]], list[int]]:
    """Places of the terms by slot, and the places of those too short to file."""
    runs = [{term[i:i + RUN] for i in range(len(term) - RUN + 1)} for term in terms]
    held = Counter(run for own in runs for run in own)
    slots: list[list[int]] = [[] for _ in range(SLOTS)]
    for place, own in enumerate(runs):
        if own:
            slots[_slot(min(own, key=lambda run: (held[run], run)))].append(place)
    return slots, [place for place, own in enumerate(runs) if not own]


def with_candidates(df: DataFrame, text: Column, terms: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the places in ``terms`` of those that ``text`` may hold, in ascending order."""
    slots, short = _filed(terms)
    constant = lambda value, kind: F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), kind)
    # Generators compute their column once a row; inlined, it would be computed for each character.
    split = df.select("*", F.explode(F.array(F.split(text, ""))).alias("_characters"))
    letter = lambda i: F.get("_characters", i)
    own = F.transform("_characters", lambda first, i: (
        F.crc32(F.concat(first, *[letter(i + k) for k in range(1, RUN)]).cast("binary")) % SLOTS).cast("int"))
    filed = constant(slots, "array<array<int>>")
    likely = F.flatten(F.transform(F.array_distinct(F.array_compact(own)), lambda slot: F.get(filed, slot)))
    found = F.array_sort(F.concat(likely, constant(short, "array<int>")))
    return split.select(*df.columns, F.explode(F.array(found)).alias(name))
