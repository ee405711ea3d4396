"""Counts over whole texts that quality rules and labellers share."""

from __future__ import annotations

import numpy as np

from litsearch.llm import hashing

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: Bytes by kind. Accented letters U+00C0 to U+00FF are told by the byte C3 before them.
_LOWER, _UPPER, _DIGIT, _SYMBOL, _STOP, _OTHER_MARK = range(1, 7)
_KINDS = np.zeros(256, np.uint8)
for _code in range(33, 127):
    _char = chr(_code)
    _KINDS[_code] = (_LOWER if _char.islower() else _UPPER if _char.isupper() else _DIGIT if _char.isdigit()
                     else _SYMBOL if _char in SYMBOLS else _STOP if _char in ".,;:" else _OTHER_MARK)

CLASSES = ("lower", "upper", "digit", "symbol", "stop", "other mark", "accented lower", "accented upper", "other letter")


def _per_text(block: hashing.Block, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[block.edges])


def _per_text_words(block: hashing.Block, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[block.words])


def character_classes(block: hashing.Block) -> np.ndarray:
    """(texts, len(CLASSES)): characters of each class in the words of each text."""
    data, kinds = block.data, _KINDS[block.data]
    after_c3 = np.zeros(len(data), bool)
    after_c3[1:] = data[:-1] == 0xC3
    columns = [_per_text(block, kinds == kind) for kind in range(1, 7)]
    columns.append(_per_text(block, after_c3 & (data >= 0x9F)))
    columns.append(_per_text(block, after_c3 & (data < 0x9F)))
    columns.append(_per_text(block, (data >= 0xC0) & (data != 0xC3)))
    return np.stack(columns, 1)


def repeated_lines(block: hashing.Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    data = block.data
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(np.concatenate([breaks + 1]), block.edges[:-1])
    starts = starts[starts < len(data)]
    limits = np.append(starts[1:], len(data))
    ends = np.where(data[limits - 1] == 10, limits - 1, limits) if len(starts) else limits[:0]
    worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(block.edges, starts, "right") - 1
    again = hashing.seen_before(hashing.span_hashes(data, starts, ends), rows)
    return np.bincount(rows[again], minlength=len(block))


def repeated_words(block: hashing.Block, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words in runs of ``window`` words that their text holds twice or more, the first included."""
    hashes, owner = hashing.windows(block.hashes, window), block.row_of_word()
    at = np.flatnonzero(owner[:len(hashes)] == owner[window - 1:][:len(hashes)])
    later = hashing.seen_before(hashes[at], owner[at])
    first = hashing.seen_before(hashes[at][::-1], owner[at][::-1])[::-1]
    found = at[later | first]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + window, -1)
    return _per_text_words(block, np.cumsum(cover)[:-1] > 0)


def text_counts(block: hashing.Block) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data = block.data
    return {
        "n_words": np.diff(block.words),
        "word_chars": _per_text(block, ((data & 0xC0) != 0x80) & (data != 32) & ((data < 9) | (data > 13))),
        "n_symbols": _per_text(block, _KINDS[data] == _SYMBOL),
        "n_dup_lines": repeated_lines(block),
        "n_repeat_words": repeated_words(block),
    }
