"""Token ids of whole texts with a byte-level BPE tokenizer file.

Such a tokenizer never joins white space to a non-space before it, nor punctuation to a letter
before it. So a text is cut at these places, each distinct piece is encoded once per task, and
texts are put together from the pieces' ids. The file's added tokens, such as an end-of-text mark,
are pieces of their own with their own id. The ids equal those of encoding the whole text at once.

The file is a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library. Its
vocabulary is read from there and applied by ``tiktoken``, which gives the same ids several times
faster.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import tiktoken

from litsearch.llm import hashing

MAX_KEPT_PIECES = 1_000_000

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str) -> str:
    """A path as it is; a bare file name is looked up in the folder in TOKENIZER_DIR."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Kinds of bytes: white space, ASCII letters, ASCII punctuation, others.
_SPACE, _LETTER, _MARK = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[[c for c in range(33, 127)]] = [_LETTER if chr(c).isalpha() else 0 if chr(c).isdigit() else _MARK for c in range(33, 127)]


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a new piece begins, apart from the first bytes of texts.

    After a non-ASCII character this cuts only if it is one of the accented letters U+00C0 to
    U+00FF, whose UTF-8 form is the byte C3 and another; 97 and B7 are the signs among them.
    """
    kind = _KINDS[data]
    letter = kind == _LETTER
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    solid = letter | ((data > 32) & (data < 127))
    cut = np.zeros(len(data), bool)
    cut[1:] = ((kind[1:] == _SPACE) & solid[:-1]) | ((kind[1:] == _MARK) & letter[:-1])
    return cut


def read_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a tokenizer file. Its tokens are written with one printable character a
    byte: printable Latin-1 bytes as themselves, the others in order from U+0100 on."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


class PieceEncoder:
    """Encodes blocks of texts. The kept pieces are bounded; beyond the bound it starts anew."""

    def __init__(self, tokenizer: str):
        self.encoding = read_encoding(tokenizer_path(tokenizer))
        self.added = {token: [self.encoding.encode_single_token(token)] for token in self.encoding.special_tokens_set}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile(b"|".join(re.escape(token.encode()) for token in longest_first) or b"(?!)").finditer
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.spans = np.zeros((1 << 12, 2), np.int64)
        self.used = 0

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        encoded = [self.added.get(piece) or self.encoding.encode_ordinary(piece) for piece in pieces]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        after, first = self.used + np.cumsum(sizes), len(self.slots)
        if after[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(after[-1])), np.uint32)])
        if first + len(keys) > len(self.spans):
            self.spans = np.concatenate([self.spans, np.zeros((max(len(self.spans), len(keys)), 2), np.int64)])
        self.ids[self.used:after[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        self.spans[first:first + len(keys)] = np.stack([after - sizes, sizes], 1)
        self.slots.update(zip(keys, range(first, first + len(keys))))
        self.used = int(after[-1])

    def encode(self, block: hashing.Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, and where each text's ids begin (and the last end)."""
        data, raw = block.data, block.data.tobytes()
        cut = _cuts(data)
        for first, end in zip(block.edges[:-1].tolist(), block.edges[1:].tolist()):
            for found in self.find_added(raw, first, end):
                cut[found.start() + 1:found.end()] = False
                cut[[found.start(), *([found.end()] if found.end() < len(data) else [])]] = True
        cut[block.edges[:-1][block.edges[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        keys, first, inverse = np.unique(hashing.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > MAX_KEPT_PIECES:
            self._forget()
        keys = keys.tolist()
        slots = np.fromiter(map(self.slots.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            known = len(self.slots)
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn([keys[i] for i in new.tolist()], [raw[a:b].decode() for a, b in spans])
            slots[new] = np.arange(known, known + len(new))
        spans = self.spans[slots][inverse]
        after = np.cumsum(spans[:, 1])
        at = np.arange(after[-1]) + np.repeat(spans[:, 0] - after + spans[:, 1], spans[:, 1])
        edges = np.concatenate([[0], after])[np.searchsorted(starts, block.edges)]
        return self.ids[at], edges


def encoded_blocks(texts: pa.Array, encoder: PieceEncoder):
    """(block, ids, edges) for a text column; a null text has no ids."""
    for block in hashing.blocks(texts, hashed=False):
        yield block, *encoder.encode(block)
