"""Byte-pair tokens of whole text columns.

Most words of a corpus come back again and again. The encoder cuts texts at
white space, where tokens never cross, looks each distinct part up in a table
of parts seen before and runs the tokenizer on new ones only.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from boxset.llm.texthash import range_hashes, slices, text_bytes, words

#: How the vocabulary's texts are split before bytes are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space beyond ASCII; it may join a run that starts in the next part.
OTHER_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
MAX_PARTS = 400_000


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary in ``byte_bpe_50k.tiktoken``, for texts without added tokens."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _parts(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the column's bytes into parts that are tokenised alike wherever they stand.

    A word takes one space before it along. Of other white space before a word
    that has no such space, the last character stands alone."""
    start, end, first = words(data, rows)
    row_of = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    spaced = (start > rows[row_of]) & (data[start - 1] == 32)
    alone = (start > rows[row_of]) & ~spaced & (start > np.r_[0, end[:-1]])
    cuts = np.concatenate([rows, start - spaced, start[alone] - 1, end])
    cuts = np.unique(cuts)
    return cuts[:-1], cuts[1:]


class TokenEncoder:
    """Token ids of text columns, exactly as the tokenizer gives them."""

    def __init__(self, folder: str) -> None:
        self.encoding = load_encoding(folder)
        self.path = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.path, encoding="utf-8") as file:
            added = [x["content"] for x in json.load(file)["added_tokens"]]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.odd = "|".join([OTHER_SPACE, *(re.sub(r"(\W)", r"\\\1", x) for x in added)])
        self.tokenizer: Tokenizer | None = None
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pool = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _encode_text(self, text: str) -> list[int]:
        """Ids of one text; the strings of added tokens are single ids."""
        if not self.added.search(text):
            return self.encoding.encode_ordinary(text)
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_file(self.path)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _lookup(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: bytes) -> np.ndarray:
        """Numbers of the parts; new ones are tokenised."""
        if len(self.known) > MAX_PARTS:
            self.forget()
        known, found = self.known, np.empty(len(hashes), np.int64)
        for i, h in enumerate(hashes.tolist()):
            n = known.get(h)
            if n is None:
                n = known[h] = len(known) + 1
                ids = self.encoding.encode_ordinary(data[starts[i] : ends[i]].decode("utf-8", "replace"))
                at = self.ends[n - 1]
                while at + len(ids) > len(self.pool):
                    self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
                if n + 1 >= len(self.ends):
                    self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
                self.pool[at : at + len(ids)] = ids
                self.ends[n] = at + len(ids)
            found[i] = n
        return found

    def encode(self, texts: pa.Array, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids of all rows, tokens per row); each row ends with ``last``."""
        for first, part in slices(texts):
            odd = pc.fill_null(pc.match_substring_regex(part, self.odd), False)
            if pc.any(odd).as_py():
                rows = [np.array([*self._encode_text(x or ""), last], np.uint32)
                        for x in part.to_pylist()]
                yield first, np.concatenate(rows), np.array([len(x) for x in rows], np.int64)
                continue
            data, rows = text_bytes(part)
            starts, ends = _parts(data, rows)
            hashes, where, back = np.unique(range_hashes(data, starts, ends) + (ends - starts).astype(
                np.uint64), return_index=True, return_inverse=True)
            numbers = self._lookup(hashes, starts[where], ends[where], data.tobytes())[back]
            begin = self.ends[numbers - 1]
            count = self.ends[numbers] - begin
            total = np.r_[0, np.cumsum(count)]
            per_row = np.diff(total[np.searchsorted(starts, rows)])
            out = np.full(total[-1] + len(part), last, np.uint32)
            stops = np.cumsum(per_row + 1) - 1
            body = np.ones(len(out), bool)
            body[stops] = False
            out[body] = self.pool[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
            yield first, out, per_row + 1
