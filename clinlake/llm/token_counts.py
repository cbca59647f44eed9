"""Exact token counts of texts and of their prefixes, without encoding any prefix.

Byte-pair encoding has one useful law: the tokens of a prefix are those of a shorter prefix plus one.
That last token is the only vocabulary entry at the prefix's end that can stand beside the shorter
prefix's own last token.  So one pass from left to right finds the count at every prefix.

Texts are cut into pieces first, across which no bytes are merged.  The pass takes all new
pieces of a slice of texts at once, one byte further at each step, in NumPy.  The count of a text
is the sum over its pieces.  Where a text must be cut to fit a budget is looked up among the
prefixes of the piece that exceeds it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinlake.llm.tasks import map_arrow
from clinlake.llm.words import mix, text_slices

_LETTER, _NUMBER, _SPACE, _OTHER, _NONE = range(5)  # kinds of characters; the last one for the ends of a text
_SLOTS = 21  # bits of the number of pieces, and of token pairs, that a worker remembers
_MASKED = 50  # token lengths up to this one are found by a bit mask
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LATER = 1 << 30
_counters: dict[str, PrefixCounter] = {}


def byte_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it is visible."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Pieces(NamedTuple):
    """The pieces of some texts in order: where each starts, its size in characters and its tokens."""

    starts: np.ndarray
    sizes: np.ndarray
    of_text: np.ndarray
    tokens: np.ndarray


class PrefixCounter:
    """Counts tokens with a byte-level BPE tokenizer that does nothing else to a text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, splitter, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
        if (model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or not splitter.get("use_regex", True) or parts["normalizer"] or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) or len(model["vocab"]) > 1 << 16):
            raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.kinds = np.full(0x110000, 255, np.uint8)  # 255: not looked up yet
        letters, vocab = _byte_letters(), model["vocab"]
        tokens = {bytes(letters[c] for c in t): i for t, i in vocab.items()}
        # Tokens by their hash, and the lengths of those with the same last three bytes.
        data = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum([len(t) for t in tokens])
        sums, inverses = self._sums(data)
        keys = self._hash(sums, inverses, np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.fromiter(tokens.values(), np.int64)[order]
        self.longest = max(map(len, tokens))
        self.lengths = np.full(1 << 20, 2, np.int64)  # bit n: there may be one of n bytes
        tails, sizes = self._tails(data)[ends - 1], np.diff(ends, prepend=0)
        self.short = np.zeros(1 << 16, bool)  # two bytes that are a token
        for t in tokens:
            if len(t) == 2:
                self.short[t[0] << 8 | t[1]] = True
        for n in range(3, self.longest + 1):
            self.lengths[tails[sizes == n]] |= 1 << min(n, _MASKED + 1)
        # How tokens came about: rank, left and right part; bytes have rank -1.
        self.made = np.full((3, len(vocab)), -1, np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, whole = (np.array([vocab[t] for t in side]) for side in
                              ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        if len(set(whole.tolist())) < len(whole):
            raise ValueError("two merges make the same token")
        self.made[:, whole] = np.arange(len(whole)), left, right
        merged = left << 16 | right
        self.by_pair = np.argsort(merged)
        self.merged = merged[self.by_pair]
        self.pairs = np.full(1 << _SLOTS, -1, np.int64)
        self.seen, self.seen_tokens = np.zeros(1 << _SLOTS, np.uint64), np.zeros(1 << _SLOTS, np.int32)
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"]))) + ")") \
            if added else None

    @staticmethod
    def _tails(data: np.ndarray) -> np.ndarray:
        """A 20-bit number for the last three bytes at each place."""
        tail = data.astype(np.uint64)
        tail[1:] |= data[:-1].astype(np.uint64) << np.uint64(8)
        tail[2:] |= data[:-2].astype(np.uint64) << np.uint64(16)
        return (tail * _BASE >> np.uint64(44)).astype(np.int64)

    @staticmethod
    def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of bytes times powers of a base, and the inverse powers."""
        steps = np.full((2, len(data) + 1), _BASE, np.uint64)
        steps[1] = np.uint64(pow(int(_BASE), -1, 1 << 64))
        steps[:, 0] = 1
        powers = np.multiply.accumulate(steps, axis=1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0, :-1], out=sums[1:])
        return sums, powers[1]

    @staticmethod
    def _hash(sums: np.ndarray, inverses: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * inverses[start])

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b can be neighbours: no merge across their border came first.

        Goes back in time.  ``x`` and ``y`` are what lay at the border, ``x_until`` and ``y_until``
        the ranks of the merges that used them up.
        """
        apart, todo = np.ones(len(a), bool), np.arange(len(a))
        x, y, x_until, y_until = a, b, np.full(len(a), _LATER), np.full(len(a), _LATER)
        while len(todo):
            at = np.minimum(np.searchsorted(self.merged, x << 16 | y), len(self.merged) - 1)
            across = np.where(self.merged[at] == (x << 16 | y), self.by_pair[at], _LATER)
            crossed = (across < x_until) & (across <= y_until) & (across < _LATER)
            apart[todo[crossed]] = False
            x_made, y_made = self.made[0, x], self.made[0, y]
            undo_x = x_made > y_made
            x_until, y_until = np.where(undo_x, x_made, x_until), np.where(undo_x, y_until, y_made)
            x, y = np.where(undo_x, self.made[2, x], x), np.where(undo_x, y, self.made[1, y])
            go = ~crossed & ((x_made >= 0) | (y_made >= 0))
            todo, x, y, x_until, y_until = todo[go], x[go], y[go], x_until[go], y_until[go]
        return apart

    def _fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """As :meth:`_stay_apart`, remembering pairs."""
        pair = a << 16 | b
        slot = (pair.astype(np.uint64) * _BASE >> np.uint64(64 - _SLOTS)).astype(np.int64)
        known = self.pairs[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            distinct, back = np.unique(pair[new], return_inverse=True)
            answer = distinct << 1 | self._stay_apart(distinct >> 16, distinct & 0xFFFF)
            known[new] = answer[back]
            self.pairs[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def prefix_counts(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Token counts at each byte of ``data``, which holds pieces that start at ``first``.

        ``first`` has one more value, the end.
        """
        sums, inverses = self._sums(data)
        last, counts = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        lengths = self.lengths[self._tails(data)]
        lengths[1:] |= self.short[data[:-1].astype(np.int64) << 8 | data[1:]].astype(np.int64) << 2
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begin, falling = first[:-1][order], -sizes[order]
        for size in range(1, int(sizes.max(initial=0)) + 1):
            start = begin[:np.searchsorted(falling, -size, "right")]
            end = start + size  # of the prefixes whose last token is wanted
            possible = lengths[end - 1]
            length = np.full(len(start), min(size, self.longest) + 1)
            while len(start):
                if size > _MASKED:
                    masked = (length <= _MASKED + 1) | (possible >> _MASKED + 1 == 0)
                    length = np.where(masked, np.minimum(length, _MASKED + 1), length)
                # The next shorter length that some token with this end has.
                shorter = np.frexp((possible & (1 << np.minimum(length, _MASKED + 1)) - 1).astype(float))[1] - 1
                length = np.where(masked, shorter, length - 1) if size > _MASKED else shorter.astype(np.int64)
                cut = end - length
                key = self._hash(sums, inverses, cut, end)
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[at] == key
                token, inner = self.ids[at], np.flatnonzero(found & (cut > start))
                found[inner] = self._fit(last[cut[inner] - 1], token[inner])
                last[end[found] - 1] = token[found]
                counts[end[found] - 1] = np.where(cut > start, counts[cut - 1], 0)[found] + 1
                start, end, length, possible = start[~found], end[~found], length[~found], possible[~found]
        return counts

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.kinds[codes]
        if (kinds == 255).any():
            for code in np.unique(codes[kinds == 255]):  # ask the tokenizer what the character joins
                c = chr(code)
                joins = [len(self.splitter.pre_tokenize_str(s)) == 1 for s in (f"a{c}", f"1{c}", f"!{c}", f"\n{c}\n")]
                self.kinds[code] = next(k for k, j in zip((_LETTER, _NUMBER, _OTHER, _SPACE), joins) if j)
            kinds = self.kinds[codes]
        return kinds

    def pieces(self, texts: list[str]) -> Pieces:
        """Cut texts without special tokens: letters, numbers, other signs or white space in a row.

        A blank before the first three belongs to them.  White space leaves its last character to
        what follows.  After an apostrophe, some English endings are pieces of their own.
        """
        text = "".join(texts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        if not len(codes):
            return Pieces(*[np.zeros(0, np.int64)] * 4)
        begins = np.cumsum([0, *map(len, texts)])
        kinds = self._kinds_of(codes)
        edge = np.zeros(len(codes) + 1, bool)
        edge[begins] = True
        before = np.concatenate([[_NONE], kinds[:-1]])
        before[edge[:-1]] = _NONE
        after = np.concatenate([kinds[1:], [_NONE]])
        after[edge[1:]] = _NONE
        space, blank = kinds == _SPACE, np.concatenate([[False], codes[:-1] == 32])
        cut = np.where(space, (before != _SPACE) | ((after != _SPACE) & (after != _NONE)),
                       (kinds != before) & ~(blank & (before == _SPACE)))
        for k in np.flatnonzero((codes == 39) & cut & (after == _LETTER)):
            ending = text[k + 1:min(k + 3, int(begins[np.searchsorted(begins, k, "right")]))]
            size = 1 if ending[0] in "stmd" else 2 if ending in ("re", "ve", "ll") else 0
            if size:
                cut[k + 1:k + 1 + size] = False
                cut[k + 1 + size:k + 2 + size] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(starts, append=len(codes))
        data = np.frombuffer(text.encode(), np.uint8)
        offset = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        a, b = offset[starts], offset[starts + sizes]
        keys, one, which = np.unique(self._hash(*self._sums(data), a, b), return_index=True, return_inverse=True)
        slot = (keys >> np.uint64(64 - _SLOTS)).astype(np.int64)
        tokens, new = self.seen_tokens[slot], np.flatnonzero(self.seen[slot] != keys)
        length = (b - a)[one[new]]
        first = np.concatenate([[0], np.cumsum(length)])
        flat = data[np.arange(first[-1]) + np.repeat(a[one[new]] - first[:-1], length)]
        tokens[new] = self.prefix_counts(flat, first)[first[1:] - 1]
        self.seen[slot[new]], self.seen_tokens[slot[new]] = keys[new], tokens[new]
        return Pieces(starts, sizes, np.searchsorted(begins, starts, "right") - 1, tokens[which].astype(np.int64))

    def _fitting(self, over: list[tuple[str, str, int, int]]) -> list[int]:
        """Characters of each piece that fit its budget, given (piece, white space before, its tokens, budget)."""
        data = [piece.encode() for piece, *_ in over]
        first = np.cumsum([0, *map(len, data)])
        counts = self.prefix_counts(np.frombuffer(b"".join(data), np.uint8), first)
        # At the end of a text, white space is a single piece: with the first character of this one.
        joined = self.pieces([space + piece[0] if space else "" for piece, space, *_ in over])
        together = np.bincount(joined.of_text, joined.tokens, len(over)).astype(np.int64)
        out = []
        for k, (piece, space, space_tokens, budget) in enumerate(over):
            own = counts[first[k]:first[k + 1]]
            if len(own) > len(piece):
                own = own[np.cumsum([len(c.encode()) for c in piece]) - 1]
            if piece in ("'re", "'ve", "'ll"):
                own[1] = own[0] + 1  # cut there, these are an apostrophe and a letter
            if space:
                own[0] = together[k] - space_tokens
            fits = np.flatnonzero(own <= budget)
            out.append(int(fits[-1]) + 1 if len(fits) else 0)
        return out

    def count(self, texts: list[str], budget: int) -> np.ndarray:
        """Per text its tokens, and the characters of its longest prefix that has at most ``budget``."""
        parts = [self.special.split(t) if self.special and self.special.search(t) else [t] for t in texts]
        plain = [p for of_text in parts for p in of_text[::2]]  # specials stand between them
        pieces = self.pieces(plain)
        ends = np.searchsorted(pieces.of_text, np.arange(len(plain)), "right")
        total = np.concatenate([[0], np.cumsum(pieces.tokens)])
        out, part, over, cut = np.zeros((len(texts), 2), np.int64), 0, [], []
        for k, of_text in enumerate(parts):
            tokens = fitting = 0
            for n, text in enumerate(of_text):
                more, begin = 1, 0
                if not n % 2:
                    begin, end = int(ends[part - 1]) if part else 0, int(ends[part])
                    more, part = int(total[end] - total[begin]), part + 1
                if tokens <= budget < tokens + more and not n % 2:
                    at = int(np.searchsorted(total, total[begin] + budget - tokens, "right")) - 1
                    start = int(pieces.starts[at] - pieces.starts[begin])
                    before = text[start - int(pieces.sizes[at - 1]):start] if at > begin else ""
                    if not before or {self.kinds[ord(before[-1])], self.kinds[ord(text[start])]} != {_SPACE}:
                        before = ""
                    over.append((text[start:start + int(pieces.sizes[at])], before, int(pieces.tokens[at - 1]) if before else 0,
                                 budget - tokens - int(total[at] - total[begin])))
                    cut.append(k)
                    fitting += start
                elif tokens + more <= budget:
                    fitting += len(text)
                tokens += more
            out[k] = tokens, fitting
        if over:
            out[cut, 1] += self._fitting(over)
        return out


def prefix_counter(definition: str) -> PrefixCounter:
    """The counter of a tokenizer's JSON definition, kept for the worker's next tasks."""
    if definition not in _counters:
        _counters[definition] = PrefixCounter(definition)
    return _counters[definition]


def _count_rows(batches: Iterator[pa.RecordBatch], definition: str, budget: int) -> Iterator[pa.RecordBatch]:
    counter = prefix_counter(definition)
    for part in text_slices(batches, "text"):
        texts = pc.fill_null(part.column("text"), "")
        found = counter.count(texts.to_pylist(), budget)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())],
            ["id", "n_bytes", "n_tokens", "n_fitting"])


def count_tokens(docs: DataFrame, budget: int, tokenizer_path: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_bytes, n_tokens, n_fitting), one per row of ``docs``.

    ``n_fitting`` is how many characters of the text may stay for it to have at most ``budget``
    tokens.  Strings of special tokens count as one token and are never cut.  No token is added.
    A null text is empty: no bytes, no tokens.  Repeated rows and null ids are kept as they are;
    other columns are ignored.  The tokenizer must be a byte-level BPE one in the JSON format.
    """
    with open(tokenizer_path or byte_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return map_arrow(rows, _count_rows, f"id {id_type}, n_bytes long, n_tokens long, n_fitting long",
                     definition=definition, budget=budget).withColumnRenamed("id", id_col)
