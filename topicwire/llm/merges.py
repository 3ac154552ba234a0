"""Byte-level BPE for whole batches: merges are replayed over all unseen words at once.

A batch of texts is cut into words. Words that the process has not met before are
laid out one after the other, and an inverted index holds, for each merge, the
positions of the pairs that it joins. Merges then run in rank order over all those words
together. Each touches only its own positions, whose neighbours may then form new
pairs for the index. Words met before are looked up.
"""

from __future__ import annotations

import base64
import hashlib
import json
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

#: How byte-level vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

KNOWN_BYTES = 150_000_000  # of pieces that one process keeps for lookup before it starts anew, about
PIECE_BYTES = 200  # of each piece besides its text
SLICE_CHARS = 12_000_000  # encoded at a time
RANKS_AT_ONCE = 1_000  # whose positions the index holds apart; those of higher ranks wait together
NO_MERGE = -1


class Vocabulary(NamedTuple):
    """Token bytes by id (the id is the merge rank) and strings that stand for one id each."""

    tokens: list[bytes]
    special: dict[str, int]

    def digest(self) -> str:
        """A name that only equal vocabularies share."""
        lines = [b"%d %s" % (len(token), token) for token in self.tokens] + [f"{k} {text}".encode() for text, k in self.special.items()]
        return hashlib.sha256(b"\n".join(lines)).hexdigest()

    def names(self) -> pa.Array:
        """The bytes of every id, in order of the ids; null for an id that isn't in use."""
        named = dict(enumerate(self.tokens)) | {k: text.encode() for text, k in self.special.items()}
        return pa.array([named.get(k) for k in range(max(named, default=-1) + 1)], pa.binary())


def read_ranks(path: str) -> Vocabulary:
    """Reads a rank file: one base64 token and its rank per line. It has no special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Vocabulary(sorted(ranks, key=ranks.get), {})


def read_tokenizer_json(path: str) -> Vocabulary:
    """Reads a byte-level BPE model in the JSON format of the tokenizers library.

    Token strings there write each byte as one printable character.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    to_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    vocab = {t: k for t, k in model["model"]["vocab"].items() if t not in special}
    return Vocabulary([bytes(to_byte[c] for c in t) for t in sorted(vocab, key=vocab.get)], special)


class _Codes(dict):
    """Numbers pieces of text as they are first looked up and lists the new ones."""

    def __init__(self, new: list[str], lead: str):
        super().__init__()
        self.new, self.lead, self.start = new, lead, 0

    def __missing__(self, piece: str) -> int:
        code = self[piece] = self.start + len(self.new)
        self.new.append(self.lead + piece)
        return code


class Encoder:
    """Encodes texts with one vocabulary and remembers the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        tokens, self.special = vocabulary
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.word_end = len(tokens)  # marks a position without a token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)] + [self.word_end])
        pairs = {}  # two tokens, as one number, to the token they join to
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joins_to = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split, self.spaces = regex.compile(SPLIT_PATTERN), regex.compile(r"\s\s")
        self._forget()

    def _forget(self) -> None:
        self.new: list[str] = []
        self.plain, self.spaced = _Codes(self.new, ""), _Codes(self.new, " ")
        self.plain.update({text: code for code, text in enumerate(self.special)})
        self.plain.start = self.spaced.start = len(self.special)
        self.ids, self.ends = array("q", self.special.values()), array("q", range(len(self.special) + 1))
        self.held = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids end in it, with a leading 0."""
        if self.held > KNOWN_BYTES:
            self._forget()
        codes, counts = array("q"), []
        for text in texts:
            before = len(codes)
            self._look_up(text, codes)
            counts.append(len(codes) - before)
        self._learn()
        return _gathered(np.frombuffer(self.ids, np.int64), np.frombuffer(self.ends, np.int64), np.array(codes, np.int64), counts)

    def _look_up(self, text: str, codes: array) -> None:
        """Appends the codes of a text's pieces.

        A space with no other white space beside it begins a word of its own, so texts
        without neighbouring white space can be cut at spaces; the pattern does the others.
        """
        if self.cut_special and self.cut_special.search(text):
            for part in self.cut_special.split(text):
                codes.extend(map(self.plain.__getitem__, [part] if part in self.special else self.split.findall(part)))
        elif self.spaces.search(text):
            codes.extend(map(self.plain.__getitem__, self.split.findall(text)))
        else:
            first, *rest = text.split(" ")
            codes.append(self.plain[first])
            codes.extend(map(self.spaced.__getitem__, rest))

    def _learn(self) -> None:
        """Encodes the pieces first met in this batch, in the order of their codes."""
        cut = list(map(self.split.findall, self.new))
        words = defaultdict(count().__next__)
        codes = np.array([words[word] for parts in cut for word in parts], np.int64)
        ids, ends = self._replay([word.encode() for word in words])
        ids, ends = _gathered(ids, ends, codes, list(map(len, cut)))
        self.ends.frombytes((ends[1:] + len(self.ids)).tobytes())
        self.ids.frombytes(ids.tobytes())
        self.held += PIECE_BYTES * len(self.new) + 2 * sum(map(len, self.new))
        self.plain.start = self.spaced.start = len(self.ends) - 1
        self.new.clear()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merges that pairs of tokens allow; a merge's rank is the id of the token it makes."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.joins_to[found], NO_MERGE)

    def _replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's ids end with a leading 0, from merges replayed in rank order over all words.

        ``places`` is the inverted index: for each merge, where the pairs begin that it joins. A merge
        takes its positions from there and looks at nothing but their neighbours, which may form
        new pairs, also of lower rank. ``join`` tells whether an entry still holds.
        """
        ends = np.cumsum([0, *(len(word) + 1 for word in words)])
        tokens, inside = np.full(ends[-1] + 1, self.word_end), np.ones(ends[-1] + 1, bool)
        inside[ends] = False
        tokens[inside] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        join = np.append(self._ranks(tokens[:-1], tokens[1:]), NO_MERGE)
        later = [np.flatnonzero(join != NO_MERGE)]
        for limit in range(RANKS_AT_ONCE, self.word_end + RANKS_AT_ONCE, RANKS_AT_ONCE):
            waiting = np.concatenate(later)
            now = waiting[(join[waiting] < limit) & (join[waiting] != NO_MERGE)]
            later = [waiting[join[waiting] >= limit]]
            now = now[np.argsort(join[now], kind="stable")]
            ranks, first = np.unique(join[now], return_index=True)
            places = defaultdict(list, {rank: [at] for rank, at in zip(ranks.tolist(), np.split(now, first[1:]))})
            queue = list(places)
            while queue:
                rank = heappop(queue)
                at = np.concatenate(places.pop(rank))
                at = at[join[at] == rank]
                if len(at) > 1:  # in a run such as "aaaa" every other place merges, from the left
                    at.sort()
                    at = at[np.append(True, at[1:] != at[:-1])]
                    number = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(True, after[at[:-1]] != at[1:]), number, 0))
                    at = at[(number - run) % 2 == 0]
                second = after[at]
                tokens[at], tokens[second], join[second] = rank, self.word_end, NO_MERGE
                after[at] = after[second]
                before[after[at]] = at  # a word's end always follows
                touched = np.concatenate([at, before[at]])
                join[touched] = found = self._ranks(tokens[touched], tokens[after[touched]])
                later.append(touched[found >= limit])
                soon = (found != NO_MERGE) & (found < limit)
                for new, place in zip(found[soon].tolist(), np.split(touched[soon], np.arange(1, soon.sum())) if soon.any() else ()):
                    if new not in places:
                        heappush(queue, new)
                    places[new].append(place)
        left = tokens != self.word_end
        return tokens[left], np.cumsum(left)[ends]


def _gathered(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``codes`` one after the other, and where they end for each group of so many codes.

    Code ``k`` stands for the ids from ``ends[k]`` to ``ends[k + 1]``.
    """
    lengths = ends[codes + 1] - ends[codes]
    filled = np.concatenate([[0], np.cumsum(lengths)])
    where = np.repeat(ends[codes] - filled[:-1], lengths) + np.arange(filled[-1])
    return ids[where], filled[np.cumsum([0, *counts])]


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of a few million characters; a null text counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1]) + 1
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part
