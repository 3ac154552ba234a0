"""License scans: patience alignment of texts with license notices and license texts.

Places where a template may stand are found by its word pairs. There, words that
occur once in the text and once in the template anchor the alignment: the longest
run of anchors in the same order in both is kept, and the gaps between them are
aligned in the same way. SPDX lines name their licenses by identifier and need no template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .license_texts import BEFORE, NAMES, TELLING, TEXTS

LEAST_AGREEMENT = 0.9  # shared words against all words of template and place
SPANS = "array<struct<license: string, start: int, end: int, coverage: double>>"
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_IDENTIFIER = r"[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?"
_SPDX_PART = re.compile(_IDENTIFIER)
_SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t(]*+({_IDENTIFIER}(?:[ \t)]++(?:AND|OR|WITH)[ \t(]++{_IDENTIFIER})*+)")
_SPDX_NAMES = {name.lower(): name for name in NAMES}


class Template(NamedTuple):
    """A license's words, the places of its unrepeated word pairs, and how much a copy may differ.

    ``telling`` has the places of each phrase that a copy must keep at least once.
    """

    license: str
    words: list[str]
    pairs: dict[tuple[str, str], int]
    edits: int
    telling: list[list[range]]

    @property
    def least_pairs(self) -> int:
        """An edit breaks at most two pairs, so every accepted copy keeps so many."""
        return max(1, len(self.pairs) - 2 * self.edits)

    def told(self, places: list[tuple[int, int]]) -> bool:
        """Whether each telling phrase is matched word for word, with nothing in between."""
        at = dict(places)
        return all(any(all(k in at and at[k] - k == at.get(run[0], -1) - run[0] for k in run) for run in runs) for runs in self.telling)


def template(license: str, text: str, agreement: float = LEAST_AGREEMENT, telling: Sequence[str] = ()) -> Template:
    """A template for ``text``, which needs two words that stand side by side only once.

    ``telling`` are phrases of ``text`` that tell it from similar ones.
    """
    words = _words(text)
    every = list(zip(words, words[1:]))
    counts = Counter(every)
    pairs = {pair: at for at, pair in enumerate(every) if counts[pair] == 1}
    if not pairs:
        raise ValueError(f"the template of {license} has no word pair of its own")
    phrases = [_words(phrase) for phrase in telling]
    runs = [[range(k, k + len(p)) for k in range(len(words)) if words[k:k + len(p)] == p] for p in phrases]
    return Template(license, words, pairs, int(len(words) * (1 - agreement) / agreement + 1e-9), runs)


def standard_templates() -> list[Template]:
    """Notices that name a license, and the texts of common short licenses."""
    notices = [template(license, f"{before} {name}", telling=[name]) for license, names in NAMES.items() for name in names for before in BEFORE]
    return notices + [template(license, text, telling=TELLING.get(license, ())) for license, text in TEXTS]


def _words(text: str) -> list[str]:
    """Words in lower case; version 3.0 is version 3."""
    return [word.lower().removesuffix(".0") for word in _WORD.findall(text)]


def spdx_spans(text: str) -> list[dict]:
    """The licenses that SPDX lines name, without exceptions. "Only" and "or later" are left out of the name, as in notices."""
    spans = []
    for line in _SPDX_LINE.finditer(text):
        parts = list(_SPDX_PART.finditer(text, *line.span(1)))  # identifiers, and what joins them
        for k in range(0, len(parts), 2):
            name = re.sub(r"(?i)(-only|-or-later|\+)$", "", parts[k][0])
            if name not in ("NONE", "NOASSERTION") and (k == 0 or parts[k - 1][0] != "WITH"):
                spans.append({"license": _SPDX_NAMES.get(name.lower(), name), "start": parts[k].start() if k else line.start(),
                              "end": parts[k].end(), "coverage": 1.0})
    return spans


def _in_order(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise."""
    lows, ends, before = [], [], []
    for k, (_, at) in enumerate(places):
        pile = bisect_left(lows, at)
        before.append(ends[pile - 1] if pile else -1)
        lows[pile:pile + 1], ends[pile:pile + 1] = [at], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(places[k])
        k = before[k]
    return run[::-1]


def aligned(of: Sequence[str], text: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words in the template ``of`` and in ``text``, rising in both."""
    found, gaps = [], [(0, len(of), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while 0 < a < a_end and b < b_end and of[a] == text[b]:  # next to an anchor, repeated words match too
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end < len(of) and b < b_end and of[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        here, there = Counter(of[a:a_end]), Counter(text[b:b_end])
        place = {word: k for k, word in enumerate(text[b:b_end], b)}
        anchors = _in_order([(k, place[of[k]]) for k in range(a, a_end) if here[of[k]] == there[of[k]] == 1])
        found += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        if anchors:
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:]) if x + 1 < y and u + 1 < v]
    return sorted(found)


def _agreement(places: list[tuple[int, int]], size: int) -> float:
    return len(places) / (size + places[-1][1] - places[0][1] + 1 - len(places)) if places else 0.0


def _without_strays(places: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Leaves out first and last words that lie so far off that the rest agrees better."""
    for inner in (slice(1, None), slice(None, -1)):
        while _agreement(places[inner], size) > _agreement(places, size):
            places = places[inner]
    return places


class Scanner:
    """Finds templates in texts. Its memory follows the longest text."""

    def __init__(self, templates: Sequence[Template], agreement: float = LEAST_AGREEMENT):
        self.templates, self.agreement = templates, agreement
        self.pairs = defaultdict(list)
        for number, one in enumerate(templates):
            for pair, at in one.pairs.items():
                self.pairs[pair].append((number, at))

    def _starts(self, words: list[str]) -> Iterator[tuple[Template, int]]:
        """Templates with places where enough of their pairs point to nearly the same start."""
        pointed = defaultdict(list)
        for k, pair in enumerate(zip(words, words[1:])):
            if pair in self.pairs:
                for number, at in self.pairs[pair]:
                    pointed[number].append(k - at)
        for number, starts in pointed.items():
            one, done = self.templates[number], None
            starts.sort()
            for first, last in zip(starts, starts[one.least_pairs - 1:]):
                if last - first <= one.edits and (done is None or first > done):
                    done = first + one.edits
                    yield one, first

    def scan(self, text: str) -> list[dict]:
        """The licenses in ``text`` by place; where several fit, the one with most words in common."""
        words, found, spans = _words(text), [], spdx_spans(text)
        for one, start in self._starts(words):
            low = max(start - one.edits, 0)
            places = aligned(one.words, words[low:start + len(one.words) + 3 * one.edits])
            places = _without_strays(places, len(one.words))
            agreement = _agreement(places, len(one.words))
            if agreement >= self.agreement and one.told(places):
                found.append((-len(places), -agreement, low + places[0][1], low + places[-1][1], one))
        if not found:
            return spans
        bounds = [m.span() for m in _WORD.finditer(text)]
        taken = bytearray(len(words))
        for span in spans:
            first, last = (bisect_left(bounds, (span[side],)) for side in ("start", "end"))
            taken[first:last] = b"\1" * (last - first)
        for common, _, first, last, one in sorted(found, key=lambda f: (f[:4], f[4].license)):
            if not any(taken[first:last + 1]):
                taken[first:last + 1] = b"\1" * (last + 1 - first)
                spans.append({"license": one.license, "start": bounds[first][0], "end": bounds[last][1], "coverage": -common / len(one.words)})
        return sorted(spans, key=lambda s: s["start"])


def with_licenses(df: DataFrame, templates: Sequence[Template] | None = None, text: str = "text", licenses: str = "licenses") -> DataFrame:
    """Adds the licenses of every whole text: license, start, end (code points) and coverage of the template.

    Case, punctuation and line breaks don't matter. A notice of fewer than nine
    words must be complete; in longer texts about one word in nine may differ.
    The license's name and version must match. Every copy in a text is found; spans don't overlap. Null and empty texts have
    no licenses. A column already named as the result is replaced.
    """
    templates = standard_templates() if templates is None else templates

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(templates)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))
        for batch in batches:
            yield pa.array([scanner.scan(one.as_py() or "") for one in batch], kind)

    return df.withColumn(licenses, scan(text))
