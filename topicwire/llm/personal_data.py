"""Personal data in texts: plain patterns, and a character tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They take the longest match from the left and give up if it fails a check, so two
numbers that follow each other can hide one another. They also know only common
written forms. The tagger learns from the patterns' finds in a sample, also
rewritten in other forms, and marks spans one by one. Addresses in other scripts are
read off around their @. All kinds hold a digit or an @, so its windows are laid around those characters. They overlap, and
each span is taken from the window in which it lies most centrally.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .tagger import Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STEP = 48
WINDOWS_AT_ONCE = 2048
LONGEST = 320  # characters of an e-mail address

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: int, text: str) -> bool:
    """The check of a kind on a text that has its form."""
    digits = re.sub("[^0-9]", "", text)
    if KINDS[kind] == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in text.split("."))
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return KINDS[kind] == "email" or 9 <= len(digits) <= 15


def base_spans(text: str) -> list[Span]:
    """The patterns' spans by kind and start; each kind is searched in linear time."""
    spans, end = [], 0
    for at in _DOMAIN.finditer(text):
        start = at.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at.start():
            end = at.end()
            spans.append((0, start, end))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans.extend((kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0]))
    return spans


def _windows(text: str) -> Iterator[int]:
    """Starts of overlapping windows that cover every digit and @ with room on both sides."""
    covered = -WINDOW
    for mark in _MARK.finditer(text):
        if mark.start() >= covered:
            start = max(0, mark.start() - STEP // 2) if covered < mark.start() - STEP else covered - STEP // 2
            yield start
            covered = start + WINDOW - STEP // 2


def _tags(spans: list[Span], start: int) -> np.ndarray:
    """Tags of one window: 0 outside, then a first and a further tag for each kind."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, first, end in spans:
        if end > start and first < start + WINDOW:
            tags[max(0, first - start):end - start] = 2 * kind + 2
            if first >= start:
                tags[first - start] = 2 * kind + 1
    return tags


def _rewritten(kind: int, piece: str, random: np.random.Generator) -> str:
    """A found span in another written form, mostly one that the patterns don't know; only for numbers."""
    digits = re.sub("[^0-9]", "", piece)
    if KINDS[kind] == "card":
        return str(random.choice([" ", " ", "-", " - "])).join(digits[k:k + 4] for k in range(0, len(digits), 4))
    if KINDS[kind] == "phone":
        area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        forms = ["({}) {}-{}", "({}) {} {}", "({}){}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "0{}/{}{}", "0{} {}{}", "1-{}-{}-{}", "00{} {} {}"]
        return str(random.choice(forms)).format(area, first, last)
    return piece


def _other_number(random: np.random.Generator) -> str:
    """A date, time, amount or plain number, which is no personal data."""
    a, b, c, d = (int(n) for n in random.integers(1, [2100, 13, 29, 10 ** 6]))
    forms = [f"{a:04d}-{b:02d}-{c:02d}", f"{c:02d}.{b:02d}.{a:04d}", f"{b}/{c}/{a:04d}", f"{a:04d}-{b:02d}-{c:02d} {b:02d}:{c:02d}:{c:02d}",
             f"{d:,}.{c:02d}", f"{d}", f"{a}{d}{d}", f"{b}.{c}", f"({a})", f"{a}-{a + b}", f"{b}, {c}, {a}"]
    return str(random.choice(forms))


def train_tagger(texts: list[str], steps: int = 800, seed: int = 3) -> Tagger | None:
    """Learns from the patterns' finds in ``texts``; None if there are none.

    Half of the windows are put together from found spans that stand side by side or
    are rewritten, the cases which the patterns can't solve, and from other numbers.
    """
    random = np.random.default_rng(seed)
    windows, tags, found, plain = [], [], [], []
    for text in texts:
        spans = base_spans(text)
        found.extend((kind, text[start:end]) for kind, start, end in spans)
        for start in _windows(text):
            windows.append(text[start:start + WINDOW])
            tags.append(_tags(spans, start))
            plain.append(_MARK.sub("e", windows[-1]))
    if not found:
        return None
    by_kind = [[text for kind, text in found if kind == k] for k in range(len(KINDS))]
    usable = [k for k, texts in enumerate(by_kind) if texts]
    for _ in range(len(windows)):
        text, spans = plain[random.integers(len(plain))][:random.integers(4, 40)] + " ", []
        kind = int(random.choice(usable))
        for _ in range(random.integers(1, 4)):
            if random.random() < 0.3:
                kind = int(random.choice(usable))
            if random.random() < 0.25:
                text += _other_number(random) + " "
                continue
            piece = by_kind[kind][random.integers(len(by_kind[kind]))]
            if random.random() < 0.5:
                piece = _rewritten(kind, piece, random)
            spans.append((kind, len(text), len(text) + len(piece)))
            text += piece + str(random.choice([" ", " ", ", ", ". "]))
        windows.append((text + plain[random.integers(len(plain))])[:WINDOW])
        tags.append(_tags(spans, 0))
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(character_classes(windows, WINDOW), np.stack(tags), steps)
    return tagger


def fit_personal_data(docs: DataFrame, key: str, rows: int = 2000, text: str = "text", chars: int = 4000) -> Tagger | None:
    """Trains on about ``rows`` texts with a digit or @, chosen by a hash of ``key``.

    At most ``chars`` characters of each reach the driver, from just before the first
    such character, so the sample's size doesn't grow with the table.
    """
    marked = docs.where(F.col(text).rlike("[0-9@]"))
    total = marked.count()
    chosen = marked.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) * F.lit(total) < 1_000_003 * rows)
    first = F.greatest(F.regexp_instr(text, F.lit("[0-9@]")) - 40, F.lit(1))
    return train_tagger(sorted(r[0] for r in chosen.select(F.substring(F.col(text), first, F.lit(chars))).collect()))


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """The tagger's spans of each text, reconciled over its windows.

    A span that touches the edge of a window is left to the next one, unless the text
    ends there. Of overlapping spans the one nearest to the middle of its window stays.
    """
    places = [(n, start) for n, text in enumerate(texts) for start in _windows(text)]
    found: list[list[tuple]] = [[] for _ in texts]
    for k in range(0, len(places), WINDOWS_AT_ONCE):
        part = places[k:k + WINDOWS_AT_ONCE]
        paths = tagger.decode(character_classes([texts[n][start:start + WINDOW] for n, start in part], WINDOW))
        for (n, start), path in zip(part, paths):
            size = min(WINDOW, len(texts[n]) - start)
            for first in np.flatnonzero(path[:size] % 2 == 1).tolist():
                end = first + 1
                while end < size and path[end] == path[first] + 1:
                    end += 1
                if (first or not start) and (end < size or start + size == len(texts[n])):
                    found[n].append((abs(first + end - WINDOW), int(path[first]) // 2, start + first, start + end))
    chosen = []
    for spans in found:
        kept: list[Span] = []
        for _, kind, start, end in sorted(spans):
            if all(end <= s or start >= e for _, s, e in kept):
                kept.append((kind, start, end))
        chosen.append(sorted(kept))
    return chosen


_FORMS = (re.compile(r"[^\W_](?:[\w.%+-]*[\w%+-])?@[^\W_][\w-]*(?:\.[\w-]+)+"), _IP,
          re.compile(r"[0-9](?:[\x20.-]{0,3}[0-9])++"), re.compile(r"\+?[0-9(][\x20()./0-9-]+[0-9]"))


def whole_span(text: str, span: Span) -> Span | None:
    """A tagged span, widened to whole words and numbers; None if its kind can't be written so."""
    kind, start, end = span
    inner, outer = ("._%+-", ".-") if KINDS[kind] == "email" else ("", "")
    least, most = max(0, start - LONGEST), min(len(text), end + LONGEST)
    while start > least and (text[start - 1].isalnum() or text[start - 1] in inner):
        start -= 1
    while end < most and (text[end].isalnum() or text[end] in outer and text[end + 1:end + 2].isalnum()):
        end += 1
    if KINDS[kind] == "phone":
        start -= text[start:end].count("(") < text[start:end].count(")") and text[start - 1:start] == "("
        start -= text[start - 1:start] == "+"
    piece = text[start:end]
    right = _FORMS[kind].fullmatch(piece) and piece.count("(") == piece.count(")") and valid(kind, piece)
    return (kind, start, end) if right else None


def added_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """Tagged spans, and addresses around any @, that are whole and new: apart from ``base``, or an address of which it has a part."""
    tagged = sorted(tagged + [(0, at.start(), at.end()) for at in re.finditer("@", text)], key=lambda span: span[1])
    added: list[Span] = []
    for kind, start, end in filter(None, (whole_span(text, span) for span in tagged)):
        met = [b for b in base if b[1] < end and start < b[2]]
        wider = KINDS[kind] == "email" and all(k == kind and start <= s and e <= end and (s, e) != (start, end) for k, s, e in met) \
            and not text[start:end].isascii()
        if (not met or wider) and (not added or added[-1][2] <= start):
            added.append((kind, start, end))
    return added


def with_personal_data(df: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Adds ``base`` and ``added``, lists of spans with kind, start and end in code points.

    ``base`` are the patterns' spans by kind and start. ``added`` are addresses in any script and the
    tagger's spans that can be of their kind and overlap none of them, except that an address with letters
    beyond ASCII is added whole where ``base`` has a part of it. Null and empty texts
    have neither. Columns with these names are replaced.
    """
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {span}, added {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def named(spans: list[Span]) -> list[dict]:
            return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in spans]

        for texts in batches:
            texts = texts.tolist()
            base = [base_spans(t) for t in texts]
            tagged = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
            added = list(map(added_spans, texts, base, tagged))
            yield pd.DataFrame({"base": list(map(named, base)), "added": list(map(named, added))})

    return df.withColumn("_found", find(F.coalesce(text, F.lit("")))).withColumns({c: F.col(f"_found.{c}") for c in ("base", "added")}).drop("_found")
