"""Porter stemming of cleaned tokens.

The suffix-stripping algorithm of Porter (1980), steps 1a to 5b, without
later extensions. Spark has no stemmer, so this is the package's one Python
function: a vectorised pandas UDF over token arrays that memoises each
distinct token within a batch. Tokens with characters other than a to z
are left unchanged.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

_ASCII_WORD = re.compile(r"^[a-z]+$")

#: Step 2 rewrites (suffix, replacement), applied when the stem's measure is above 0.
STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
#: Step 3 rewrites, applied when the stem's measure is above 0.
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
         ("ful", ""), ("ness", "")]
#: Step 4 suffixes, removed when the stem's measure is above 1 (ion also needs s or t before it).
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
         "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def _is_consonant(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":  # in a run of y, consonants and vowels take turns
        start = i
        while start and w[start - 1] == "y":
            start -= 1
        return (start == 0 or w[start - 1] in "aeiou") == ((i - start) % 2 == 0)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-consonant sequences."""
    m, prev_vowel = 0, False
    for i in range(len(stem)):
        cons = _is_consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    if len(w) < 3:
        return False
    return (_is_consonant(w, len(w) - 3) and not _is_consonant(w, len(w) - 2)
            and _is_consonant(w, len(w) - 1) and w[-1] not in "wxy")


def _longest(w: str, suffixes):
    best = None
    for item in suffixes:
        suf = item[0] if isinstance(item, tuple) else item
        if w.endswith(suf) and (best is None or len(suf) > len(best[0] if isinstance(best, tuple) else best)):
            best = item
    return best


def porter_stem(word: str) -> str:
    """The Porter (1980) stem of a lower-case ASCII word."""
    w = word
    if len(w) <= 2 or not _ASCII_WORD.match(w):
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, extra = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, extra = w[:-3], True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    for rules in (STEP2, STEP3):
        hit = _longest(w, rules)
        if hit and _measure(w[:-len(hit[0])]) > 0:
            w = w[:-len(hit[0])] + hit[1]
    # Step 4
    hit = _longest(w, STEP4)
    if hit:
        stem = w[:-len(hit)]
        if _measure(stem) > 1 and (hit != "ion" or stem.endswith(("s", "t"))):
            w = stem
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_arrays(tokens: pd.Series) -> pd.Series:
    memo: dict[str, str] = {}

    def one(t):
        if t is None:
            return None
        s = memo.get(t)
        if s is None:
            s = memo[t] = porter_stem(t)
        return s

    return tokens.map(lambda arr: None if arr is None else [one(t) for t in arr])


def stem_tokens(tokens: Column | str) -> Column:
    """Each token replaced by its Porter stem; order and repeats kept."""
    return _stem_arrays(F.col(tokens) if isinstance(tokens, str) else tokens)
