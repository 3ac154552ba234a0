"""Printed topic weights and topic-term pairs: parsing and printing.

The model job exports weights as text such as ``[0.25,1e-05]`` and topic
terms as ``[('phone', 0.5), ('chip', 1.0E-5)]``. Both Python and Java float
notations are read; Spark prints Java notation, which reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: One printed (word, score) pair: the word in single or double quotes, then the number.
TERM_PAIR = r"""(?s)\(\s*(['"])(.*?)\1\s*,\s*([^)]*?)\s*\)"""

#: A bracketed list, and a decimal number with an optional exponent.
LIST = r"(?s)^\s*\[(.*)\]\s*$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_weights(text: Column | str) -> Column:
    """A printed weight list as ``array<double>``.

    ``[]`` gives an empty array; null text, or text that is not a bracketed
    list of numbers, gives null.
    """
    inside = F.trim(F.regexp_extract(_col(text), LIST, 1))
    items = F.transform(F.split(inside, ","), lambda item: F.regexp_replace(item, r"^\s+|\s+$", ""))
    parsed = F.when(inside == "", F.array().cast("array<double>")).when(
        F.forall(items, lambda item: item.rlike(NUMBER)), F.transform(items, lambda item: item.try_cast("double")))
    return F.when(_col(text).rlike(LIST), parsed)


def format_weights(weights: Column | str) -> Column:
    """Prints weights as ``[w0,w1,...]``: single commas, no blanks.

    Each value is printed in the shortest form that reads back as the same
    double, so parse_weights(format_weights(w)) == w element by element.
    """
    w = _col(weights)
    return F.when(w.isNotNull(), F.to_json(w))


def dominant_topic(weights: Column | str) -> Column:
    """0-based position of the largest weight, the lowest on ties.

    Null when the weights are null, empty or all zero.
    """
    w = _col(weights)
    top = F.array_max(w)
    return F.when(top.isNotNull() & ~F.forall(w, lambda x: x == 0),
                  (F.array_position(w, top) - 1).cast("int"))


def max_weight(weights: Column | str) -> Column:
    """The largest weight, null in the cases where dominant_topic is null."""
    w = _col(weights)
    return F.when(dominant_topic(w).isNotNull(), F.array_max(w))


def parse_term_pairs(text: Column | str) -> Column:
    """Printed (word, score) pairs as ``array<struct<word, score>>`` in list order."""
    t = _col(text)
    words = F.regexp_extract_all(t, F.lit(TERM_PAIR), 2)
    scores = F.transform(F.regexp_extract_all(t, F.lit(TERM_PAIR), 3), lambda s: s.try_cast("double"))
    return F.transform(F.arrays_zip(words.alias("word"), scores.alias("score")),
                       lambda p: F.struct(p["word"].alias("word"), p["score"].alias("score")))


def zip_pairs(words: Column | str, scores: Column | str) -> Column:
    """Words beside scores as ``array<struct<word, score>>``, cut to the shorter list."""
    w, s = _col(words), _col(scores)
    n = F.least(F.size(w), F.size(s))
    return F.transform(F.arrays_zip(F.slice(w, 1, n).alias("word"), F.slice(s, 1, n).alias("score")),
                       lambda p: F.struct(p["word"].alias("word"), p["score"].alias("score")))


def _quoted(word: Column) -> Column:
    """A word in quotes, itself unchanged: double quotes if it holds a single one and no double one."""
    use_double = F.contains(word, F.lit("'")) & ~F.contains(word, F.lit('"'))
    return F.when(use_double, F.concat(F.lit('"'), word, F.lit('"'))).otherwise(F.concat(F.lit("'"), word, F.lit("'")))


def print_pairs(pairs: Column | str) -> Column:
    """Prints pairs as ``[('word', 0.5), ('chip', 1.0E-5)]``, one blank after each comma."""
    p = _col(pairs)
    items = F.transform(p, lambda x: F.concat(F.lit("("), _quoted(x["word"]), F.lit(", "),
                                              x["score"].cast("string"), F.lit(")")))
    return F.when(p.isNotNull(), F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))
