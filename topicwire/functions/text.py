"""Text cleaning steps as native Spark column expressions.

Each step keeps whole-stage code generation where Spark offers it; array
steps use higher-order functions, which stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Characters that are neither Unicode letters, Unicode numbers nor underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
#: ASCII digits only; superscripts and other scripts' digits stay.
ASCII_DIGITS = "[0-9]+"
#: A token is a maximal run of characters other than ASCII white space.
TOKEN = r"[^ \t\n\r\f\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_text(title: Column | str = "title", description: Column | str = "description",
                  keep_partial: bool = False) -> Column:
    """Title, one space, description; null when either part is null.

    With ``keep_partial`` a missing part is skipped instead, so an article
    with a title and no description keeps its title.
    """
    if keep_partial:
        return F.concat_ws(" ", _col(title), _col(description))
    return F.concat(_col(title), F.lit(" "), _col(description))


def strip_non_word(text: Column | str) -> Column:
    """Each run of non-word characters becomes one space; null text gives ''.

    Letters and numbers are taken by Unicode category, so accented and
    non-Latin letters stay while combining marks and emoji separate words.
    """
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), NON_WORD_RUN, " ")


def strip_digits(text: Column | str) -> Column:
    """Deletes ASCII digits without splitting words: ``mp3player`` -> ``mpplayer``."""
    return F.regexp_replace(_col(text), ASCII_DIGITS, "")


def lowercase(text: Column | str) -> Column:
    """Unicode full lower-case mapping (final sigma included, no locale rules)."""
    return F.lower(_col(text))


def tokenize(text: Column | str) -> Column:
    """Tokens split on ASCII white space; empty or blank text gives ``[]``."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN), 0)


def normalize(text: Column | str) -> Column:
    """strip_non_word, strip_digits and lowercase, in that order."""
    return lowercase(strip_digits(strip_non_word(text)))


def remove_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Drops tokens found in ``stop_words``; order and repeats of the rest stay.

    The list is written into one SQL expression, which the optimizer turns
    into a hash-set lookup, so the cost per token does not grow with it.
    """
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    if not isinstance(tokens, str):
        return F.filter(tokens, lambda t: ~t.isin(words))
    listed = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)
    return F.expr(f"filter(`{tokens}`, t -> NOT t IN ({listed}))")


def min_token_length(tokens: Column | str, n: int = 4) -> Column:
    """Keeps tokens of at least ``n`` Unicode code points."""
    return F.filter(_col(tokens), lambda t: F.char_length(t) >= n)


def join_tokens(tokens: Column | str) -> Column:
    """Tokens joined by single spaces; an empty list gives ''."""
    return F.array_join(_col(tokens), " ")


def token_count(tokens: Column | str) -> Column:
    """Number of tokens; 0 for an empty or missing list."""
    return F.coalesce(F.size(_col(tokens)), F.lit(0)).cast("int")
