"""Cleaning article text into tokens, in the order the topic model needs.

The order is fixed because it changes the result: separators, digits, case,
tokens, lemmas, stop words, then short tokens. Lemmas come before the
filters, so ``cars`` becomes ``car`` and is then dropped as too short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ..functions import text as tx
from .lexicon import MAX_REFERENCE_ENTRIES, JoinLemmatizer, JoinStopWords, Lemmatizer, collect_reference_words, lemmatizer_from_tables

MIN_TOKEN_LENGTH = 4


@dataclass(frozen=True)
class Cleaner:
    """Reference lists for cleaning: the lemmatiser and the stop-word set."""

    lemmatizer: Lemmatizer | JoinLemmatizer
    stop_words: tuple[str, ...] | JoinStopWords
    min_length: int = MIN_TOKEN_LENGTH

    @classmethod
    def from_tables(cls, lexicon: DataFrame, exceptions: DataFrame, stop_words: DataFrame,
                    lists: list[str] | None = None, min_length: int = MIN_TOKEN_LENGTH,
                    tie_break: str = "codepoint", limit: int = MAX_REFERENCE_ENTRIES) -> "Cleaner":
        """Builds a cleaner; ``lists`` picks stop-word lists by name (default: all).

        More than ``limit`` stop words stay a table and are taken out with a join.
        """
        if lists is not None:
            stop_words = stop_words.where(F.col("list_name").isin(lists))
        words = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
        try:
            listed = tuple(collect_reference_words(words, "word", limit))
        except ValueError:
            listed = JoinStopWords(words.select(F.col("word").alias("token")))
        return cls(lemmatizer_from_tables(lexicon, exceptions, tie_break), listed, min_length)

    def without_stop_words(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """``df`` with ``out``, the tokens that are no stop words."""
        if isinstance(self.stop_words, JoinStopWords):
            return self.stop_words.apply(df, tokens, out)
        return df.withColumn(out, tx.remove_stop_words(tokens, list(self.stop_words)))


def clean_tokens(df: DataFrame, cleaner: Cleaner, text: str = "text", out: str = "tokens") -> DataFrame:
    """Adds the cleaned token list ``out`` and ``cleaned_text`` (never null) for ``text``."""
    tmp = "__raw_tokens"
    staged = df.withColumn(tmp, tx.tokenize(tx.normalize(text)))
    staged = cleaner.lemmatizer.apply(staged, tmp, tmp)
    staged = cleaner.without_stop_words(staged, tmp, tmp)
    staged = staged.withColumn(tmp, tx.min_token_length(tmp, cleaner.min_length))
    return staged.withColumn(out, F.col(tmp)).withColumn("cleaned_text", tx.join_tokens(tmp)).drop(tmp)
