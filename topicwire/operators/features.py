"""Vocabulary and term features of a document corpus, in long form and as vectors.

Long tables ``(doc, term, count)`` are the canonical shape; MLlib vectors are
built only for model fitting. The vocabulary is capped by ``size``, which
bounds everything that is broadcast or collected from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

#: Default vocabulary cap (the size MLlib's CountVectorizer uses by default).
VOCABULARY_SIZE = 262_144
#: Largest vocabulary sent whole to every task; larger ones are joined by shuffle.
MAX_BROADCAST_TERMS = 1_048_576


def document_id(source: str = "source", url: str = "url"):
    """A stable 64-bit id of an article key: a hash of the exact (source, url) values.

    It depends on the key alone, so it is the same in every run, on any
    partitioning and whatever other articles exist.
    """
    return F.xxhash64(F.col(source), F.col(url))


def term_counts(corpus: DataFrame, key: Sequence[str], tokens: str = "tokens", one_row_per_key: bool = False) -> DataFrame:
    """Occurrences of each token in each document: ``key``, ``term``, ``count``.

    With ``one_row_per_key``, every row is a whole document. Its tokens are then counted where it is,
    and nothing is shuffled. Otherwise rows with the same key are counted as one document.
    """
    if not one_row_per_key:
        return corpus.select(*key, F.explode(tokens).alias("term")) \
            .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("count"))
    docs = corpus.select(*key, F.sort_array(tokens).alias("_words"))  # equal tokens now stand side by side
    words, places = F.col("_words"), F.transform("_words", lambda _, place: place)
    first = F.filter(places, lambda k: (k == 0) | ~F.get(words, k - 1).eqNullSafe(F.get(words, k)))
    last = F.filter(places, lambda k: (k == F.size(words) - 1) | ~F.get(words, k + 1).eqNullSafe(F.get(words, k)))
    found = F.zip_with(first, last, lambda a, b: F.struct(F.get(words, a).alias("term"), (b - a + 1).cast("bigint").alias("count")))
    return docs.select(*key, F.inline(found))


def vocabulary(counts: DataFrame, size: int = VOCABULARY_SIZE, min_df: int = 1,
               by: Sequence[str] = ()) -> DataFrame:
    """The ranked terms (see ``ranked_terms``) of a table of term counts per document."""
    terms = counts.groupBy(*by, "term").agg(F.sum("count").cast("bigint").alias("tf"),
                                            F.count(F.lit(1)).cast("bigint").alias("df"))
    return ranked_terms(terms, size, min_df, by)


def corpus_vocabulary(docs: DataFrame, size: int = VOCABULARY_SIZE, min_df: int = 1, by: Sequence[str] = (),
                      tokens: str = "tokens") -> DataFrame:
    """The ranked terms (see ``ranked_terms``) of a corpus with one row per document.

    Each row tells its distinct terms apart, so tasks hold one count per term and
    none per term and document.
    """
    every = F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df")))
    once = F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df")))
    terms = docs.select(*by, F.explode(F.concat(every, once)).alias("_t")).groupBy(*by, F.col("_t.term").alias("term")) \
        .agg(F.sum("_t.tf").cast("bigint").alias("tf"), F.sum("_t.df").cast("bigint").alias("df"))
    return ranked_terms(terms, size, min_df, by)


def ranked_terms(terms: DataFrame, size: int = VOCABULARY_SIZE, min_df: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Terms ranked by total count, then term; ``term_id`` is the 0-based rank below ``size``.

    ``tf`` counts occurrences, ``df`` documents. With ``by`` there is one
    ranking per group. Before ranking, each group is cut to the terms that
    can still rank below ``size``: a histogram of the counts (one row per
    distinct count) gives the lowest count whose terms are not all pushed
    past ``size`` by more frequent ones. The final window then sorts about
    ``size`` terms per group, never the group's whole vocabulary. The term
    table (one row per distinct term and group) is checkpointed, so the
    histogram and the ranking read it rather than recount the corpus.
    """
    if min_df > 1:
        terms = terms.where(F.col("df") >= min_df)
    groups = list(by) or ["__all"]
    if not by:
        terms = terms.withColumn("__all", F.lit(0))
    terms = terms.checkpoint()
    hist = terms.groupBy(*groups, "tf").agg(F.count(F.lit(1)).alias("__k"))
    more_frequent = F.sum("__k").over(Window.partitionBy(*groups).orderBy(F.col("tf").desc())
                                      .rowsBetween(Window.unboundedPreceding, -1))
    cut = hist.withColumn("__above", F.coalesce(more_frequent, F.lit(0))) \
        .where(F.col("__above") < size).groupBy(*groups).agg(F.min("tf").alias("__min_tf"))
    kept = terms.join(cut, groups).where(F.col("tf") >= F.col("__min_tf"))
    w = Window.partitionBy(*groups).orderBy(F.col("tf").desc(), F.col("term").asc())
    ranked = kept.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= size) \
        .withColumn("term_id", (F.col("__rank") - 1).cast("int"))
    return ranked.select(*by, "term_id", "term", "tf", "df")


def idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``ln((N + 1) / (df + 1))`` per term; N counts every document, empty ones too."""
    return vocab.select("term_id", "term", "df",
                        F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))


def counts_in_vocabulary(counts: DataFrame, vocab: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Attaches ``term_id`` to term counts, dropping terms outside the vocabulary.

    The vocabulary holds at most ``size`` terms, so up to
    ``MAX_BROADCAST_TERMS`` it is broadcast; a larger cap leaves the choice to
    adaptive execution, which measures it first.
    """
    v = vocab.select("term", "term_id")
    return counts.join(F.broadcast(v) if size <= MAX_BROADCAST_TERMS else v, "term", "inner")


def tfidf(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Count times IDF per document and term, not normalised."""
    return counts.join(F.broadcast(weights.select("term_id", "idf")), "term_id", "inner") \
        .withColumn("value", F.col("count") * F.col("idf"))
