"""Topic models: LDA fits, and their outputs as long tables.

Features are TF-IDF vectors over an explicitly ranked vocabulary. For a
repeatable fit the corpus gets a fixed partition count and a fixed order
within partitions before fitting.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import checkpoint_root
from .features import VOCABULARY_SIZE, corpus_vocabulary
from .topic_fit import expected_shares, fit_by_em, weigh_documents

N_TOPICS = 10
MAX_ITER = 20
DEFAULT_SEED = 42
#: What every term counts for a topic beforehand, and 1.
TOPIC_PRIOR = 1.1
#: Documents per partition of a fit; fewer partitions than that only add per-task overhead.
DOCS_PER_PARTITION = 50_000


@dataclass
class TopicModel:
    """A fitted model with the vocabulary it was fitted on and its laid-out corpus.

    ``topics`` has each term's expected count in each topic, a row per term, and ``prior`` what a
    document counts for each topic beforehand. ``idf`` has each term's inverse document frequency.
    A corpus without any term has no topics: its documents weigh 0 on every topic, and its
    topics have no terms.
    """

    spark: SparkSession
    topics: np.ndarray | None
    prior: float
    terms: list[str]
    idf: np.ndarray | None
    k: int
    corpus: DataFrame | None = None

    def release(self) -> None:
        """Drops any cached copy of the corpus once every result that needs it is materialised."""
        if self.corpus is not None:
            self.corpus.unpersist()


def _entries(tokens: pa.ListArray, terms: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All documents' terms in a row, as ids in order with their counts, and each document's number of them."""
    doc = np.repeat(np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy())
    ids = pc.index_in(tokens.flatten(), value_set=terms).fill_null(-1).to_numpy()
    entries, counts = np.unique(doc[ids >= 0] * len(terms) + ids[ids >= 0], return_counts=True)
    return entries % len(terms), counts, np.bincount(entries // len(terms), minlength=len(tokens))


def _term_weights(docs: DataFrame, terms: list[str], idf: np.ndarray, tokens: str) -> DataFrame:
    """Each document's term ids (``ids``) and their TF-IDF weights (``weights``)."""
    known = docs.sparkSession.sparkContext.broadcast((pa.array(terms, pa.string()), idf))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, lengths = _entries(batch.column(0), known.value[0])
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype("int32")
            yield pa.RecordBatch.from_pydict({"ids": pa.ListArray.from_arrays(ends, ids.astype("int32")),
                                              "weights": pa.ListArray.from_arrays(ends, counts * known.value[1][ids])})

    return docs.select(tokens).mapInArrow(weigh, "ids array<int>, weights array<double>")


def fit_topics(corpus: DataFrame, key: Sequence[str], tokens: str = "tokens", k: int = N_TOPICS,
               optimizer: str = "em", max_iter: int = MAX_ITER, seed: int = DEFAULT_SEED,
               size: int = VOCABULARY_SIZE, features: str = "tfidf",
               partitions: int | None = None, keep: Sequence[str] = (),
               docs_per_partition: int = DOCS_PER_PARTITION) -> TopicModel:
    """Fits LDA on the corpus's TF-IDF (default) or raw count vectors.

    The corpus (``key``, ``tokens`` and the ``keep`` columns) is laid out
    once -- a fixed partition count, sorted within partitions, so the fit
    repeats, and no more partitions than ``docs_per_partition`` asks for --
    and checkpointed to the shared folder, which the vocabulary,
    training and inference then read; a lost executor costs a
    re-read, not a re-run of the cleaning. The vocabulary is ranked by total count, ties by term, and
    capped at ``size``; it is the one list collected to the driver, which sends
    it to every task.
    """
    checkpoint_root(corpus.sparkSession)
    n = partitions or int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = corpus.select(*key, tokens, *keep).repartition(n, *key).sortWithinPartitions(*key).checkpoint()
    n_docs = laid_out.count()
    if partitions is None:
        wanted = max(1, min(n, -(-n_docs // docs_per_partition)))
        if wanted < n:
            # Coalescing concatenates whole partitions in order, so the layout stays fixed.
            laid_out = laid_out.coalesce(wanted)
    vocab = corpus_vocabulary(laid_out, size, tokens=tokens).orderBy("term_id").select("term", "df").toArrow()
    terms = vocab["term"].to_pylist()
    if not terms:
        return TopicModel(laid_out.sparkSession, None, 0.0, [], None, k, laid_out)
    idf = np.log((n_docs + 1) / (vocab["df"].to_numpy() + 1))
    if optimizer == "em":
        prior = 50 / k + 1
        weights = _term_weights(laid_out, terms, idf if features == "tfidf" else np.ones(len(terms)), tokens)
        topics = fit_by_em(weights, len(terms), k, max_iter, seed, prior, TOPIC_PRIOR)
    else:
        train = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="counts").transform(laid_out)
        if features == "tfidf":
            train = IDF(inputCol="counts", outputCol="tfidf").fit(train).transform(train)
        train = train.select(F.col(features).alias("features")).persist()
        try:
            model = LDA(k=k, optimizer=optimizer, maxIter=max_iter, seed=seed).fit(train)
        finally:
            train.unpersist()
        prior, topics = float(model.estimatedDocConcentration()[0]), model.topicsMatrix().toArray()
    return TopicModel(laid_out.sparkSession, topics, prior, terms, idf, k, laid_out)


def infer_topics(tm: TopicModel, corpus: DataFrame | None = None, tokens: str = "tokens",
                 features: str = "tfidf") -> DataFrame:
    """Topic weights (``weights``, an array of k doubles) beside every other corpus column.

    Without ``corpus`` the model's own cached corpus is scored. A document without a
    vocabulary term gets all-zero weights. One whose terms are all in every document of the
    fit, so that none has a TF-IDF weight, belongs to each topic alike.
    """
    docs = corpus if corpus is not None else tm.corpus
    others = [c for c in docs.columns if c != tokens]
    if tm.topics is None:
        return docs.select(*others, F.array_repeat(F.lit(0.0), tm.k).alias("weights"))
    idf = tm.idf if features == "tfidf" else np.ones(len(tm.terms))
    known, prior, k = tm.spark.sparkContext.broadcast((pa.array(tm.terms, pa.string()), idf, expected_shares(tm.topics))), tm.prior, tm.k

    def weigh(found: pa.Array) -> pa.Array:
        terms, idf, shares = known.value
        ids, counts, lengths = _entries(found, terms)
        weights = weigh_documents(ids, counts * idf[ids], lengths, shares, prior)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype="int32") * k, weights.ravel())

    # Spark would weigh documents once more for a filter on the weights if it could move it.
    return docs.select(*others, F.arrow_udf(weigh, "array<double>").asNondeterministic()(tokens).alias("weights"))


def save_model(tm: TopicModel, path: str) -> None:
    """Stores a fitted model below ``path``, which must be new, so that later runs score without a fit."""
    table = np.column_stack([tm.idf, tm.topics])
    _by_term(tm, table).select("term_id", "term", F.col("weights")[0].alias("idf"), F.slice("weights", 2, tm.k).alias("weights"), F.lit(tm.prior).alias("prior")) \
        .write.parquet(f"{path}/topics")


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """A model that ``save_model`` stored; it scores other documents as the fitted one does."""
    stored = spark.read.parquet(f"{path}/topics").orderBy("term_id").toArrow()
    topics = stored["weights"].combine_chunks().flatten().to_numpy().reshape(len(stored), -1)
    return TopicModel(spark, topics, stored["prior"][0].as_py(), stored["term"].to_pylist(), stored["idf"].to_numpy(), topics.shape[1])


def _by_term(tm: TopicModel, table: np.ndarray) -> DataFrame:
    """A row of ``table`` per vocabulary term: ``term_id``, ``term``, ``weights``."""
    weights = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype="int32") * table.shape[1], table.ravel())
    return tm.spark.createDataFrame(pa.table({"term_id": pa.array(range(len(table)), pa.int32()), "term": pa.array(tm.terms, pa.string()), "weights": weights}))


def _term_shares(tm: TopicModel) -> np.ndarray:
    """Each term's share of each topic.

    If all terms are in every document, no term has a weight to learn from, and all count alike.
    """
    if tm.topics is None:
        return np.zeros((0, tm.k))
    return tm.topics / tm.topics.sum(axis=0) if tm.topics.any() else np.full(tm.topics.shape, 1 / len(tm.terms))


def topic_term_weights(tm: TopicModel) -> DataFrame:
    """Every topic's weight on every vocabulary term: ``topic``, ``term_id``, ``term``, ``weight``.

    A term that is in every document carries no weight and gets 0.
    """
    return _by_term(tm, _term_shares(tm)).select(F.posexplode("weights").alias("topic", "weight"), "term_id", "term") \
        .select("topic", "term_id", "term", "weight")


def top_terms(tm: TopicModel, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of each topic: ``topic_id``, ``pairs`` of (word, score), heaviest first."""
    shares = _term_shares(tm)
    used = np.flatnonzero(shares.any(axis=1))
    rows = []
    for topic in range(tm.k if len(used) else 0):
        first = used[np.argsort(-shares[used, topic], kind="stable")[:n]]
        rows.append((topic, [(tm.terms[t], float(shares[t, topic])) for t in first]))
    return tm.spark.createDataFrame(rows, "topic_id int, pairs array<struct<word:string,score:double>>")


def perplexity(tm: TopicModel, docs: DataFrame, tokens: str = "tokens", smoothing: float = 1e-3) -> tuple[int, int, float]:
    """How well the model predicts ``docs``: documents and tokens with vocabulary terms, and the perplexity per token.

    A term's probability in a document is the document's topic weights times the topics' weights for the
    term. The share ``smoothing`` of it is spread evenly over the vocabulary, so that terms which
    the topics give no weight stay possible. Without such tokens the perplexity is 1.
    """
    if tm.topics is None:
        return 0, 0, 1.0
    known, prior = tm.spark.sparkContext.broadcast((pa.array(tm.terms, pa.string()), tm.idf, expected_shares(tm.topics), _term_shares(tm))), tm.prior

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf, expected, shares = known.value
        for batch in batches:
            ids, found, lengths = _entries(batch.column(0), terms)
            weights = np.repeat(weigh_documents(ids, found * idf[ids], lengths, expected, prior), lengths, axis=0)
            likely = (1 - smoothing) * np.einsum("ij,ij->i", weights, shares[ids]) + smoothing / len(shares)
            yield pa.RecordBatch.from_pydict({"docs": [np.count_nonzero(lengths)], "tokens": [int(found.sum())], "likely": [float(found @ np.log(likely))]})

    found = docs.select(tokens).mapInArrow(score, "docs long, tokens long, likely double") \
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("docs", "tokens", "likely"))).first()
    return found.docs, found.tokens, math.exp(-found.likely / max(found.tokens, 1))
