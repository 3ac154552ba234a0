"""Model jobs: vocabulary and features of the article corpus, LDA fits and their exports.

The corpus is one document per article key (the latest stored version),
cleaned. Each category of outlets gets its own vocabulary, IDF and model,
so topic numbers do not compare across categories.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.dates import parse_date
from ..functions.weights import parse_weights
from ..operators import aggregates as agg
from ..operators.features import (VOCABULARY_SIZE, corpus_vocabulary, counts_in_vocabulary, idf as idf_of, term_counts as counts_of,
                                  tfidf as tfidf_of, vocabulary as vocab_of)
from ..operators.reshape import topic_weights_long
from ..operators.select import source_filter
from ..operators.topics import DEFAULT_SEED, N_TOPICS, fit_topics, infer_topics, save_model, top_terms, topic_term_weights
from ..session import work_path
from ..sources.exports import read_doc_topics, write_doc_topics, write_topic_terms
from ..sources.store import to_folder
from .common import categories, category_sources, corpus, headlines

KEY = ["source", "url"]


def vocabulary(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE, min_df: int = 1) -> DataFrame:
    """Corpus terms ranked by total count, with document frequency, capped at ``size``."""
    return corpus_vocabulary(corpus(spark, data_dir), size, min_df)


def vocabulary_min_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of terms found in at least two documents."""
    return vocabulary(spark, data_dir, min_df=2)


def category_vocabulary(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """One ranked vocabulary per outlet category."""
    docs = corpus(spark, data_dir).join(categories(spark, data_dir), "source")
    return corpus_vocabulary(docs, size, by=["category"]) \
        .select("category", "term_id", "term", "tf", "df")


def _corpus_counts(spark: SparkSession, data_dir: str):
    """The cleaned corpus, its in-vocabulary term counts and the vocabulary.

    The corpus is cleaned once and checkpointed; the document count, the
    vocabulary and the counts are all read from that.
    """
    docs = corpus(spark, data_dir).select(*KEY, "tokens").checkpoint()
    counts = counts_of(docs, KEY, one_row_per_key=True)
    vocab = vocab_of(counts, VOCABULARY_SIZE)
    return docs, counts_in_vocabulary(counts, vocab), vocab


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each document, in long form."""
    _, counts, _ = _corpus_counts(spark, data_dir)
    return counts.select("source", "url", "term_id", "term", "count")


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of every vocabulary term."""
    docs, _, vocab = _corpus_counts(spark, data_dir)
    return idf_of(vocab, docs.count()).select("term_id", "term", "df", "idf")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count times IDF per document and vocabulary term."""
    docs, counts, vocab = _corpus_counts(spark, data_dir)
    return tfidf_of(counts, idf_of(vocab, docs.count())).select("source", "url", "term_id", "value")


def lda_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each topic's distribution over the vocabulary, fitted by EM on TF-IDF features."""
    tm = fit_topics(corpus(spark, data_dir), KEY, seed=seed)
    tm.release()
    return topic_term_weights(tm)


def _weights_long(weights: DataFrame, keep: Sequence[str]) -> DataFrame:
    return topic_weights_long(weights, keep, weights="weights", parsed=True)


def _scored(tm, features: str = "tfidf") -> DataFrame:
    """The model's corpus scored and checkpointed, then the corpus released."""
    try:
        return infer_topics(tm, features=features).checkpoint()
    finally:
        tm.release()


def lda_infer(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Topic weights of every corpus document under the fitted model."""
    tm = fit_topics(corpus(spark, data_dir), KEY, seed=seed)
    return _weights_long(_scored(tm), KEY).select("source", "url", "topic", "weight")


def lda_online_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Topic weights of every document from an online-variational fit on raw counts."""
    tm = fit_topics(corpus(spark, data_dir), KEY, optimizer="online", seed=seed, features="counts", docs_per_partition=2_000)
    return _weights_long(_scored(tm, "counts"), KEY).select("source", "url", "topic", "weight")


def fit_category(docs: DataFrame, out_dir: str | None = None, single_file: bool = False,
                 seed: int = DEFAULT_SEED, k: int = N_TOPICS) -> DataFrame:
    """Fits one category's model and returns each document's weights (``weights`` array).

    With ``out_dir`` the two exports are written below it: ``doc_topics``
    (id, printed weights, raw timestamp, outlet) and ``topic_terms`` (topic,
    its ten heaviest printed pairs), both headerless.
    """
    tm = fit_topics(docs, KEY, seed=seed, k=k, keep=["doc_id", "publishedat"])
    try:
        weights = infer_topics(tm).checkpoint()
        if out_dir is not None:
            write_doc_topics(weights, f"{out_dir}/doc_topics", single_file=single_file, partition_by=())
            write_topic_terms(top_terms(tm), f"{out_dir}/topic_terms", single_file=single_file,
                              partition_by=())
    finally:
        tm.release()
    return weights


def topic_model_export(spark: SparkSession, data_dir: str, category: str = "science",
                       single_file: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """One category's model job: fit, write both exports, return the document-topic rows read back.

    Exports are many files; ``single_file`` asks for one, which a single task then writes.
    """
    sources = category_sources(spark, data_dir, category)
    docs = corpus(spark, data_dir, source_filter(headlines(spark, data_dir), sources))
    out = work_path(spark, f"model-{category}")
    fit_category(docs, out, single_file, seed)
    back = read_doc_topics(spark, f"{out}/doc_topics", partition_by=())
    return _weights_long(back.withColumn("weights", parse_weights("probs")), ["doc_id", "source", "publishedat"]) \
        .select("doc_id", "source", "publishedat", "topic", "weight")


def technology_topic_export(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The model job for the technology outlets."""
    return topic_model_export(spark, data_dir, "technology", seed=seed)


def _per_category(spark: SparkSession, data_dir: str, task, parallel: int = 8) -> list[DataFrame]:
    """Runs ``task(category, docs)`` for every outlet category, concurrently.

    The articles of the categories' outlets are cleaned once: the documents are written to the
    shared folder with one folder per category, and each task reads only its own. Each
    fit is a distributed job of its own; running them side by side keeps
    the cluster busy between the many small jobs of an EM iteration.
    """
    pairs = categories(spark, data_dir).withColumn("_folder", to_folder("category"))
    folders = {r.category: r._folder for r in pairs.select("category", "_folder").distinct().collect()}
    articles = headlines(spark, data_dir).join(pairs.select("source"), "source", "left_semi")
    labelled = corpus(spark, data_dir, articles).join(pairs.drop("category"), "source")
    path = work_path(spark, "category-corpus")
    labelled.hint("rebalance", "_folder").write.partitionBy("_folder").parquet(path)
    stored = spark.read.schema(labelled.schema).parquet(path)
    names = sorted(folders)

    def one(name: str) -> DataFrame:
        return task(name, stored.where(F.col("_folder") == folders[name]).drop("_folder"))

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        return list(pool.map(one, names))


def _union(parts: list[DataFrame], empty_schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], empty_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def for_each_category(spark: SparkSession, data_dir: str, task: Callable[[str, DataFrame], DataFrame], schema: str) -> DataFrame:
    """The rows of ``task(category, docs)`` for all categories; ``schema`` is that of an empty catalogue."""
    return _union(_per_category(spark, data_dir, task), schema, spark)


def category_topic_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A separate model per outlet category; each document's weights per category and topic."""
    parts = _per_category(spark, data_dir,
                          lambda name, docs: fit_category(docs, seed=seed).withColumn("category", F.lit(name)))
    out = _union(parts, "category string, doc_id bigint, source string, publishedat string, "
                        "weights array<double>", spark)
    return _weights_long(out, ["category", "doc_id", "source", "publishedat"]) \
        .select("category", "doc_id", "source", "publishedat", "topic", "weight")


def category_topic_terms(spark: SparkSession, data_dir: str, n: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``n`` heaviest words of every topic of every category's model, ranked from 0.

    Scores are the topic's term weights (they sum to 1 over the whole
    vocabulary, not over the ``n`` words).
    """
    def terms(name: str, docs: DataFrame) -> DataFrame:
        tm = fit_topics(docs, KEY, seed=seed)
        try:
            return top_terms(tm, n).select(F.lit(name).alias("category"), "topic_id",
                                           F.posexplode("pairs").alias("rank", "p")).checkpoint()
        finally:
            tm.release()

    out = _union(_per_category(spark, data_dir, terms), "category string, topic_id int, rank int, "
                 "p struct<word:string,score:double>", spark)
    return out.select("category", F.col("topic_id").cast("int"), F.col("rank").cast("int"),
                      F.col("p.word").alias("word"), F.col("p.score").alias("score"))


def store_category_models(spark: SparkSession, data_dir: str, path: str, seed: int = DEFAULT_SEED) -> dict[str, str | None]:
    """Fits each category's model, stores it below ``path`` and returns its folder; None for a category without terms."""
    def fit(name: str, docs: DataFrame) -> tuple[str, str | None]:
        tm = fit_topics(docs, KEY, seed=seed)
        tm.release()
        folder = f"{path}/{name.encode().hex()}" if tm.terms else None
        if folder:
            save_model(tm, folder)
        return name, folder

    return dict(_per_category(spark, data_dir, fit))


def headline_topic_trend(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """End to end: per-category models, then summed topic weight per category, day and outlet in November."""
    long = category_topic_models(spark, data_dir, seed).withColumn("published_date", parse_date("publishedat")) \
        .where(F.month("published_date") == 11)
    return agg.topic_trend(long).select("category", "published_date", "source", "topic", "weight")
