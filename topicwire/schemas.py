"""Declared schemas of the tables and files the jobs read and write."""

from pyspark.sql import types as T

S = T.StringType()

ARTICLE_FIELDS = ["source", "author", "title", "description", "url", "urltoimage", "publishedat"]

#: The stored article table: one row per article per collection run.
HEADLINES = T.StructType(
    [T.StructField(c, S) for c in ARTICLE_FIELDS]
    + [T.StructField("batch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
)

#: One article inside a landed feed response, with the API's field names.
FEED_ARTICLE = T.StructType([
    T.StructField("author", S), T.StructField("title", S), T.StructField("description", S),
    T.StructField("url", S), T.StructField("urlToImage", S), T.StructField("publishedAt", S),
])

#: A landed feed response: one fetch of one outlet's top headlines.
FEED_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("source", S),
    T.StructField("status", S), T.StructField("code", S), T.StructField("message", S),
    T.StructField("sort_by", S), T.StructField("articles", T.ArrayType(FEED_ARTICLE)),
])

#: Articles as headerless CSV, in the seven-column order of the article table's text.
ARTICLE_CSV = T.StructType([T.StructField(c, S) for c in
                            ["author", "description", "publishedat", "source", "title", "url", "urltoimage"]])

#: Headerless document-topic export: id, printed weights, raw timestamp, outlet.
DOC_TOPICS_CSV = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("probs", S),
    T.StructField("publishedat", S), T.StructField("source", S),
])

#: Headerless topic-term export: topic id and its printed (word, weight) pairs.
TOPIC_TERMS_CSV = T.StructType([T.StructField("topic_id", T.IntegerType()), T.StructField("term_weights", S)])

N_TOPICS = 10
TOPIC_COLUMNS = [f"topic{i}" for i in range(N_TOPICS)]
