"""CSV exports of the model job and the report tables: writers and readers.

Text survives a round trip: quotes are doubled, blanks are kept, a null is
written as ``\\N`` and read back as null, an empty string stays empty, and
files are read with multi-line records. Writers fail if the path exists.
Exports are written as many files, one folder per category (and topic);
``single_file`` asks for one file per folder instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..functions.weights import format_weights, print_pairs
from ..schemas import ARTICLE_CSV, DOC_TOPICS_CSV, TOPIC_COLUMNS, TOPIC_TERMS_CSV

#: CSV options under which every string value reads back unchanged.
TEXT_CSV = {
    "quote": '"', "escape": '"', "nullValue": "\\N", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}
READ_CSV = {**TEXT_CSV, "multiLine": "true", "mode": "FAILFAST"}


def _marked(text: Column, back: bool = False) -> Column:
    """A text that looks like the null mark gets one more backslash; ``back`` takes it off again."""
    if back:
        return F.when(text.rlike(r"^\\\\+N$"), F.substring(text, 2, 2147483647)).otherwise(text)
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _texts(df: DataFrame, back: bool = False, besides: Sequence[str] = ()) -> DataFrame:
    """``df`` with every text column marked, or unmarked, but those in ``besides``."""
    return df.withColumns({c: _marked(F.col(c), back) for c, kind in df.dtypes if kind == "string" and c not in besides})


def _writer(df: DataFrame, partition_by: Sequence[str], single_file: bool, header: bool,
            spread_by: Sequence[str] = ()):
    if single_file:
        df = df.repartition(*partition_by) if partition_by else df.repartition(1)
    elif spread_by:
        # Spread the write over the cluster, however few partitions the input has.
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n, *partition_by, *spread_by)
    w = _texts(df, besides=partition_by).write.mode("errorifexists").options(**TEXT_CSV).option("header", str(header).lower())
    return w.partitionBy(*partition_by) if partition_by else w


def _with_partitions(schema: T.StructType, partitions: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in partitions])


def write_doc_topics(df: DataFrame, path: str, weights: str = "weights", single_file: bool = False,
                     partition_by: Sequence[str] = ("category",)) -> None:
    """Headerless document-topic export: id, printed weights, raw timestamp, outlet."""
    out = df.select(*partition_by, "doc_id", format_weights(weights).alias("probs"), "publishedat", "source")
    _writer(out, partition_by, single_file, header=False, spread_by=["doc_id"]).csv(path)


def read_doc_topics(spark: SparkSession, path: str, partition_by: Sequence[str] = ("category",)) -> DataFrame:
    """Every file of a document-topic export folder, columns named and typed."""
    schema = _with_partitions(DOC_TOPICS_CSV, [(p, T.StringType()) for p in partition_by])
    return _texts(spark.read.schema(schema).options(**READ_CSV).csv(path), back=True, besides=partition_by)


def write_topic_terms(df: DataFrame, path: str, pairs: str = "pairs", single_file: bool = False,
                      partition_by: Sequence[str] = ("category",)) -> None:
    """Headerless topic-term export: topic id and printed (word, weight) pairs."""
    out = df.select(*partition_by, F.col("topic_id").cast("int"), print_pairs(pairs).alias("term_weights"))
    _writer(out, partition_by, single_file, header=False, spread_by=["topic_id"]).csv(path)


def read_topic_terms(spark: SparkSession, path: str, partition_by: Sequence[str] = ("category",)) -> DataFrame:
    """Every file of a topic-term export folder: topic id and printed pairs."""
    schema = _with_partitions(TOPIC_TERMS_CSV, [(p, T.StringType()) for p in partition_by])
    return _texts(spark.read.schema(schema).options(**READ_CSV).csv(path), back=True, besides=partition_by)


def write_article_csv(df: DataFrame, path: str) -> None:
    """Articles as headerless CSV in the seven-column text order."""
    _writer(df.select(*ARTICLE_CSV.fieldNames()), (), False, header=False).csv(path)


def read_article_csv(spark: SparkSession, path: str) -> DataFrame:
    return _texts(spark.read.schema(ARTICLE_CSV).options(**READ_CSV).csv(path), back=True)


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = ("category",)) -> None:
    """A report table as CSV with a header line, one folder per partition value."""
    _writer(df, partition_by, False, header=True).csv(path)


#: Column types of the wide report, matched by header name when read back.
WIDE_TYPES = {"row_index": "bigint", "doc_id": "bigint", "probs": "string", "published_date": "date",
              "source": "string", **{c: "double" for c in TOPIC_COLUMNS}}
#: Column types of one topic's word table.
WORD_TYPES = {"rank": "int", "word": "string", "score": "double"}


def read_report(spark: SparkSession, path: str, types: dict[str, str],
                partitions: dict[str, str] | None = None) -> DataFrame:
    """Report CSV files with a header, columns matched by name whatever their order, then cast.

    The first record of each file is its header, and only that. Headers stay a
    table, joined to the other records of their file, so any number of files can be
    read. Partition folder names (``category=...``) are read as the given types; a
    column that a file lacks is null there.
    """
    parts = partitions or {}
    places = [f"_c{k}" for k in range(len(types))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*places, *parts]])
    records = spark.read.schema(schema).options(**READ_CSV).option("mode", "PERMISSIVE").option("header", "false").csv(path) \
        .select(*parts, F.array(*places).alias("_values"), F.col("_metadata.file_path").alias("_file"),
                F.monotonically_increasing_id().alias("_at"))
    headers = records.groupBy("_file").agg(F.min("_at").alias("_first"), F.min_by("_values", "_at").alias("_names"))
    rows = records.join(headers, "_file").where(F.col("_at") > F.col("_first"))

    def value(name: str) -> Column:
        return _marked(F.get("_values", (F.array_position("_names", name) - 1).cast("int")), back=True)

    return rows.select(*[F.col(p).cast(t).alias(p) for p, t in parts.items()], *[value(c).cast(t).alias(c) for c, t in types.items()])
