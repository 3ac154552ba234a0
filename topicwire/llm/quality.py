"""Quality rules whose limits follow the data of each language and source.

Every text is measured in SQL expressions. Each language and source gets a
quantile sketch per measure; sketches of small groups are merged by language.
The limits read from them are joined back to filter the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..session import stored
from .tables import WORD, bind, shingle_hashes, words

#: Measures with an adaptive limit, and the least spread that is taken for each.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "repeated_share": ("n_repeat_words / n_words", 0.1),
    "repeated_lines_per_word": ("n_dup_lines / n_words", 0.03),
    "capitals_per_word": ("n_capitals / n_words", 0.25),
    "word_length": ("word_chars / n_words", 1.0),
}
SPREADS = 4.0  # a text may lie so many spreads above the upper quartile
LEAST_ROWS = 200  # groups with fewer texts take their language's limits


def _repeated(of: Column) -> Column:
    """Words that lie in a window of three words found twice or more, from the words in order.

    Windows are compared by 64-bit hashes. After sorting them with their places,
    equal ones are neighbours.
    """
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        twice = bind(placed, lambda p: F.filter(p, lambda x, k: F.coalesce(
            (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]),
            F.get(p, k - 1)["h"] == x["h"], F.get(p, k + 1)["h"] == x["h"], F.lit(False))))
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda x: x["at"])), start, lambda sofar, at: F.struct(
            (sofar["n"] + F.least(F.lit(3), at - sofar["last"])).alias("n"), at.alias("last")))["n"]

    return F.when(F.size(of) < 4, 0).otherwise(bind(shingle_hashes(of, 3), lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))))


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that the rules use; all are 0 for a null or empty text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    counts = bind(words(F.col(text)), lambda found: F.struct(
        F.size(found).alias("n_words"), F.length(F.array_join(found, "")).alias("word_chars"),
        _repeated(found).alias("n_repeat_words")))
    df = df.withColumns({
        "_counts": counts,
        "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]", ""))).cast("long"),
        "n_capitals": (F.length(whole) - F.length(F.regexp_replace(whole, r"\p{Lu}+", ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")})
    return df.withColumns({c: F.col(f"_counts.{c}").cast("long") for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per text: key, its counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts under 50 words, and for those with more than
    half of their words in repeated three-word windows. Other texts are kept if no
    measure lies far above the upper quartile of their language and source. Null
    languages and sources form groups of their own.
    """
    measured = with_measures(docs.select(F.col(key), F.col(text).alias("_text"), F.col(lang).alias("_lang"), F.col(source).alias("_source")), "_text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measured.drop("_text").withColumn("base_failed", failed), "quality")

    usable = measured.where("n_words > 0").withColumns({name: F.expr(value) for name, (value, _) in MEASURES.items()})
    groups = usable.groupBy("_lang", "_source").agg(F.count("*").alias("_rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    groups = stored(groups, "quality-sketches")
    by_lang = groups.groupBy("_lang").agg(*(F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in MEASURES))
    groups = groups.join(by_lang, groups["_lang"].eqNullSafe(by_lang["_lang"])).drop(by_lang["_lang"])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("_rows") >= LEAST_ROWS, F.col(name)).otherwise(F.col(f"{name}_lang"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + SPREADS * F.greatest(high - low, F.lit(MEASURES[name][1]))).alias(f"{name}_limit")

    limits = groups.select(F.col("_lang").alias("_l"), F.col("_source").alias("_s"), *map(limit, MEASURES))
    joined = measured.join(limits, F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s")), "left")
    within = reduce(Column.__and__, (F.expr(value) <= F.col(f"{name}_limit") for name, (value, _) in MEASURES.items()))
    return joined.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_capitals",
                         F.when(F.col("base_failed"), False).otherwise(within).alias("kept"))
