"""Noun lemmas from a lexicon table and an irregular-form table.

A token's candidates are the token itself plus either the lemmas the
irregular-form table lists for it or, when it has none, every suffix
rewrite that applies to it. The winner is the shortest candidate found in
the lexicon; with none found the token stays.

Up to ``MAX_IN_PLAN_ENTRIES`` lemmas (a full dictionary's noun index
fits), both tables are read once and become hash-set lookups inside a
single array expression, so lemmatising needs no shuffle and no Python
worker (``Lemmatizer``). A larger lexicon is never brought to the driver:
``JoinLemmatizer`` resolves each distinct token by joins and maps the
tokens back by a join, at the price of shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Noun suffix rewrites (suffix, replacement), in the order they are tried.
NOUN_SUFFIX_RULES = [
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
]

#: Largest reference list written into a plan as a hash set; planning time grows with the list.
MAX_IN_PLAN_ENTRIES = 250_000
MAX_REFERENCE_ENTRIES = MAX_IN_PLAN_ENTRIES


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def collect_reference_words(df: DataFrame, column: str, limit: int = MAX_REFERENCE_ENTRIES) -> list[str]:
    """Distinct non-null values of a reference list, read in one job after a size check.

    At most ``limit + 1`` rows ever reach the driver; a longer list is refused.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"reference list {column!r} has more than {limit} entries")
    return sorted({r[0] for r in rows})


def rule_candidates_sql(t: str) -> str:
    """The token and each suffix rewrite that applies to it (null where a rule does not apply)."""
    rules = ", ".join(
        f"CASE WHEN endswith({t}, {_sql_str(old)}) "
        f"THEN concat(substr({t}, 1, char_length({t}) - {len(old)}), {_sql_str(new)}) END"
        for old, new in NOUN_SUFFIX_RULES)
    return f"array({t}, {rules})"


def in_list_sql(value_sql: str, words) -> str:
    """``value IN (...)`` over a word list as SQL text.

    Parsed once as one expression; the optimizer turns the list into a hash
    set, so the cost per value does not grow with the list.
    """
    return f"{value_sql} IN ({', '.join(_sql_str(w) for w in words)})"


@dataclass(frozen=True)
class Lemmatizer:
    """Maps tokens to noun lemmas.

    ``tie_break`` decides between candidates of equal length: ``"codepoint"``
    takes the smallest in code-point order, ``"first"`` the first in candidate
    order (the token, then exceptions or rules in their listed order).
    """

    lemmas: tuple[str, ...]
    exceptions: tuple[tuple[str, tuple[str, ...]], ...]
    tie_break: str = "codepoint"

    @classmethod
    def from_tables(cls, lexicon: DataFrame, exceptions: DataFrame, tie_break: str = "codepoint",
                    limit: int = MAX_REFERENCE_ENTRIES) -> "Lemmatizer":
        lemmas = collect_reference_words(lexicon, "lemma", limit)
        rows = exceptions.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()) \
            .select("form", "lemma").limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"irregular-form list has more than {limit} entries")
        by_form: dict[str, set[str]] = {}
        for r in rows:
            by_form.setdefault(r.form, set()).add(r.lemma)
        exc = tuple(sorted((f, tuple(sorted(ls))) for f, ls in by_form.items()))
        return cls(tuple(lemmas), exc, tie_break)

    def _candidates_sql(self, t: str) -> str:
        by_rule = rule_candidates_sql(t)
        if not self.exceptions:
            return by_rule
        forms = ", ".join(_sql_str(f) for f, _ in self.exceptions)
        table = ", ".join(f"{_sql_str(f)}, array({', '.join(_sql_str(x) for x in ls)})"
                          for f, ls in self.exceptions)
        return (f"CASE WHEN {t} IN ({forms}) "
                f"THEN concat(array({t}), try_element_at(map({table}), {t})) ELSE {by_rule} END")

    def sql(self, tokens_sql: str) -> str:
        """The lemma array as a SQL expression over an ``array<string>`` expression.

        A token that is not an irregular form and that no suffix rule
        applies to has itself as its only candidate, so it is its own lemma;
        only the other tokens build and test candidates.
        """
        if not self.lemmas:
            return tokens_sql
        shorter = "char_length(c) < char_length(acc)"
        if self.tie_break == "codepoint":
            shorter = f"({shorter} OR (char_length(c) = char_length(acc) AND c < acc))"
        best = (f"aggregate(filter({self._candidates_sql('t')}, c -> {in_list_sql('c', self.lemmas)}), "
                f"CAST(NULL AS STRING), (acc, c) -> CASE WHEN acc IS NULL OR {shorter} THEN c ELSE acc END)")
        endings = sorted({old[-1] if old.endswith("s") else old for old, _ in NOUN_SUFFIX_RULES})
        may_change = " OR ".join(f"endswith(t, {_sql_str(e)})" for e in endings)
        if self.exceptions:
            forms = ", ".join(_sql_str(f) for f, _ in self.exceptions)
            may_change = f"{may_change} OR t IN ({forms})"
        return f"transform({tokens_sql}, t -> CASE WHEN {may_change} THEN coalesce({best}, t) ELSE t END)"

    def column(self, tokens: str) -> Column:
        """The lemma array of the ``array<string>`` column named ``tokens``."""
        return F.expr(self.sql(f"`{tokens}`"))

    def apply(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """``df`` with ``out``, the lemma array of the ``tokens`` column."""
        return df.withColumn(out, self.column(tokens))


@dataclass(frozen=True)
class JoinLemmatizer:
    """Lemmas for a lexicon too large to write into a plan, resolved with joins.

    Each distinct token is resolved once: its candidates are joined to the
    lexicon and the shortest found one is kept. The tokens of every row are
    then mapped by a join on the token, where adaptive execution splits a
    hot token's partition, and regrouped per row in position order. The rows
    are checkpointed with their ids first, so every branch sees the same ids.
    """

    lexicon: DataFrame
    exceptions: DataFrame
    tie_break: str = "codepoint"

    def token_lemmas(self, tokens: DataFrame) -> DataFrame:
        """``token``, ``lemma`` for the distinct tokens given that have a known candidate."""
        exc = self.exceptions.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()) \
            .groupBy("form").agg(F.array_sort(F.collect_set("lemma")).alias("exc"))
        known = self.lexicon.select(F.col("lemma").alias("cand")).where(F.col("cand").isNotNull()).distinct()
        with_exc = tokens.join(exc, tokens["token"] == exc["form"], "left")
        cands = F.when(F.col("exc").isNotNull(), F.concat(F.array("token"), F.col("exc"))) \
            .otherwise(F.expr(rule_candidates_sql("token")))
        exploded = with_exc.select("token", F.posexplode(cands).alias("ci", "cand")).where(F.col("cand").isNotNull())
        found = exploded.join(known, "cand", "left_semi")
        order = [F.char_length("cand"), F.col("cand")] if self.tie_break == "codepoint" \
            else [F.char_length("cand"), F.col("ci")]
        return found.groupBy("token").agg(F.min(F.struct(*order, F.col("cand").alias("best"))).alias("m")) \
            .select("token", F.col("m.best").alias("lemma"))

    def apply(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        rid = "__row_id"
        rows = df.withColumn(rid, F.monotonically_increasing_id()).checkpoint()
        exploded = rows.select(rid, F.posexplode_outer(tokens).alias("pos", "token"))
        lemmas = self.token_lemmas(exploded.select("token").where(F.col("token").isNotNull()).distinct())
        mapped = exploded.join(lemmas, "token", "left") \
            .select(rid, "pos", F.coalesce("lemma", "token").alias("lemma"))
        grouped = mapped.groupBy(rid).agg(F.array_sort(F.collect_list(
            F.when(F.col("pos").isNotNull(), F.struct("pos", "lemma")))).alias("__items"))
        # Every row has a group: an empty token list explodes to one row without a position.
        joined = rows.join(grouped, rid, "left") \
            .withColumn(out, F.transform("__items", lambda x: x["lemma"])).drop(rid, "__items")
        return joined.select(*df.columns, *([out] if out not in df.columns else []))


@dataclass(frozen=True)
class JoinStopWords:
    """Stop words too many to write into a plan, taken out with a join."""

    words: DataFrame

    def apply(self, df: DataFrame, tokens: str, out: str) -> DataFrame:
        """``df`` with ``out``, the ``tokens`` that are no stop words, order and repeats kept."""
        rid = "__row_id"
        rows = df.withColumn(rid, F.monotonically_increasing_id()).checkpoint()
        left = rows.select(rid, F.posexplode(tokens).alias("pos", "token")).join(self.words, "token", "left_anti")
        left = left.groupBy(rid).agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("__items"))
        kept = F.coalesce(F.transform("__items", lambda x: x["token"]), F.array().cast("array<string>"))
        joined = rows.join(left, rid, "left").withColumn(out, F.when(F.col(tokens).isNotNull(), kept))
        return joined.select(*df.columns, *([out] if out not in df.columns else []))


def lemmatizer_from_tables(lexicon: DataFrame, exceptions: DataFrame, tie_break: str = "codepoint",
                           limit: int = MAX_IN_PLAN_ENTRIES):
    """A ``Lemmatizer`` when the lexicon fits in a plan, else a ``JoinLemmatizer``."""
    try:
        return Lemmatizer.from_tables(lexicon, exceptions, tie_break, limit)
    except ValueError:
        return JoinLemmatizer(lexicon, exceptions, tie_break)
