"""Pairs the topics of two model runs, so that trend lines go on although topic numbers change."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def heaviest_pairs(weights: np.ndarray) -> list[tuple[int, int]]:
    """Rows and columns paired one to one with the greatest total weight; pairs of weight 0 are left out.

    Rows are added one by one. Each time, the cheapest chain of re-pairings frees a column;
    prices on rows and columns keep the costs of such chains from being negative.
    """
    size = max(weights.shape)
    cost = np.zeros((size, size))
    cost[:weights.shape[0], :weights.shape[1]] = -weights
    row_price, column_price = np.zeros(size), np.zeros(size)
    owner = np.full(size, -1)
    for row in range(size):
        distance, came_from, done = np.full(size, np.inf), np.full(size, -1), np.zeros(size, bool)
        column, at, reached = -1, row, 0.0
        while True:
            through = reached + cost[at] - row_price[at] - column_price
            better = ~done & (through < distance)
            distance[better], came_from[better] = through[better], column
            column = int(np.argmin(np.where(done, np.inf, distance)))
            reached = distance[column]
            done[column] = True
            if owner[column] < 0:
                break
            at = owner[column]
        row_price[row] += reached
        for other in np.flatnonzero(done):
            if owner[other] >= 0:
                row_price[owner[other]] += reached - distance[other]
            column_price[other] -= reached - distance[other]
        while column >= 0:
            previous = came_from[column]
            owner[column] = owner[previous] if previous >= 0 else row
            column = previous
    pairs = [(int(r), c) for c, r in enumerate(owner) if r < weights.shape[0] and c < weights.shape[1]]
    return sorted((r, c) for r, c in pairs if weights[r, c] > 0)


def match_topics(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each new topic with the earlier one that continues it: the pairs of a category share as many words as possible.

    Both have category, topic_id and ``words``. A task pairs the topics of one category, a few rows.
    ``earlier_topic_id`` is null and ``shared_words`` empty for a topic without a partner.
    """
    def pair(found: pd.DataFrame) -> pd.DataFrame:
        rows, columns = np.unique(found["topic_id"]), np.unique(found["earlier_topic_id"])
        weights = np.zeros((len(rows), len(columns)))
        weights[np.searchsorted(rows, found["topic_id"]), np.searchsorted(columns, found["earlier_topic_id"])] = found["n_shared"]
        pairs = np.array(heaviest_pairs(weights), int).reshape(-1, 2)
        return pd.DataFrame({"category": found["category"].iloc[0], "topic_id": rows[pairs[:, 0]], "earlier_topic_id": columns[pairs[:, 1]]})

    left = new.select("category", "topic_id", "words")
    right = earlier.select("category", F.col("topic_id").alias("earlier_topic_id"), F.col("words").alias("earlier_words"))
    shared = F.array_sort(F.array_intersect("words", "earlier_words"))
    both = left.join(right, "category").withColumn("shared_words", shared).where(F.size("shared_words") > 0)
    pairs = both.select("category", "topic_id", "earlier_topic_id", F.size("shared_words").alias("n_shared")) \
        .groupBy("category").applyInPandas(pair, "category string, topic_id int, earlier_topic_id int")
    matched = both.join(pairs, ["category", "topic_id", "earlier_topic_id"]).select("category", "topic_id", "earlier_topic_id", "shared_words")
    return left.join(matched, ["category", "topic_id"], "left") \
        .withColumn("shared_words", F.coalesce("shared_words", F.array().cast("array<string>")))
