"""Language identification by a small convolutional network over bytes, trained in numpy.

A text is cut into fixed-length windows that together cover all of it. Filters of
several widths slide over each window's byte embeddings; their largest responses
go into a softmax over the languages. A text's probabilities are the mean over
its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
EMBEDDING = 8
WINDOWS_AT_ONCE = 1024
UNDETERMINED = "und"
SAMPLE_CHARS = 1024  # of each training text


class Network(NamedTuple):
    """Trained weights. ``filters`` has one column per filter, as wide as the widest one."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded bytes under each filter position, and all filters' responses there."""
        embedded = self.embedding[windows]
        width = self.filters.shape[0] // embedded.shape[2]
        places = windows.shape[1] - width + 1
        under = np.concatenate([embedded[:, k:k + places] for k in range(width)], axis=2)
        return under, under @ self.filters + self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self._responses(windows)[1].max(axis=1), 0)
        return _softmax(pooled @ self.output + self.output_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of all texts, zero-padded, with each window's text and number of bytes.

    Neighbouring windows overlap by one byte less than the widest filter, so no
    filter position is lost at a cut.
    """
    raw = [text.lower().encode() for text in texts]
    step = WINDOW - max(WIDTHS) + 1
    sizes = np.array([len(r) for r in raw], np.int64)
    counts = np.maximum(-(-(sizes - max(WIDTHS) + 1) // step), 1)
    owner = np.repeat(np.arange(len(raw)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    every = np.frombuffer(b"".join(raw) + bytes(WINDOW), np.uint8)
    at = (np.cumsum(sizes) - sizes)[owner] + within
    filled = np.minimum(sizes[owner] - within, WINDOW)
    windows = np.lib.stride_tricks.sliding_window_view(every, WINDOW)[at]
    return np.where(np.arange(WINDOW) < filled[:, None], windows, 0), owner, filled


def train(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.004, seed: int = 7) -> Network:
    """Fits the network to labelled texts with Adam; equal input gives an equal network.

    Half of the training windows are shortened at random, so that short texts are learned too.
    """
    languages = sorted(set(labels))
    windows, owner, filled = text_windows(texts)
    target = np.array([languages.index(x) for x in labels])[owner]
    random = np.random.default_rng(seed)
    cut = np.where(random.random(len(filled)) < 0.5, random.integers(8, WINDOW, len(filled)), WINDOW)
    windows = np.where(np.arange(WINDOW) < cut[:, None], windows, 0)
    widest, total = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.concatenate([np.repeat(np.arange(widest) < w, EMBEDDING)[:, None] * np.ones(FILTERS) for w in WIDTHS], axis=1)
    weights = [random.normal(0, 0.5, (256, EMBEDDING)), random.normal(0, 0.2, mask.shape) * mask, np.zeros(total),
               random.normal(0, 0.1, (total, len(languages))), np.zeros(len(languages))]
    weights = [w.astype(np.float32) for w in weights]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for rows in (order[k:k + batch] for k in range(0, len(order), batch)):
            net = Network(languages, *weights)
            under, responses = net._responses(windows[rows])
            best = responses.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0], 0)
            error = _softmax(pooled @ net.output + net.output_bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (pooled > 0)
            seen = np.take_along_axis(under, best[:, :, None], axis=1)  # what each filter saw at its best place
            to_bytes = (back[:, :, None] * net.filters.T).reshape(len(rows), total, widest, EMBEDDING)
            bytes_there = windows[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(widest)]
            embedding = np.zeros_like(net.embedding)
            np.add.at(embedding, bytes_there, to_bytes)
            gradients = [embedding, np.einsum("nf,nfd->df", back, seen) * mask, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            step += 1
            for k, gradient in enumerate(gradients):
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
                move = rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                weights[k] = (weights[k] - move).astype(np.float32)
    return Network(languages, *weights)


def fit_languages(labelled: DataFrame, key: str, rows_per_language: int = 1000, text: str = "text", lang: str = "lang") -> Network | None:
    """Trains on about ``rows_per_language`` texts of each language; None without labelled texts.

    Rows are chosen by a hash of ``key``, and of each at most ``SAMPLE_CHARS``
    characters from a place chosen by that hash, so what reaches the driver has a
    bound that doesn't grow with the table.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = labelled.groupBy(lang).count()
    chosen = F.pmod(F.xxhash64(key), F.lit(1_000_003))
    start = F.pmod(F.xxhash64(key, F.lit(1)), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    sample = labelled.join(F.broadcast(counts), lang).where(chosen * F.col("count") < 1_000_003 * rows_per_language)
    sample = sample.select(F.substring(F.col(text), start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"), F.col(lang).alias("lang"))
    rows = sorted(sample.collect())
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def with_language(df: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text without a network. Columns with these names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            windows, owner, filled = text_windows(texts.tolist())
            sums = np.zeros((len(texts), len(network.languages)))
            for k in range(0, len(windows), WINDOWS_AT_ONCE):
                part = slice(k, k + WINDOWS_AT_ONCE)
                np.add.at(sums, owner[part], network.probabilities(windows[part]) * np.maximum(filled[part, None], 1))
            sums /= sums.sum(axis=1, keepdims=True)
            yield pd.DataFrame({"lang": np.array(network.languages, object)[sums.argmax(axis=1)], "score": sums.max(axis=1)})

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    df = df.withColumn("_language", found if network is None else predict(F.coalesce(text, F.lit(""))))
    return df.withColumns({"lang_pred": F.when(has_letter, F.col("_language.lang")).otherwise(UNDETERMINED),
                           "score": F.when(has_letter, F.col("_language.score")).otherwise(0.0)}).drop("_language")
