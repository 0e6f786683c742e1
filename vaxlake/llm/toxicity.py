"""Toxicity scores from averaged subword embeddings.

Every word is a bag of its character n-grams, so misspelt and inflected words
that never occurred in training still meet known vectors. A text is the mean of
the vectors of all its subwords, fed to a linear softmax; vectors and softmax
are trained jointly.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxlake.llm.common import blocks, hash_share, read, stored

BUCKETS = 1 << 17
SAMPLE_TOXIC = 1500
SAMPLE_CLEAN = 4500
WORD = re.compile(r"\w+")


def subwords(word: str) -> np.ndarray:
    """Bucket numbers of the word itself and its n-grams of 3 to 5 characters."""
    marked = f"<{word}>"
    grams = {marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)}
    return np.array([zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in [*sorted(grams), f"={word}"]])


def words_of(text: str | None) -> Counter:
    """Counts of the lower-cased words of a text; null is empty."""
    return Counter(WORD.findall((text or "").lower()))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subword buckets with their shares of each text, as packed arrays."""
    for batch in blocks(batches):
        cells, shares = [], []
        for text in batch.column("text").to_pylist():
            counts = words_of(text)
            each = [subwords(w) for w in counts]
            ids = np.concatenate(each) if each else np.zeros(0, int)
            n = np.repeat(list(counts.values()), [len(x) for x in each]) if each else ids
            held, at = np.unique(ids, return_inverse=True)
            total = np.bincount(at, n, len(held)) if len(held) else np.zeros(0)
            cells.append(held.astype("<i4").tobytes())
            shares.append((total / max(total.sum(), 1)).astype("<f2").tobytes())
        yield pa.record_batch({"toxic": batch.column("toxic"), "cells": pa.array(cells, pa.binary()),
                               "shares": pa.array(shares, pa.binary())})


@dataclass
class ToxicityModel:
    """Softmax margin of each subword bucket, and the bias between the classes."""

    margin: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to the probability of the toxic class."""
        known: dict[str, tuple[float, int]] = {}

        def score(text: str | None) -> float:
            total = n = 0
            for word, count in words_of(text).items():
                if word not in known:
                    if len(known) >= 500_000:
                        known.clear()
                    cells = subwords(word)
                    known[word] = float(self.margin[cells].sum()), len(cells)
                s, k = known[word]
                total += count * s
                n += count * k
            return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -40, 40))))

        return score


def fit(bags: list[tuple[int, bytes, bytes]], dim: int = 8, epochs: int = 15,
        batch: int = 512, rate: float = 2.0, least: int = 10, seed: int = 7) -> ToxicityModel:
    """Train subword vectors and the softmax together with Adam.

    With two classes the loss depends on the softmax weights only through their
    difference ``w``, so each step needs one product with the bags and one with
    their transpose, whatever the dimension. Subwords of fewer than ``least``
    texts say nothing about other texts and keep a zero vector. ``bags`` is
    emptied on the way, to free its memory.
    """
    rng = np.random.default_rng(seed)
    y = np.array([t for t, _, _ in bags], float)
    if len(set(y)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 5.0 if len(y) and y[0] else -5.0)
    cells = [np.frombuffer(c, "<i4") for _, c, _ in bags]
    shares = [np.frombuffer(s, "<f2") for _, _, s in bags]
    texts = np.zeros(BUCKETS, "i4")
    for c in cells:
        texts[c] += 1
    used = np.flatnonzero(texts >= least)
    place = np.full(BUCKETS, -1, "i4")
    place[used] = np.arange(len(used), dtype="i4")
    shares = [s[place[c] >= 0] for c, s in zip(cells, shares)]
    cells = [p[p >= 0] for p in (place[c] for c in cells)]
    bags.clear()
    params = [rng.normal(0, 0.1, (len(used), dim)).astype("f4"), rng.normal(0, 0.5, dim), np.zeros(1)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    # Small samples get smaller batches, so that an epoch still has a dozen steps.
    batch = min(batch, max(16, len(y) // 12))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at:at + batch]
            ids, x = np.concatenate([cells[i] for i in rows]), np.concatenate([shares[i] for i in rows]).astype("f4")
            doc = np.repeat(np.arange(len(rows)), [len(cells[i]) for i in rows])
            vectors, w, bias = params
            logit = np.bincount(doc, x * (vectors @ w)[ids], len(rows)) + bias
            error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - y[rows]) / len(rows)
            back = np.bincount(ids, x * error[doc], len(used))
            step += 1
            now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for p, g, m, v in zip(params, (np.outer(back, w).astype("f4"), back @ vectors, error.sum(keepdims=True)),
                                  first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= now * m / (np.sqrt(v) + 1e-8)
    margin = np.zeros(BUCKETS)
    margin[used] = params[0] @ params[1]
    return ToxicityModel(margin, float(params[2][0]))


def train(documents: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC,
          clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Fit a model on at most ``toxic`` and ``clean`` labelled documents of the two classes.

    The sample is the documents with the least hash of their id, so it does not
    depend on how the tables are stored. Labels that are null, or ids labelled
    both ways, are not used. Without documents of both classes the model gives
    every text the same score.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other"))
    sample = None
    for label, most in ((0, clean), (1, toxic)):
        rows = (known.where(F.col("toxic") == label).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        sample = rows if sample is None else sample.union(rows)
    # At most toxic + clean ids, so the sample is small enough to broadcast.
    texts = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "toxic", "text"))
    bags = stored(texts.mapInArrow(_bags, "toxic int, cells binary, shares binary"), "toxicity")
    # One partition at a time, so that the driver's JVM never holds the whole sample.
    return fit(sorted((r[0], bytes(r[1]), bytes(r[2])) for r in bags.toLocalIterator()))


def with_score(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All rows and columns of ``documents`` with the text's toxicity as ``column``.

    An existing column of that name is replaced. Empty and null texts get the
    score of the model's bias.
    """
    base = documents.drop(column)
    schema = T.StructType([*base.schema.fields, T.StructField(column, T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value.scorer()
        for batch in blocks(batches):
            scores = pa.array([of(t) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return base.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the labels, chosen by id, is held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(hash_share("doc_id", 3) != 1)
    scored = with_score(documents, train(documents, labels))
    return scored.select("doc_id", (hash_share("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose toxicity is below ``threshold``, with all their columns."""
    scored = with_score(documents, train(documents, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).drop("_toxicity")
