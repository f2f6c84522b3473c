"""A text quality classifier learnt from trusted positives and unlabelled text.

The labelled good documents are positives; everything else is unlabelled, a
mixture in which good documents have an estimated share, the class prior.  A
small network is fitted to the non-negative unbiased risk

    prior * loss+(positives) + max(0, loss-(unlabelled) - prior * loss-(positives))

which needs no labelled bad document.  Its features describe how a text is
written (letters, signs, repetition), not in which words or language.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import in_slices
from riskatlas.llm.words import texts
from riskatlas.session import checkpoint_root

SIGNS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"|", b"#$%&*@^~=+<>\\/_", b"\"'()[]{}-",
         b" \t", b"\r\n", bytes(range(128, 256))]
CLASS_OF = np.full(256, len(SIGNS))
for _n, _signs in enumerate(SIGNS):
    CLASS_OF[list(_signs)] = _n
FITTED_ROWS = 10_000  # at most, of positives and of unlabelled documents each
KEEP = 0.3


def features(text: bytes) -> np.ndarray:
    """How a text is written: shares of kinds of characters, and of repeated words and lines."""
    signs = np.bincount(CLASS_OF, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(SIGNS) + 1)
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    repeated = sum(map(eq, words, words[1:]))
    return np.concatenate([np.sqrt(signs / max(len(text), 1)), [
        np.sqrt(repeated / n), len(set(words)) / n ** 0.9, len(set(lines)) / len(lines), len(text) / n / 10,
        np.log1p(n) / 10, max(map(len, words), default=0) ** 0.5 / 10]])


class Network:
    """One hidden layer over standardised features."""

    def __init__(self, width: int, hidden: int, seed: int):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(width), np.ones(width)
        self.weights = [draw.normal(size=(width, hidden)) / width ** 0.5, np.zeros(hidden),
                        draw.normal(size=hidden) / hidden ** 0.5, np.zeros(1)]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1])

    def probability(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ self.weights[2] + self.weights[3], -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 600,
        rate: float = 0.02, decay: float = 1e-3, seed: int = 7) -> Network:
    """Minimise the non-negative unbiased risk with Adam; same rows, same network."""
    net = Network(positive.shape[1], hidden, seed)
    net.mean, net.scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    x = np.clip((np.concatenate([positive, unlabelled]) - net.mean) / net.scale, -8, 8)
    p = len(positive)
    moment = [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights]
    for step in range(1, steps + 1):
        h = net.hidden(x)
        z = h @ net.weights[2] + net.weights[3]
        up = 1 / (1 + np.exp(-np.clip(z, -30, 30)))  # slope of loss-; that of loss+ is up - 1
        loss = np.logaddexp(0, z)
        negative = loss[p:].mean() - prior * loss[:p].mean()
        slope = np.concatenate([-prior * up[:p] / p, up[p:] / (len(x) - p)])
        if negative < 0:  # a risk below zero is overfitting: climb back
            slope = -slope
        else:
            slope[:p] += prior * (up[:p] - 1) / p
        back = np.outer(slope, net.weights[2]) * (1 - h * h)
        for i, (w, g) in enumerate(zip(net.weights, (x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)))):
            g = g + decay * w * (w.ndim > 1)
            m = moment[i]
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
            w -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return net


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled ones, from these and positives alone.

    One half of both is fitted to tell positives from the rest.  Above any score of
    the other half, the unlabelled documents are at least as many as the good ones
    among them, so the least ratio of the two halves' shares above a score bounds
    the prior.  Half a margin for chance is taken off: a prior that is too small makes good
    documents a little less sure, one that is too large lets bad ones pass.
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    net = fit(positive[::2], unlabelled[::2], 0.5)
    good, rest = (np.sort(net.probability(x[1::2])) for x in (positive, unlabelled))
    above = 1 - np.arange(len(good)) / len(good)  # of the positives, at or above each one's score
    rest_above = 1 - np.searchsorted(rest, good) / len(rest)
    margin = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(rest))
    best = np.argmin((rest_above + margin) / above)
    return float(np.clip((rest_above[best] - margin / 2) / above[best], 0.02, 0.98))


def describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc_id, features) of every whole text."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for batch in batches for some in in_slices(batch, "text")):
            rows = [features(t) for t in texts(batch.column(1))]
            yield pa.record_batch({"doc_id": batch.column(0), "features": pa.array(rows, pa.list_(pa.float64()))})

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        described, "doc_id long, features array<double>")


def sample(described: DataFrame) -> np.ndarray:
    """The features of about ``FITTED_ROWS`` documents at most: those with the smallest hashes of their ids.

    The limit of the hash follows from the number of documents, so each task sends its share only.
    """
    share = min(1.0, FITTED_ROWS / max(described.count(), 1))
    drawn = F.xxhash64("doc_id", F.lit("fit"))
    rows = described.where(F.pmod(drawn, F.lit(1_000_000)) < int(share * 1_000_000)).select(drawn, "features").collect()
    return np.array([features for _, features in sorted(rows)])


def learn(described: DataFrame, labels: DataFrame, learnt_from: F.Column) -> Network | None:
    """The network fitted as :func:`score_quality` says, or None without any positive."""
    good = (labels.select("doc_id", "quality").where(learnt_from).where("quality IS NOT NULL")
            .groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    pool = described.where(learnt_from)
    positive, unlabelled = sample(pool.join(good, "doc_id", "left_semi")), sample(pool)
    return fit(positive, unlabelled, class_prior(positive, unlabelled)) if len(positive) else None


def score_quality(docs: DataFrame, labels: DataFrame, learnt_from: F.Column, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(doc_id, score, predicted): how likely each document is good, and whether the score reaches ``KEEP``.

    ``labels`` has doc_id and quality (1 good, 0 bad), of which only the good ones
    are used.  ``learnt_from`` is a condition on doc_id; documents and labels outside
    it play no part in the fit, for which about ``FITTED_ROWS`` positives and as many
    unlabelled documents are drawn.  Empty and null texts are scored like others,
    repeated rows each; a document with differing labels counts as bad; without
    any positive every score is 0.5; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    described = describe(docs, key, text).checkpoint()
    net = learn(described, labels, learnt_from)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            score = net.probability(x) if net else np.full(len(x), 0.5)
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(score),
                                   "predicted": pa.array((score >= KEEP).astype(np.int32))})

    return described.mapInArrow(scored, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, learnt_from: F.Column, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose own text :func:`score_quality` predicts to be good, whatever their ids."""
    checkpoint_root(docs.sparkSession)
    net = learn(describe(docs, key, text).checkpoint(), labels, learnt_from)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for batch in batches for some in in_slices(batch, text)):
            rows = [features(t) for t in texts(batch.column(text))]
            if rows:
                yield batch.filter(pa.array(net.probability(np.array(rows)) >= KEEP))

    return docs.mapInArrow(chosen, docs.schema) if net else docs
