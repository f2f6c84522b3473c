"""Toxic texts, told by logistic regression over hashed word n-grams.

Words, their stems, pairs of neighbours and pairs with one or two words between
them are hashed to coordinates.  Stems let the forms of an inflected word share what
is learnt about any of them.  FTRL-proximal learning gives every coordinate its own rate and
keeps the weight of a coordinate at zero until its gradients add up to more than
the L1 penalty, so the weights that tasks get are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import in_slices
from riskatlas.llm.words import STEP, hash_words, mix, texts
from riskatlas.session import checkpoint_root

BITS = 20  # 2**BITS coordinates
# ASCII signs and digits part words like white space does.
PARTED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
GAPS = (1, 2, 3)
STEMS = (5, 7)  # leading bytes
FITTED_ROWS = 20_000  # labelled documents that are learnt from, at most about
FITTED_BYTES = 64 * 1024 * 1024  # and their text in all
TOXIC = 0.5


def coordinates(text: bytes) -> np.ndarray:
    """The distinct coordinates of a text's words, word stems and word pairs."""
    words = text.lower().translate(PARTED).split()
    stems = [hash_words([w[:size] for w in words if len(w) > size]) * np.uint64(2 * size + 1) for size in STEMS]
    words = hash_words(words)
    pairs = [mix(words[:-gap] * np.uint64(STEP + 2 * gap) + words[gap:]) for gap in GAPS]
    return np.unique(np.concatenate([words, *stems, *pairs]) >> np.uint64(64 - BITS)).astype(np.int32)


class Model:
    """Weights of coordinates, learnt one text at a time."""

    def __init__(self, rate: float = 1.0, smooth: float = 1.0, l1: float = 10.0, l2: float = 0.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.gradients, self.squares = np.zeros((2, (1 << BITS) + 1))  # the last coordinate is in every text

    def weights(self, at) -> np.ndarray:
        z = self.gradients[at]
        scale = (self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / scale

    def learn(self, at: np.ndarray, label: int, importance: float = 1.0) -> None:
        at = np.append(at, 1 << BITS)
        weights, squares = self.weights(at), self.squares[at]
        slope = importance * (1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label)
        grown = squares + slope * slope
        self.gradients[at] += slope - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = grown


def fit(rows: list[tuple[np.ndarray, int]], rounds: int = 4, seed: int = 7) -> np.ndarray:
    """The weights of all coordinates after ``rounds`` over the rows; same rows, same weights.

    Toxic texts are rare, so each counts as much as the root of the number of others to one.
    """
    model = Model()
    toxic = sum(label for _, label in rows)
    importance = (1.0, max(1.0, (len(rows) - toxic) / max(toxic, 1)) ** 0.5)
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            model.learn(*rows[i], importance[rows[i][1]])
    return model.weights(slice(None)).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, learnt_from: F.Column) -> list[tuple[np.ndarray, int]]:
    """Coordinates and labels of the documents with the smallest hashes of their ids, within the bounds above.

    The labels are drawn first; the few that are drawn go to the texts, which stay where they are.
    """
    known = (labels.select("doc_id", "toxic").where(learnt_from).where("toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))

    def drawn(share: float) -> DataFrame:
        below = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000)
        return docs.join(F.broadcast(known.where(below)), "doc_id").select("doc_id", "text", "toxic")

    share = min(1.0, FITTED_ROWS / max(known.count(), 1))
    size = drawn(share).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share *= min(1.0, FITTED_BYTES / max(size, 1))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (some for batch in batches for some in in_slices(batch, "text")):
            yield pa.record_batch({"doc_id": some.column(0), "toxic": some.column(2), "at": pa.array(
                [coordinates(t).tobytes() for t in texts(some.column(1))], pa.binary())})

    found = drawn(share).mapInArrow(described, "doc_id long, toxic int, at binary").toArrow()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    places = [np.frombuffer(at.as_buffer(), np.int32) for at in found["at"]]  # views, not copies
    toxic = found["toxic"].to_numpy() > 0
    return [(places[i], int(toxic[i])) for i in order]


def score_toxicity(docs: DataFrame, labels: DataFrame, learnt_from: F.Column, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, score, predicted): how likely each document is toxic, and whether the score reaches ``TOXIC``.

    ``labels`` has doc_id and toxic (1 or 0).  ``learnt_from`` is a condition on
    doc_id; documents and labels outside it play no part in the fit, which takes a
    sample of about ``FITTED_ROWS`` labelled documents and ``FITTED_BYTES`` of text
    at most.  Whole texts are scored; empty and null ones get the score of a text
    without any telling word, repeated rows are scored each, a document with
    differing labels counts as toxic, without labels every score is 0.5, and an
    empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    given = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    weights = fit(labelled_sample(given, labels, learnt_from))
    kept = np.flatnonzero(weights)
    sent = docs.sparkSession.sparkContext.broadcast((kept.astype(np.int32), weights[kept]))  # 2**BITS at most

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = sent.value
        weight = np.zeros((1 << BITS) + 1)
        weight[places] = values
        for some in (some for batch in batches for some in in_slices(batch, "text")):
            sums = np.array([weight[coordinates(t)].sum() for t in texts(some.column(1))]) + weight[-1]
            score = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.record_batch({"doc_id": some.column(0), "score": pa.array(score),
                                   "predicted": pa.array((score >= TOXIC).astype(np.int32))})

    return given.mapInArrow(scored, "doc_id long, score double, predicted int")
