"""Language-model scores of documents, by a weighted backoff automaton.

The corpus is counted into n-grams.  Every counted context is a state; a word
seen after it is an arc whose weight is the smoothed log10 probability of the
word there, and a failure arc leads to the state of the next shorter context
and costs the probability mass kept back for words not seen.  Scoring walks a
text once from left to right: at each word it takes the arc of the longest
context that has one, adding the failure arcs passed on the way.

Smoothing: p(w | h) = (c(hw) + strength * p(w | h')) / (c(h) + strength), with
h' the context without its first word; at the root, absolute discounting
leaves a mass that all unseen words share, taken to be as many as the known ones
and one more.  The model is never gathered in one place:
each block of documents gets the part of the automaton that its texts can
reach (see :mod:`riskatlas.llm.words`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.words import (PARTIAL_SCHEMA, corpus_counts, corpus_stats, hash_words, in_blocks, mix,
                                 partial_rows, texts, totals)

# Larger blocks hold more of their n-grams' counts themselves, so less is exchanged.
BLOCK_BYTES = 12 * 1024 * 1024
END, START = np.uint64(0x5D1E), np.uint64(0x57A7)
SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all documents, each ended by END; where each begins; the lengths."""
    docs = [np.append(hash_words(t.lower().split()), END) for t in texts(table["text"])]
    lengths = np.array([len(d) for d in docs], np.int64)
    return np.concatenate(docs), np.cumsum(lengths) - lengths, lengths


def _longer(grams: np.ndarray, words: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """Keys of the n-grams ending at each position, from those one word shorter ending at the position before."""
    before = np.empty_like(grams)
    before[1:] = grams[:-1]
    before[starts] = START + np.uint64(order)
    return mix(before * np.uint64(3) ^ words)


def _distinct(grams: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place of each position's key among them, and counts over training positions."""
    keys, at = np.unique(grams, return_inverse=True)
    return keys, at, np.bincount(at[train], minlength=len(keys))


def _count(order: int, parts: int):
    def count(table: pa.Table) -> pa.Table:
        words, starts, lengths = _tokens(table)
        train = np.repeat(~table["held_out"].to_numpy(), lengths)
        out, grams = [], words
        for n in range(1, order + 1):
            if n > 1:
                grams = _longer(grams, words, starts, n)
            keys, _, counts = _distinct(grams, train)
            out.append(partial_rows(table["block"][0].as_py(), n, keys, counts, parts))
        return pa.concat_tables(out)
    return count


def _score(order: int, strength: float):
    def score(table: pa.Table, side: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({})
        words, starts, lengths = _tokens(table)
        held_out = table["held_out"].to_numpy()
        train = np.repeat(~held_out, lengths)
        vocabulary, tokens, once, twice = corpus_stats(side, 1)
        keys, at, local = _distinct(words, train)
        seen = totals(keys, local, side, 1).astype(float)
        base = np.log10((seen + 1) / (tokens + vocabulary + 1))[at]
        # The root state: known words give up a discount, which unseen words share.
        discount = once / (once + 2 * twice) if once else 0.5
        unseen = max(discount * vocabulary, 1.0) / max(tokens, 1) / (vocabulary + 1)
        path = np.log10(np.where(seen > 0, np.maximum(seen - discount, 1e-3) / max(tokens, 1), unseen))[at]
        known = (seen > 0)[at]
        documents = float(max(seen[np.searchsorted(keys, END)], 0))
        context, grams = seen[at], words
        for n in range(2, order + 1):
            # State: the n-1 words before each position, with its corpus count.
            state = np.empty_like(context)
            state[1:] = context[:-1]
            state[starts] = documents if n == 2 else 0  # a text's beginning is one word of context
            grams = _longer(grams, words, starts, n)
            keys, at, local = _distinct(grams, train)
            context = np.where(state > 0, totals(keys, local, side, n).astype(float)[at], 0)
            arc = np.log10((context + strength * 10.0 ** path) / (state + strength))
            failure = np.log10(strength / (state + strength))
            path = np.where(context > 0, arc, path + failure)
        add = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": pa.array(held_out), "n_tokens": pa.array(lengths),
            "n_known": pa.array(add(known.astype(np.int64))), "train_tokens": pa.array(np.full(len(lengths), tokens)),
            "base_score": pa.array(add(base)), "score": pa.array(add(path)),
        })
    return score


def score_documents(docs: DataFrame, held_out: F.Column = None, key: str = "doc_id", text: str = "text",
                    order: int = 2, strength: float = 100.0) -> DataFrame:
    """Score every document under an n-gram model learnt from those not ``held_out``.

    Letters A-Z are lower-cased; words are runs of anything but ASCII white
    space, and each text ends with one more token.  ``base_score`` is the same
    sum under single-word counts with one added to each.  Null texts are empty,
    repeated rows are scored (and counted) each, an empty table gives no rows,
    and columns besides ``key`` and ``text`` are not read.  Words are told apart
    by 64-bit hashes.
    """
    flag = F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(False))
    frame, blocks = in_blocks(docs.withColumn("held_out", flag), key, text, BLOCK_BYTES, ("held_out",))
    partials = frame.groupBy("block").applyInArrow(_count(order, blocks), PARTIAL_SCHEMA)
    side = corpus_counts(partials)
    return frame.groupBy("block").cogroup(side.groupBy("block")).applyInArrow(_score(order, strength), SCORE_SCHEMA)
