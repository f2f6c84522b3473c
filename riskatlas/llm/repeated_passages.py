"""Cut passages that repeat across documents, keeping the copy in the document with the smallest id.

A window is a run of ``width`` words.  Only windows that several documents hold
can repeat, so a first exchange of short window hashes singles those out, with a
few others that share a hash by chance.  What is
left is cut into short strings, dealt by their smallest word group, which puts
equal windows into the same shard.  Each shard builds a compressed FM-index of
its distinct strings and streams the strings through it by backward search: the
interval of suffixes that match over a whole window tells which document holds
it first.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.fm_index import FMIndex
from riskatlas.llm.words import (BLOCK_BYTES, PARTIAL_SCHEMA, SIDE_SCHEMA, corpus_counts, hash_words, in_blocks,
                                 mix, pack, partial_rows, side_table, spread, texts, totals, unpack,
                                 window_hashes)

STRINGS_SCHEMA = "shard int, block int, owners binary, lengths binary, words binary"
GROUP = 8  # words whose smallest hash in a window chooses the shard
LONGEST = 64  # windows of one string
WORD = re.compile(rb"[^ \t-\r]+")


class _Windows:
    """The windows of a block's documents, in order of document id."""

    def __init__(self, table: pa.Table, width: int):  # words are told apart by 48 bits
        self.table = table = table.sort_by("doc_id")
        self.texts = texts(table["text"])
        docs = [hash_words(t.split()) >> np.uint64(16) for t in self.texts]
        self.lengths = np.array([len(d) for d in docs], np.int64)
        self.words = np.concatenate(docs)
        self.hashes = window_hashes(self.words, width)
        doc = np.repeat(np.arange(len(docs)), self.lengths)
        self.ids = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()  # rows without an id come last
        self.place = np.flatnonzero(doc[width - 1:] == doc[:len(self.hashes)]) if len(self.hashes) else np.zeros(0, int)
        self.doc = doc[self.place]
        self.hashes = self.hashes[self.place]

    def counts(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct short hashes, each window's place among them, and 1 for those in one document, 2 for others."""
        keys, first, at = np.unique(self.hashes >> np.uint64(64 - bits), return_index=True, return_inverse=True)
        last = np.zeros(len(keys), np.int64)
        last[at] = self.ids[self.doc]
        return keys, at, 1 + (last != self.ids[self.doc[first]])


def _count(width: int, parts: int, bits: int):
    def count(table: pa.Table) -> pa.Table:
        keys, _, counts = _Windows(table, width).counts(bits)
        return partial_rows(table["block"][0].as_py(), 1, keys, counts, parts, bits)
    return count


def _smallest(a: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        a, reach = np.minimum(a[:-reach], a[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(a[:len(a) - rest], a[rest:]) if rest else a


def _string_keys(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One key for each string, from its windows' hashes and their order."""
    place = (np.arange(len(hashes)) - np.repeat(starts, counts)).astype(np.uint64)
    return mix(np.add.reduceat(mix(mix(hashes) + place), starts) + counts.astype(np.uint64))


def _strings(width: int, shards: int, bits: int):
    def strings(table: pa.Table, side: pa.Table) -> pa.Table:
        out = {k: [] for k in ("shard", "block", "owners", "lengths", "words")}
        windows = _Windows(table, width)
        keys, at, local = windows.counts(bits)
        repeated = np.flatnonzero((totals(keys, local, side, 1) > 1)[at])
        if len(repeated):
            place = windows.place[repeated]
            group = _smallest(window_hashes(windows.words, GROUP), width - GROUP + 1)[place]
            new = np.append(True, (np.diff(place) != 1) | (group[1:] != group[:-1])
                            | (np.diff(windows.doc[repeated]) != 0))
            run = np.flatnonzero(new)
            new |= (np.arange(len(place)) - run[np.cumsum(new) - 1]) % LONGEST == 0
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(place)))
            _, first = np.unique(_string_keys(windows.hashes[repeated], starts, counts), return_index=True)
            starts, counts = starts[first], counts[first]
            # The smallest hashes are all small; mixed again they spread over the shards.
            shard = ((mix(group[starts]) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            for s, (i, j) in enumerate(zip(cuts, cuts[1:])):
                if j > i:
                    mine = order[i:j]
                    begin, length = place[starts[mine]], counts[mine] + width - 1
                    out["shard"].append(s)
                    out["block"].append(table["block"][0].as_py())
                    out["owners"].append(windows.ids[windows.doc[repeated[starts[mine]]]].astype(np.int64).tobytes())
                    out["lengths"].append(length.astype(np.int64).tobytes())
                    out["words"].append(windows.words[spread(begin, length)].view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
        return pa.table({k: pa.array(v, pa.int32() if k in ("shard", "block") else pa.binary())
                         for k, v in out.items()})
    return strings


def _words(data: list[bytes]) -> np.ndarray:
    """Word hashes sent in six bytes each."""
    raw = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (0, 2))).reshape(-1).view(np.uint64)


def _search(width: int):
    def search(table: pa.Table) -> pa.Table:
        blocks = table["block"].to_numpy()
        owners = [np.frombuffer(x, np.int64) for x in table["owners"].to_pylist()]
        block = np.repeat(blocks, [len(x) for x in owners])
        owner = np.concatenate(owners)
        length = np.concatenate([np.frombuffer(x, np.int64) for x in table["lengths"].to_pylist()])
        words = _words(table["words"].to_pylist())
        begin, count = np.cumsum(length) - length, length - width + 1
        window = spread(begin, count)
        hashes = window_hashes(words, width)[window]
        first_window = np.cumsum(count) - count
        # Equal strings of several blocks are indexed once, under their smallest document.
        keys = _string_keys(hashes, first_window, count)
        order = np.lexsort((owner, keys))
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        distinct, same = order[new], np.empty(len(order), np.int64)
        same[order] = np.cumsum(new) - 1
        size = length[distinct]
        _, symbol = np.unique(words[spread(begin[distinct], size)], return_inverse=True)
        ends = np.cumsum(size + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, np.int64)
        text[spread(ends - size, size)] = symbol + 1
        index = FMIndex(text, width)
        least = index.owners(np.repeat(owner[distinct], size + 1))
        found = np.zeros(len(text), np.int64)
        for places, low, _ in index.search(text, ends, size):
            found[places] = least[low]
        holder = found[spread((ends - size)[same], count)]
        rows, of = [], np.repeat(block, count)
        for b in np.unique(blocks):
            mine = of == b
            known, at = np.unique(hashes[mine], return_index=True)
            rows.append((int(b), 2, pack(known), holder[mine][at].tobytes()))
        return side_table(rows)
    return search


def _cut(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the words marked; the white space before each kept run stays."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=1, append=1))
    kept = []
    for i, j in zip(edges[::2], edges[1::2]):
        if kept:
            kept.append(text[spans[i - 1][1]:spans[i][0]])
        kept.append(text[spans[i][0]:spans[j - 1][1]])
    return b"".join(kept)


def _remove(width: int):
    def remove(table: pa.Table, side: pa.Table) -> pa.Table:
        windows = _Windows(table, width)
        removed = np.zeros(len(windows.words) + 1, np.int64)
        if side.num_rows:
            keys = np.concatenate([unpack(x) for x in side["keys"].to_pylist()])
            holder = np.concatenate([np.frombuffer(x, np.int64) for x in side["counts"].to_pylist()])
            order = np.argsort(keys)
            keys, holder = keys[order], holder[order]
            at = np.minimum(np.searchsorted(keys, windows.hashes), len(keys) - 1)
            later = (keys[at] == windows.hashes) & (holder[at] < windows.ids[windows.doc])
            place = windows.place[later]
            removed += np.bincount(place, minlength=len(removed))
            removed -= np.bincount(place + width, minlength=len(removed))
        removed = np.cumsum(removed)[:-1] > 0
        ends = np.cumsum(windows.lengths)
        gone = np.append(0, np.cumsum(removed))
        n_removed = gone[ends] - gone[ends - windows.lengths]
        kept = [_cut(t, removed[e - n:e]) if r else t
                for t, e, n, r in zip(windows.texts, ends, windows.lengths, n_removed)]
        return pa.table({"doc_id": windows.table["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(windows.lengths), "n_removed": pa.array(n_removed),
                         "rest": windows.table["rest"]})
    return remove


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """Each document without the words of any window that also begins in a document with a smaller id.

    Words are runs of anything but ASCII white space.  Windows are judged on the
    texts as given, not on what is left of them.  Returns doc_id, text (what is
    kept, with the white space between kept words), n_words, n_removed and rest,
    a struct of all other columns.  Null texts become empty; shorter texts than a
    window stay whole; passages repeated inside one document, or between rows
    with the same id, stay; rows without an id come after all others; an empty
    table gives no rows.
    """
    others = [F.col(c) for c in docs.columns if c not in (key, text)]
    rest = F.struct(*others) if others else F.lit(True)
    frame, blocks = in_blocks(docs.select(F.col(key), F.col(text), rest.alias("rest")), key, text, extra=("rest",))
    by_block = frame.groupBy("block")
    # Of the windows that do not repeat, at most one in about 256 shares its short hash with another.
    bits = min(64, (blocks * BLOCK_BYTES).bit_length() + 8)
    partials = by_block.applyInArrow(_count(width, blocks, bits), PARTIAL_SCHEMA)
    strings = by_block.cogroup(corpus_counts(partials).groupBy("block")).applyInArrow(
        _strings(width, blocks, bits), STRINGS_SCHEMA)
    found = strings.groupBy("shard").applyInArrow(_search(width), SIDE_SCHEMA)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        _remove(width), f"doc_id long, text string, n_words long, n_removed long, rest {dict(frame.dtypes)['rest']}")
