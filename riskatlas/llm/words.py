"""Words, document blocks and corpus-wide counts, shared by the text operators.

Documents are dealt by a hash of their key into *blocks* of bounded text size.
Counts over the whole corpus then need one exchange: every block sends its
distinct keys (64-bit hashes, packed and sorted) to the task that owns their
hash range, and gets back the totals of just those keys that other blocks hold
too.  What a block does not get back it already knows exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 * 1024 * 1024
SIDE_SCHEMA = "block int, kind int, keys binary, counts binary"
PARTIAL_SCHEMA = "part int, block int, kind int, keys binary, counts binary"

# The caches keep the words met first, which holds the frequent ones; others are hashed anew.
CACHED_WORDS = 250_000
# An odd multiplier and its inverse modulo 2**64, for rolling hashes over word positions.
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)


class WordHashes(dict):
    """word (bytes) -> its XXH64, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


_HASHES = WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    """The 64-bit hashes of ``words`` in order."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def texts(column: pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a text column; null is the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; none if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(STEP, len(hashes)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * powers(STEP_INVERSE, n))


def spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... for all ``lengths`` places of every run, one run after another."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(begins - offsets, lengths)


def numbered_blocks(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES,
                    extra: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """(doc_id, text, block): rows left in place, with the block of about ``block_bytes`` each belongs to, and the number of blocks.

    The number of blocks follows the measured size of the text, so a block fits
    in a task at any input size.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), *extra,
                       F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(blocks)).cast("int").alias("block")), blocks


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES,
              extra: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """The rows of :func:`numbered_blocks` partitioned by ``block``; plans that use them several times shuffle the text once."""
    frame, blocks = numbered_blocks(docs, key, text, block_bytes, extra)
    return frame.repartition(blocks, "block"), blocks


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as their first one and differences, in as few bytes each as all of these fit."""
    steps = np.diff(keys, prepend=np.uint64(0))
    first, steps = steps[:1].tobytes(), steps[1:]
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + first + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The keys that :func:`pack` was given."""
    width, raw = data[0], np.frombuffer(data, np.uint8, offset=1)
    if not len(raw):
        return np.zeros(0, np.uint64)
    steps = np.zeros((1 + (len(raw) - 8) // width, 8), np.uint8)
    steps[0] = raw[:8]
    steps[1:, :width] = raw[8:].reshape(-1, width)
    return np.cumsum(steps.reshape(-1).view(np.uint64), dtype=np.uint64)


def narrow(numbers: np.ndarray) -> bytes:
    """Counts in the smallest unsigned type that holds them all."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def widen(data: bytes) -> np.ndarray:
    """The counts that :func:`narrow` was given."""
    return np.frombuffer(data, f"u{data[0]}", offset=1)


def partial_rows(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, parts: int, bits: int = 64) -> pa.Table:
    """A block's sorted distinct ``keys`` of ``bits`` with their counts, cut by range into ``parts`` rows."""
    edges = np.array([(i << bits) // parts for i in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return pa.table({
        "part": pa.array(range(parts), pa.int32()),
        "block": pa.array([block] * parts, pa.int32()),
        "kind": pa.array([kind] * parts, pa.int32()),
        "keys": pa.array([pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "counts": pa.array([narrow(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
    })


def side_table(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    block, kind, keys, counts = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"block": pa.array(block, pa.int32()), "kind": pa.array(kind, pa.int32()),
                     "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})


STATS = -1


def _merge(table: pa.Table) -> pa.Table:
    """Totals of one hash range, back to each block that lacks them.

    Every block also gets a row of ``STATS - kind``: the number of keys with a
    count, their sum, and how many were counted once and twice.
    """
    kind = table["kind"][0].as_py()
    blocks = table["block"].to_pylist()
    keys = [unpack(x) for x in table["keys"].to_pylist()]
    owner = np.repeat(np.arange(len(keys), dtype=np.uint32), [len(k) for k in keys])
    keys = np.concatenate(keys)
    local = np.concatenate([widen(x) for x in table["counts"].to_pylist()])
    order = np.argsort(keys)
    keys, local, owner = keys[order], local[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    sums = np.add.reduceat(local.astype(np.uint64), starts) if len(keys) else np.zeros(0, np.uint64)
    stats = np.array([(sums > 0).sum(), sums.sum(), (sums == 1).sum(), (sums == 2).sum()], np.uint64).tobytes()
    total = np.repeat(sums, np.diff(np.append(starts, len(keys))))
    back = np.flatnonzero(total != local)
    back = back[np.argsort(owner[back], kind="stable")]
    cuts = np.searchsorted(owner[back], np.arange(len(blocks) + 1))
    rows = [(b, STATS - kind, stats, b"") for b in blocks]
    for b, i, j in zip(blocks, cuts, cuts[1:]):
        if j > i:
            rows.append((b, kind, pack(keys[back[i:j]]), narrow(total[back[i:j]])))
    return side_table(rows)


def corpus_counts(partials: DataFrame) -> DataFrame:
    """Rows of :func:`partial_rows` of all blocks -> for each block, the totals that differ from its own counts."""
    return partials.groupBy("part", "kind").applyInArrow(_merge, SIDE_SCHEMA)


def totals(keys: np.ndarray, local: np.ndarray, side: pa.Table, kind: int) -> np.ndarray:
    """The corpus-wide counts of a block's sorted distinct ``keys``, from its own counts and what came back."""
    out = local.astype(np.uint64)
    for k, packed, counts in zip(side["kind"].to_pylist(), side["keys"].to_pylist(), side["counts"].to_pylist()):
        if k == kind:
            out[np.searchsorted(keys, unpack(packed))] = widen(counts)
    return out


def corpus_stats(side: pa.Table, kind: int) -> tuple[int, int, int, int]:
    """(distinct counted keys, sum of counts, keys counted once, keys counted twice) over the whole corpus."""
    rows = [np.frombuffer(x, np.uint64) for k, x in zip(side["kind"].to_pylist(), side["keys"].to_pylist())
            if k == STATS - kind]
    return tuple(int(x) for x in np.sum(rows, axis=0)) if rows else (0, 0, 0, 0)
