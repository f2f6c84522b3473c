"""Fill-in-the-middle training texts, made and undone by rotating marked segments in place.

A text is cut twice into prefix, middle and suffix.  A mark is put before each
segment, and segments change places by three reversals in the text's own buffer,
so a long text is never held twice.  The marks tell where the segments are, which
lets the same rotation bring the text back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import in_slices
from riskatlas.llm.words import texts

TURNED_AT_ONCE = 1 << 16
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """The strings put before each segment; a text that contains one of them stays as it is."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"


def reverse(data: np.ndarray, begin: int, end: int) -> None:
    """Reverse ``data[begin:end]`` in place, a block from each end at a time."""
    while end - begin > 1:
        size = min(TURNED_AT_ONCE, (end - begin) // 2)
        head = data[begin:begin + size][::-1].copy()
        data[begin:begin + size] = data[end - size:end][::-1]
        data[end - size:end] = head
        begin, end = begin + size, end - size


def rotate(data: bytearray, begin: int, cut: int, end: int) -> None:
    """Let ``data[begin:cut]`` and ``data[cut:end]`` change places."""
    view = np.frombuffer(data, np.uint8)
    reverse(view, begin, cut)
    reverse(view, cut, end)
    reverse(view, begin, end)


def unit_begins(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of A-Z and a-z, and every other character by itself."""
    data = np.frombuffer(text, np.uint8)
    letter = (data | 32) - np.uint8(97) < 26
    inside = data & 0xC0 == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def n_characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearrange(text: bytes, first: int, second: int, form: str, marks: Marks = Marks()) -> bytearray:
    """The text with marks, cut at the bytes ``first`` <= ``second``, its segments in the order of ``form``."""
    data = bytearray(text)
    for at, mark in ((second, marks.suffix), (first, marks.middle), (0, marks.prefix)):
        data[at:at] = mark
    middle = first + len(marks.prefix)
    suffix = second + len(marks.prefix) + len(marks.middle)
    rotate(data, 0 if form == SUFFIX_FIRST else middle, suffix, len(data))
    return data


def rebuild(output: bytes, form: str, marks: Marks = Marks()) -> bytearray:
    """The text that :func:`rearrange` was given."""
    data = bytearray(output)
    if form == PLAIN:
        return data
    if form == SUFFIX_FIRST:
        rotate(data, 0, data.index(marks.prefix), len(data))
    else:
        rotate(data, data.index(marks.suffix), data.index(marks.middle), len(data))
    for mark in (marks.suffix, marks.middle, marks.prefix):
        at = data.index(mark)
        del data[at:at + len(mark)]
    return data


def draws(key: int | None, seed: int) -> list[int]:
    """Four numbers that depend on nothing but the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1,
              marks: Marks = Marks(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every whole text.

    ``n`` is the number of units (see :func:`unit_begins`), between which texts
    are cut.  About ``percent`` of the texts are rearranged, of these about
    ``suffix_first_percent`` with the suffix first (``spm``), the others with the
    prefix first (``psm``).  The rest, empty and null texts, and texts that hold a
    mark stay ``plain``, with null segment lengths.  Cuts and forms follow the id
    and ``seed``: rows that share an id are cut by the same draws, as are rows
    without one.  An empty table gives no rows; other columns are not read.
    """
    def changed(doc: int | None, given: bytes) -> tuple:
        begins = unit_begins(given)
        n = len(begins)
        one, two, rank, order = draws(doc, seed)
        if not given or rank % 100 >= percent or any(mark in given for mark in marks):
            return n, PLAIN, None, None, given
        ends = np.append(begins, len(given))
        first, second = (int(ends[i]) for i in sorted((one % (n + 1), two % (n + 1))))
        form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
        return (n, form, n_characters(given[:first]), n_characters(given[first:second]),
                bytes(rearrange(given, first, second, form, marks)))

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (some for batch in batches for some in in_slices(batch, "text")):
            rows = [changed(doc, given) for doc, given in zip(some.column(0).to_pylist(), texts(some.column(1)))]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch({
                "doc_id": some.column(0), "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                "output": pa.array(output, pa.binary()).cast(pa.string())})

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        transformed, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(transformed: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """Add ``restored``, the text that each row's ``output`` and ``form`` stand for."""
    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (some for batch in batches for some in in_slices(batch, "output")):
            back = [bytes(rebuild(output, form, marks))
                    for output, form in zip(texts(some.column("output")), some.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(back, pa.binary()).cast(pa.string())],
                                             [*some.schema.names, "restored"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in transformed.dtypes)
    return transformed.mapInArrow(restored, f"{schema}, restored string")
