"""Byte-level BPE encoding and decoding with a local rank file.

The split pattern never matches across the place before a space that stands
between two visible characters, so texts are cut at such spaces and every
distinct chunk of a batch is encoded once.  Ids travel as little-endian unsigned
32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.words import spread

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after other white space is no place to cut; the zero byte marks chunks.
UNSAFE = r"[\t-\r\x{85}\pZ] |\x00"
# The pattern's engine gives up on such runs of white space, of which all but the last character are one match.
LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` rank file or of a byte-level BPE ``.json`` file, as bytes -> id.

    In the latter each byte stands as one visible character: itself if it is
    one, else the next character from U+0100 on.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    table = {b: b for b in visible} | {0x100 + i: b for i, b in enumerate(hidden)}
    return {token.translate(table).encode("latin-1"): rank for token, rank in vocabulary.items()}


class Encoder:
    """Encodes columns of texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_match = tiktoken.Encoding("match", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.mark = ranks[b"\0"]

    def whole(self, text: str) -> array:
        """The ids of one text, encoded by itself."""
        ids, at = array("I"), 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids.extend(self.encoding.encode_ordinary(text[at:run.start()]))
            ids.extend(self.one_match.encode_ordinary(text[run.start():end]))
            at = end
        ids.extend(self.encoding.encode_ordinary(text[at:]))
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of every text; null is the empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        unsafe = pc.match_substring_regex(texts, UNSAFE)
        chunks = pc.split_pattern(pc.if_else(unsafe, "", texts), " ")
        distinct = chunks.values.dictionary_encode()
        # All distinct chunks in one go: the line end and the zero byte after each are two tokens of their own.
        joined = "".join(f" {chunk}\n\0" for chunk in distinct.dictionary.to_pylist())
        ids = array("I", self.encoding.encode_ordinary(joined))
        ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == self.mark) - 1
        begins = np.append(0, ends[:-1] + 2)[:len(ends)]
        # The first chunk of a text has no space before it; a text with unsafe places is all first chunk.
        firsts = pc.if_else(unsafe, texts, pc.list_element(chunks, 0)).to_pylist()
        more = [self.whole(text) for text in firsts]
        sizes = np.array([len(x) for x in more], np.int64)
        begins = np.concatenate([begins, len(ids) + np.cumsum(sizes) - sizes])
        sizes = np.concatenate([ends - begins[:len(ends)], sizes])
        for x in more:
            ids.extend(x)
        code = distinct.indices.to_numpy().astype(np.int64)
        heads = chunks.offsets.to_numpy()
        code[heads[:-1]] = len(ends) + np.arange(len(texts))
        places = spread(begins[code], sizes[code])
        packed = np.frombuffer(ids, np.uint32)[places].tobytes()
        cuts = 4 * np.append(0, np.cumsum(sizes[code]))[heads]
        return [packed[i:j] for i, j in zip(cuts.tolist(), cuts[1:].tolist())]


_WORKER: dict[int, Encoder] = {}


def encoder(ranks: dict[bytes, int]) -> Encoder:
    """This worker's encoder for ``ranks``, built once per vocabulary."""
    key = hash(frozenset(ranks.items()))
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = Encoder(ranks)
    return _WORKER[key]


def in_slices(batch: pa.RecordBatch, column: str, most: int = 8 * 1024 * 1024) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice has about ``most`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + most)))
        yield batch.slice(begin, end - begin)
        begin = end


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): the packed ids of every whole text, special tokens read as ordinary text.

    Null and empty texts have no ids; repeated rows are encoded each; an empty
    table gives no rows; other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))  # one vocabulary file

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(ranks.value).encode
        for batch in batches:
            for some in in_slices(batch, "text"):
                yield pa.record_batch({key: some.column(0), "ids": pa.array(to_ids(some.column(1)), pa.binary())})

    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(
        encoded, f"`{key}` {kind}, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``: the bytes that the packed ``ids`` stand for, valid UTF-8 or not; null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_bytes = encoder(ranks.value).encoding.decode_bytes
        for batch in batches:
            out = [None if x is None else to_bytes(np.frombuffer(x, "<u4").tolist())
                   for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in encoded.dtypes)
    return encoded.mapInArrow(decoded, f"{schema}, decoded binary")
