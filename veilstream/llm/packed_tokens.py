"""Token files: ids packed at fixed width, with block offsets for random access.

A file is a run of blocks and an index, written by one Spark task in ascending order of document
ids. Integers are little-endian.

* Block: magic ``TKB1``; width in bits, number of documents, number of ids (uint64 each); ids of
  the documents (int64 each, the smallest value for null); their numbers of token ids (uint64
  each); the token ids, ``width`` bits each, lowest bit first; a newline byte.
* Index: the blocks' offsets and the number of ids before each (uint64 each), the number of blocks
  (uint64), magic ``TKI1``; a newline byte.

The width is the fewest bits that hold the vocabulary, so the i-th id of a block starts at bit
``i * width``, and numpy unpacks any stretch at once. The newline bytes are what Spark's text
writer ends a row with; with it, files get to any file system, and only once, when tasks are retried.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilstream.llm.tables import map_batches
from veilstream.llm.words import Words, text_slices
from veilstream.session import ship_package

BLOCK_IDS = 1 << 16  # a block ends with the document that reaches this many token ids
NO_ID = -(1 << 63)
CACHED_WORDS = 1_000_000  # about 30 bytes each
LINE_WORDS = 256
SEPARATOR = "\0"


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_ids(data: bytes, width: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on, without touching those before."""
    start, end = first * width // 8, ((first + count) * width + 7) // 8
    raw = np.append(np.frombuffer(data, np.uint8, end - start, start), np.zeros(8, np.uint8))
    from_each_byte = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    bits = np.arange(count, dtype=np.uint64) * np.uint64(width) + np.uint64(first * width % 8)
    return (from_each_byte[bits >> np.uint64(3)] >> (bits & np.uint64(7)) & np.uint64(2**width - 1)).astype("<u4")


def _block(doc_ids: list[int], ids: list[np.ndarray], width: int) -> bytes:
    flat = np.concatenate(ids)
    return b"".join([b"TKB1", struct.pack("<3Q", width, len(ids), len(flat)), np.array(doc_ids, "<i8").tobytes(),
                     np.array([len(i) for i in ids], "<u8").tobytes(), pack_ids(flat, width)])


class TokenFile:
    """Reads a token file's content: whole documents, or any stretch of its ids."""

    def __init__(self, content: bytes):
        self.content = content
        assert content[-5:] == b"TKI1\n", "not a token file"
        (blocks,) = struct.unpack("<Q", content[-13:-5])
        index = np.frombuffer(content, "<u8", 2 * blocks, len(content) - 13 - 16 * blocks)
        self.offsets, self.before = index[:blocks].tolist(), index[blocks:].tolist()

    def n_ids(self) -> int:
        """Number of ids in the file, known without unpacking any."""
        return self.before[-1] + self._header(-1)[2] if self.before else 0

    def _header(self, block: int) -> tuple[int, int, int, int]:
        at = self.offsets[block]
        width, docs, count = struct.unpack("<3Q", self.content[at + 4:at + 28])
        return width, docs, count, at + 28

    def documents(self):
        """Yield (document id, token ids) in the order of the file."""
        for block in range(len(self.offsets)):
            width, docs, count, at = self._header(block)
            names = np.frombuffer(self.content, "<i8", docs, at)
            lengths = np.frombuffer(self.content, "<u8", docs, at + 8 * docs).astype(np.int64)
            ids = unpack_ids(memoryview(self.content)[at + 16 * docs:], width, 0, count)
            for name, part in zip(names.tolist(), np.split(ids, np.cumsum(lengths)[:-1])):
                yield (None if name == NO_ID else name), part

    def ids(self, first: int, count: int) -> np.ndarray:
        """The file's ids ``first`` to ``first + count - 1``; only their bytes are unpacked."""
        out = []
        block = int(np.searchsorted(self.before, first, "right")) - 1
        while count > 0 and 0 <= block < len(self.offsets):
            width, docs, size, at = self._header(block)
            skip = first - self.before[block]
            part = unpack_ids(memoryview(self.content)[at + 16 * docs:], width, skip, min(count, size - skip))
            out.append(part)
            first, count, block = first + len(part), count - len(part), block + 1
        return np.concatenate(out) if out else np.zeros(0, np.uint32)


class WordEncoder:
    """Encodes texts by a tokenizer that never joins characters across white space.

    Words stay known once encoded, up to ``CACHED_WORDS`` of them. Texts are lower-cased before the
    tokenizer sees them, which is right for tokenizers that do so themselves.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = (self.tokenizer.get_vocab_size() - 1).bit_length()
        separator = self._ids(SEPARATOR)
        self.separator = int(separator[0]) if len(separator) == 1 else -1
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, ascending
        self.spans = np.zeros(0, np.int64)  # place of the first id, times 2**24, plus the number of ids
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and how many each word has.

        The tokenizer gets lines of many words with a separator between them, which costs it less
        than single words. Where words have the separator's id themselves, they go one by one.
        """
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first in range(0, len(words), LINE_WORDS):
            line = words[first:first + LINE_WORDS]
            found = self._ids(f" {SEPARATOR} ".join(line))
            between = found == self.separator
            if between.sum() == len(line) - 1:
                ids.append(found[~between])
                counts.append(np.diff(np.flatnonzero(between), prepend=-1, append=len(found)) - 1)
            else:
                single = [self._ids(word) for word in line]
                ids += single
                counts.append(np.array([len(i) for i in single]))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that are not known yet, in ascending order of their hashes."""
        ids, counts = self.encode_words(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        places = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, places, hashes)
        self.spans = np.insert(self.spans, places, self.used + np.cumsum(counts) - counts << 24 | counts)
        self.used += len(ids)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that are not known."""
        if not len(self.known):
            return np.arange(len(hashes))
        return np.flatnonzero(self.known.take(np.searchsorted(self.known, hashes), mode="clip") != hashes)

    def encode(self, texts: pa.Array):
        """Yield the token ids of each text."""
        for _, raw, offsets in text_slices(texts):
            words = Words(raw, offsets, cut_marks=True)
            which, hashes = pd.factorize(words.hash)  # by hashing, which is faster than np.unique's sorting
            where = np.empty(len(hashes), np.int64)
            where[which] = np.arange(len(which))
            order = np.argsort(hashes)
            keys = hashes[order]
            new = self._unknown(keys)
            if len(self.known) + len(new) > CACHED_WORDS:
                self._forget()
                new = self._unknown(keys)
            if len(new):
                self._learn(keys[new], words.texts(where[order[new]]).cast(pa.string()).to_pylist())
            spans = np.empty(len(hashes), np.int64)
            spans[order] = self.spans[np.searchsorted(self.known, keys)]
            spans = spans[which]
            first, count = spans >> 24, spans & (1 << 24) - 1
            ends = np.concatenate([[0], np.cumsum(count)])
            flat = self.ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
            yield from np.split(flat, ends[words.first[1:-1]])


@functools.cache
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write token files to ``out_dir``.

    Files and their rows are in ascending order of ids, nulls first; rows with equal ids follow
    their texts. A null or empty text is its end id alone. No rows make no ids. ``tokenizer_path``
    names a file of the tokenizers library, one that drops white space and lower-cases.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    ship_package(docs.sparkSession)
    name = os.path.basename(tokenizer_path)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches):
        encoder = _encoder(name)
        names, ids, size, at, total = [], [], 0, 0, 0
        offsets, before = [], []

        def finish():
            nonlocal names, ids, size, at, total
            data = _block(names, ids, encoder.width)
            offsets.append(at)
            before.append(total)
            at, total = at + len(data) + 1, total + size
            names, ids, size = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).fill_null(NO_ID).to_pylist(), encoder.encode(batch.column(1))):
                names.append(doc_id)
                ids.append(np.append(tokens, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield finish()
        if ids:
            yield finish()
        if offsets:
            index = np.array(offsets + before, "<u8").tobytes() + struct.pack("<Q", len(offsets)) + b"TKI1"
            yield pa.RecordBatch.from_arrays([pa.array([index], pa.binary())], ["block"])

    rows.mapInArrow(write, "block binary").select(F.col("block").cast("string")).write.text(out_dir)


def read_token_files(spark, out_dir: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in token files.

    ``start`` is the number of ids in all documents before it, ``ids_crc32`` the CRC-32 of its ids
    as little-endian 32-bit integers.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(out_dir)
             .filter("length > 0").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))

    def read(batch: pa.RecordBatch):
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            names, starts, sizes, sums, at = [], [], [], [], 0
            for doc_id, ids in TokenFile(content.as_py()).documents():
                names.append(doc_id)
                starts.append(at)
                sizes.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                at += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(names)), *[pa.array(c, pa.int64()) for c in (names, starts, sizes, sums)]],
                ["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    def count(batch: pa.RecordBatch):
        sizes = [TokenFile(content.as_py()).n_ids() for content in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["file", "n"])

    found = map_batches(files, read, "file string, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row per file: the ids in the files before it.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = map_batches(files, count, "file string, n long").select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (found.join(F.broadcast(totals), "file")
            .select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"))
