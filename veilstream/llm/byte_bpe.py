"""Byte-level BPE by a finite-state transducer, and streaming decoding.

BPE merges neighbouring tokens by rank. A sequence of tokens is what BPE makes of its bytes exactly
if each two neighbours are what BPE makes of their joined bytes. That turns the merges into an
automaton that reads a piece byte by byte. Its state is the longest beginning of a token with which the
bytes read so far end, and tells all tokens that may end there. Exactly one of them fits the last token
of the bytes before it. So tokens are read off from the end of a piece or, in long ones, after a fixed
lookahead, as far as all ways to go on agree.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from veilstream.llm.tables import map_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_MOVES = 400_000  # moves between states that one worker keeps
MAX_PAIRS = 400_000  # pairs of tokens of which one worker remembers whether they fit
SHORT = 64  # bytes of a piece up to which only the ends of tokens that may be its last ones are looked at
LOOKAHEAD = 4096  # bytes of a piece after which its final tokens are emitted
CHUNK = 4096  # tokens decoded at once
NEVER = 1 << 60  # the rank of two parts that don't merge
MAX_PIECES = 200_000  # pieces whose tokens one worker remembers; the ones unused for longest are forgotten


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: per line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Tokens of pieces of text, by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        # Beginnings of tokens, numbered by length; 0 is the empty one. ``moves``: beginning and byte -> the
        # longest beginning after it, at first only longer ones.
        self.moves: dict[int, int] = {}
        self.shorter = [0]  # the next shorter beginning with which one ends
        self.depth = [0]
        self.ends: list[tuple[tuple[int, int], ...]] = [()]  # tokens with which a beginning ends, and their lengths
        level = [(0, sorted(ranks))]
        for at in range(max(map(len, ranks), default=0)):
            longer = []
            for node, tokens in level:
                for byte, same in groupby(tokens, lambda token: token[at]):
                    same, new = list(same), len(self.depth)
                    self.shorter.append(self._move(self.shorter[node], byte) if node else 0)
                    self.depth.append(at + 1)
                    own = ((ranks[same[0]], at + 1),) if len(same[0]) == at + 1 else ()
                    self.ends.append(own + self.ends[self.shorter[new]])
                    longer.append((node << 8 | byte, new, same[len(own):]))
            self.moves.update((step, new) for step, new, _ in longer)
            level = [(new, tokens) for _, new, tokens in longer if tokens]
        self.edges: dict[int, tuple | None] = {}
        self.fits: dict[int, bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """What stands at the left and the right end of a token while it is merged, each with the
        rank of the merge that ends it. None if merging the token's bytes doesn't give the token."""
        if token not in self.edges:
            whole = self.bytes_of[token]
            left, right = [], []
            parts = [whole[i:i + 1] for i in range(len(whole))]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                if i == 0:
                    left.append((parts[0], rank))
                if i == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            ends = ([*left, (whole, NEVER)], [*right, (whole, NEVER)])
            self.edges[token] = ends if len(parts) == 1 else None
        return self.edges[token]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two.

        Merges happen in the order of their ranks. The border falls if two parts that stand beside
        it at the same time have a merge of their own that comes before the ones that end them.
        """
        edges = self.edges
        after = edges[right] if right in edges else self._edges(right)
        if left < 0 or after is None:
            return after is not None
        ranks = self.ranks
        for a, a_ends in edges[left][1]:
            for b, b_ends in after[0]:
                rank = ranks.get(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _move(self, node: int, byte: int) -> int:
        """The longest beginning of a token with which ``node`` and ``byte`` end."""
        while node and node << 8 | byte not in self.moves:
            node = self.shorter[node]
        return self.moves.get(node << 8 | byte, 0)

    def _last(self, end: int, path: list[int], last: list[int]) -> int:
        """The last token, plus 1, of the first ``end`` bytes. ``last`` keeps what is known, else -1."""
        fits = self.fits
        for token, length in self.ends[path[end]]:
            before = last[end - length]
            if before < 0:
                before = self._last(end - length, path, last)
            pair = before << 24 | token
            fit = fits.get(pair)
            if fit is None:
                if len(fits) >= MAX_PAIRS:
                    fits.clear()
                fit = fits[pair] = self._fit(before - 1, token)
            if fit:
                last[end] = token + 1
                return token + 1
        raise ValueError("the vocabulary lacks a byte")

    def _cut(self, end: int, path: list[int], last: list[int]) -> list[int]:
        """Tokens of the first ``end`` bytes of a path of states."""
        out = []
        while end > 0:
            token = last[end]
            out.append((self._last(end, path, last) if token < 0 else token) - 1)
            end -= len(self.bytes_of[out[-1]])
        return out[::-1]

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        """Tokens of one piece. A piece that is a token is that token, whatever its merges give."""
        if data in self.ranks:
            return (self.ranks[data],)
        out: list[int] = []
        node, moves, path, last = 0, self.moves, [0], [0]
        for start in range(0, len(data), LOOKAHEAD):
            for byte in data[start:start + LOOKAHEAD]:
                step = node << 8 | byte
                node = moves.get(step)
                if node is None:
                    node = self._move(step >> 8, byte)
                    if len(moves) < MAX_MOVES:
                        moves[step] = node
                path.append(node)
            known = len(last)
            last += [-1] * (len(path) - known)
            if len(data) > SHORT:
                for end in range(known, len(path)):
                    self._last(end, path, last)
            if start + LOOKAHEAD < len(data):
                cuts, begun = [self._cut(len(path) - 1, path, last)], node
                while begun:
                    cuts.append(self._cut(len(path) - 1 - self.depth[begun], path, last))
                    begun = self.shorter[begun]
                final = os.path.commonprefix(cuts)
                out += final
                done = sum(len(self.bytes_of[token]) for token in final)
                del path[:done], last[:done]
        return (*out, *self._cut(len(path) - 1, path, last))

    def encode(self, text: str, pattern: regex.Pattern) -> list[int]:
        out: list[int] = []
        pieces = self.pieces
        for piece in pattern.findall(text):
            tokens = pieces.get(piece)
            if tokens is None:
                tokens = self.older.get(piece) or self.encode_piece(piece.encode())
                if len(piece) < 64:
                    if len(pieces) >= MAX_PIECES // 2:
                        self.older, self.pieces = pieces, {}
                        pieces = self.pieces
                    pieces[piece] = tokens
            out += tokens
        return out


def decode_stream(chunks: Iterable[list[int]], bytes_of: dict[int, bytes]) -> Iterator[str]:
    """Yield the text of each chunk of one or more tokens as soon as its characters are complete.

    A character that a chunk's end cuts waits in the decoder's state for its remaining bytes.
    Bytes that are no UTF-8 come out as U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for tokens in chunks:
        yield decoder.decode(b"".join([bytes_of[t] for t in tokens]))
    yield decoder.decode(b"", True)


def _shared_file(df: DataFrame, path: str) -> str:
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


@functools.cache
def _transducer(name: str) -> Transducer:
    return Transducer(read_ranks(SparkFiles.get(name)))


@functools.cache
def _vocabulary(name: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(SparkFiles.get(name)).items()}


def encode_texts(df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, text_column: str = "text",
                 ids_column: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as ``array<int>``.

    Each match of ``pattern`` is encoded by itself; special tokens are ordinary text. A null or
    empty text has no ids. Rows and all other columns stay as they are; a column named as the new
    one is replaced.
    """
    name = _shared_file(df, ranks_path)
    kept = df.drop(ids_column)
    names, at = [*kept.columns, ids_column], kept.columns.index(text_column)

    def encode(batch: pa.RecordBatch):
        transducer, split = _transducer(name), regex.compile(pattern)
        ids, offsets = [np.zeros(0, np.int32)], [0]
        for text in batch.column(at):
            ids.append(np.array(transducer.encode(text.as_py() or "", split), np.int32))
            offsets.append(offsets[-1] + len(ids[-1]))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return map_batches(kept, encode, f"{schema}, `{ids_column}` array<int>")


def decode_texts(df: DataFrame, ranks_path: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of every row's token ids; null ids give an empty text."""
    name = _shared_file(df, ranks_path)
    kept = df.drop(text_column)
    names, at = [*kept.columns, text_column], kept.columns.index(ids_column)

    def decode(batch: pa.RecordBatch):
        bytes_of = _vocabulary(name)
        texts = []
        for ids in batch.column(at):
            tokens = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
            chunks = (tokens[i:i + CHUNK].tolist() for i in range(0, len(tokens), CHUNK))
            texts.append("".join(decode_stream(chunks, bytes_of)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return map_batches(kept, decode, f"{schema}, `{text_column}` string")
