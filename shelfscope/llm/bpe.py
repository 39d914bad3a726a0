"""Byte-level BPE encoding by prefixes, and decoding.

For every prefix of a piece of text exactly one token can be the last one of
its encoding: the token before it must be the last one of the remaining prefix,
and merging must not join the two or any of their parts. ``Prefixes`` stores
that token for each prefix. Appending bytes only adds entries, and after an
edit only entries near it are computed again. The cost grows with the length of
a piece, never with its square.

A vocabulary is a rank file: one base64 token and its rank per line. Text is
first cut by the vocabulary's split pattern; pieces repeat, so each worker keeps
a bounded table of pieces it has encoded. Null texts count as empty; any text
decodes to its own UTF-8 bytes. All columns of the input are kept.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 300_000
LONGEST_KNOWN = 64
KNOWN_PAIRS = 1_000_000
NEVER = 1 << 62


class _Pairs(dict):
    """Whether two tokens may stand side by side, for pairs met so far. In place of the
    first token, -1 stands for the start of a piece."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        a, b = pair
        self[pair] = fits = self.vocabulary.edges(b) is not None and (a < 0 or self.vocabulary.side_by_side(a, b))
        return fits


class Vocabulary:
    """Tokens by rank, how each is merged, and which may stand side by side."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._edges: dict[int, tuple[list[int], list[int]] | None] = {}
        self.pairs = _Pairs(self)

    def _halves(self, rank: int) -> list[int]:
        """The parts that are left just before a token's own merge."""
        parts = [bytes([b]) for b in self.tokens[rank]]
        while True:
            joins = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(joins, default=NEVER)
            if best >= rank:
                return [self.ranks[p] for p in parts]
            at = joins.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def edges(self, rank: int) -> tuple[list[int], list[int]] | None:
        """The tokens that stood at the left and at the right edge of a token
        while it was merged, first to last; None if merging never makes it."""
        if rank not in self._edges:
            if len(self.tokens[rank]) == 1:
                found = [rank], [rank]
            else:
                halves = self._halves(rank)
                ends = [self.edges(h) for h in halves]
                found = None
                if len(halves) == 2 and all(ends):
                    found = ends[0][0] + [rank], ends[1][1] + [rank]
            self._edges[rank] = found
        return self._edges[rank]

    def side_by_side(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` gives just these tokens.

        Walks through time: at each moment one token touches the border from
        either side, and a merge across it must not come before the next merge
        on its own side. Of equal merges the left one comes first."""
        left, right, i, j = self.edges(a)[1], self.edges(b)[0], 0, 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else NEVER
            next_right = right[j + 1] if j + 1 < len(right) else NEVER
            across = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], NEVER)
            if across < next_left and (across <= next_right and across != NEVER):
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of a piece; one that is a token itself stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else Prefixes(self, piece).tokens()


class Prefixes:
    """A piece of text with the last token of every prefix."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def _extend(self, to: int) -> None:
        """Find the last tokens of all prefixes up to length ``to``. There is only one that
        fits, so the shortest candidates may come first."""
        piece, last, rank, fits = self.piece, self.last, self.vocabulary.ranks.get, self.vocabulary.pairs
        for end in range(len(last), to + 1):
            start = end - 1
            while (token := rank(piece[start:end])) is None or not fits[last[start], token]:
                start -= 1
                if start < 0:
                    raise ValueError("the vocabulary lacks single bytes")
            last.append(token)

    def append(self, more: bytes) -> None:
        self.piece += more
        self._extend(len(self.piece))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``. Once as
        many entries in a row as the longest token has bytes are as before, so
        are all that follow."""
        kept = self.last[end + 1:]
        self.piece = self.piece[:start] + new + self.piece[end:]
        del self.last[start + 1:]
        after, same = start + len(new), 0
        for at in range(start + 1, len(self.piece) + 1):
            self._extend(at)
            if at > after:
                same = same + 1 if self.last[at] == kept[at - after - 1] else 0
                if same >= self.vocabulary.longest:
                    self.last += kept[at - after:]
                    break

    def tokens(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


class _Pieces(dict):
    """Encoded pieces; a missing one is encoded, and a full table starts afresh."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.vocabulary.encode_piece(piece.encode()))
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _pieces(rank_file: bytes) -> _Pieces:
    """One table per worker process and vocabulary."""
    return _Pieces(Vocabulary(rank_file))


def encode(texts: DataFrame, rank_file: bytes, pattern: str = SPLIT, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as the array column ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = _pieces(rank_file).__getitem__, regex.compile(pattern).findall
        for batch in batches:
            flat, ends = array("i"), [0]
            for value in batch.column(names.index(text)):
                flat.extend(chain.from_iterable(map(known, split(value.as_py() or ""))))
                ends.append(len(flat))
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*names, ids])

    names = texts.columns
    return texts.mapInArrow(run, StructType([*texts.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, rank_file: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for as the binary column ``out``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _pieces(rank_file).vocabulary.tokens.__getitem__
        for batch in batches:
            rows = (b"".join(map(token, row.values.to_numpy().tolist())) for row in batch.column(names.index(ids)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, pa.binary())], names=[*names, out])

    names = encoded.columns
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(out, BinaryType())]))


def round_trip(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the decoded text."""
    both = decode(encode(documents.select("doc_id", "text"), rank_file).drop("text"), rank_file)
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
