"""Encoding and decoding with a public SentencePiece model of byte-pair type.

A task encodes the distinct words of a batch together.  A suffix array over
their concatenated text gives the occurrences of every piece by binary search.
Laid out by position, they form a lattice of edges.  Relaxing it joins the two
neighbouring edges of a word whose joint edge scores best, until none is left,
which is what the model defines.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of text that are split into words at a time, and of distinct words that are indexed at a time.
CHUNK_CHARS, INDEX_CHARS = 1_000_000, 250_000
#: Words whose ids a task keeps.
KNOWN_WORDS = 250_000
#: Words over this length are relaxed one by one, with a heap.
LONG_WORD = 100

_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


def model_file(path: str | None = None) -> str:
    """``path``, or the default model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` codes that follow them, by prefix doubling."""
    rank, width = np.unique(codes, return_inverse=True)[1] + 1, 1
    while width < depth:
        following = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1] + 1
        width *= 2
    return np.argsort(rank, kind="stable")


class PieceModel:
    """Pieces, scores and byte pieces of a model."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                                or model.is_unused(i))]
        texts = [model.id_to_piece(i) for i in plain]
        self.longest = max(map(len, texts))
        self.ids = np.array(plain, np.int64)
        self.lengths = np.array([len(t) for t in texts])
        self.pieces = np.array(texts, f"<U{self.longest + 1}")
        self.after = np.array([t + chr(0x10FFFF) for t in texts], f"<U{self.longest + 1}")
        by_score = sorted(plain, key=lambda i: -model.get_score(i))
        self.order = np.zeros(size, np.int64)  # place of each piece, best score first; equal scores share it
        scores = np.array([model.get_score(i) for i in by_score])
        self.order[by_score] = np.cumsum(np.append(0, scores[1:] != scores[:-1]))
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.octets = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                       else p.replace(SPACE, " ").encode() for i, p in enumerate(map(model.id_to_piece, range(size)))]

        self.known: dict[str, int] = {}
        self.ids_of_known, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def lattice(self, codes: np.ndarray) -> np.ndarray:
        """Piece that starts at each position with each length, or -1."""
        depth = self.longest + 1
        order = suffix_array(codes, self.longest)
        padded = np.append(codes, np.zeros(depth, codes.dtype))
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[order]
        suffixes = np.ascontiguousarray(suffixes).view(f"<U{depth}").ravel()
        first, last = np.searchsorted(suffixes, self.pieces), np.searchsorted(suffixes, self.after)
        found = last - first
        at = order[np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())]
        edges = np.full((len(codes), depth), -1, np.int32)
        edges[at, np.repeat(self.lengths, found)] = np.repeat(self.ids, found)
        return edges

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on end, and how many each word has."""
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        edges = self.lattice(codes)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word, start = np.repeat(np.arange(len(words)), sizes), np.arange(len(codes))
        length = np.ones(len(codes), np.int64)
        done = []
        for i in np.flatnonzero(sizes > LONG_WORD):
            first = int(sizes[:i].sum())
            done.append(self._relax_long(edges, first, int(sizes[i])))
        short = sizes[word] <= LONG_WORD
        word, start, length = word[short], start[short], length[short]
        while len(word):
            joint = np.append(length[:-1] + length[1:], 0)
            joins = np.append(word[1:] == word[:-1], False) & (joint <= self.longest)
            piece = np.where(joins, edges[start, np.where(joins, joint, 0)], -1)
            place = np.where(piece >= 0, self.order[piece], len(self.order)) * len(word) + np.arange(len(word))
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(place, heads)
            active = best < len(self.order) * len(word)
            done.append((start[stays := np.repeat(~active, np.diff(np.append(heads, len(word))))], length[stays]))
            left = best[active] % len(word)
            length[left] += length[left + 1]
            stays[left + 1] = True
            word, start, length = word[~stays], start[~stays], length[~stays]
        start, length = (np.concatenate([d[i] for d in done]) for i in (0, 1))
        order = np.argsort(start)
        start, ids = start[order], edges[start[order], length[order]].astype(np.int64)
        unknown = np.flatnonzero(ids < 0)  # single characters without a piece: their bytes stand for them
        octets = [chr(codes[p]).encode("utf-8", "surrogatepass") for p in start[unknown]]
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = [len(o) for o in octets]
        flat = np.repeat(ids, counts)
        flat[flat < 0] = self.byte_ids[np.frombuffer(b"".join(octets), np.uint8)]
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(start, np.append(0, np.cumsum(sizes)))]
        return flat.astype(np.int32), np.diff(ends)

    def _relax_long(self, edges: np.ndarray, first: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the edges that are left of one long word."""
        length, before, after = [1] * size, list(range(-1, size - 1)), list(range(1, size + 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size and (joint := length[at] + length[after[at]]) <= self.longest:
                if (piece := edges[first + at, joint]) >= 0:
                    heapq.heappush(waiting, (int(self.order[piece]), at, joint))

        for at in range(size):
            offer(at)
        while waiting:
            _, at, joint = heapq.heappop(waiting)
            if length[at] and after[at] < size and length[at] + length[after[at]] == joint:
                gone = after[at]
                length[at], length[gone], after[at] = joint, 0, after[gone]
                if after[at] < size:
                    before[after[at]] = at
                offer(before[at])
                offer(at)
        kept = np.flatnonzero(length)
        return kept + first, np.array(length)[kept]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive texts in chunks: all ids, and where each text's begin, with the end."""
        for chunk in _chunks(texts, CHUNK_CHARS):
            words: list[str] = []
            ends = [0]
            for text in chunk:
                # Pieces never span the start of a space after another character, so words encode alone.
                if text:
                    spelled = SPACE + text.replace(" ", SPACE)
                    words += _WORDS.findall(spelled)
                ends.append(len(words))
            rows, known, starts = self._look_up(words)
            first = starts[rows]
            sizes = starts[rows + 1] - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            yield known[at], np.append(0, np.cumsum(sizes))[ends]

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each word, all rows' ids on end, and where each row's begin.

        The first ``KNOWN_WORDS`` words stay for later texts; others are encoded as they come.
        """
        rows = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        absent = list(map(words.__getitem__, missing.tolist()))
        new = {word: len(self.starts) - 1 + i for i, word in enumerate(dict.fromkeys(absent))}
        rows[missing] = np.fromiter(map(new.__getitem__, absent), np.int64, len(absent))
        parts = [self.encode_words(part) for part in _chunks(list(new), INDEX_CHARS)]
        ids = np.concatenate([self.ids_of_known, *(p[0] for p in parts)])
        starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate([self.starts[:0], *(p[1] for p in parts)])))
        if len(starts) <= KNOWN_WORDS:
            self.known.update(new)
            self.ids_of_known, self.starts = ids, starts
        return rows, ids, starts

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids; the space that encoding puts first goes."""
        return b"".join(map(self.octets.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _chunks(texts: list[str], chars: int) -> Iterator[list[str]]:
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that few texts are held as Python objects at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per process."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``piece_ids`` and their number ``n_pieces`` for every row of ``docs`` (``doc_id``, ``text``).

    A null or empty text has no pieces.  Null ids stay null, repeated rows each
    appear, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    path = model_file(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(path)
        for batch in _parts(batches):
            row = 0
            for ids, ends in pieces.encode([t or "" for t in batch.column(1).to_pylist()]):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(ends) - 1),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    pa.array(np.diff(ends))], names=["doc_id", "piece_ids", "n_pieces"])
                row += len(ends) - 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, piece_ids array<int>, n_pieces bigint")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``piece_ids``) with the ``text`` that the ids spell; null ids give a null text."""
    ship_package(encoded.sparkSession)
    path = model_file(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(path)
        for batch in _parts(batches):
            texts = [pieces.decode(ids.as_py()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(
        decode, "doc_id bigint, piece_ids array<int>, text string")
