"""Packed token-id matrices: fixed-length training rows in binary form.

Each task tokenizes and packs its own documents, so no token crosses the
network.  Memory is bounded by a window of ``WINDOW_TOKENS`` tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelflow.llm.byte_pairs import rank_file, token_ids
from reelflow.session import ship_package

ROW_LENGTH = 2048
#: Fills the end of a row; the first id after the rank file's.
PAD_ID = 50_256
WINDOW_TOKENS = 4_000_000

SCHEMA = ("row_id bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, "
          "doc_ids array<bigint>, token_starts array<bigint>")


class RoomTree:
    """Rows by free room, in a segment tree over room sizes whose nodes count the rows below them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least ``length``, and that room."""
        node = self.leaves + length
        if not self.counts[node]:
            while node and (node & 1 or not self.counts[node + 1]):  # up to the first full subtree on the right
                node >>= 1
            if not node:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each row, in the order they stand there."""
    tree, rows = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[i])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append(i)
        if room > lengths[i]:
            tree.put(room - lengths[i], row)
    return rows


def token_rows(docs: DataFrame, row_length: int = ROW_LENGTH, pad_id: int = PAD_ID,
               ranks: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into rows of ``row_length`` ids.

    ``input_ids`` and ``position_ids`` are little-endian 32-bit integers, so
    the rows of a partition form a matrix as they stand.  Segment ``k`` of a
    row lies between ``cu_seqlens[k]`` and ``cu_seqlens[k + 1]``; its positions
    start at 0, and its tokens are those of document ``doc_ids[k]`` from
    ``token_starts[k]`` on.  Padding follows the last segment at positions 0.
    Longer documents are split without loss.  A null or empty text has no
    tokens and appears nowhere.  Repeated rows are packed each; a null
    ``doc_id`` stays null.  Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    path = rank_file(ranks)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_row
            packed = best_fit_decreasing([len(p[2]) for p in pieces], row_length)
            for first in range(0, len(packed), 1000):
                rows = [[pieces[i] for i in row] for row in packed[first:first + 1000]]
                ids = np.full((len(rows), row_length), pad_id, "<i4")
                positions = np.zeros((len(rows), row_length), "<i4")
                ends = []
                for r, row in enumerate(rows):
                    at = 0
                    ends.append([0])
                    for _, _, tokens in row:
                        ids[r, at:at + len(tokens)] = tokens
                        positions[r, at:at + len(tokens)] = np.arange(len(tokens))
                        at += len(tokens)
                        ends[-1].append(at)
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(next_row, next_row + len(rows)), pa.int64()),
                    pa.array([row.tobytes() for row in ids], pa.binary()),
                    pa.array([row.tobytes() for row in positions], pa.binary()),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.array([[p[0] for p in row] for row in rows], pa.list_(pa.int64())),
                    pa.array([[p[1] for p in row] for row in rows], pa.list_(pa.int64())),
                ], names=["row_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "token_starts"])
                next_row += len(rows)
            pieces.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array(token_ids(path, text.as_py()), np.int32)
                pieces += [(doc_id, at, tokens[at:at + row_length]) for at in range(0, len(tokens), row_length)]
                held += len(tokens)
                if held >= WINDOW_TOKENS:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.select("doc_id", "text").mapInArrow(pack_task, SCHEMA)

