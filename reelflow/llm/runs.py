"""Runs of rows with equal keys in sorted Arrow batches, and the links found within them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str],
                limit: int | None = None) -> Iterator[tuple[pa.Table, np.ndarray | None]]:
    """Complete runs of rows with equal integer ``keys``: rows, and where each run starts, with the end.

    Runs longer than ``limit`` come in parts, with None for the starts, so no
    run is ever held whole.
    """
    tail: pa.Table | None = None
    oversized = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if tail is None else pa.concat_tables([tail, rows]).combine_chunks()
        if not len(rows):
            continue
        columns = [rows.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        starts = np.concatenate([[0], changes, [len(rows)]])
        value = lambda at: tuple(int(c[at]) for c in columns)
        first = 0
        if oversized == value(0):
            yield rows.slice(0, int(starts[1])), None
            first = 1
        last = len(starts) - 2
        if last >= first and limit and starts[-1] - starts[last] > limit:
            oversized = value(starts[last])
            yield rows.slice(int(starts[last])), None
            tail = None
        else:
            tail = rows.slice(int(starts[last])) if last >= first else None
        yield from _within(rows, starts[first:last + 1], limit)
    if tail is not None:
        yield tail, np.array([0, len(tail)])


def _within(rows: pa.Table, starts: np.ndarray, limit: int | None) -> Iterator[tuple[pa.Table, np.ndarray | None]]:
    """Split complete runs into those up to ``limit`` and each longer one."""
    if len(starts) < 2:
        return
    cuts = [0, *(c for i in np.flatnonzero(np.diff(starts) > (limit or len(rows))) for c in (i, i + 1)), len(starts) - 1]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            part = rows.slice(int(starts[a]), int(starts[b] - starts[a]))
            long = limit and b == a + 1 and len(part) > limit
            yield part, None if long else starts[a:b + 1] - starts[a]


def block_pairs(rows: DataFrame, size: Column, spread_by: Column, block_rows: int) -> DataFrame:
    """Deal the rows of large groups into blocks, and each block to every pair of blocks it belongs to.

    ``size`` is the group's number of rows and ``spread_by`` a hash that deals
    them evenly.  Two rows of a group meet in the pair (``_i``, ``_j``) of
    their blocks, which has about twice ``block_rows`` rows; ``_block`` tells
    a row's own block, so that rows of one block are compared in (i, i) only.
    """
    blocks = F.ceil(size / F.lit(block_rows)).cast("int")
    return (rows.withColumn("_blocks", blocks)
            .withColumn("_block", F.pmod(spread_by, F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_i", F.least("_block", "_other")).withColumn("_j", F.greatest("_block", "_other"))
            .drop("_blocks", "_other"))


class Forest:
    """Sets of linked nodes 0 to n - 1, each known by its smallest node."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            if not len(a):
                return
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """A link from every node that isn't the smallest of its set to the one that is."""
        nodes = np.flatnonzero(self.root != np.arange(len(self.root)))
        return nodes, self.root[nodes]
