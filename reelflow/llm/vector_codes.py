"""Compression of vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors in rounds.  Everything is counted in
whole numbers, so results don't depend on how Spark deals the rows.  The
nearest entry is found with a geometric near-neighbour access tree (GNAT): a
few split points divide the entries, and the ranges of distances between them
tell which groups of entries can't hold the nearest one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.vectors import matrix
from reelflow.session import ship_package, work_root

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
SPLITS = 4
#: Distances are square roots in double precision; ranges are widened by this share, far more than they can err.
SLACK = 1e-9


@dataclass(frozen=True)
class Tree:
    """Split points, the ranges of their distances to each group of entries, and the groups' own trees.

    ``points`` are numbers of entries.  Group k holds split point k and the
    entries nearest to it; ``low[i, k]`` and ``high[i, k]`` enclose the
    distances from split point i to all of group k.
    """

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    groups: tuple[Tree | None, ...]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def grow(entries: np.ndarray, members: np.ndarray | None = None, splits: int = SPLITS) -> Tree | None:
    """The tree over the rows ``members`` (all, if None) of ``entries``; None for no rows.

    The first split point is the first member; each further one lies farthest from those before.
    """
    members = np.arange(len(entries)) if members is None else members
    if not len(members):
        return None
    apart = squared_distances(entries[members], entries[members])
    chosen = [0]
    while len(chosen) < min(splits, len(members)):
        nearest = apart[:, chosen].min(axis=1)
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
    owner = apart[:, chosen].argmin(axis=1)
    owner[chosen] = np.arange(len(chosen))
    distances = np.sqrt(apart[chosen].astype(float))
    low = np.stack([distances[:, owner == k].min(axis=1) for k in range(len(chosen))], axis=1)
    high = np.stack([distances[:, owner == k].max(axis=1) for k in range(len(chosen))], axis=1)
    rest = ~np.isin(np.arange(len(members)), chosen)
    groups = tuple(grow(entries, members[rest & (owner == k)], splits) for k in range(len(chosen)))
    return Tree(members[chosen], low, high, groups)


def nearest_entries(tree: Tree, entries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``rows`` the number of its nearest entry, ties to the lower one, and the squared distance.

    A group is left out only if it lies strictly farther away than the nearest
    entry so far, so equally near entries are always compared.
    """
    best = np.full(len(rows), -1)
    distance = np.full(len(rows), np.iinfo(np.int64).max)

    def visit(node: Tree, at: np.ndarray) -> None:
        alive = np.ones((len(at), len(node.points)), bool)
        for i, point in enumerate(node.points):
            near = np.flatnonzero(alive[:, i])
            found = ((rows[at[near]] - entries[point]) ** 2).sum(axis=1)
            where = at[near]
            better = (found < distance[where]) | (found == distance[where]) & (point < best[where])
            best[where[better]], distance[where[better]] = point, found[better]
            away, reach = np.sqrt(found.astype(float)), np.sqrt(distance[where].astype(float))
            slack = SLACK * (away + reach + node.high[i].max() + 1)
            out = ((away - reach - slack)[:, None] > node.high[i]) | ((away + reach + slack)[:, None] < node.low[i])
            alive[near] &= ~out
        for k, group in enumerate(node.groups):
            if group and alive[:, k].any():
                visit(group, at[alive[:, k]])

    visit(tree, np.arange(len(rows)))
    return best, distance


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are whole-number vectors; each part has a tree over its entries."""

    entries: np.ndarray

    def assign(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the nearest entries (a column per part), and the squared distances summed over all parts."""
        parts, _, width = self.entries.shape
        numbers, errors = np.zeros((len(rows), parts), np.int64), np.zeros(len(rows), np.int64)
        for part, entries in enumerate(self.entries):
            numbers[:, part], distance = nearest_entries(grow(entries), entries, rows[:, part * width:(part + 1) * width])
            errors += distance
        return numbers, errors

    def moved(self, counts: dict[tuple[int, int], tuple[int, list[int]]]) -> Codebooks:
        """Entries replaced by the mean, rounded down, of the ``counts`` and sums of what they stand for."""
        entries = self.entries.copy()
        for (part, number), (count, sums) in counts.items():
            entries[part, number] = [total // count for total in sums]
        return Codebooks(entries)

    def sha256(self) -> str:
        """Fingerprint of all components in order."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists hold usable vectors, and floor(``scale`` * x) of these, as rows of ``width`` numbers."""
    x = matrix(column, width).astype(float)
    usable = np.isfinite(x).all(axis=1)
    return usable, np.floor(x[usable] * scale).astype(np.int64)


def _fit(vectors: DataFrame, width: int, parts: int, entries: int, rounds: int, scale: int) -> Codebooks | None:
    """Codebooks fitted to ``vectors`` (``vec_id``, ``embedding``); None if no row has an id and a usable vector."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(whole_numbers(batch.column(1), width, scale)[0]))

    first = (vectors.filter("vec_id IS NOT NULL").mapInArrow(usable, vectors.schema)
             .orderBy("vec_id", "embedding").limit(entries).toArrow())
    if not len(first):
        return None
    start = whole_numbers(first.column(1), width, scale)[1]
    books = Codebooks(np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1)))

    def sums(books: Codebooks) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.zeros(books.entries.shape[:2], np.int64)
            total = np.zeros(books.entries.shape, np.int64)
            for batch in batches:
                rows = whole_numbers(batch.column(1), width, scale)[1]
                numbers, _ = books.assign(rows)
                for part in range(parts):
                    count[part] += np.bincount(numbers[:, part], minlength=count.shape[1])
                    np.add.at(total[part], numbers[:, part], rows.reshape(len(rows), parts, -1)[:, part])
            part, number = np.nonzero(count)
            yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "number": number.astype(np.int32),
                                              "n": count[part, number], "sums": list(total[part, number])})

        each = vectors.mapInArrow(add_up, "part int, number int, n bigint, sums array<bigint>")
        spread = each.select("part", "number", "n", F.posexplode("sums").alias("at", "x"))
        return (spread.groupBy("part", "number", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
                .groupBy("part", "number").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "x"))).alias("sums")))

    for _ in range(rounds):
        books = books.moved({(r.part, r.number): (r.n, [s.x for s in r.sums]) for r in sums(books).collect()})
    return books


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                   scale: int = SCALE) -> DataFrame:
    """Code of every usable vector in ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``, ``code`` (for each part the number of its nearest
    entry as two hex digits), ``error`` (squared distances summed over the
    parts), ``label_error`` (``error`` summed over the rows of equal label,
    null being one of them) and ``codebooks_sha256``.

    Components become floor(``scale`` * x) and must then stay below 2^28.  A
    vector is cut into ``parts`` equal parts; shorter vectors, and widths that
    ``parts`` doesn't divide, count as ending in zeros.  Codebooks start as
    the vectors of the smallest ids, ties by the vectors themselves.  In each
    round every entry moves to the mean, rounded down, of the parts that are
    nearest to it; an entry that none is nearest to stays.

    Vectors that are null or hold null or non-finite components are left out.
    Rows with a null id are coded, but don't start a codebook; if no row has
    an id, the result is empty.  Repeated rows each count and appear.  Other
    columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256, so that two hex digits name one")
    ship_package(vectors.sparkSession)
    work_root(vectors.sparkSession)
    given = vectors.filter("embedding IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>"), "label")
    longest = given.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = parts * max(1, -(-longest // parts))
    books = _fit(given.select("vec_id", "embedding"), width, parts, entries, rounds, scale)
    label_type = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id bigint, label {label_type}, code string, error bigint"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if books else ():
            usable, rows = whole_numbers(batch.column(1), width, scale)
            numbers, errors = books.assign(rows)
            kept = batch.filter(pa.array(usable))
            codes = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(2), pa.array(codes, pa.string()), pa.array(errors)],
                                             names=["vec_id", "label", "code", "error"])

    coded = given.withColumn("vec_id", F.col("vec_id").cast("bigint")).mapInArrow(encode, schema).checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).alias("codebooks_sha256")))
