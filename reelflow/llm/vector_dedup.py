"""Near-duplicate vectors by sorted projection passes.

In each pass, the vectors of a label are sorted by the bits of random
projections around the label's mean, and those that agree on the leading bits
are compared with each other.  Links that hold are united over all passes.
Each component is then compared within itself, which counts every vector's
links exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.runs import Forest, block_pairs, sorted_runs
from reelflow.llm.vectors import is_usable, matrix, width_of
from reelflow.session import ship_package, shuffles_dropped, work_root

THRESHOLD = 0.93
#: The leading bits of a pass cut a label that is spread evenly into runs of at most this many vectors.
RUN_ROWS = 256
#: Share of pairs at the very threshold that all passes together may miss; closer pairs are missed far less.
MISS_RATE = 1e-6
#: Where a label would need more passes, it is cut by fewer bits, into longer runs.
MOST_PASSES = 96
#: Passes whose copies of the vectors are on disk at the same time.
PASSES_AT_ONCE = 8
BLOCK_ROWS = 2_048
COMPARED_AT_ONCE = 256


def _plan(rows: int, threshold: float, miss_rate: float, common: float) -> tuple[int, int]:
    """Passes for a label, and the leading bits that vectors must share to be compared in one."""
    apart = (threshold - common) / (1 - common) if common < threshold else -1.0
    for bits in range(ceil(log2(max(rows / RUN_ROWS, 1))), 0, -1):
        agree = (1 - acos(apart) / pi) ** bits
        if agree > 1e-9 and (passes := ceil(log(miss_rate) / log(1 - agree))) <= MOST_PASSES:
            return passes, bits
    return 1, 0


def passes_needed(rows: int, threshold: float = THRESHOLD, miss_rate: float = MISS_RATE, common: float = 0.0) -> int:
    """Passes after which a pair at the threshold has stood in one run with the wanted certainty.

    ``common`` is the squared length of the label's mean; without that shared
    part, a pair at the threshold lies further apart.  Pairs in a group that
    lies nearer to the mean than the label's other vectors are missed more
    often.  One pass is enough where a run holds all ``rows``.
    """
    return _plan(rows, threshold, miss_rate, common)[0]


def _label_means(vectors: DataFrame, width: int) -> DataFrame:
    """``label``, ``rows`` and ``mean`` of every label in ``vectors``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            units, labels = matrix(batch.column(1), width), batch.column(0).to_numpy()
            for label in np.unique(labels):
                own = units[labels == label]
                sums[int(label)] = sums.get(int(label), 0) + np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(map(list, sums.values()), pa.list_(pa.float64()))],
                                         names=["label", "total"])

    zeros = F.array_repeat(F.lit(0.0), width + 1)
    return (vectors.select("label", "unit").mapInArrow(add, "label bigint, total array<double>")
            .groupBy("label").agg(F.collect_list("total").alias("totals"))
            .select("label", F.aggregate("totals", zeros, lambda x, y: F.zip_with(x, y, lambda a, b: a + b)).alias("total"))
            .select("label", F.element_at("total", -1).cast("bigint").alias("rows"),
                    F.transform(F.slice("total", 1, width), lambda x: x / F.element_at("total", -1)).alias("mean")))


def _with_runs(vectors: DataFrame, width: int, threshold: float, seed: int) -> DataFrame:
    """``id``, ``label``, ``unit`` and ``runs``: for each pass, the leading bits of the vector as a number.

    The vectors are packed into bytes, which are much faster to copy and sort than arrays.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, means = matrix(batch.column(2), width), matrix(batch.column(4), width)
            sizes = np.column_stack([batch.column(3).to_numpy(), np.einsum("ij,ij->i", means, means)])
            plans, of = np.unique(sizes, axis=0, return_inverse=True)
            passes, bits = np.array([_plan(int(n), threshold, MISS_RATE, c) for n, c in plans], int).reshape(-1, 2)[of].T
            runs = np.zeros((len(units), passes.max(initial=0)), np.int64)
            for number in range(runs.shape[1] if bits.any() else 0):
                planes = np.random.default_rng([seed, number]).standard_normal((width, bits.max()))
                sides = (units - means) @ planes > 0
                runs[:, number] = (sides & (np.arange(bits.max()) < bits[:, None])) @ (1 << np.arange(bits.max()))
            due = np.arange(runs.shape[1]) < passes[:, None]
            ends = np.concatenate([[0], np.cumsum(passes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([unit.tobytes() for unit in units], pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(runs[due]))],
                names=["id", "label", "unit", "runs"])

    return (vectors.join(_label_means(vectors, width).checkpoint(), "label").select("id", "label", "unit", "rows", "mean")
            .mapInArrow(hashed, "id bigint, label bigint, unit binary, runs array<bigint>"))


def _links_in_runs(vectors: DataFrame, width: int, threshold: float, first: int) -> DataFrame:
    """Links that connect the vectors within ``threshold`` in each run of the passes from number ``first`` on."""
    run = ["label", "pass", "run"]
    keys = [*run, "_i", "_j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in sorted_runs(batches, keys):
            ids = rows.column("id").to_numpy()
            units = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(len(ids), width)
            distinct, node = np.unique(ids, return_inverse=True)
            forest = Forest(len(distinct))
            for start, end in zip(starts[:-1], starts[1:]):
                for at in range(start, end, COMPARED_AT_ONCE):
                    a, b = np.nonzero(units[at:min(at + COMPARED_AT_ONCE, end)] @ units[at:end].T >= threshold)
                    forest.link(node[a + at], node[b + at])
            a, b = forest.links()
            yield pa.RecordBatch.from_arrays([pa.array(distinct[a]), pa.array(distinct[b])], names=["a", "b"])

    due = F.slice("runs", first + 1, PASSES_AT_ONCE)
    long = (vectors.select("label", F.posexplode(due).alias("pass", "run")).groupBy(*run).agg(F.count("run").alias("_size"))
            .filter(F.col("_size") > BLOCK_ROWS))
    placed = vectors.select("id", "label", "unit", F.posexplode(due).alias("pass", "run")).join(F.broadcast(long), run, "left")
    return (block_pairs(placed, F.coalesce("_size", F.lit(1)), F.xxhash64("id"), BLOCK_ROWS).drop("_size", "_block")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint"))


def _links_in_components(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """For each vector, how many rows the other vectors of its component hold that are within ``threshold``."""
    sizes = members.groupBy("component").agg(F.count("id").alias("_size"))
    blocks = block_pairs(members.join(sizes, "component"), F.col("_size"), F.xxhash64("id"), BLOCK_ROWS)
    keys = ["component", "_i", "_j"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in sorted_runs(batches, keys):
            ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
            units, block = matrix(rows.column("unit"), width), rows.column("_block").to_numpy()
            mixed = rows.column("_i").to_numpy() != rows.column("_j").to_numpy()
            linked = np.zeros(len(ids), np.int64)
            for a, b in zip(starts[:-1], starts[1:]):
                near = units[a:b] @ units[a:b].T >= threshold
                np.fill_diagonal(near, False)
                if mixed[a]:
                    near &= block[a:b, None] != block[a:b]
                linked[a:b] = near @ copies[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked)], names=["id", "linked"])

    return (blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(count, "id bigint, linked bigint")
            .groupBy("id").agg(F.sum("linked").alias("linked")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, seed: int = 7) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``, ``label``) of equal label with a cosine of at least ``threshold``.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable, itself included) and
    ``kept`` (it is that smallest).  Vectors that are null, zero or hold null
    or non-finite components, and rows with a null label or id, link with
    nothing; a null id stays null, and is kept.  Equal vectors are compared as
    one.  Shorter vectors count as ending in zeros.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    work_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"),
                          F.col("label").cast("bigint"))
    largest = F.aggregate("v", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x)))
    comparable = (F.coalesce(is_usable(F.col("v")) & (largest > 0), F.lit(False))
                  & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    usable = rows.filter(comparable)
    scaled = F.transform("v", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    # 128 hashed bits stand for the vector, so that copies meet without comparing arrays.
    keyed = usable.select("vec_id", "label", "v", F.xxhash64("label", "v").alias("k1"), F.xxhash64("v", "label").alias("k2"))
    distinct = (keyed.groupBy("k1", "k2")
                .agg(F.min("vec_id").alias("id"), F.count("vec_id").alias("copies"), F.first("label").alias("label"),
                     F.first("v").alias("v"))
                .withColumn("largest", largest).withColumn("scaled", scaled).withColumn("norm", norm)
                .select("k1", "k2", "id", "copies", "label", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"))
                .checkpoint())
    width = width_of(distinct, "unit")
    sorted_by = _with_runs(distinct, width, threshold, seed).checkpoint()
    passes = sorted_by.agg(F.max(F.size("runs"))).first()[0] or 1
    with shuffles_dropped(vectors.sparkSession):
        links = reduce(DataFrame.union, [_links_in_runs(sorted_by, width, threshold, first).checkpoint()
                                         for first in range(0, passes, PASSES_AT_ONCE)])
    groups = connected_components(links)
    members = distinct.join(groups, distinct.id == groups.node).select("id", "copies", "unit", "component")
    counted = _links_in_components(members, width, threshold)
    found = (distinct.join(groups, distinct.id == groups.node, "left").join(counted, "id", "left")
             .select("k1", "k2", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")))
    linked = keyed.select("vec_id", "k1", "k2").join(found, ["k1", "k2"]).select("vec_id", "links", "component")
    others = rows.filter(~comparable).select("vec_id", F.lit(0).cast("bigint"), F.col("vec_id"))
    return linked.union(others).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"))
