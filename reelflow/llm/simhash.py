"""SimHash near-duplicates of texts, found by a generalised pigeonhole search.

A fingerprint has 64 bits.  To find all pairs within ``max_distance`` bits,
the bits are dealt into partitions with a threshold each.  If thresholds sum
up to ``max_distance`` - partitions + 1, any such pair is within the threshold
in at least one partition, so it meets under that partition's key or one of
the keys at most that many bits away, and is then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.runs import Forest, block_pairs, sorted_runs
from reelflow.session import ship_package, work_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PARTITIONS = 3
#: Largest number of rows under one key that a task compares at once; larger groups are split into blocks.
BLOCK_ROWS = 4096
#: Work for one key relative to one comparison of two fingerprints.
KEY_COST = 50

_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_LINKS = "a bigint, b bigint, part int, key bigint, fingerprint bigint, doc_id bigint, own boolean"


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is the majority over the XXH64 (seed 42) of all word shingles.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words has one shingle, the whole; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        octets = hashes[at:at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(_BITS[2 * counts > len(hashes)].sum())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row of ``docs`` (``doc_id``, ``text``)."""
    ship_package(docs.sparkSession)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hash_texts, "doc_id bigint, fingerprint bigint")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set."""
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((64, 64)), 0
        for batch in batches:
            prints = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(prints, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(4097), pa.int32()), pa.array(np.append(both.ravel(), rows).astype(np.int64))],
            names=["cell", "n"])

    cells = distinct.select("fingerprint").mapInArrow(count_pairs, "cell int, n bigint").groupBy("cell").agg(F.sum("n"))
    sums = np.zeros(4097)
    for cell, n in cells.collect():
        sums[cell] = n
    return int(sums[-1]), sums[:-1].reshape(64, 64)


def plan_partitions(rows: int, both: np.ndarray, partitions: int = PARTITIONS,
                    max_distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Bits and threshold of each partition that is searched.

    Correlated bits go together, which leaves the others more selective.  The
    thresholds minimise the estimated work: keys to write, and candidate pairs
    if bits differ independently at their measured rates.
    """
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(64)), []
    for left in range(partitions, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) // left or (left == 1 and free):
            nearest = max(free, key=lambda bit: (correlation[bit, group].mean(), -bit))
            free.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))

    def cost(group: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        distance = np.array([1.0])
        for rate in 2 * share[group] * (1 - share[group]):
            distance = np.convolve(distance, [1 - rate, rate])
        keys = sum(comb(len(group), flips) for flips in range(threshold + 1))
        return KEY_COST * rows * keys + rows * rows / 2 * distance[:threshold + 1].sum()

    # best[t]: least cost of the partitions so far with thresholds that sum up to t, and those thresholds
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        following: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for threshold in range(-1, max_distance + 1):
                option = (spent + cost(group, threshold), [*chosen, threshold])
                following[total + threshold] = min(following.get(total + threshold, option), option)
        best = following
    thresholds = best[max_distance - partitions + 1][1]
    return [(group, threshold) for group, threshold in zip(groups, thresholds) if threshold >= 0]


def _keys(distinct: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Every key a fingerprint is found under; ``own`` marks its own keys, the others are some bits away."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().astype(np.int64).view(np.uint64)
            docs = batch.column(1).to_numpy()
            for part, (bits, threshold) in enumerate(plan):
                keys = prints & _BITS[bits].sum()
                for flips in range(threshold + 1):
                    for flipped in combinations(bits, flips):
                        mask = _BITS[list(flipped)].sum() if flipped else np.uint64(0)
                        # Of two fingerprints that differ in these bits, one has at most half of them set: it looks.
                        looks = np.bitwise_count(keys & mask) * 2 <= flips
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(looks.sum(), part, np.int32)),
                            pa.array((keys[looks] ^ mask).view(np.int64)), pa.array(prints[looks].view(np.int64)),
                            pa.array(docs[looks]), pa.array(np.full(looks.sum(), flips == 0))],
                            names=["part", "key", "fingerprint", "doc_id", "own"])

    return distinct.select("fingerprint", "doc_id").mapInArrow(
        emit, "part int, key bigint, fingerprint bigint, doc_id bigint, own boolean")


def _links_in_runs(rows: DataFrame, keys: list[str], max_distance: int, limit: int | None) -> DataFrame:
    """Links that connect all rows within ``max_distance`` under one key; rows of longer runs come back as they are."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_rows, starts in sorted_runs(batches, keys, limit):
            if starts is None:
                nothing = pa.nulls(len(run_rows), pa.int64())
                columns = [run_rows.column(c).combine_chunks() for c in ("part", "key", "fingerprint", "doc_id", "own")]
                yield from _batch([nothing, nothing, *columns])
                continue
            prints = run_rows.column("fingerprint").to_numpy().view(np.uint64)
            own = run_rows.column("own").to_numpy()
            docs, node = np.unique(run_rows.column("doc_id").to_numpy(), return_inverse=True)
            ends = np.repeat(starts[1:], np.diff(starts))
            forest, at, step = Forest(len(docs)), np.arange(len(prints)), 1
            while len(at := at[at + step < ends[at]]):
                near = np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance
                pairs = at[near & (own[at] | own[at + step])]
                forest.link(node[pairs], node[pairs + step])
                step += 1
            a, b = forest.links()
            nothing = pa.nulls(len(a), pa.int64())
            yield from _batch([pa.array(docs[a]), pa.array(docs[b]), nothing.cast(pa.int32()), nothing, nothing, nothing,
                               nothing.cast(pa.bool_())])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, _LINKS)


def _batch(columns: list[pa.Array]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "part", "key", "fingerprint", "doc_id", "own"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by links between fingerprints at most ``max_distance`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable by links, for every
    row.  Null and empty texts have fingerprint 0, which links like any other.
    A row with a null ``doc_id`` belongs to the component of its fingerprint,
    which is null if no other row has one.  Repeated rows each appear.  Other
    columns of ``docs`` are ignored.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).filter("doc_id is not null").checkpoint()
    plan = plan_partitions(*bit_statistics(distinct), max_distance=max_distance)
    found = _links_in_runs(_keys(distinct, plan), ["part", "key"], max_distance, BLOCK_ROWS).checkpoint()
    crowded = found.filter("key is not null").drop("a", "b")
    sizes = crowded.groupBy("part", "key").agg(F.count("own").alias("_size"))
    blocks = block_pairs(crowded.join(sizes, ["part", "key"]), F.col("_size"), F.xxhash64("fingerprint"), BLOCK_ROWS)
    in_blocks = _links_in_runs(blocks, ["part", "key", "_i", "_j"], max_distance, None)
    links = found.filter("a is not null").select("a", "b").union(in_blocks.select("a", "b"))
    groups = connected_components(links)
    components = (distinct.join(groups, distinct.doc_id == groups.node, "left")
                  .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.join(components, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest ``doc_id``, with all its columns.

    Of rows that repeat this id, one stays.  Rows with a null ``doc_id`` all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_place_among_repeats", place)
    return kept.filter("_place_among_repeats = 1").select(docs.columns).union(docs.filter("doc_id is null"))
