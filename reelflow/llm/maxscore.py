"""Exact top-k search by inner product with MaxScore pruning.

A vector's component is the weight of a term, and the vectors with a weight
are the term's postings.  Vectors are dealt into shards and queries into
blocks; each task answers one block on one shard, and the best of all shards
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.vectors import is_usable, matrix, width_of
from reelflow.session import ship_package

SCALE = 1024
SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
#: Vectors that share one set of score bounds, and terms that are probed between two looks at the bounds.
RANGE_ROWS = 4_096
PROBE_TERMS = 8


def search_shard(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, k: int,
                 own_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors, ties to smaller ids; ``postings`` has a row per term.

    ``own_id`` takes no part.  Terms whose bounds together stay below the k-th
    score so far are non-essential: a vector that adds to none of the others
    cannot enter.  The rest are scored on the essential terms, then on further
    ones for as long as their bounds let them compete.
    """
    best_ids, best = np.empty(0, np.int64), np.empty(0, postings.dtype)
    for first in range(0, len(ids), RANGE_ROWS):
        part = postings[:, first:first + RANGE_ROWS]
        bounds = np.maximum(np.maximum(query * part.max(axis=1), query * part.min(axis=1)), 0)
        terms = np.argsort(-bounds, kind="stable")
        beyond = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # most that the terms from here on can add
        enough = best[-1] if len(best) == k else None
        essential = len(terms) if enough is None else int((beyond[:-1] >= enough).sum())
        rows = np.flatnonzero(ids[first:first + RANGE_ROWS] != own_id) if own_id is not None else np.arange(part.shape[1])
        if enough is not None and enough > 0:
            listed = np.zeros(part.shape[1], bool)
            for term in terms[:essential]:
                listed |= part[term] * query[term] > 0
                if listed.all():
                    break
            rows = rows[listed[rows]]
        scores, done = np.zeros(len(rows), postings.dtype), 0
        while done < len(terms) and len(rows):
            probed = terms[done:done + (PROBE_TERMS if done or enough is not None else len(terms))]
            scores = scores + query[probed] @ part[np.ix_(probed, rows)]
            done += len(probed)
            if enough is not None:
                competes = scores + beyond[done] >= enough
                rows, scores = rows[competes], scores[competes]
        best_ids, best = np.append(best_ids, ids[first + rows]), np.append(best, scores)
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def top_k_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; components become
    floor(``scale`` * x).  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``, and rows with the
    query's own id take no part.  Rows with a null id, or a vector that is
    null or holds null or non-finite components, take no part on either side.
    Shorter vectors count as ending in zeros.  A repeated query id is answered
    once, for its smallest vector; repeated vectors are each found.  Scores
    and their bounds must stay below 2^53.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)

    def whole_numbers(rows: DataFrame) -> DataFrame:
        usable = rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
        return usable.filter(F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))).select(
            "vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("v"))

    found, asked = whole_numbers(vectors), whole_numbers(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    width = max(width_of(found, "v"), width_of(asked, "v"))
    shards = -(-max(found.count(), 1) // SHARD_ROWS)
    blocks = -(-max(asked.count(), 1) // QUERY_ROWS)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(asked_rows: pa.Table, found_rows: pa.Table) -> pa.Table:
        ids, postings = found_rows.column("vec_id").to_numpy(), matrix(found_rows.column("v"), width)
        order = np.argsort(ids, kind="stable")
        ids, postings = ids[order], np.ascontiguousarray(postings[order].T)
        asked_ids = asked_rows.column("vec_id").to_numpy()
        results = [search_shard(query, postings, ids, k, own_id)
                   for query, own_id in zip(matrix(asked_rows.column("v"), width), asked_ids)]
        return pa.table({
            "query_id": np.repeat(asked_ids, [len(r[0]) for r in results]).astype(np.int64),
            "vec_id": np.concatenate([np.empty(0, np.int64), *(r[0] for r in results)]),
            "score": np.concatenate([np.empty(0), *(r[1] for r in results)]).astype(np.int64)})

    found_parts = dealt(found, "shard", shards, "block", blocks).groupBy("block", "shard")
    best = (dealt(asked, "block", blocks, "shard", shards).groupBy("block", "shard").cogroup(found_parts)
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
