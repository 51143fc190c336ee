"""Approximate nearest neighbours by cosine on robust-pruned graphs.

Vectors are dealt into shards of bounded size, and each shard gets a directed
graph.  A greedy beam search for a vector proposes its neighbours; pruning keeps
the nearest and drops any other that is clearly nearer to a kept one (by a
factor ``ALPHA``), so that edges point in diverse directions.  A query walks
every shard's graph with a beam, and the shards' best answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeloom.session import ensure_checkpoint_dir

DEGREE = 24
BEAM = 64
ALPHA = 1.2
SHARD_SIZE = 5000
QUERY_BLOCK = 512
_EXPANDED_AT_ONCE = 6
_BATCH = 512


def _beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Places of the nearest points found for each query, nearest first; -1 where fewer were reached."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)
    seen[:, [start, -1]] = True
    found = np.full((len(queries), beam), -1, dtype=np.int32)
    far = np.full((len(queries), beam), np.inf, dtype=np.float32)
    found[:, 0], far[:, 0] = start, 1 - queries @ points[start]
    done = np.zeros((len(queries), beam), dtype=bool)
    while True:
        open_far = np.where(done, np.inf, far)
        pick = np.argpartition(open_far, min(_EXPANDED_AT_ONCE, beam - 1), axis=1)[:, :_EXPANDED_AT_ONCE]
        live = np.isfinite(open_far[rows, pick])
        if not live.any():
            return found
        done[rows, pick] = True
        new = np.where(live[:, :, None], graph[found[rows, pick]], -1).reshape(len(queries), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        gap = np.where(new >= 0, 1 - np.matmul(points[new], queries[:, :, None])[:, :, 0], np.inf).astype(np.float32)
        found, far = np.concatenate((found, new), axis=1), np.concatenate((far, gap), axis=1)
        done = np.concatenate((done, np.zeros(new.shape, dtype=bool)), axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        found, far, done = found[rows, order], far[rows, order], done[rows, order]
        found[~np.isfinite(far)] = -1


def _robust_prune(points: np.ndarray, own: np.ndarray, pool: np.ndarray, alpha: float) -> np.ndarray:
    """For each point, up to ``DEGREE`` of its candidates that no nearer kept one stands in for; -1 fills the rest."""
    pool = np.sort(pool, axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
    pool[pool == own[:, None]] = -1
    vectors = points[pool]
    far = np.where(pool >= 0, 1 - np.matmul(vectors, points[own][:, :, None])[:, :, 0], np.inf)
    rows = np.arange(len(own))
    left = far.copy()
    out = np.full((len(own), DEGREE), -1, dtype=np.int32)
    for i in range(DEGREE):
        best = left.argmin(axis=1)
        live = np.isfinite(left[rows, best])
        if not live.any():
            break
        out[live, i] = pool[rows, best][live]
        # One minus cosine is half the squared distance, so the factor counts squared.
        between = 1 - np.matmul(vectors, vectors[rows, best][:, :, None])[:, :, 0]
        left[alpha**2 * between <= far] = np.inf
        left[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Neighbour lists over distinct unit vectors, and the place where searches start."""
    n = len(points)
    rng = np.random.default_rng(seed)
    start = int(np.argmax(points @ points.mean(axis=0)))
    graph = np.full((n, DEGREE), -1, dtype=np.int32)
    graph[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    for alpha in (1.0, ALPHA):
        order = rng.permutation(n)
        for low in range(0, n, _BATCH):
            own = order[low : low + _BATCH]
            near = _beam_search(points, graph, start, points[own], BEAM)
            graph[own] = _robust_prune(points, own, np.concatenate((near, graph[own]), axis=1), alpha)
            # Each neighbour considers the edge back.
            source, target = np.repeat(own, DEGREE), graph[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(nodes), int(count.max(initial=0))), -1, dtype=np.int32)
            back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            for i in range(0, len(nodes), _BATCH):
                part = nodes[i : i + _BATCH]
                graph[part] = _robust_prune(points, part, np.concatenate((graph[part], back[i : i + _BATCH]), axis=1), alpha)
    return graph, start


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    exact /= np.abs(exact).max(axis=1, keepdims=True)
    return (exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32)


def _index_shard(table: pa.Table) -> pa.Table:
    """Vectors of a shard, grouped where they point the same way, with the graph over the groups."""
    vectors = np.stack([np.asarray(x, dtype=np.float64) for x in table["vector"].to_numpy()])
    unit, group = np.unique(_unit(vectors), axis=0, return_inverse=True)
    graph, start = build_graph(unit)
    row = {
        "size": table["size"][0].as_py(),
        "shard": table["shard"][0].as_py(),
        "start": start,
        "ids": table["id"].to_numpy().astype("<i8").tobytes(),
        "vectors": vectors.astype("<f8").tobytes(),
        "groups": group.ravel().astype("<i4").tobytes(),
        "units": unit.astype("<f4").tobytes(),
        "graph": graph.astype("<i4").tobytes(),
    }
    return pa.Table.from_pylist([row], schema=_INDEX_SCHEMA)


_INDEX_SCHEMA = pa.schema(
    [("size", pa.int32()), ("shard", pa.int32()), ("start", pa.int32())]
    + [(name, pa.binary()) for name in ("ids", "vectors", "groups", "units", "graph")]
)
_INDEX_DDL = "size int, shard int, start int, ids binary, vectors binary, groups binary, units binary, graph binary"


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector, size) with an id and a vector that is neither zero nor holds NULL or non-finite components."""
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def index_vectors(vectors: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One row per shard with its vectors and graph; every vector is indexed, with others of its length."""
    ensure_checkpoint_dir(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // shard_size))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("size", "shard").applyInArrow(_index_shard, _INDEX_DDL).checkpoint()


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors found for each query: (query_id, rank, vec_id, score).

    The score is the cosine in double precision.  A query's own id is no
    candidate; equal scores go to the smaller id; an id stored several times
    counts once, with its nearest vector.  Queries go to the shards in blocks.
    Every shard gets its own copy of them, which Spark's size estimates leave out
    of account, so the join is told to merge: a broadcast would gather all copies
    in the driver.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shards = F.sequence(F.lit(0), F.lit(index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    grouped = queries.groupBy("size", block).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    tasks = grouped.withColumn("shard", F.explode(shards)).hint("merge").join(index, ["size", "shard"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, size, start, *stored = (batch.column(i)[row] for i in range(batch.num_columns))
                size = size.as_py()
                ids, exact, groups, units, graph = (
                    np.frombuffer(x.as_py(), kind) for x, kind in zip(stored, ("<i8", "<f8", "<i4", "<f4", "<i4"), strict=True)
                )
                exact, units, graph = exact.reshape(-1, size), units.reshape(-1, size), graph.reshape(-1, DEGREE)
                own = asked.values.field("id").to_numpy()
                vectors = asked.values.field("vector").flatten().to_numpy().reshape(-1, size)
                near = _beam_search(units, graph, start.as_py(), _unit(vectors), max(BEAM, 2 * k))
                members = np.argsort(groups, kind="stable")
                bounds = np.searchsorted(groups[members], np.arange(len(units) + 1))
                out: list[tuple[int, int, float]] = []
                for query, vector, places in zip(own.tolist(), vectors, near, strict=True):
                    # Members of a group are equally near, so its smallest ids suffice.
                    at = np.concatenate([np.sort(members[bounds[p] : bounds[p + 1]]) for p in places[places >= 0]])
                    at = at[ids[at] != query]
                    score = exact[at] @ vector / (np.linalg.norm(exact[at], axis=1) * np.linalg.norm(vector))
                    best: dict[int, float] = {}
                    for i in np.lexsort((ids[at], -score)).tolist():
                        best.setdefault(int(ids[at[i]]), float(score[i]))
                        if len(best) == k:
                            break
                    out += [(query, vec, value) for vec, value in best.items()]
                columns = list(zip(*out, strict=True)) or [(), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.float64())
                arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])

    stored = tasks.select("queries", "size", "start", "ids", "vectors", "groups", "units", "graph")
    found = stored.mapInArrow(answer, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    table: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Index all usable vectors of a table and search for those rows that meet the SQL condition ``is_query`` on ``id``.

    Where an id is stored with several vectors, the least one in order asks.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    asking = vectors.filter(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    return search(index_vectors(vectors, shard_size), asking.withColumn("size", F.size("vector")), k)
