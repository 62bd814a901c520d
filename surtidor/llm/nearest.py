"""Approximate nearest neighbours: one small-world graph per shard, results merged.

Vectors are dealt to shards of a bounded size by their length, then by the hash of
their id: a far longer vector in a shard would drown the differences between the
others in rounding. Each shard's graph is built in one task and written as flat arrays. Blocks of queries
then visit every shard, and the best of all shards are merged per query. Scores
are inner products of the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surtidor.llm.small_world import Graph, build, lengthened, search
from surtidor.llm.tables import stored, table

NEAREST = 20
SHARD_ROWS = 8_192
QUERY_ROWS = 16_384

_SHARD = "width int, shard bigint, ids binary, owners binary, vectors binary, links array<binary>, longest double"


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, width)


def _shards(vectors: DataFrame, most: int) -> DataFrame:
    """One row per shard: its distinct vectors, their graph, and up to ``most`` ids of each, smallest first.

    More ids of one vector than a query can return never matter, as ties go to the smaller id.
    """

    def one(rows: pa.Table) -> pa.Table:
        width, shard = rows.column("width")[0].as_py(), rows.column("shard")[0].as_py()
        ids, found = rows.column("id").to_numpy(), _matrix(rows.column("vector"), width) + np.float32(0)
        order = np.argsort(ids, kind="stable")
        ids, found = ids[order], found[order]
        _, first, owner = np.unique(found.view(f"V{4 * width}").ravel(), return_index=True, return_inverse=True)
        order = np.argsort(owner, kind="stable")
        ids, owner = ids[order], owner[order]
        keep = np.arange(len(owner)) - np.searchsorted(owner, owner) < most
        # Insertion follows a shuffled order, so that early points spread over the whole shard.
        shuffled = np.random.default_rng(3).permutation(len(first))
        place = np.argsort(shuffled)
        distinct = found[first][shuffled]
        longest = float(np.sqrt((distinct.astype(float) ** 2).sum(1).max()))
        graph = build(lengthened(distinct, longest))
        row = dict(width=width, shard=shard, ids=ids[keep].tobytes(), owners=place[owner[keep]].tobytes(), vectors=distinct.tobytes(), links=[level.astype(np.int32).tobytes() for level in graph.links], longest=longest)
        return pa.Table.from_pylist([row], pa.schema([("width", pa.int32()), ("shard", pa.int64()), ("ids", pa.binary()), ("owners", pa.binary()), ("vectors", pa.binary()), ("links", pa.list_(pa.binary())), ("longest", pa.float64())]))

    return vectors.groupBy("width", "shard").applyInArrow(one, _SHARD)


def _search_shard(shard: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest of one shard for each query, without the query's own id."""
    width = shard["width"]
    read = lambda name, kind: np.frombuffer(shard[name], kind)
    vectors, ids, owners = read("vectors", np.float32).reshape(-1, width), read("ids", np.int64), read("owners", np.int64)
    links = [np.frombuffer(level, np.int32).reshape(len(vectors), -1) for level in shard["links"]]
    order = np.argsort(owners, kind="stable")
    ids, starts = ids[order], np.searchsorted(owners[order], np.arange(len(vectors) + 1))
    found = search(Graph(lengthened(vectors, shard["longest"]), links, 0), np.column_stack([queries, np.zeros(len(queries), np.float32)]))
    out: list[tuple[np.ndarray, ...]] = []
    for query_id, query, near in zip(query_ids, queries, found, strict=True):
        near = near[near >= 0]
        scores = (vectors[near].astype(np.float64) * query.astype(np.float64)).sum(1)
        sizes = starts[near + 1] - starts[near]
        at = np.repeat(starts[near] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        theirs, scores = ids[at], np.repeat(scores, sizes)
        theirs, scores = theirs[theirs != query_id], scores[theirs != query_id]
        best = np.lexsort((theirs, -scores))[:k]
        out.append((np.full(len(best), query_id), theirs[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(["query_id", "id", "score"], map(pa.array, columns), strict=True)))


def nearest(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest other rows of every row where ``queries`` holds: query_id, rank, id, score.

    Null, empty and zero vectors and those with a null or non-finite component
    take no part, nor do rows without an id. Vectors of different lengths are
    never compared. Equal scores go to the smaller id. Rows that repeat an id
    and vector are one candidate each; a query never finds its own id.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    # Lengths of one range differ by a factor of two at most; there are some hundred ranges of finite vectors.
    ranged = rows.withColumn("range", F.round(F.log2(length)).cast("int"))
    shards, first, count = 0, F.lit(0), F.lit(1)
    for span, total in sorted(map(tuple, ranged.groupBy("range").count().collect())):
        own = -(-total // shard_rows)
        first, count = F.when(F.col("range") == span, shards).otherwise(first), F.when(F.col("range") == span, own).otherwise(count)
        shards += own
    shards = max(1, shards)
    dealt = ranged.withColumn("shard", (first + F.pmod(F.xxhash64("id"), count)).cast("bigint"))
    graphs = stored(_shards(dealt.select("width", "shard", "id", "vector"), k + 1), "graphs")

    asked = rows.filter("asks").select("id", "vector", "width").dropDuplicates(["id", "width"])
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    visits = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")))
    ready = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def visit(asking: pa.Table, graph: pa.Table) -> pa.Table:
        shard = graph.to_pylist()[:1] if len(asking) else []
        if not shard:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search_shard(shard[0], asking.column("id").to_numpy(), _matrix(asking.column("vector"), shard[0]["width"]), k)

    keys = ["width", "shard", "block"]
    found = visits.groupBy(*keys).cogroup(ready.groupBy(*keys)).applyInArrow(visit, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    found = nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
