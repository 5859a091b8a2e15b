"""Nearest neighbours by learned partitions.

The index is learned on a bounded sample: its neighbour graph is cut into
partitions of equal size with few edges between them, and a small neural
classifier learns to tell a vector's partition. Every vector is then filed under
its most probable partition. A query is routed to its most probable partitions,
as many as the sample needs for the asked recall, and compared with all vectors
there. Large partitions are compared in blocks, so memory stays bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

#: Vectors that the partitions are learned from, at most, and those that only test the routing.
SAMPLE, TESTED = 16_000, 1_000
#: Partitions grow in number with the square root of the table, up to what a sample supports.
MOST_PARTITIONS = 256
GRAPH_NEIGHBOURS = 10
TARGET_RECALL = 0.97

QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 8_192


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that ranks the partitions for a vector."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        x = np.hstack([(vectors - self.centre) / self.scale, np.ones((len(vectors), 1))])
        inner = np.hstack([np.maximum(x @ self.hidden, 0), np.ones((len(vectors), 1))])
        return np.argsort(-(inner @ self.output), axis=1, kind="stable")


def nearest_in_sample(vectors: np.ndarray, queries: np.ndarray, k: int, own: bool = False) -> np.ndarray:
    """Rows of the k largest inner products with each query; with ``own``, query i is row i and left out.

    Few queries are compared at a time, as this runs on the driver.
    """
    found = np.zeros((len(queries), min(k, len(vectors) - own)), dtype=np.int64)
    for at in range(0, len(queries), 64):
        scores = queries[at : at + 64] @ vectors.T
        if own:
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found[at : at + 64] = np.argpartition(scores, -found.shape[1], axis=1)[:, -found.shape[1] :]
    return found


def balanced_partitions(vectors: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour graph into parts of equal size, give or take a tenth.

    Starts from repeated halving along the direction of most spread, then moves
    vertices to the part where most of their neighbours are, best gain first,
    while the part has room.
    """
    n = len(vectors)
    part = np.zeros(n, dtype=np.int64)

    def split(rows: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            part[rows] = first
            return
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        _, axes = np.linalg.eigh(centred.T @ centred)
        order = rows[np.argsort(centred @ axes[:, -1], kind="stable")]
        cut = len(rows) * (count // 2) // count
        split(order[:cut], first, count // 2)
        split(order[cut:], first + count // 2, count - count // 2)

    split(np.arange(n), 0, parts)
    source, target = np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    room = int(np.ceil(1.1 * n / parts))
    for _ in range(rounds):
        votes = np.bincount(source * parts + part[target], minlength=n * parts).reshape(n, parts)
        wanted = votes.argmax(axis=1)
        gain = votes[np.arange(n), wanted] - votes[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for v in np.argsort(-gain, kind="stable"):
            if gain[v] <= 0:
                break
            if sizes[wanted[v]] < room:
                sizes[part[v]] -= 1
                sizes[wanted[v]] += 1
                part[v] = wanted[v]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, neighbours: np.ndarray, part: np.ndarray, parts: int, width: int = 128, epochs: int = 30) -> Router:
    """Learn where a vector's neighbours are, by stochastic gradient steps (Adam)."""
    random = np.random.default_rng(5)
    centre, scale = vectors.mean(axis=0), float(vectors.std()) or 1.0
    x = np.hstack([(vectors - centre) / scale, np.ones((len(vectors), 1))])
    goal = np.zeros((len(vectors), parts), dtype=np.float32)
    np.add.at(goal, (np.repeat(np.arange(len(vectors)), neighbours.shape[1]), part[neighbours].ravel()), 1.0)
    goal[np.arange(len(vectors)), part] += 1
    goal /= goal.sum(axis=1, keepdims=True)
    layers = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], width)), random.normal(0, 0.05, (width + 1, parts))]
    means, squares, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), 256):
            rows, step = order[at : at + 256], step + 1
            inner = np.hstack([np.maximum(x[rows] @ layers[0], 0), np.ones((len(rows), 1))])
            logits = inner @ layers[1]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - goal[rows]) / len(rows)
            back = (error @ layers[1][:-1].T) * (inner[:, :-1] > 0)
            for i, slope in enumerate((x[rows].T @ back, inner.T @ error)):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.003 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return Router(centre, scale, layers[0], layers[1])


def partition_count(vectors: int) -> int:
    """Partitions for a table: half the square root of its vectors, so small tables have several too."""
    return max(1, min(MOST_PARTITIONS, round(vectors**0.5 / 2)))


def probes_for_recall(router: Router, vectors: np.ndarray, queries: np.ndarray, parts: int, recall: float, k: int) -> int:
    """Partitions to look into so that queries the router never saw find a share ``recall`` of their k nearest ``vectors``."""
    near = nearest_in_sample(vectors, queries, k)
    filed = np.concatenate([router.ranked(vectors[at : at + 1024])[:, 0] for at in range(0, len(vectors), 1024)])
    place = np.argsort(router.ranked(queries), axis=1)  # rank of each partition for a query
    depth = place[np.arange(len(queries))[:, None], filed[near]]
    return next((p for p in range(1, parts) if (depth < p).mean() >= recall), parts)


def learn_partitions(sample: np.ndarray, total: int, k: int, recall: float) -> tuple[Router, int, int]:
    """Router, number of partitions and how many of them to search in a table of ``total`` vectors.

    The k nearest in the whole table lie closer than the k nearest in a sample, so
    the routing is tested on as many neighbours as the sample holds of them.
    """
    parts = partition_count(total)
    if parts == 1:
        return Router(np.zeros(sample.shape[1]), 1.0, np.zeros((sample.shape[1] + 1, 1)), np.zeros((2, 1))), 1, 1
    tested = min(TESTED, len(sample) // 5)
    queries, known = sample[:tested], sample[tested:]
    graph = nearest_in_sample(known, known, GRAPH_NEIGHBOURS, own=True)
    router = fit_router(known, graph, balanced_partitions(known, graph, parts), parts)
    near = min(len(known), max(1, round(k * len(known) / total)))
    return router, parts, probes_for_recall(router, known, queries, parts, recall, near)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, recall: float = TARGET_RECALL) -> DataFrame:
    """The k nearest vectors of each query, by largest inner product.

    ``vectors`` has vec_id (unique, not null) and embedding; ``is_query`` is SQL
    on vec_id that picks the queries, which look among all other rows. Vectors that
    are null or zero, hold a null or non-finite component, or differ in length
    from most of the others, take no part; an empty table gives no row. Returns
    query_id, rank (from 1), vec_id and score, ties by smaller vec_id. Repeated
    vectors count each; other columns are left out.
    """
    spark = vectors.sparkSession
    sound = (
        "embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.selectExpr("cast(vec_id as bigint) vec_id", "cast(embedding as array<double>) embedding").where(F.expr(f"coalesce({sound}, false)"))
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("embedding") == common["length"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE + TESTED).select("embedding").toArrow()
    sample = _matrix(sample["embedding"], len(sample))
    router, parts, probes = learn_partitions(sample, common["count"], k, recall)
    shared = spark.sparkContext.broadcast(router)

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                ranked = shared.value.ranked(_matrix(batch.column("embedding"), batch.num_rows)).astype(np.int32)
                asks = batch.column("asks").to_pylist()
                # Only queries need more than their first partition.
                routes = pa.array([row if ask else None for row, ask in zip(ranked, asks)], pa.list_(pa.int32()))
                yield batch.drop_columns(["asks"]).append_column("part", pa.array(ranked[:, 0])).append_column("parts", routes)

    rows = rows.withColumn("asks", F.coalesce(F.expr(is_query), F.lit(False)))
    index = stored(rows.mapInArrow(file, "vec_id long, embedding array<double>, part int, parts array<int>"), "index")
    candidates = index.select("vec_id", "embedding", "part")
    sizes = {r["part"]: r["count"] for r in candidates.groupBy("part").count().collect()}
    held = F.array(*[F.lit(sizes.get(p, 0)) for p in range(parts)])
    # Partitions in turn until there are enough of them and enough vectors in them.
    enough = F.aggregate(
        "parts", F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("held")),
        lambda a, p: F.when((a["n"] >= probes) & (a["held"] > k), a).otherwise(
            F.struct((a["n"] + 1).alias("n"), (a["held"] + F.get(held, p)).cast("long").alias("held"))
        ),
        lambda a: a["n"],
    )
    routed = index.where("parts is not null").select(F.col("vec_id").alias("query_id"), "embedding", F.explode(F.slice("parts", F.lit(1), enough)).alias("part"))
    loads = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}

    def dealt(df: DataFrame, key: str, own: dict[int, int], size: int, others: dict[int, int], other_size: int, names: tuple[str, str]) -> DataFrame:
        """Put each row into one block of its side, repeated for each block of the other."""
        blocks = lambda rows, size: F.get(F.array(*[F.lit(max(1, -(-rows.get(p, 0) // size))) for p in range(parts)]), F.col("part"))
        return df.withColumn(names[0], F.pmod(F.xxhash64(key), blocks(own, size)).cast("int")).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), blocks(others, other_size) - 1))
        )

    asked = dealt(routed, "query_id", loads, QUERY_BLOCK, sizes, CANDIDATE_BLOCK, ("query_block", "block"))
    offered = dealt(candidates, "vec_id", sizes, CANDIDATE_BLOCK, loads, QUERY_BLOCK, ("block", "query_block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(left) and len(right):
            queries, others = _matrix(left["embedding"], len(left)), _matrix(right["embedding"], len(right))
            ids, names = right["vec_id"].to_numpy(), left["query_id"].to_numpy()
            for at in range(0, len(queries), 256):
                scores = queries[at : at + 256] @ others.T
                scores[names[at : at + 256, None] == ids[None, :]] = -np.inf
                for i, row in enumerate(scores, at):
                    # All that may tie with the k-th, then exactly and alike for equal vectors.
                    last = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
                    some = np.flatnonzero((row >= last - 1e-9 * max(1.0, abs(last))) & (row > -np.inf)) if last > -np.inf else np.flatnonzero(row > -np.inf)
                    exact = (others[some] * queries[i]).sum(axis=1)
                    best = np.lexsort((ids[some], -exact))[:k]
                    out[0].append(np.full(len(best), names[i]))
                    out[1].append(ids[some][best])
                    out[2].append(exact[best])
        joined = [np.concatenate(x) if x else np.zeros(0) for x in out]
        return pa.table({"query_id": pa.array(joined[0].astype(np.int64)), "vec_id": pa.array(joined[1].astype(np.int64)), "score": pa.array(joined[2].astype(np.float64))})

    keys = ("part", "query_block", "block")
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every row of ``embeddings`` whose vec_id is divisible by 20."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
