"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

A tree of centroids is fitted on a bounded sample; every vector is filed under
the leaf it descends to. A query visits leaves best bin first: a priority queue
holds the nodes seen so far, and the one whose centroid is most similar to the
query opens next. How many leaves to visit is widened on sample queries until
their recall against brute force reaches a target. A query whose leaves hold too
few vectors goes on to further ones.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atlaspark.session import run_folder
from atlaspark.sources.tables import load

#: Expected number of vectors that the tree is fitted on (all, where there are fewer).
FIT_VECTORS = 20_000
BRANCHES = 12
#: Sample vectors under a leaf, at most.
LEAF_VECTORS = 48
#: Recall that sample queries must reach, and how many there are.
RECALL = 0.97
TRIAL_QUERIES = 300
#: Vectors, and queries, of one leaf that meet in one task; larger leaves are split.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


@dataclass
class Tree:
    """Node 0 is the root; ``children[i]`` is empty for a leaf."""

    centroids: np.ndarray
    children: list[np.ndarray]
    visits: int = 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector descends to."""
        at = np.zeros(len(vectors), np.int64)
        todo = {0: np.arange(len(vectors))}
        while todo:
            node, rows = todo.popitem()
            at[rows] = node
            below = self.children[node]
            if len(below) and len(rows):
                nearest = (vectors[rows] @ self.centroids[below].T).argmax(1)
                todo |= {int(child): rows[nearest == i] for i, child in enumerate(below)}
        return at

    def leaves_for(self, query: np.ndarray, visits: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first leaves of a best-bin-first search: ``visits``, and more until they hold ``least`` vectors by ``sizes``."""
        heap, found, held = [(0.0, 0)], [], 0
        while heap and (len(found) < visits or held < least):
            _, node = heapq.heappop(heap)
            below = self.children[node]
            if not len(below):
                found.append(node)
                held += int(sizes[node]) if sizes is not None else 0
            for closeness, child in zip((self.centroids[below] @ query).tolist(), below.tolist()) if len(below) else ():
                heapq.heappush(heap, (-closeness, child))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _clusters(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Cluster number of each unit vector after some rounds of spherical k-means."""
    centers = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(12):
        member = (vectors @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, member, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centers)
    return member


def build_tree(sample: np.ndarray, k: int, recall: float = RECALL, seed: int = 5) -> Tree:
    """Split the sample by k-means until leaves are small; then widen the search until it finds the ``k`` nearest well enough."""
    rng = np.random.default_rng(seed)
    vectors = np.unique(_unit(sample), axis=0) if len(sample) else sample
    tree = Tree(np.zeros((1, sample.shape[1])), [np.empty(0, np.int64)])
    centroids, todo = [np.zeros(sample.shape[1])], [(0, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= LEAF_VECTORS:
            continue
        member = _clusters(vectors[rows], BRANCHES, rng)
        groups = [rows[member == i] for i in np.unique(member)]
        if len(groups) < 2:
            continue
        tree.children[node] = np.arange(len(centroids), len(centroids) + len(groups))
        for group in groups:
            middle = vectors[group].sum(0)
            todo.append((len(centroids), group))
            centroids.append(middle / max(np.linalg.norm(middle), 1e-12))
            tree.children.append(np.empty(0, np.int64))
    tree.centroids = np.array(centroids)
    leaves = sum(not len(x) for x in tree.children)
    if leaves == 1 or len(vectors) < 2:
        return tree
    trial = rng.choice(len(vectors), min(TRIAL_QUERIES, len(vectors)), replace=False)
    near = vectors[trial] @ vectors.T
    near[np.arange(len(trial)), trial] = -2
    k = min(k, len(vectors) - 1)
    nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
    leaf = tree.leaf_of(vectors)
    orders = [{node: i for i, node in enumerate(tree.leaves_for(vectors[row], leaves))} for row in trial]
    turns = np.array([[order[leaf[row]] for row in rows] for order, rows in zip(orders, nearest)])
    while (turns < tree.visits).mean() < recall:
        tree.visits += 1
    return tree


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: str) -> Column:
    """Whether a vector is there, finite in all components and not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _nearest(k: int):
    """The ``k`` nearest vectors of one block for each query that visits it."""

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            v, q = _rows(vectors["embedding"].combine_chunks()), _rows(queries["embedding"].combine_chunks())
            v_norm, q_norm = np.sqrt((v * v).sum(1)), np.sqrt((q * q).sum(1))
            close = (q @ v.T) / (q_norm[:, None] * v_norm)
            rows, ids = vectors["row"].to_numpy(), vectors["vec_id"].to_numpy()
            query_rows, query_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
            close[query_rows[:, None] == rows[None, :]] = -np.inf
            n = min(k, len(v))
            least = -np.partition(-close, n - 1, axis=1)[:, n - 1]
            for i in range(len(q)):
                # Score all that may be among the nearest in one fixed order of sums, so that equal vectors tie.
                near = np.flatnonzero((close[i] >= least[i] - 1e-9) & (close[i] > -np.inf))
                score = (v[near] * q[i]).sum(1) / (v_norm[near] * q_norm[i])
                best = np.lexsort((ids[near], -score))[:k]
                out["query_row"].append(np.full(len(best), query_rows[i]))
                out["query_id"].append(np.full(len(best), query_ids[i]))
                out["vec_id"].append(ids[near][best])
                out["score"].append(score[best])
        kinds = {"query_row": np.int64, "query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.empty(0, kinds[name]), *parts]) for name, parts in out.items()})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and cosine ``score`` of the ``k`` nearest other rows found for each query row.

    ``vectors`` has vec_id and embedding (arrays of one length). Null ids and
    unusable vectors take no part; ties go to the smaller vec_id. Rows that share a
    vec_id are different candidates, and queries of their own.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector_tree")
    usable_rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    total = max(usable_rows.count(), 1)
    drawn = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 30)) < F.lit(int(min(1.0, FIT_VECTORS / total) * (1 << 30)))
    sample = usable_rows.where(drawn).select("embedding").toArrow()["embedding"].combine_chunks()
    tree = build_tree(_rows(sample) if len(sample) else np.zeros((0, 1)), k, recall)
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf_of(embeddings: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf_of(_unit(_rows(embeddings))).astype(np.int32))

    filed = usable_rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", is_query.alias("is_query"))
    filed.withColumn("leaf", leaf_of("embedding")).write.parquet(f"{folder}/vectors")
    filed = spark.read.parquet(f"{folder}/vectors")
    sizes_of = np.zeros(len(tree.children), np.int64)
    for leaf, count in filed.groupBy("leaf").count().collect():
        sizes_of[leaf] = count

    @F.arrow_udf("array<int>")
    def leaves_for(embeddings: pa.Array) -> pa.Array:
        tree = shared.value  # a query may meet itself, so one vector more than it needs
        return pa.array([tree.leaves_for(query, tree.visits, sizes_of, k + 1) for query in _unit(_rows(embeddings))], pa.list_(pa.int32()))

    visits = filed.where("is_query").select("row", "vec_id", "embedding", F.explode(leaves_for("embedding")).alias("leaf"))
    visits.write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")

    # Leaves are cut into blocks of vectors and blocks of queries; each pair of blocks is a task's group.
    sizes = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("v_blocks"))
    sizes = sizes.join(visits.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("q_blocks")), "leaf")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    files = filed.join(sizes, "leaf").withColumn("v", F.pmod(F.xxhash64("row"), "v_blocks").cast("int")).withColumn("q", every("q_blocks"))
    asked = visits.join(sizes, "leaf").withColumn("q", F.pmod(F.xxhash64("row"), "q_blocks").cast("int")).withColumn("v", every("v_blocks"))
    columns = ["leaf", "v", "q", "row", "vec_id", "embedding"]
    found = (
        files.select(columns).groupBy("leaf", "v", "q").cogroup(asked.select(columns).groupBy("leaf", "v", "q"))
        .applyInArrow(_nearest(k), "query_row long, query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(W.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_neighbours(load(spark, base_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)
