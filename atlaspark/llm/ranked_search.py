"""The best-scoring documents for each query text, found exactly by dual-tree search.

A term's weight falls with the number of documents that hold it, and its share
in a document rises with its occurrences there and falls with the document's
length. All scores are sums of whole numbers.

Queries and documents each form a hierarchy whose nodes hold, for every term,
the largest weight or share below them. The sum of their products bounds all
scores between two nodes, so a pair of nodes is dropped as soon as its bound is
below the weakest k-th score found so far by the queries under it. What is left
at the leaves is scored exactly, the most promising first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atlaspark.llm.text_arrays import pieces, utf8_column, word_hashes
from atlaspark.session import run_folder
from atlaspark.sources.tables import load

#: Queries are searched in groups of about so many characters, which bounds what a task holds of them.
GROUP_CHARS = 250_000
#: Documents under a leaf of their hierarchy, and children of the nodes above and of those over queries.
LEAF, FAN_OUT = 16, 8
#: Documents of one hierarchy, and the most numbers that the leaves' maxima may take.
TREE_DOCUMENTS, TREE_CELLS = 4096, 1 << 22

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z become lower case.
_IS_TERM = np.ones(256, bool)
_IS_TERM[:128] = [chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_LAST = np.iinfo(np.int64).max  # stands for a null doc_id, which comes after all others


@dataclass(frozen=True)
class Queries:
    """Distinct terms of some queries: ``terms[starts[i]:starts[i + 1]]`` are those of query ``i``, as positions in ``hashes``."""

    hashes: np.ndarray  # ascending
    terms: np.ndarray
    starts: np.ndarray


def term_hashes(texts: pa.Array):
    """(first text, its piece's term hashes, term offsets) by piece of a text column."""
    data, offsets = utf8_column(texts)
    for first, _, part, ends in pieces(data, offsets):
        yield first, *word_hashes(_LOWER[part], ends, _IS_TERM)


def read_queries(texts: pa.Array) -> Queries:
    found = [
        np.stack([first + np.repeat(np.arange(len(ends) - 1), np.diff(ends)).astype(np.uint64), words])
        for first, words, ends in term_hashes(texts)
    ]
    pairs = np.unique(np.concatenate([np.empty((2, 0), np.uint64), *found], axis=1), axis=1)
    hashes, terms = np.unique(pairs[1], return_inverse=True)
    return Queries(hashes, terms, np.searchsorted(pairs[0], np.arange(len(texts) + 1, dtype=np.uint64)))


def count_terms(queries: Queries):
    """Per document with a query's term: doc_id, number of all its terms, and packed (term, occurrences); and one row of totals a task."""

    def count(batches):
        documents = words_seen = 0
        holding = np.zeros(len(queries.hashes), np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.binary()), ("occurrences", pa.binary())])
        for batch in batches:
            for first, words, ends in term_hashes(batch.column(1)):
                sizes = np.diff(ends)
                documents += int((sizes > 0).sum())
                words_seen += len(words)
                if not len(queries.hashes):
                    continue
                at = np.minimum(np.searchsorted(queries.hashes, words), len(queries.hashes) - 1)
                hit = np.flatnonzero(queries.hashes[at] == words)
                doc = np.searchsorted(ends, hit, "right") - 1
                key, times = np.unique(doc * len(queries.hashes) + at[hit], return_counts=True)
                doc, term = np.divmod(key, len(queries.hashes))
                holding += np.bincount(term, minlength=len(holding))
                filled, starts = np.unique(doc, return_index=True)
                term, times = term.astype("<i4").tobytes(), times.astype("<i4").tobytes()
                bounds = [*(4 * starts).tolist(), len(term)]
                cuts = list(zip(bounds, bounds[1:]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + filled)).cast(pa.int64()),
                        pa.array(sizes[filled], pa.int64()),
                        pa.array([term[a:b] for a, b in cuts], pa.binary()),
                        pa.array([times[a:b] for a, b in cuts], pa.binary()),
                    ],
                    schema=schema,
                )
        totals = np.concatenate([[documents, words_seen], holding]).astype("<i8").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([totals], pa.binary()), pa.array([None], pa.binary())], schema=schema
        )

    return count


def add_totals(batches):
    """The sum of all rows of totals in a task."""
    total = None
    for batch in batches:
        for row in batch.column(0).to_pylist():
            row = np.frombuffer(row, "<i8")
            total = row if total is None else total + row
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["terms"])


@dataclass
class Tree:
    """Levels from the leaves up; ``owner[level][i]`` is the node above node ``i``."""

    owner: list[np.ndarray]

    def below(self, level: int, nodes: np.ndarray, fan_out: int = FAN_OUT) -> tuple[np.ndarray, np.ndarray]:
        """Children of nodes of a level, as positions in ``nodes`` and nodes of the level below."""
        size = len(self.owner[level - 1])
        child = nodes[:, None] * fan_out + np.arange(fan_out)
        which, _ = np.nonzero(child < size)
        return which, child[child < size]


def tree_over(n: int) -> Tree:
    """The hierarchy over ``n`` leaves in a row."""
    owner = []
    while n > 1:
        owner.append(np.arange(n) // FAN_OUT)
        n = -(-n // FAN_OUT)
    return Tree([*owner, np.zeros(min(n, 1), np.int64)])


def runs(sizes: np.ndarray, most: int = 1 << 20):
    """(first, end) of runs of items whose sizes add up to about ``most``, one item at least."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, "right")))
        yield first, end
        first = end


def by_leading_term(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """All rows in an order that puts those side by side whose largest values belong to the same terms."""
    order = np.lexsort((-values, rows))
    first = np.searchsorted(rows[order], np.arange(n))
    lead = np.full((2, n), -1)
    for k in range(2):
        at = np.minimum(first + k, len(order) - 1)
        there = (first + k < len(order)) & (rows[order[at]] == np.arange(n))
        lead[k, there] = terms[order[at[there]]]
    return np.lexsort((lead[1], lead[0]))


class Search:
    """The ``k`` best documents of each query among those shown so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, k: int):
        self.k, self.width, self.n = k, len(queries.hashes), len(queries.starts) - 1
        sizes = np.diff(queries.starts)
        rows = np.repeat(np.arange(self.n), sizes)
        order = by_leading_term(rows, queries.terms, weights[queries.terms], self.n) if len(rows) else np.arange(self.n)
        self.query = order  # queries in the order of their hierarchy's leaves
        self.weights = weights.astype(np.float64)
        self.tree = tree_over(self.n)
        # Terms of the nodes of each level; a term weighs the same in every query, so these are the coordinates' maxima.
        place = np.empty(self.n, np.int64)
        place[order] = np.arange(self.n)
        keys = np.unique(place[rows] * self.width + queries.terms)
        self.nodes = []
        for owner in self.tree.owner:
            node, term = np.divmod(keys, max(self.width, 1))
            self.nodes.append((term, np.searchsorted(node, np.arange(len(owner) + 1))))
            keys = np.unique(owner[node] * self.width + term)
        self.scores = np.zeros((self.n, k))
        self.ids = np.full((self.n, k), _LAST)

    def weakest(self, level: int) -> np.ndarray:
        """The weakest k-th score of the queries below each node of a level."""
        scores = self.scores[:, -1]
        for owner in self.tree.owner[:level]:
            scores = np.minimum.reduceat(scores, np.flatnonzero(np.diff(owner, prepend=-1)))
        return scores

    def _spread(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms of all given nodes in a row, and for each the position of its node."""
        terms, starts = self.nodes[level]
        sizes = starts[nodes + 1] - starts[nodes]
        begin = np.cumsum(sizes) - sizes
        which = np.repeat(np.arange(len(nodes)), sizes)
        return terms[np.arange(len(which)) - begin[which] + starts[nodes][which]], which

    def show(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> None:
        """Search documents ``ids``; ``rows`` (ascending), ``terms`` and ``shares`` list the terms that they hold."""
        if not self.n or not len(rows):
            return
        order = by_leading_term(rows, terms, shares * self.weights[terms], len(ids))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        ids = ids[order]
        keys = place[rows] * self.width + terms
        sort = np.argsort(keys)
        keys, shares = keys[sort], shares[sort].astype(np.float64)

        leaves = -(-len(ids) // LEAF)
        tree = tree_over(leaves)
        highest = [np.zeros((leaves, self.width))]
        np.maximum.at(highest[0].reshape(-1), keys // self.width // LEAF * self.width + keys % self.width, shares)
        for owner in tree.owner[:-1]:
            highest.append(np.maximum.reduceat(highest[-1], np.flatnonzero(np.diff(owner, prepend=-1)), axis=0))

        # Go down both hierarchies from their tops; the one with more levels left goes alone.
        up, over = len(self.tree.owner) - 1, len(tree.owner) - 1
        query, node = np.zeros(1, np.int64), np.zeros(1, np.int64)
        while True:
            bound = self._bounds(up, query, highest[over], node)
            keep = (bound > 0) & (bound >= self.weakest(up)[query])
            query, node, bound = query[keep], node[keep], bound[keep]
            if not up and not over:
                break
            down_query, down_node = up >= over, over >= up
            if down_query:
                which, query = self.tree.below(up, query)
                node, up = node[which], up - 1
            if down_node:
                which, node = tree.below(over, node)
                query, over = query[which], over - 1
        self._score(query, node, bound, ids, keys, shares)

    def _bounds(self, level: int, query: np.ndarray, highest: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The bound of each pair of a query node and a document node; whole numbers below 2^53, so exact in doubles."""
        out = np.zeros(len(query))
        for first, end in runs(np.diff(self.nodes[level][1])[query]):
            terms, which = self._spread(level, query[first:end])
            out[first:end] = np.bincount(which, self.weights[terms] * highest[node[first:end][which], terms], end - first)
        return out

    def _score(self, query: np.ndarray, leaf: np.ndarray, bound: np.ndarray, ids: np.ndarray, keys: np.ndarray, shares: np.ndarray) -> None:
        """Score the documents of leaves, each query's most promising leaves first."""
        order = np.lexsort((-bound, query))
        query, leaf, bound = query[order], leaf[order], bound[order]
        wave = 1
        while len(query):
            turn = np.arange(len(query)) - np.searchsorted(query, query)
            now = turn < wave
            first_ones = np.flatnonzero(now)
            for first, end in runs(LEAF * np.diff(self.nodes[0][1])[query[now]]):
                some = first_ones[first:end]
                doc = leaf[some, None] * LEAF + np.arange(LEAF)
                which, _ = np.nonzero(doc < len(ids))
                doc, asked = doc[doc < len(ids)], query[some][which]
                terms, pair = self._spread(0, asked)
                key = doc[pair] * self.width + terms
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                value = np.where(keys[at] == key, self.weights[terms] * shares[at], 0)
                self._keep(asked, np.bincount(pair, value, len(doc)), ids[doc])
            left = ~now & (bound >= self.scores[query, -1])
            query, leaf, bound = query[left], leaf[left], bound[left]
            wave *= 4

    def _keep(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        use = (score > 0) & (score >= self.scores[query, -1])
        touched = np.unique(query[use])
        query = np.concatenate([query[use], np.repeat(touched, self.k)])
        score = np.concatenate([score[use], self.scores[touched].reshape(-1)])
        ids = np.concatenate([ids[use], self.ids[touched].reshape(-1)])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.scores[query[best], rank[best]] = score[best]
        self.ids[query[best], rank[best]] = ids[best]


def search_documents(queries: Queries, weights: np.ndarray, documents: int, words: int, k: int):
    """The ``k`` best documents of a task for each query, with their scores."""

    def search(batches):
        found = Search(queries, weights, k)
        most = max(LEAF, min(TREE_DOCUMENTS, TREE_CELLS // max(found.width, 1) * LEAF))
        for batch in batches:
            for first in range(0, len(batch), most):
                part = batch.slice(first, most)
                ids = part.column(0).fill_null(_LAST).to_numpy()
                packed = part.column(2).to_pylist()
                rows = np.repeat(np.arange(len(part)), [len(x) // 4 for x in packed])
                terms = np.frombuffer(b"".join(packed), "<i4").astype(np.int64)
                times = np.frombuffer(b"".join(part.column(3).to_pylist()), "<i4").astype(np.int64)
                length = 10 + 90 * part.column(1).to_numpy() * documents // max(words, 1)
                found.show(ids, rows, terms, 1_000_000_000 * times // (1000 * times + 8 * length[rows]))
        at, rank = np.nonzero(found.scores > 0)
        ids = found.ids[at, rank]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.query[at]), pa.array(ids, mask=ids == _LAST), pa.array(found.scores[at, rank].astype(np.int64))], ["place", "doc_id", "score"]
        )

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, item: str = "item_id", group_chars: int = GROUP_CHARS) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for each row of ``queries`` (an id and text).

    Returns the id column ``item``, rank (from 1), doc_id and score. Equal scores rank by ascending doc_id, null ones
    last. Null and empty texts have no terms: such a query finds nothing, such a document is never found. Repeated
    queries and documents each count by themselves.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranked_search")
    item_type = queries.schema[item].dataType
    asked = queries.select(F.col(item).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    asked.withColumn("draw", F.rand(7)).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    groups = -(-(asked.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // group_chars)
    results = spark.createDataFrame([], "item long, rank int, doc_id long, score long").withColumn("item", F.col("item").cast(item_type))
    for group in range(groups):
        some = asked.where(F.floor(F.col("draw") * groups) == group).select("item", "text").toArrow()
        terms = read_queries(some.column("text").combine_chunks())
        at = f"{folder}/{group}"
        counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            count_terms(terms), "doc_id long, n long, terms binary, occurrences binary"
        )
        counted.write.parquet(f"{at}/terms")
        counted = spark.read.parquet(f"{at}/terms")
        # Totals are added within tasks first, so that the driver gets one row for each of a few tasks.
        sums = counted.where("n IS NULL").select("terms").repartition(8).mapInArrow(add_totals, "terms binary").collect()
        documents, words, *holding = np.sum([np.frombuffer(row[0], "<i8") for row in sums], axis=0).tolist() if sums else [0, 0]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)
        best = counted.where("n IS NOT NULL").mapInArrow(
            search_documents(terms, weights, documents, words, k), "place long, doc_id long, score long"
        )
        rank = F.row_number().over(W.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        names = spark.createDataFrame(pa.table({"place": pa.array(np.arange(len(some))), "item": some.column("item")}))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "place").select("item", "rank", "doc_id", "score")
        results = results.unionByName(best)
    return results.withColumnRenamed("item", item)


def search_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item, to see what of it the corpus holds."""
    return rank_documents(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
