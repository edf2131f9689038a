"""Similarity join of documents on word n-grams by MinHash banding.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8. Equal texts are joined first and stand for one. A text
has a MinHash signature, cut into bands; texts that agree on a whole band meet
in a bucket, and there their full shingle sets are compared. The number and
size of bands follow from the share of links that must meet.

Buckets of any size are handled in blocks, whose tasks return one row per text
(its number of links and the smallest text it is connected to), never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.text_arrays import mix, pieces, shingles, utf8_column, word_hashes
from atlaspark.session import run_folder
from atlaspark.sources.tables import load

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Share of the pairs right at the threshold that must meet in a bucket.
RECALL = 0.9995
#: Longest signature to choose bands from.
MAX_HASHES = 128
#: Characters of text in a block, where each text counts ``TEXT_CHARS`` more; a larger bucket is compared block by block.
BLOCK_CHARS = 1_000_000
TEXT_CHARS = 1_000


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands, so the fewest false meetings, with which pairs at the threshold meet often enough."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def band_hashes(text: str, bands: int, rows: int, size: int = SHINGLE_WORDS) -> Column:
    """The band hashes of each whole text; an empty array for a text without words."""
    numbers = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)

    @F.arrow_udf("array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        found, counts = [], []
        for _, _, part, ends in pieces(*utf8_column(texts)):
            grams, offsets = shingles(*word_hashes(part, ends), size)
            filled = np.flatnonzero(np.diff(offsets))
            counts.append(np.where(np.diff(offsets) > 0, bands, 0))
            if not len(filled):
                continue
            grams, starts = grams.astype(np.uint32), offsets[filled]
            signature = np.zeros((bands, len(filled)), np.uint64)
            for i, (flip, factor) in enumerate(numbers.T):
                least = np.minimum.reduceat((grams ^ flip) * (factor | np.uint32(1)), starts)
                signature[i // rows] = mix(signature[i // rows] ^ least.astype(np.uint64))
            found.append(signature.T.reshape(-1).view(np.int64))
        ends = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found or [np.empty(0, np.int64)])))

    return sign(F.col(text))


def _links(grams: np.ndarray, offsets: np.ndarray, signatures: np.ndarray, band: int, side: np.ndarray, copies: np.ndarray, threshold: float):
    """Links of each text of a block (weighted by copies) and its smallest connected text's position.

    Pairs count in the first band that they share. ``side`` is 0 for all texts of a
    block, or 1 and 2 where only pairs across two blocks are due. Texts must be sorted by key.
    """
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])  # each text's set, not its list
    grams, owner = grams[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    spread = np.diff(np.append(starts, len(grams)))
    column = np.repeat(np.cumsum(spread > 1) - 1, spread)
    shared = np.repeat(spread > 1, spread)
    column, owner = column[shared], owner[shared]  # shingles of a single text are in no intersection
    common = np.zeros((n, n), np.float32)
    width = max(1, 16_000_000 // n)
    ends = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for low, high in zip(ends[:-1], ends[1:]):
        if low < high:
            has = np.zeros((n, int(column[high - 1] - column[low]) + 1), np.float32)
            has[owner[low:high], column[low:high] - column[low]] = 1
            common += has @ has.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    for earlier in range(band):
        linked &= signatures[:, earlier, None] != signatures[None, :, earlier]
    if side[0]:
        linked &= side[:, None] != side[None, :]
    links = linked @ copies
    root = np.arange(n)
    while True:  # every text takes the smallest root around it, until none changes
        around = np.where(linked, root[None, :], n).min(1)
        least = np.minimum(root, around)
        least = least[least]
        if (least == root).all():
            return links, root
        root = least


_LINKS = "key binary, links long, root binary"


def _compare(threshold: float, size: int):
    """A task that reads whole blocks, sorted by block and key, and returns a row per text with links or company."""

    def block(rows: pa.Table, words: tuple[np.ndarray, np.ndarray], first: int, end: int):
        grams, offsets = words
        part = rows.slice(first, end - first)
        signatures = part["bands"].combine_chunks().flatten().to_numpy().reshape(end - first, -1)
        ends = offsets[first : end + 1]
        links, root = _links(
            grams[ends[0] : ends[-1]], ends - ends[0], signatures, part["band"][0].as_py(),
            part["side"].to_numpy(), part["copies"].to_numpy(), threshold,
        )
        some = np.flatnonzero(links)
        return part["key"].take(pa.array(some)), links[some], part["key"].take(pa.array(root[some]))

    def run(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            names = rows["block"].to_numpy()
            bounds = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            rest = rows.slice(bounds[-1])  # the last block may go on in the next batch
            yield from compare(rows.slice(0, bounds[-1]), bounds)
        if rest is not None and len(rest):
            yield from compare(rest, np.array([0, len(rest)]))

    def compare(rows: pa.Table, bounds: np.ndarray):
        if not len(rows):
            return
        found, counts = [], []
        for _, _, part, ends in pieces(*utf8_column(rows["text"])):
            grams, offsets = shingles(*word_hashes(part, ends), size)
            found.append(grams)
            counts.append(np.diff(offsets))
        words = (np.concatenate(found), np.concatenate([[0], *counts]).cumsum())
        made = [block(rows, words, first, end) for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        keys, links, roots = zip(*made)
        columns = [pa.chunked_array([c for x in side for c in x.chunks], pa.binary()).combine_chunks() for side in (keys, roots)]
        yield pa.RecordBatch.from_arrays([columns[0], pa.array(np.concatenate(links).astype(np.int64)), columns[1]], ["key", "links", "root"])

    return run


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """key and the smallest ``root`` of its connected component, for every key of ``edges`` (key, root).

    In each turn a key takes the smallest root of its neighbours and then that
    root's own; turns are written to ``folder`` and end when none changes.
    """
    spark = edges.sparkSession
    both = edges.union(edges.select("root", "key")).distinct()
    both.write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    both.groupBy("key").agg(F.min("root").alias("root")).select("key", F.least("key", "root").alias("root"), F.lit(True).alias("changed")).write.parquet(f"{folder}/turn0")
    turn = 0
    while True:
        roots = spark.read.parquet(f"{folder}/turn{turn}").select("key", "root")
        around = both.join(roots.select(F.col("key").alias("to"), F.col("root").alias("near")), both["root"] == F.col("to"))
        least = around.groupBy("key").agg(F.min("near").alias("near")).join(roots, "key").select("key", F.col("root").alias("old"), F.least("near", "root").alias("new"))
        further = roots.select(F.col("key").alias("new"), F.col("root").alias("next"))
        least = least.join(further, "new").select("key", F.least("new", "next").alias("root"), "old")
        turn += 1
        least.select("key", "root", (F.col("root") != F.col("old")).alias("changed")).write.parquet(f"{folder}/turn{turn}")
        if not spark.read.parquet(f"{folder}/turn{turn}").where("changed").limit(1).count():
            return spark.read.parquet(f"{folder}/turn{turn}").select("key", "root")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, class_id and n_links of every row of ``docs`` (doc_id, text).

    ``n_links`` counts the other rows whose text is equal or similar enough;
    ``class_id`` is the smallest doc_id among all rows connected by such links. Texts
    of one to four words have one shingle of all their words. Null texts and
    texts without words are similar to none, not even to each other.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    bands, rows = choose_bands(threshold)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.unhex(F.md5("text")))
    signed = docs.select("doc_id", "key", F.length("text").alias("n_chars"), band_hashes("text", bands, rows, size).alias("bands"))
    signed.write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # One member for each different text.
    texts = signed.where(F.size("bands") > 0).groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("n_chars").alias("n_chars"), F.first("bands").alias("bands")
    )
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    members = texts.select("key", "n_chars", F.posexplode("bands").alias("band", "hash"))
    buckets = members.groupBy("band", "hash").agg(
        F.count("*").alias("n"),
        F.sum(F.col("n_chars") + TEXT_CHARS).alias("chars"),
        F.bit_xor(F.xxhash64("key")).alias("a"),
        F.bit_xor(F.xxhash64("key", F.lit(1))).alias("b"),
    )
    # Of buckets with the same members, the one of the first band does.
    first = F.min(F.struct("band", "hash", "chars")).alias("first")
    buckets = buckets.where("n > 1").groupBy("n", "a", "b").agg(first).select("first.*")
    met = members.select("key", "band", "hash").join(buckets, ["band", "hash"])
    blocks = F.ceil(F.col("chars") / BLOCK_CHARS).cast("int")
    met = met.select("key", F.struct("band", "hash", blocks.alias("blocks")).alias("bucket")).groupBy("key").agg(F.collect_list("bucket").alias("buckets"))
    met = met.join(texts.select("key", "doc_id", "copies", "bands"), "key")

    # One text for each member, sent to all blocks where it is compared.
    same = (docs["key"] == met["key"]) & docs["doc_id"].eqNullSafe(met["doc_id"])
    sent = docs.join(met, same).select(met["key"], "text", "copies", "bands", "buckets").dropDuplicates(["key"])
    sent = sent.select("key", "text", "copies", "bands", F.explode("buckets").alias("bucket")).select("*", "bucket.*")
    own = F.pmod(F.xxhash64("key", "band"), F.col("blocks")).cast("int").alias("own")
    sent = sent.select("key", "text", "copies", "bands", "band", "hash", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    block = F.xxhash64("band", "hash", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    side = F.when(F.col("own") < F.col("other"), 1).when(F.col("own") > F.col("other"), 2).otherwise(0)
    sent = sent.select(block, "band", side.alias("side"), "key", "copies", "bands", "text")
    compared = sent.repartition("block").sortWithinPartitions("block", "key").mapInArrow(_compare(threshold, size), _LINKS)
    compared.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    roots = connected(links.select("key", "root"), folder)
    named = roots.join(texts.select("key", "doc_id"), "key")
    classes = named.select("key", "root").join(named.groupBy("root").agg(F.min("doc_id").alias("class_id")), "root").select("key", "class_id")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    found = texts.select("key", "doc_id", "copies").join(classes, "key", "left").join(counts, "key", "left")
    found = found.select(
        "key", F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = signed.select("doc_id", "key").join(found, "key", "left")
    return result.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of similar documents: one with the smallest doc_id, or without id if none has one.

    Rows count by themselves, whether or not they share an id. Those without words
    are similar to none, so they all stay.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "one_of_each")
    row = max(docs.columns, key=len) + "_row"  # longer than any column's name, so it is none of them
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Ids that no two rows share, in the order in which rows are preferred.
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"), F.col(row).alias("row"))
    classes = similar_documents(rows.select(own.alias("doc_id"), "text"))
    return rows.join(classes.where("doc_id.row = class_id.row").select(F.col("doc_id.row").alias(row)), row, "left_semi").drop(row)


def join_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of similar documents and the number of links of every document."""
    return similar_documents(load(spark, base_dir, "documents"))
