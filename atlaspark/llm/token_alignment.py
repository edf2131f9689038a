"""How the tokens of two tokenizers correspond, and how often they do so over a corpus.

Each text is encoded with a byte-level vocabulary (A) and a vocabulary of pieces
(B). Where tokens of both end at the same byte, the text is cut into groups; the
A and B tokens of a group are linked. An id pair's count is the number of
documents that link it.

First pass: documents are aligned in blocks, each of which is written with its
distinct pairs and how many of its documents link them. All pairs of an A id
belong to one of ``SHARDS`` shards, whose distinct pairs get a minimal perfect
hash function. The blocks' numbers then become dense vectors indexed by hash and
are summed in a tree of ``FAN_IN`` vectors a node.

Second pass: each block gets the counts of its own pairs back, is aligned again,
and every document looks up its links.

Blocks hold about ``BLOCK_CHARS`` characters however long the corpus is, so no
task holds more than a block, a shard's pairs, or ``FAN_IN`` vectors of a shard.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.secret_scan import RANK_FILE, vocabulary
from atlaspark.llm.text_arrays import mix
from atlaspark.session import run_folder
from atlaspark.sources.tables import load

PIECE_FILE = "piece_bpe_32k.model"
MARKER = "▁"

#: Characters of the documents of a block; a longer document is a block of its own.
BLOCK_CHARS = 4_000_000
#: Parts of the table of pairs; an A id's pairs share one.
SHARDS = 64
#: Blocks or vectors that one task adds up.
FAN_IN = 64
#: Aligned chunks of text that a worker remembers before it starts anew.
MAX_REMEMBERED = 400_000

# White space, then a word: no token reaches from a word into the space after it, but for a carriage return.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+(?:\r[{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")


_DECIMAL = [str(i) for i in range(1 << 16)]


@dataclass(frozen=True)
class Tokenizers:
    """Both encoders, and the bytes of every id."""

    encode_a: object
    encode_b: object
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    bytes_b: list[bytes]


def tokenizers(rank_file: str, piece_file: str) -> Tokenizers:
    import sentencepiece

    a = vocabulary(rank_file)
    b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    bytes_b = [bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace(MARKER, " ").encode() for i, x in enumerate(names)]
    with open(rank_file, "rb") as file:
        ranks = {int(rank): len(base64.b64decode(token)) for token, rank in map(bytes.split, file)}
    if max(len(ranks), len(names)) > 1 << 16:
        raise ValueError("pairs of ids take 16 bits for each")
    sizes_a = np.zeros(max(ranks) + 1, np.int64)
    sizes_a[list(ranks)] = list(ranks.values())
    return Tokenizers(a.encode_ordinary, b.encode, sizes_a, np.array([len(x) for x in bytes_b]), bytes_b)


@dataclass(frozen=True)
class Chunks:
    """Aligned chunks of text: their sums, their groups as text (if wanted), and their links."""

    whole: np.ndarray  # whether the tokens spell the chunk
    sums: np.ndarray  # A tokens, B tokens, groups and links of each chunk
    groups: list[str]
    starts: np.ndarray  # where each chunk's links start in what follows
    pairs: np.ndarray  # A id << 16 | B id
    times: np.ndarray  # token pairs of that link


def encode_chunks(t: Tokenizers, chunks: list[str], first: int, end: int, out: list) -> None:
    """Ids of chunks ``first`` to ``end`` by both vocabularies, in runs that spell their text; others are left out one by one."""
    # A word put in front keeps the piece encoder's own leading space apart from the first chunk.
    text = " x" + "".join(chunks[first:end])
    b = np.array(t.encode_b(text[1:]), np.int64)
    if b"".join(map(t.bytes_b.__getitem__, b.tolist())) == text.encode():
        out.append((first, end, np.array(t.encode_a(text), np.int64), b))
    elif end - first > 1:
        middle = (first + end) // 2
        encode_chunks(t, chunks, first, middle, out)
        encode_chunks(t, chunks, middle, end, out)


def align_chunks(t: Tokenizers, chunks: list[str], spell: bool) -> Chunks:
    """Align each chunk by itself; all but those that end in white space are encoded in a row."""
    runs: list = []
    spaces = [i for i, chunk in enumerate(chunks) if chunk[-1].isspace()]  # ends of texts
    for first, end in zip([0, *(i + 1 for i in spaces)], [*spaces, len(chunks)]):
        for at in range(first, end, 50_000):
            encode_chunks(t, chunks, at, min(end, at + 50_000), runs)
    for i in spaces:
        encode_chunks(t, chunks, i, i + 1, runs)

    whole = np.zeros(len(chunks), bool)
    sums = np.zeros((4, len(chunks)), np.int64)
    groups = [""] * len(chunks) if spell else []
    links = [np.empty((3, 0), np.int64)]
    for first, end, a, b in runs:
        whole[first:end] = True
        ends_a, ends_b = np.cumsum(t.sizes_a[a]), np.cumsum(t.sizes_b[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        chunk_ends = 2 + np.cumsum([len(chunk.encode()) for chunk in chunks[first:end]])
        chunk_of = np.searchsorted(chunk_ends, shared)  # of each group
        chunk_of[shared <= 2] = -1  # the word in front
        own = int((shared <= 2).sum())
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        n_a, n_b = np.bincount(group_a, minlength=len(shared)), np.bincount(group_b, minlength=len(shared))
        for row, n in enumerate((n_a, n_b, np.ones(len(shared), np.int64), n_a * n_b)):
            sums[row, first:end] = np.bincount(chunk_of[own:], n[own:], end - first)

        # Links between the distinct ids of each side of a group.
        key_a, times_a = np.unique(group_a << 16 | a, return_counts=True)
        key_b, times_b = np.unique(group_b << 16 | b, return_counts=True)
        starts_b = np.searchsorted(key_b >> 16, np.arange(len(shared) + 1))
        fan = np.diff(starts_b)[key_a >> 16]
        left = np.repeat(np.arange(len(key_a)), fan)
        right = np.arange(len(left)) - np.repeat(np.cumsum(fan) - fan, fan) + starts_b[key_a[left] >> 16]
        pair = (key_a[left] & 0xFFFF) << 16 | key_b[right] & 0xFFFF
        link = np.stack([first + chunk_of[key_a[left] >> 16], pair, times_a[left] * times_b[right]])
        links.append(link[:, chunk_of[key_a[left] >> 16] >= 0])

        if not spell:
            continue
        text_a, text_b = list(map(_DECIMAL.__getitem__, a.tolist())), list(map(_DECIMAL.__getitem__, b.tolist()))
        at_a, at_b = np.cumsum(n_a).tolist(), np.cumsum(n_b).tolist()
        spelled = [
            f"{text_a[x - 1]}|{text_b[y - 1]}" if one else f"{','.join(text_a[x - m : x])}|{','.join(text_b[y - n : y])}"
            for x, y, m, n, one in zip(at_a, at_b, n_a.tolist(), n_b.tolist(), (n_a * n_b == 1).tolist())
        ]
        bounds = np.searchsorted(chunk_of, np.arange(end - first + 1)).tolist()
        groups[first:end] = [";".join(spelled[x:y]) for x, y in zip(bounds, bounds[1:])]
    chunk, pairs, times = np.concatenate(links, axis=1)
    order = np.argsort(chunk, kind="stable")
    return Chunks(whole, sums, groups, np.searchsorted(chunk[order], np.arange(len(chunks) + 1)), pairs[order], times[order])


class Aligner:
    """Aligns chunks with one pair of vocabularies; remembers those it has met."""

    def __init__(self, t: Tokenizers, spell: bool):
        self.t, self.spell = t, spell
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chunks = align_chunks(self.t, [], self.spell)

    def places(self, chunks: list[str]) -> np.ndarray:
        """Where ``self.chunks`` has each of some distinct chunks."""
        if len(self.known) > MAX_REMEMBERED:
            self.forget()
        new = [chunk for chunk in chunks if chunk not in self.known]
        if new:
            old, more = self.chunks, align_chunks(self.t, new, self.spell)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            old.groups.extend(more.groups)
            self.chunks = Chunks(
                np.concatenate([old.whole, more.whole]),
                np.concatenate([old.sums, more.sums], axis=1),
                old.groups,
                np.concatenate([old.starts, old.starts[-1] + more.starts[1:]]),
                np.concatenate([old.pairs, more.pairs]),
                np.concatenate([old.times, more.times]),
            )
        return np.array([self.known[chunk] for chunk in chunks], np.int64)


@lru_cache(maxsize=1)
def aligner(rank_file: str, piece_file: str, spell: bool) -> Aligner:
    """This process's aligner for one pass, kept between tasks."""
    return Aligner(tokenizers(rank_file, piece_file), spell)


@dataclass(frozen=True)
class Block:
    """Aligned documents: ``doc``, ``pair`` and ``times`` list their distinct links; ``words[starts[i]:starts[i + 1]]`` are the chunks of document ``i``."""

    chunks: Chunks
    words: np.ndarray
    starts: np.ndarray
    sums: np.ndarray
    doc: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align(texts: list[str | None], by: Aligner) -> Block:
    found = [_CHUNK.findall(" " + text) if text else [] for text in texts]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
    coded = pa.array([chunk for some in found for chunk in some], pa.large_string()).dictionary_encode()
    words = by.places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
    chunks = by.chunks
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    broken = np.bincount(doc, ~chunks.whole[words], len(texts)) > 0  # some token does not spell its text
    keep = ~broken[doc]
    words, doc = words[keep], doc[keep]
    starts = np.searchsorted(doc, np.arange(len(texts) + 1))
    sums = np.stack([np.bincount(doc, row[words], len(texts)).astype(np.int64) for row in chunks.sums])

    n = max(len(chunks.whole), 1)
    key, repeats = np.unique(doc * n + words, return_counts=True)
    doc, word = np.divmod(key, n)
    fan = np.diff(chunks.starts)[word]
    which = np.repeat(np.arange(len(word)), fan)
    link = np.arange(len(which)) - np.repeat(np.cumsum(fan) - fan, fan) + chunks.starts[word][which]
    return Block(chunks, words, starts, sums, doc[which], chunks.pairs[link], chunks.times[link] * repeats[which])


def shard_of(pairs: np.ndarray) -> np.ndarray:
    """The shard of each pair, by its A id."""
    return (mix((pairs >> 16).astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)


def blobs(column: pa.Array, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def first_pass(rank_file: str, piece_file: str, block_chars: int = BLOCK_CHARS):
    """Each document with the number of its block; and, per block and shard, its distinct pairs and how many documents link them."""

    def close(block: int, ids: list, texts: list):
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(ids)), pa.nulls(len(ids), pa.int32()), pa.array(ids, pa.int64()), pa.array(texts, pa.string()), *[pa.nulls(len(ids), pa.binary())] * 2],
            schema=_FIRST,
        )
        found = align(texts, aligner(rank_file, piece_file, False))
        pair, _ = np.divmod(np.unique(found.pair * len(ids) + found.doc), max(len(ids), 1))
        pair, documents = np.unique(pair, return_counts=True)
        shard = shard_of(pair)
        order = np.argsort(shard, kind="stable")
        pair, documents = pair[order].astype("<u4"), documents[order].astype("<u4")
        shards, starts = np.unique(shard[order], return_index=True)
        cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(pair)]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([block] * len(shards), pa.int64()),
                pa.array(shards, pa.int32()),
                pa.nulls(len(shards), pa.int64()),
                pa.nulls(len(shards), pa.string()),
                pa.array([pair[a:b].tobytes() for a, b in cuts], pa.binary()),
                pa.array([documents[a:b].tobytes() for a, b in cuts], pa.binary()),
            ],
            schema=_FIRST,
        )

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if ids and size + len(text or "") > block_chars:
                        yield from close(block, ids, texts)
                        block, ids, texts, size = block + 1, [], [], 0
                    ids.append(doc_id)
                    texts.append(text)
                    size += len(text or "")
        if ids:
            yield from close(block, ids, texts)

    return run


_FIRST = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("text", pa.string()), ("pairs", pa.binary()), ("numbers", pa.binary())])


def build_hash(keys: np.ndarray) -> bytes:
    """A minimal perfect hash function of distinct keys.

    A key takes the place that it alone hashes to among two places a key; those that meet others try again at the next
    level. Keys are numbered by their places' order. Stored: the levels' sizes, then all their bits.
    """
    keys = keys.astype(np.uint64)
    levels = []
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        place = _places(keys, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    sizes = np.array([len(levels), *map(len, levels)], "<u8")
    return sizes.tobytes() + np.packbits(np.concatenate([np.zeros(0, bool), *levels])).tobytes()


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


def hash_keys(function: bytes, keys: np.ndarray) -> np.ndarray:
    """The number of each key from 0; for other keys any number of a key, or -1."""
    n = int(np.frombuffer(function, "<u8", 1)[0])
    sizes = np.frombuffer(function, "<u8", n, 8).astype(np.int64).tolist()
    bits = np.unpackbits(np.frombuffer(function, np.uint8, offset=8 * (n + 1))).astype(bool)
    number = np.cumsum(bits) - 1
    out = np.full(len(keys), -1, np.int64)
    left, start = np.arange(len(keys)), 0
    keys = keys.astype(np.uint64)
    for level, size in enumerate(sizes):
        place = start + _places(keys[left], level, size)
        hit = bits[place]
        out[left[hit]] = number[place[hit]]
        left, start = left[~hit], start + size
    return out


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *blobs(table.column(column), kind)])


def distinct_pairs(table: pa.Table) -> pa.Table:
    return pa.table({"node": table["node"][:1], "shard": table["shard"][:1], "pairs": [np.unique(_joined(table, "pairs", "<u4")).tobytes()]})


def hash_pairs(table: pa.Table) -> pa.Table:
    """A shard's function, and its pairs in the order of their hashes, by which a lookup is verified."""
    pairs = np.unique(_joined(table, "pairs", "<u4"))
    function = build_hash(pairs)
    ordered = np.empty(len(pairs), "<u4")
    ordered[hash_keys(function, pairs)] = pairs
    return pa.table({"shard": table["shard"][:1], "function": [function], "keys": [ordered.tobytes()]})


def count_vector(blocks: pa.Table, functions: pa.Table) -> pa.Table:
    """The dense vector of counts of some blocks of a shard."""
    at = hash_keys(functions["function"][0].as_py(), _joined(blocks, "pairs", "<u4"))
    counts = np.bincount(at, _joined(blocks, "numbers", "<u4"), functions["n"][0].as_py()).astype("<i8")
    return pa.table({"node": blocks["node"][:1], "shard": blocks["shard"][:1], "counts": [counts.tobytes()]})


def add_vectors(table: pa.Table) -> pa.Table:
    total = np.sum(blobs(table["counts"], "<i8"), axis=0, dtype="<i8")
    return pa.table({"node": table["node"][:1], "shard": table["shard"][:1], "counts": [total.tobytes()]})


def mark_best(table: pa.Table) -> pa.Table:
    """Whether each pair of a shard has its A id's highest count."""
    keys, counts = np.frombuffer(table["keys"][0].as_py(), "<u4"), np.frombuffer(table["counts"][0].as_py(), "<i8")
    _, own = np.unique(keys >> 16, return_inverse=True)
    highest = np.zeros(own.max(initial=-1) + 1, np.int64)
    np.maximum.at(highest, own, counts)
    return table.append_column("best", pa.array([np.packbits(counts == highest[own]).tobytes()], pa.binary()))


def look_up(blocks: pa.Table, shards: pa.Table) -> pa.Table:
    """For each block, the counts of its pairs of one shard; best ones are negative."""
    function, keys, counts, best = (shards[name][0].as_py() for name in ("function", "keys", "counts", "best"))
    keys, counts = np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<i8")
    signed = np.where(np.unpackbits(np.frombuffer(best, np.uint8), count=len(counts)).astype(bool), -counts, counts).astype("<i8")
    found = []
    for pairs in blobs(blocks["pairs"], "<u4"):
        at = hash_keys(function, pairs)
        if (at < 0).any() or (keys[at] != pairs).any():
            raise ValueError("a pair is not in the table of pairs")
        found.append(signed[at].tobytes())
    return pa.table({"block": blocks["block"], "pairs": blocks["pairs"], "counts": pa.array(found, pa.binary())})


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def second_pass(rank_file: str, piece_file: str):
    def run(docs: pa.Table, counted: pa.Table) -> pa.Table:
        texts = docs["text"].to_pylist()
        found = align(texts, aligner(rank_file, piece_file, True))
        pairs, counts = _joined(counted, "pairs", "<u4"), _joined(counted, "counts", "<i8")
        order = np.argsort(pairs)
        count = counts[order][np.searchsorted(pairs[order], found.pair)] if len(pairs) else np.zeros(0, np.int64)
        best = np.bincount(found.doc[count < 0], found.times[count < 0], len(texts)).astype(np.int64)
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, found.doc, np.abs(count) * found.times)
        spelled = found.chunks.groups
        bounds = found.starts.tolist()
        sums = [
            hashlib.sha256(";".join(map(spelled.__getitem__, found.words[a:b].tolist())).encode()).hexdigest() if b > a else ""
            for a, b in zip(bounds, bounds[1:])
        ]
        return pa.table([docs["doc_id"], *map(pa.array, found.sums), pa.array(best), pa.array(total), pa.array(sums, pa.string())], [x.split()[0] for x in _ALIGNED.split(", ")])

    return run


def align_documents(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Per document (doc_id, text): numbers of A and B tokens, groups and links, links with their A id's highest count, the sum
    of all links' counts, and a checksum of the groups.

    Texts that are null or empty, or that a vocabulary's tokens do not spell (those with the marker character), have
    no tokens: zeros and an empty checksum. Repeated rows each count. Both paths name files on every executor.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        first_pass(rank_file, piece_file), "block long, shard int, doc_id long, text string, pairs binary, numbers binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    written = spark.read.parquet(f"{folder}/blocks")
    blocks = written.where("shard IS NOT NULL")

    # Distinct pairs of each shard, and counts, over a tree: each level has a FAN_IN-th of the nodes of the one below.
    n = blocks.select("block").distinct().count()
    sizes = [max(1, -(-n // FAN_IN))]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FAN_IN))
    node = F.pmod(F.xxhash64("block"), F.lit(sizes[0]))
    placed = blocks.select("block", "shard", "pairs", "numbers", node.alias("node"))
    pairs = placed.select("node", "shard", "pairs")
    for size in sizes[1:]:
        pairs = pairs.groupBy("node", "shard").applyInArrow(distinct_pairs, "node long, shard int, pairs binary")
        pairs = pairs.withColumn("node", F.col("node") % size)
    pairs.groupBy("shard").applyInArrow(hash_pairs, "shard int, function binary, keys binary").write.parquet(f"{folder}/functions")
    functions = spark.read.parquet(f"{folder}/functions")

    nodes = placed.select("node", "shard").distinct().toDF("node", "shard")
    sent = nodes.join(functions.select("shard", "function", (F.octet_length("keys") / 4).cast("long").alias("n")), "shard")
    counts = placed.groupBy("node", "shard").cogroup(sent.groupBy("node", "shard")).applyInArrow(count_vector, "node long, shard int, counts binary")
    for size in sizes[1:]:
        counts = counts.withColumn("node", F.col("node") % size)
        counts = counts.groupBy("node", "shard").applyInArrow(add_vectors, "node long, shard int, counts binary")
    table = functions.join(counts.select("shard", "counts"), "shard")
    table.groupBy("shard").applyInArrow(mark_best, "shard int, function binary, keys binary, counts binary, best binary").write.parquet(f"{folder}/table")
    table = spark.read.parquet(f"{folder}/table")

    asked = placed.select("node", "shard", "block", "pairs").groupBy("node", "shard")
    found = asked.cogroup(nodes.join(table, "shard").groupBy("node", "shard")).applyInArrow(look_up, "block long, pairs binary, counts binary")
    texts = written.where("shard IS NULL").select("block", "doc_id", "text")
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(second_pass(rank_file, piece_file), _ALIGNED)


def align_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between two public vocabularies in every document, by the files in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(load(spark, base_dir, "documents"), os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
