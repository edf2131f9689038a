"""Token ids of a corpus in compressed, independently readable blocks.

Ids are counted over the whole corpus and get canonical Huffman codes of at
most ``LONGEST`` bits, so a table of 2^LONGEST entries decodes one id per
lookup. A store is a folder of two Parquet tables:

* ``codes``: one row, the code length in bits of each id (0: the id never occurs);
* ``blocks``: one row per block of whole documents: ``place`` (ascending with
  doc_id over the whole store), ``doc_ids`` and ``doc_tokens`` of its documents,
  the ``payload`` of codes, first bit first, and ``checkpoints``, the bit offset of
  every ``STEP``-th id, from which decoding can start.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atlaspark.llm.text_arrays import utf8_column
from atlaspark.session import run_folder
from atlaspark.sources.tables import load

#: Longest code in bits.
LONGEST = 16
#: A block is closed once it holds so many ids; a longer document makes a longer block.
BLOCK_TOKENS = 1 << 17
#: Ids between two checkpoints.
STEP = 128
#: Bytes of texts that are split into words at once.
TEXT_BYTES = 8 << 20
#: Words that a worker remembers before it starts anew.
MAX_REMEMBERED = 600_000

WORD_FILE = "word_bpe_49k.json"
END_ID = 1

#: A character with an id of its own, which no other character's ids hold.
_MARK = "\x01"
_ID = attrgetter("id")
# Bytes with A-Z in lower case and newlines as spaces.
_FOLDED = np.frombuffer(bytes(range(256)).lower().replace(b"\n", b" "), np.uint8)
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word; remembers words it has met.

    White space always ends a token, as does the step from a letter to the
    punctuation after it, and ASCII case does not matter, so a text's ids are
    those of its words in a row. Texts with ``<|``, which may name special
    tokens, are encoded in one go.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._encode(_MARK)[0]
        # Letters that the tokenizer leaves as they are, and how its model spells them.
        self.model = self.tokenizer.model
        letters = [x for x in map(chr, range(ord("a"), 0x300)) if x.isalpha() and self.tokenizer.normalizer.normalize_str(x) == x]
        self.spelling = {ord(x): self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters}
        self.plain = re.compile(f"[{''.join(letters)}]+").fullmatch
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn_plain(self, word: str) -> bool:
        """Learn a word of plain letters, which goes to the tokenizer's model at once."""
        if word.isascii() and word.isalpha():
            self.known[word] = pack_ids(map(_ID, self.model.tokenize(word)))
        elif self.plain(word):
            self.known[word] = pack_ids(map(_ID, self.model.tokenize(word.translate(self.spelling))))
        else:
            return False
        return True

    def _learn_others(self, parts: list[str]) -> None:
        """Learn parts of any characters, side by side with marks between them."""
        for part in parts:
            if _MARK in part:
                self.known[part] = pack_ids(self._encode(part))
        parts = [part for part in parts if _MARK not in part]
        for first in range(0, len(parts), 64):
            some = parts[first : first + 64]
            ids = self._encode(f" {_MARK} ".join([*some, ""]))
            at = 0
            for part in some:
                end = ids.index(self.mark, at)
                self.known[part], at = pack_ids(ids[at:end]), end + 1

    def _learn(self, words: list[str]) -> None:
        cut, others = [], {}  # words that end in punctuation, with what is before it
        for word in words:
            if not self._learn_plain(word):
                head = word.rstrip(_PUNCTUATION)
                # Only after a plain letter is punctuation sure to be a token of its own.
                if head != word and head and "a" <= head[-1] <= "z":
                    cut.append((word, head))
                else:
                    others[word] = None
        for word, head in cut:
            for part in (head, word[len(head) :]):
                if part not in self.known and part not in others and not self._learn_plain(part):
                    others[part] = None
        self._learn_others(list(others))
        for word, head in cut:
            self.known[word] = self.known[head] + self.known[word[len(head) :]]

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """Little-endian 32-bit ids of each text (null: as if empty), then ``end``."""
        data, offsets = utf8_column(texts)
        folded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_FOLDED[data])])
        named = pc.match_substring(folded, "<|")
        if pc.any(named).as_py():
            whole = pa.array([pack_ids(self._encode(text)) + end for text in texts.filter(named).to_pylist()], pa.large_binary())
            order = np.argsort(np.argsort(named.to_numpy(zero_copy_only=False), kind="stable"))
            return pa.concat_arrays([self.encode(texts.filter(pc.invert(named)), end), whole]).take(pa.array(order))
        # Each distinct word is looked up once; Arrow puts their ids in a row.
        words = pc.split_pattern(folded, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MAX_REMEMBERED:
            self.known = {"": b""}
        self._learn([word for word in distinct if word not in self.known])
        ids = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(coded.indices)
        _, ends, packed = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()] if len(ids) else np.zeros(len(texts) + 1, np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), packed])
        return pc.binary_join_element_wise(found, pa.scalar(end, pa.large_binary()), pa.scalar(b"", pa.large_binary()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)


def token_ids(text: str, path: str, end_id: int | None = None) -> Column:
    """The ids of each whole text, and ``end_id`` after them, as little-endian unsigned 32-bit integers.

    ``path`` names a file of the tokenizers library on every executor.
    """
    end = b"" if end_id is None else pack_ids([end_id])

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // TEXT_BYTES, prepend=0, append=-1))
        parts = [word_encoder(path).encode(texts[a:b], end) for a, b in zip([0, *cuts], cuts) if b > a]
        return pa.concat_arrays([pa.array([], pa.large_binary()), *parts]).cast(pa.binary())

    return encode(F.col(text))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``longest`` bits (package-merge); 0 where the count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    merged = weights
    leaves = []  # for each level, which entries of the merged list are single ids
    for _ in range(longest):
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        leaves.append(order < len(weights))
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, pairs])
    take = 2 * (len(weights) - 1)
    for single in reversed(leaves):
        ids = int(single[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(1 << (LONGEST - sizes))[:-1]]) if len(order) else np.empty(0, np.int64)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (LONGEST - sizes)
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of the ids in a row, and the bit offset of every ``STEP``-th one."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    fields = codes[ids] << (64 - sizes - (starts & 31)).astype(np.uint64)
    word, n = starts >> 5, int(ends[-1] + 31 >> 5) + 1 if len(ids) else 1
    # Fields share no bits, so sums of them (exact in doubles below 2^53) set them all.
    words = np.bincount(word, fields >> np.uint64(32), n) + np.bincount(word + 1, fields & np.uint64(0xFFFFFFFF), n)[:n]
    return words.astype(">u4").tobytes(), starts[::STEP]


def unpack(payload: bytes, checkpoints: np.ndarray, n: int, lengths: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a payload, read from all checkpoints side by side."""
    symbol, size = decode_table(lengths.tobytes())
    words = np.concatenate([np.frombuffer(payload, ">u4").astype(np.uint64), np.zeros(2, np.uint64)])
    windows = words[:-1] << np.uint64(32) | words[1:]
    at = np.asarray(checkpoints, np.int64).copy()
    out = np.empty((STEP, len(at)), np.uint32)
    last = 32 * (len(words) - 2)
    for row in out:
        code = windows[at >> 5] >> (64 - LONGEST - (at & 31)).astype(np.uint64) & np.uint64((1 << LONGEST) - 1)
        code = code.astype(np.int64)
        row[:] = symbol[code]
        at = np.minimum(at + size[code], last)  # the last run may be shorter; what lies past it is cut off
    return out.T.reshape(-1)[:n]


@lru_cache(maxsize=2)
def decode_table(lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The id and code length for each value of the next ``LONGEST`` bits."""
    sizes = np.frombuffer(lengths, np.uint8)
    order = np.lexsort((np.arange(len(sizes)), sizes))
    order = order[sizes[order] > 0]
    spans = 1 << (LONGEST - sizes[order].astype(np.int64))
    symbol, size = np.zeros(1 << LONGEST, np.uint32), np.ones(1 << LONGEST, np.int64)
    symbol[: spans.sum()], size[: spans.sum()] = np.repeat(order, spans), np.repeat(sizes[order], spans)
    return symbol, size


def _count_ids(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"))
        if len(counts) > len(total):
            total, counts = counts, total
        total[: len(counts)] += counts
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def _blocks(lengths: np.ndarray):
    codes = canonical_codes(lengths)

    def close(places, doc_ids, ids):
        tokens = np.array([len(x) // 4 for x in ids], np.int32)
        payload, checkpoints = pack(np.frombuffer(b"".join(ids), "<u4"), codes, lengths)
        return pa.RecordBatch.from_pylist(
            [{"place": places[0], "doc_ids": doc_ids, "doc_tokens": tokens, "n_tokens": int(tokens.sum()), "payload": payload, "checkpoints": checkpoints}],
            _BLOCK_SCHEMA,
        )

    def write(batches):
        places, doc_ids, ids, size = [], [], [], 0
        for batch in batches:
            for place, doc_id, packed in zip(*(batch.column(i).to_pylist() for i in range(3))):
                # Rows of another part of the corpus may follow in the same task.
                if size >= 4 * BLOCK_TOKENS or (places and place != places[-1] + 1):
                    yield close(places, doc_ids, ids)
                    places, doc_ids, ids, size = [], [], [], 0
                places.append(place)
                doc_ids.append(doc_id)
                ids.append(packed)
                size += len(packed)
        if places:
            yield close(places, doc_ids, ids)

    return write


_BLOCK_SCHEMA = pa.schema(
    [
        ("place", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int32())),
        ("n_tokens", pa.int64()),
        ("payload", pa.binary()),
        ("checkpoints", pa.list_(pa.int64())),
    ]
)


def write_store(docs: DataFrame, path: str, folder: str, end_id: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file ``path`` and write a store to ``folder``, ascending by doc_id.

    Documents without id come first; rows that share an id stand side by side.
    The uncompressed ids are kept beside the store in ``ids`` while it is written.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ids = ordered.select(F.monotonically_increasing_id().alias("place"), "doc_id", token_ids("text", path, end_id).alias("ids"))
    ids.write.option("compression", "zstd").parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")

    # One row per id of the vocabulary at most.
    found = ids.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(found.column("id").to_pylist(), default=0) + 1, np.int64)
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    lengths = code_lengths(counts)
    spark.range(1).select(F.lit(bytearray(lengths.tobytes())).alias("lengths")).coalesce(1).write.parquet(f"{folder}/codes")
    blocks = "place long, doc_ids array<long>, doc_tokens array<int>, n_tokens long, payload binary, checkpoints array<long>"
    ids.mapInArrow(_blocks(lengths), blocks).write.parquet(f"{folder}/blocks")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a store: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian 32-bit)."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codes").first()[0], np.uint8)
    blocks = spark.read.parquet(f"{folder}/blocks")

    def read(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in ("place", "doc_ids", "doc_tokens", "payload", "checkpoints")}
                tokens = row["doc_tokens"].values.to_numpy()
                ends = np.cumsum(tokens, dtype=np.int64)
                checkpoints = row["checkpoints"].values.to_numpy()
                ids = unpack(row["payload"].as_py(), checkpoints, int(ends[-1]), lengths).astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["place"].as_py()] * len(tokens)),
                        row["doc_ids"].values,
                        pa.array(ends - tokens),
                        pa.array(tokens.astype(np.int64)),
                        pa.array([ids[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), tokens.tolist())], pa.binary()),
                    ],
                    ["place", "doc_id", "within", "n_tokens", "ids"],
                )

    # Ids before each block: those of earlier parts (a sum per part, of which there are few), then of earlier blocks of its part.
    part = F.shiftright("place", 33)
    sizes = blocks.select("place", part.alias("part"), "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    earlier = F.sum("n_tokens").over(W.partitionBy("part").orderBy("place")) - F.col("n_tokens")
    starts = sizes.withColumn("earlier", earlier).join(before, "part").select("place", (F.col("before") + F.col("earlier")).alias("base"))
    # Read back, the starts have a known size: while they are few, Spark sends them to the ids instead of moving those.
    work = run_folder(spark, "token_starts")
    starts.write.parquet(work)
    starts = spark.read.parquet(work)
    docs = blocks.mapInArrow(read, "place long, doc_id long, within long, n_tokens long, ids binary")
    return docs.join(starts, "place").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids")



def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's ids to a store in the shared work folder, read it back and describe each document's ids."""
    folder = run_folder(spark, "token_store")
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    write_store(load(spark, base_dir, "documents"), path, folder, END_ID)
    docs = read_store(spark, folder)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
