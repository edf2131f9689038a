"""Encoding text into vocabulary pieces, and back, by unigram Viterbi search.

A text's spaces become the marker ``▁`` and one more marker is put in front.
Among all ways to cut it into pieces of the vocabulary, the one with the
largest sum of log scores is taken (ties: the longer last piece). All pieces
that start at any byte are found in a double-array trie; characters that no
piece covers cost ten below the lowest score and are written as byte pieces.

No piece crosses from a word into the marker of the next one, so each distinct
word is cut once per worker and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.text_arrays import joined_ids
from atlaspark.sources.tables import load

MARKER = "▁"
#: How far below the lowest piece an uncovered character scores.
UNKNOWN_PENALTY = 10.0
#: Words that a worker remembers before it starts anew.
MAX_REMEMBERED = 150_000

PIECE_FILE = "piece_bpe_32k.model"

_CHUNK = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 bytes with log scores, and their double-array trie.

    The child of node ``s`` for byte ``c`` is ``base[s] + c``, if ``check`` there is ``s``.
    """

    pieces: list[bytes]  # byte pieces hold their byte
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray  # node -> id, or -1


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and piece_at of a double-array trie of the given pieces."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for piece, number in pieces.items():
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][byte]
        ids[node] = number
    size = 4 * len(children) + 1024
    base, check, piece_at = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
    taken = bytearray(size)
    taken[0] = 1
    place = {0: 0}
    hole = front = 1  # where to look for room for one child, and for several
    for node, below in enumerate(children):  # parents come before their children
        slot = place.pop(node)
        piece_at[slot] = ids[node]
        if not below:
            continue
        first, *others = sorted(below)
        free = front if others else hole
        tries = 0
        while True:
            free = taken.index(0, max(free, first))
            if not any(taken[free - first + byte] for byte in others):
                break
            free += 1
            tries += 1
        if not others:
            hole = free
        elif tries > 20:
            front = free  # what lies before is nearly full
        start = free - first
        base[slot] = start
        for byte, child in below.items():
            taken[start + byte] = 1
            check[start + byte] = slot
            place[child] = start + byte
    return base, check, piece_at


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    A file of merge-ranked pieces has whole negative ranks for scores; their log
    scores then follow Zipf's law: the log of 1 / (rank x sum of 1 / ranks).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    normal = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(n)])
    scores = np.array([model.get_score(i) for i in range(n)])
    if (scores[normal] == np.round(scores[normal])).all():
        ranks = np.cumsum(normal)
        scores = -np.log(np.maximum(ranks, 1) * (1 / np.arange(1, normal.sum() + 1)).sum())
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
    pieces = [name.encode() if ok else b"" for name, ok in zip(names, normal)]
    trie = build_trie({piece: i for i, piece in enumerate(pieces) if piece})
    for byte, i in enumerate(byte_ids):
        pieces[i] = bytes([byte])
    scores = np.where(normal, scores, np.inf).astype(np.float32)
    return Vocabulary(pieces, scores, byte_ids, *trie)


def cut(vocabulary: Vocabulary, chunks: list[bytes]) -> list[bytes]:
    """The ids (little-endian 32-bit) of the best cut of each non-empty chunk of text."""
    v = vocabulary
    sizes = np.array([len(chunk) for chunk in chunks])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(chunks) + b"\0", np.uint8).astype(np.int32)
    ends_at = np.repeat(offsets[1:], sizes)
    begins = np.flatnonzero((data[:-1] & 0xC0) != 0x80)  # first bytes of characters
    after = np.append(begins[1:], len(data) - 1)  # where the next character begins

    # All pieces at all places: walk the trie from every character at once.
    found = []
    single = np.zeros(len(begins), bool)
    which, node, depth = np.arange(len(begins)), np.zeros(len(begins), np.int32), 0
    while len(which):
        at = begins[which] + depth
        child = v.base[node] + data[at]
        on = (v.check[child] == node) & (at < ends_at[begins[which]]) & (child > 0)
        which, node, depth = which[on], child[on], depth + 1
        piece = v.piece_at[node]
        hit = piece >= 0
        found.append((begins[which[hit]], begins[which[hit]] + depth, piece[hit]))
        single[which[hit]] |= begins[which[hit]] + depth == after[which[hit]]
    found.append((begins[~single], after[~single], np.full((~single).sum(), -1)))
    start, end, piece = (np.concatenate(x) for x in zip(*found))
    lowest = v.scores.min() - np.float32(UNKNOWN_PENALTY)
    score = np.where(piece >= 0, v.scores[piece], lowest).astype(np.float32)

    # Viterbi: extend the best cut that ends at each place, place after place within all chunks at once.
    local = start - np.repeat(offsets[:-1], sizes)[start]
    order = np.argsort(local, kind="stable")
    start, end, piece, score = start[order], end[order], piece[order], score[order]
    steps = np.searchsorted(local[order], np.arange(sizes.max() + 1))
    # A place holds the best cut up to the byte before it; the first place of a chunk is apart from the last one's end.
    chunk_of = np.repeat(np.arange(len(chunks)), sizes)
    start, end = start + chunk_of[start], end + chunk_of[start]
    best = np.full(len(data) + len(chunks), -np.inf, np.float32)
    best[offsets[:-1] + np.arange(len(chunks))] = 0
    origin = np.zeros(len(best), np.int64)
    taken = np.full(len(best), -1, np.int64)
    for low, high in zip(steps[:-1], steps[1:]):
        if low == high:
            continue
        total = best[start[low:high]] + score[low:high]
        to = end[low:high]
        better = np.flatnonzero(total > best[to])
        to = to[better]
        best[to], origin[to], taken[to] = total[better], start[low:high][better], piece[low:high][better]

    # Walk back from the ends, all chunks at once; the byte of a place is one less for each chunk before it.
    chunk, place = np.arange(len(chunks)), offsets[1:] + np.arange(len(chunks))
    first = offsets[:-1] + np.arange(len(chunks))
    steps_back = []
    while len(chunk):
        steps_back.append((chunk, origin[place], place, taken[place]))
        place = origin[place]
        on = place > first[chunk]
        chunk, place = chunk[on], place[on]
    chunk, start, end, piece = (np.concatenate(x) for x in zip(*steps_back))
    order = np.argsort(end)
    chunk, start, end, piece = chunk[order], start[order], end[order], piece[order]
    repeats = np.where(piece < 0, end - start, 1)
    within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    raw = v.byte_ids[data[np.repeat(start - chunk, repeats) + within]]
    ids = np.where(np.repeat(piece, repeats) < 0, raw, np.repeat(piece, repeats)).astype("<i4")
    counts = np.bincount(chunk, repeats, len(chunks)).astype(np.int64)
    packed, bounds = ids.tobytes(), 4 * np.concatenate([[0], np.cumsum(counts)])
    return [packed[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _words(text: str) -> list[str]:
    """A text's chunks: a word stands for itself after one marker; one that starts with a space or newline is literal."""
    if not text:
        return []
    lines = text.replace("\n", " \n")
    if text[0] != " " and text[-1] != " " and lines[0] != " " and "  " not in lines:
        return lines.split(" ")
    chunks = _CHUNK.findall(" " + text)
    return [x[1:] if len(x) > 1 and x[1] not in " \n" else x for x in chunks]


def _literal(word: str) -> bytes:
    return (word if word[0] in " \n" else " " + word).replace(" ", MARKER).encode()


class Encoder:
    """Encodes texts with one vocabulary; remembers the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = sorted(words, key=len)  # words cut together take as many steps as the longest
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            self.known.update(zip(part, cut(self.vocabulary, [_literal(word) for word in part])))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Little-endian 32-bit ids of each text (null or empty: none)."""
        out = []
        for first in range(0, len(texts), 256):
            if len(self.known) > MAX_REMEMBERED:
                self.known = {}
            words = [_words(text or "") for text in texts[first : first + 256].to_pylist()]
            out += joined_ids(words, self.known, self._learn)
        return pa.array(out, pa.binary())


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of a sequence of ids: markers become spaces, less the one put in front."""
    joined = b"".join(map(vocabulary.pieces.__getitem__, ids.tolist()))
    return joined.decode("utf-8", "replace").replace(MARKER, " ")[1:]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This process's encoder for a model file, kept between tasks."""
    return Encoder(load_vocabulary(path))


def piece_ids(text: str, path: str) -> Column:
    """The piece ids of each whole text (null or empty: none). ``path`` names a model file on every executor."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = [np.empty(0, np.int32)], [0]
        for first in range(0, len(texts), 256):  # a few texts at a time, to hold one copy of the ids only
            packed = encoder(path).encode(texts[first : first + 256]).to_pylist()
            ids.append(np.frombuffer(b"".join(packed), "<i4"))
            sizes += [len(x) // 4 for x in packed]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.concatenate(ids)))

    return encode(F.col(text))


def piece_text(ids: str, path: str) -> Column:
    """The text of each array of piece ids (null: null)."""

    @F.arrow_udf("string")
    def restore(arrays: pa.Array) -> pa.Array:
        vocabulary = encoder(path).vocabulary
        parts = []
        for first in range(0, len(arrays), 256):
            some = arrays[first : first + 256]
            texts = [decode(vocabulary, x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in some]
            parts.append(pa.array(texts, pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return restore(F.col(ids))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, ids, n_tokens and whether decoding the ids gives the text back (null text: as if empty).

    Only texts that themselves hold the marker character do not come back.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def code(texts: pa.Array) -> pa.Array:
        here = encoder(path)
        ids, sizes, restored = [np.empty(0, np.int32)], [0], []
        for first in range(0, len(texts), 256):
            some = texts[first : first + 256]
            for text, packed in zip(some.to_pylist(), here.encode(some).to_pylist()):
                ids.append(np.frombuffer(packed, "<i4"))
                sizes.append(len(ids[-1]))
                restored.append(decode(here.vocabulary, ids[-1]) == (text or ""))
        arrays = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([arrays, pa.array(restored, pa.bool_())], ["ids", "restored"])

    # Both ways in one function, so that a task needs one worker with one vocabulary.
    coded = docs.select("doc_id", code.asNondeterministic()("text").alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.restored")


def encode_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, by the model file in the folder that TOKENIZER_DIR names."""
    return encode_documents(load(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
