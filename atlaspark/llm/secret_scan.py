"""Secrets in texts: named formats, and random strings found by a token-efficiency test.

Vocabulary tokens cover ordinary words, names and paths with few tokens each.
A random string has no frequent parts, so it takes a token for every one or two
characters. Long runs of key characters that mix letters and digits are
therefore encoded, and those with few characters per token are reported, unless
they are digests or identifiers by their form.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.sources.tables import load

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run with fewer characters per token counts as random: random keys have 1.0 to 1.7; paths, dated names and numbers 1.8 and more.
RANDOM_RATIO = 1.75
#: Shorter runs say too little.
RANDOM_LENGTH = 20
#: Runs are encoded in slices of so many characters, so that time is linear in their length.
SLICE = 512

# Named formats: pattern, the group whose length counts, and its least length.
FORMATS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: All kinds, in the order in which spans with the same start stand.
KINDS = [*FORMATS, "random"]

_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{RANDOM_LENGTH},}}")
_MIXED = re.compile(r"(?=[^0-9]*[0-9])[^A-Za-z]*[A-Za-z]")
# Digests in hexadecimal, by their lengths (128 to 512 bits), and ids in groups of 8, 4, 4, 4 and 12 digits.
_HARMLESS = re.compile(
    r"(?:sha(?:1|224|256|384|512)-?|md5-?)?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|sha(?:256|384|512)-[A-Za-z0-9+/]{43,86}={0,2}"
)


@lru_cache(maxsize=1)
def vocabulary(path: str):
    """This process's encoder for a rank file, kept between tasks."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def characters_per_token(run: str, path: str) -> float:
    encode = vocabulary(path).encode_ordinary
    return len(run) / sum(len(encode(run[at : at + SLICE])) for at in range(0, len(run), SLICE))


def find_secrets(text: str, path: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in code points, by start, then kind; random runs only where no other format matches."""
    spans = []
    for kind, (pattern, group, least) in FORMATS.items():
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    named = sorted((start, end) for start, _, end in spans)
    at = last = 0  # named formats before ``at`` start before the run; the furthest of them ends at ``last``
    for run in _RUN.finditer(text):
        while at < len(named) and named[at][0] < run.end():
            last = max(last, named[at][1])
            at += 1
        if last > run.start() or not _MIXED.match(run[0]) or _HARMLESS.fullmatch(run[0]):
            continue
        if characters_per_token(run[0], path) < RANDOM_RATIO:
            spans.append((run.start(), "random", run.end()))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


def secrets(text: str, path: str) -> Column:
    """The secrets of each whole text: an array of kind, start and end (exclusive), in code points (null text: none).

    ``path`` names a rank file of the tiktoken library on every executor.
    """

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [
            [{"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text or "", path)]
            for some in (texts[at : at + 256] for at in range(0, len(texts), 256))
            for text in some.to_pylist()
        ]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan.asNondeterministic()(F.col(text))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: how many of each named format, a checksum of their spans, and the spans of all kinds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    found = load(spark, base_dir, "documents").select("doc_id", secrets("text", path).alias("found"))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [F.size(F.array_remove(kinds, other)) for other in FORMATS]
    counts = [(F.size("found") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(FORMATS, counts)]
    named = as_text(F.filter("found", lambda x: x["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(named, 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"))
