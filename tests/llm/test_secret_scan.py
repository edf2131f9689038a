"""Secrets in texts made up for the test; all credentials here are invented."""

import base64
import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from atlaspark.llm import secret_scan

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(TOKENIZERS, secret_scan.RANK_FILE)
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="needs the folder of vocabulary files in TOKENIZER_DIR")

KEY = base64.b64encode(random.Random(1).randbytes(30)).decode()


def named_only(text):
    return [span for span in secret_scan.find_secrets(text, RANKS) if span[1] != "random"]


def test_named_formats_follow_their_patterns():
    assert named_only('Token = "abcdefgh"') == [(0, "assign", 17)]
    assert named_only("api_key:abcdefg") == []  # seven characters
    assert named_only("token=token: abcdefgh") == []  # the short match takes the second word
    assert named_only("ſecret=abcdefgh") == []  # only ASCII letters have two cases here
    assert named_only("é AKIA" + "A" * 12) == [(2, "access", 18)]
    assert named_only("AKIA" + "A" * 11) == []
    assert named_only("x" + "0a" * 16) == [(1, "hex", 33)] and named_only("0a" * 15 + "0") == []
    assert named_only("secret=" + "0a" * 16) == [(0, "assign", 39), (7, "hex", 39)]


def test_random_strings_are_found_and_harmless_ones_left():
    assert secret_scan.find_secrets(f"see {KEY} there", RANKS) == [(4, "random", 4 + len(KEY))]
    assert [kind for _, kind, _ in secret_scan.find_secrets(f"password={KEY}", RANKS)] == ["assign"]
    for text in (
        hashlib.sha256(b"x").hexdigest().upper(), "123e4567-E89B-12d3-a456-426614174000", "45391488034364674539",
        "my_variable_name_with_2_numbers", "com/example/package2/ClassName", "x" * 500 + "1", "sha256-" + base64.b64encode(bytes(32)).decode(),
    ):
        assert secret_scan.find_secrets(text, RANKS) == []
    found = [bool(secret_scan.find_secrets(base64.b64encode(random.Random(i).randbytes(30)).decode(), RANKS)) for i in range(200)]
    assert sum(found) >= 190


def test_very_long_texts_take_linear_time():
    start = time.time()
    text = "Ab1" * 300_000 + " token" * 100_000 + " " * 300_000
    secret_scan.find_secrets(text, RANKS)
    assert time.time() - start < 10


def test_documents_get_counts_checksums_and_spans(spark, tmp_path):
    texts = ["secret: 'abcdefgh12' " + "0a" * 20, f"{KEY} and token=12345678", "", None, "plain words"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, texts[0], None)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    out = secret_scan.scan_documents(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    got = {r.doc_id: tuple(r)[1:] for r in out.collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    first = "assign:0:19,hex:21:61"
    assert got[0] == (1, 0, 1, digest(first), first) == got[None]
    end = len(KEY) + 5
    assert got[1] == (1, 0, 0, digest(f"assign:{end}:{end + 14}"), f"random:0:{len(KEY)},assign:{end}:{end + 14}")
    assert got[2] == got[3] == got[4] == (0, 0, 0, digest(""), "")
    assert out.where("false").count() == 0 and spark.createDataFrame([], "text string").select(secret_scan.secrets("text", RANKS)).count() == 0


def test_spans_match_a_plain_search(spark, odd):
    kinds = {
        "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    got = {r[0]: r[1] for r in docs.select("doc_id", secret_scan.as_text(secret_scan.secrets("text", RANKS))).collect()}
    for doc_id, text in docs.where(F.col("doc_id").isNotNull()).collect():
        want = [(m.start(), list(kinds).index(k), f"{k}:{m.start()}:{m.end()}") for k, (p, g, n) in kinds.items() for m in re.finditer(p, text or "") if len(m[g]) >= n]
        assert [x for x in got[doc_id].split(",") if x and not x.startswith("random")] == [x for *_, x in sorted(want)]
