"""Token alignment on texts made up for the test, against a plain version on whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from atlaspark.llm import token_alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS, PIECES = (os.path.join(TOKENIZERS, name) for name in (token_alignment.RANK_FILE, token_alignment.PIECE_FILE))
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="needs the folder of vocabulary files in TOKENIZER_DIR")

PARTS = [
    " ", "  ", "\n", "\n\n", "\r\n", "\r", "\t", "\xa0", "　", " ", "\x85", "\x00", "\x1c", "​", "▁", "a", "The", "it's", "();", "{", "é",
    "日本", "🙂", "12", "3456", "=====", "-----------------", "<s>", "<|endoftext|>", "<0x0A>", "word", ".", ",", "ing", "))));",
]


@pytest.fixture(scope="module")
def encoders():
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    # Byte-level vocabularies write each byte as a character: visible ones as they are, the others from 256 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in seen]
    byte_of = {chr(byte): byte for byte in seen} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    spell_a = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    return (lambda x: [(i, spell_a(i)) for i in a.encode(" " + x, add_special_tokens=False).ids]), (lambda x: [(i, spell_b(i)) for i in b.encode(x)])


def groups_of(text, encoders):
    if not text:
        return []
    a, b = (encode(text) for encode in encoders)
    if any(b"".join(piece for _, piece in side) != (" " + text).encode() for side in (a, b)):
        return []
    groups, here, ahead = [], ([], []), 0  # ahead: bytes of A tokens beyond those of B tokens
    a, b = iter(a), iter(b)
    while (token := next(a if ahead <= 0 else b, None)) is not None:
        here[ahead > 0].append(token[0])
        ahead += len(token[1]) if ahead <= 0 else -len(token[1])
        if not ahead:
            groups.append(here)
            here = ([], [])
    return groups


def brute_force(rows, encoders):
    found = [(doc_id, groups_of(text, encoders)) for doc_id, text in rows]
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, groups in found]
    count = Counter(pair for some in links for pair in set(some))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for (doc_id, groups), some in zip(found, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        sizes = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(some)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        out.append((doc_id, *sizes, sum(count[x] == best[x[0]] for x in some), sum(count[x] for x in some), digest))
    return Counter(out)


@pytest.mark.parametrize("block, fan_in", [(4_000_000, 64), (2000, 3)])
def test_same_links_and_counts_as_on_whole_texts(spark, encoders, monkeypatch, block, fan_in):
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
    monkeypatch.setattr(token_alignment, "SHARDS", 4)
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(1, 30)))) for i in range(600)]
    rows += [(i, "".join(rng.choices([" ", "\n", "The", "word", "ing", "."], k=20))) for i in range(600, 800)]
    rows += [(None, "a word"), (900, None), (901, ""), (902, " "), (903, "   "), (904, "a " * 5000), (905, "x" * 5000), (906, "=-" * 3000), rows[3], rows[3]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, shard int").repartition(3)
    # Blocks of few characters are cut in the workers, which read the module anew.
    first_pass = token_alignment.first_pass
    monkeypatch.setattr(token_alignment, "first_pass", lambda *files: first_pass(*files, block_chars=block))
    assert Counter(tuple(r) for r in token_alignment.align_documents(docs, RANKS, PIECES).collect()) == brute_force(rows, encoders)


def test_no_documents(spark):
    out = token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS, PIECES)
    assert out.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] and out.count() == 0


def test_hash_functions_are_minimal_and_perfect():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 32, n))
        function = token_alignment.build_hash(keys)
        assert sorted(token_alignment.hash_keys(function, keys)) == list(range(len(keys)))
        assert len(function) <= 0.6 * n + 200
