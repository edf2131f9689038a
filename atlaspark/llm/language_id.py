"""Language identification by prediction by partial matching over bytes.

Each language has a variable-order context tree: how often each byte followed
each context of up to ``ORDER`` bytes in its training texts. A byte costs
-log2 of its probability after the longest known context; a byte not seen there
pays the context's escape probability (new symbols over all symbols plus new
symbols) and is looked up after the next shorter context, down to a uniform
choice of 256. The statistics are frozen after training and hold only what each
language has seen. A text's code length in a language is an exact sum over all
its bytes. The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.text_arrays import pieces, utf8_column
from atlaspark.session import run_folder
from atlaspark.sources.tables import load

#: Contexts hold up to so many bytes.
ORDER = 3
#: Expected number of labelled documents per language that the trees are fitted on.
FIT_DOCUMENTS = 3000
PREDICTION = "language string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths in bits, by the number of context bytes.

    ``seen[order]`` has the ascending keys and costs of bytes seen after a context: the language's number, then the
    context's bytes and the byte. ``escapes[order]`` has those of the contexts, for all other bytes.
    """

    languages: list[str]
    seen: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with ORDER zeros before each text, and the positions of the texts' own bytes."""
    at = np.arange(len(data)) + np.repeat(ORDER * np.arange(1, len(offsets)), np.diff(offsets))
    out = np.zeros(len(data) + ORDER * (len(offsets) - 1), np.uint8)
    out[at] = data
    return out, at


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte of the texts with the ORDER bytes before it, packed in an integer."""
    padded, at = _padded(data, offsets)
    packed = np.zeros(len(at), np.int64)
    for back in range(ORDER, -1, -1):
        packed = packed << 8 | padded[at - back]
    return packed


def _count_grams(batches):
    """Counts of each language's runs of ORDER + 1 bytes, packed in an integer, by piece of a batch."""
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for language in sorted(set(languages)):
            data, offsets = utf8_column(batch.column(1).filter(pa.array(languages == language)))
            for _, _, part, ends in pieces(data, offsets):
                grams, counts = np.unique(_grams(part, ends), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["language", "gram", "n"]
                )


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", fit_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn the languages named in ``labelled``; rows without text or language teach nothing.

    The trees are fitted on a sample of about ``fit_documents`` whole texts per
    language (all, where there are fewer), chosen by a hash of the row. Only
    the sample's gram counts reach the driver.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("language"), F.col(text).alias("text"), F.xxhash64(*labelled.columns).alias("draw")
    )
    # Read back, the shares have a known size: while they are few, Spark sends them to the texts instead of moving those.
    share = F.least(F.lit(1.0), fit_documents / F.count("*")) * (1 << 30)
    folder = run_folder(labelled.sparkSession, "language_shares")
    known.groupBy("language").agg(share.cast("long").alias("share")).write.parquet(folder)
    known = known.join(labelled.sparkSession.read.parquet(folder), "language")
    counts = (
        known.where(F.pmod("draw", F.lit(1 << 30)) < F.col("share"))
        .select("language", "text")
        .mapInArrow(_count_grams, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return tabulate(*(counts.column(c).to_numpy() for c in ("language", "gram", "n")))


def tabulate(language: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """The code lengths of all languages, from counts of their grams."""
    languages, language = np.unique(language.astype(str), return_inverse=True)
    seen, escapes = [], []
    for order in range(ORDER + 1):
        keys, at = np.unique(language << 32 | gram & (1 << 8 * (order + 1)) - 1, return_inverse=True)
        counts = np.bincount(at, n, len(keys))
        contexts, at = np.unique(keys >> 32 << 32 | (keys & 0xFFFFFFFF) >> 8, return_inverse=True)
        new = np.bincount(at, minlength=len(contexts))
        total = np.bincount(at, counts, len(contexts)) + new
        seen.append((keys, -np.log2(counts / total[at]).astype(np.float32)))
        escapes.append((contexts, -np.log2(new / total).astype(np.float32)))
    return LanguageModel([str(x) for x in languages], seen, escapes)


def gram_costs(model: LanguageModel, grams: np.ndarray) -> np.ndarray:
    """Bits of each gram's last byte after the others in each language: (grams, languages)."""
    bits = np.zeros((len(grams), len(model.languages)), np.float32)
    for language in range(len(model.languages)):
        left = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            own = grams[left] & (1 << 8 * (order + 1)) - 1
            known, cost = _look_up(model.seen[order], language << 32 | own)
            bits[left, language] += cost
            left, own = left[~known], own[~known]
            bits[left, language] += _look_up(model.escapes[order], language << 32 | own >> 8)[1]
        bits[left, language] += 8
    return bits


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a table has, and their values (0 for others)."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    known = table[0][at] == keys
    return known, np.where(known, table[1][at], 0)


def code_lengths(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each text in each language: (texts, languages)."""
    bits = np.zeros((len(offsets) - 1, len(model.languages)))
    for first, end, part, ends in pieces(data, offsets):
        if not len(part):
            continue
        grams, at = np.unique(_grams(part, ends), return_inverse=True)
        cost = gram_costs(model, grams)
        filled = np.flatnonzero(np.diff(ends))
        for language in range(len(model.languages)):
            bits[first + filled, language] = np.add.reduceat(cost[:, language][at], ends[filled], dtype=np.float64)
    return bits


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A column of ``PREDICTION`` structs for the whole texts of a column.

    ``language`` is the one with the shortest code (ties: the first by name),
    ``und`` where the text is null or has no letter or no language was learned;
    ``score`` is its posterior probability from 0 to 1 (0 for ``und``), and
    ``bits_per_byte`` the mean cost of a byte in it (null for ``und``).
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        model = shared.value
        data, offsets = utf8_column(texts)
        known = np.array(lettered.fill_null(False).to_numpy(zero_copy_only=False), bool)
        if not model.languages:
            known[:] = False
            best = score = per_byte = np.zeros(len(known))
            names = np.array(["und"])
        else:
            bits = code_lengths(model, data, offsets)
            best, least = bits.argmin(1), bits.min(1)
            score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            per_byte = least / np.maximum(np.diff(offsets), 1)
            names = np.array(model.languages)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.where(known, names[best.astype(int)], "und"), pa.string()),
                pa.array(np.where(known, score, 0.0)),
                pa.array(per_byte, mask=~known),
            ],
            ["language", "score", "bits_per_byte"],
        )

    # Else a filter on the result would have Spark run the function twice, in two workers at a time.
    return predict.asNondeterministic()(F.col(text), F.col(text).rlike(r"\p{L}"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of documents that models never learn from (null id: no)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by trees fitted on documents outside the held-out fifth."""
    docs = load(spark, base_dir, "documents")
    model = fit(docs.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.bits_per_byte")
