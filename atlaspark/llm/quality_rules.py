"""Document quality rules applied as a short-circuit cascade.

Every rule names the documents that it rejects by a SQL condition on measures of
the text. On a sample of documents, each rule's running time and share of
rejected documents are measured; the rules then run in order of documents
rejected per second, and a document meets no further rule once one has rejected
it. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import math
import re
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.sources.tables import load

#: Expected number of documents in the sample that orders the rules.
SAMPLE_DOCUMENTS = 5000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words of an array stand in three-word windows that occur twice or more in it.

    Each window becomes a number: its hash above, its place in as many low bits
    as the places need. Sorted, equal windows are neighbours; neighbours are
    compared word by word.
    """

    def windows(w: Column) -> Column:
        pairs = F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b))
        triples = F.zip_with(pairs, F.slice(w, F.lit(3), F.size(w)), lambda h, c: F.xxhash64(h, c))
        return F.slice(triples, F.lit(1), F.size(w) - 2)

    def count(w: Column, bits: Column) -> Column:
        def place(x: Column) -> Column:
            return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

        def equal(a: Column, b: Column) -> Column:
            same_hash = F.call_function("shiftrightunsigned", a, bits) == F.call_function("shiftrightunsigned", b, bits)
            return same_hash & (F.slice(w, place(a) + 1, F.lit(3)) == F.slice(w, place(b) + 1, F.lit(3)))

        numbered = F.transform(windows(w), lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))
        found = _let(
            F.sort_array(numbered),
            lambda s: F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.when(equal(a, b), F.array(place(a), place(b)))),
        )
        places = F.array_distinct(F.flatten(F.filter(found, lambda x: x.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    counted = _let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(_let(F.ceil(F.log2(F.size(w) + F.lit(1))).cast("int"), lambda b: count(w, b))))
    return counted.cast("long")


def _measures() -> list[dict[str, Column]]:
    """Measures of the column ``text`` by name, in steps: a step's measures use those of the step before.

    A word is a run of characters other than ASCII white space.
    """
    words, lines = F.col("words"), F.col("lines")
    return [
        {
            "words": F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        },
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_repeat_words": repeated_window_words(words),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        },
    ]


#: The measures of the second step that the arrays of the first are for.
MEASURED_ON = {"words": {"n_words", "word_chars", "n_repeat_words"}, "lines": {"n_lines", "n_dup_lines"}}

#: A document fails the base rules with fewer than 50 words, or with over half of its words in repeated windows.
BASE_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
#: Further rules: markup or tables rather than prose, lines said again, odd word lengths, capitals only.
MORE_RULES = {
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "n_words > 0 and upper(text) = text and lower(text) <> text",
}
RULES = BASE_RULES | MORE_RULES


def measured(texts: DataFrame, wanted: set[str]) -> DataFrame:
    """``texts`` (a column ``text`` and others not named as a measure) with the wanted measures."""
    first, second = _measures()
    arrays = {name for name, users in MEASURED_ON.items() if users & wanted}
    texts = texts.withColumns({name: column for name, column in first.items() if name in wanted | arrays})
    return texts.withColumns({name: column for name, column in second.items() if name in wanted}).drop(*arrays)


def _measures_of(rule: str) -> set[str]:
    """The measures that a rule's SQL names."""
    return set(re.findall(r"\w+", rule)) & {"n_symbols"}.union(*MEASURED_ON.values())


def order_rules(docs: DataFrame, rules: dict[str, str] = RULES, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Names of the rules, those that reject most documents per second of work first (ties: by name).

    A rule's work is the time that it adds to a job that only reads the sample,
    the best of three runs. Times vary from run to run, so only their magnitude
    counts: how many times, in powers of four, a rule takes what reading takes.
    """
    total = docs.count()
    if not total:
        return sorted(rules)
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text")).sample(min(1.0, sample_documents / total), seed=7)
    sample = sample.repartition(8).persist()
    sample.count()

    def run(rule: str) -> tuple[int, float]:
        job, seconds = measured(sample, _measures_of(rule)).agg(F.count_if(F.expr(rule))), []
        for _ in range(3):
            began = time.perf_counter()
            rejected = job.collect()[0][0]  # planned at the first run only
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    _, reading = run("text is null")
    worth = {}
    for name, rule in rules.items():
        rejected, seconds = run(rule)
        worth[name] = rejected / 4 ** max(0, round(math.log(max(seconds / reading - 1, 1), 4)))
    sample.unpersist()
    return sorted(rules, key=lambda name: (-worth[name], name))


def verdict(order: list[str], rules: dict[str, str] = RULES) -> Column:
    """Whether a document passes all rules, tried in the given order until one rejects it."""
    cases = " ".join(f"when {rules[name]} then false" for name in order)
    return F.expr(f"case {cases} else true end") if order else F.lit(True)


def keep_good(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The documents that pass all rules, with their columns. Null text counts as empty; repeated rows stay.

    Each rule is a filter of its own with just the measures that it needs, so
    that a rejected document costs no later rule anything.
    """
    kept = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    for name in order_rules(docs, rules):
        kept = measured(kept, _measures_of(rules[name])).where(f"({rules[name]}) is not true").select("row", "text")
    return kept.select("row.*")


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and the cascade's verdict of every document."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    order = order_rules(docs)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rated = measured(docs.withColumn("text", F.coalesce("text", F.lit(""))), set().union(counts, *map(_measures_of, RULES.values())))
    failed = " or ".join(f"({rule})" for rule in BASE_RULES.values())
    return rated.select("doc_id", *counts, F.expr(failed).alias("base_failed"), verdict(order).alias("kept"))
