"""Learning which name-match candidates reviewers accept.

Reviewed decisions (the latest per boundary name and candidate) label pairs
of texts.  Each pair gets features computed from the two texts alone: gestalt
similarity as written and ignoring case and outer space, length ratio,
equality ignoring case, whether one text contains the other, and the tier.
A logistic regression (Spark ML, trained on the executors) then scores the
pending candidates of the review queue, so reviewers see likely accepts
first.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.text import trim_ws
from atlaspark.operators.matching import gestalt
from atlaspark.sources.tables import load

FEATURES = ["sim", "sim_folded", "len_ratio", "same_folded", "contains", "is_fuzzy"]


def pair_features(pairs: DataFrame, name: str = "name", candidate: str = "candidate", tier: str = "tier") -> DataFrame:
    """Numeric features of (boundary name, candidate) pairs; ``tier`` is
    'contains'/'fuzzy' or 2/3."""
    n, c = F.col(name), F.col(candidate)
    nf, cf = F.lower(trim_ws(n)), F.lower(trim_ws(c))
    ln, lc = F.length(n), F.length(c)
    fuzzy = (F.col(tier).cast("string") == "fuzzy") | (F.col(tier).cast("string") == "3")
    return pairs.withColumns({
        "sim": gestalt(c, n),
        "sim_folded": gestalt(cf, nf),
        "len_ratio": (F.least(ln, lc) / F.greatest(ln, lc)).cast("double"),
        "same_folded": (nf == cf).cast("double"),
        "contains": (F.instr(nf, cf) > 0).cast("double") + (F.instr(cf, nf) > 0).cast("double"),
        "is_fuzzy": fuzzy.cast("double"),
    })


def training_set(decisions: DataFrame) -> DataFrame:
    latest = decisions.groupBy("name", "candidate").agg(
        F.max_by(F.struct("decision", "tier"), F.struct("decided_at", "decision_id")).alias("d")
    )
    rows = latest.select("name", "candidate", F.col("d.tier").alias("tier"), (F.col("d.decision") == "accept").cast("double").alias("label"))
    return pair_features(rows)


def fit_acceptance(train: DataFrame, reg: float = 0.01):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    model = lr.fit(assembler.transform(train.fillna(0.0, subset=FEATURES)))
    return assembler, model


def score_pairs(assembler, model, pairs: DataFrame) -> DataFrame:
    feats = assembler.transform(pairs.fillna(0.0, subset=FEATURES))
    scored = model.transform(feats)
    from pyspark.ml.functions import vector_to_array

    return scored.withColumn("p_accept", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def learn_match_acceptance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending review-queue candidates with a learned acceptance probability,
    most likely accepts first."""
    from atlaspark.plans.matching import match_review_queue

    decisions = load(spark, base_dir, "match_decisions")
    train = training_set(decisions)
    queue = match_review_queue(spark, base_dir).filter("pending")
    pairs = pair_features(queue, "name", "country", "tier")
    classes = train.select("label").distinct().count()
    if classes < 2:
        # Nothing to learn from yet: all pending pairs share one prior.
        prior = None if classes == 0 else train.first()["label"]
        scored = pairs.withColumn("p_accept", F.lit(prior).cast("double"))
    else:
        assembler, model = fit_acceptance(train)
        scored = score_pairs(assembler, model, pairs)
    return scored.select("feature_id", "name", "country", "tier", "score", "p_accept").orderBy(
        F.col("p_accept").desc(), "feature_id", "country"
    )

