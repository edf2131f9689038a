"""The acceptance model ranks held-out reviewed pairs better than chance."""

import random

from atlaspark.plans.learning import fit_acceptance, pair_features, score_pairs


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    # Made-up names: accepted candidates are spelling variants, rejected ones other places.
    base = ["Haland", "Venor", "Athurene", "Quindelania", "Linand", "Kelor", "Moresh", "Valovo", "Fenania", "Sava"]
    rows = []
    for i in range(200):
        name = rng.choice(base) + rng.choice(["", " Region", " Province"])
        if i % 2 == 0:
            cand = rng.choice([name.upper(), " " + name + " ", name[:-1], name.lower()])
            label = 1.0
        else:
            cand = rng.choice([b for b in base if not name.startswith(b)]) + rng.choice(["", " Shire"])
            label = 0.0
        rows.append((name, cand, rng.choice(["contains", "fuzzy"]), label, i))
    df = pair_features(spark.createDataFrame(rows, "name string, candidate string, tier string, label double, i int"))
    train, test = df.filter("i % 4 != 0"), df.filter("i % 4 = 0")
    assembler, model = fit_acceptance(train)
    scored = score_pairs(assembler, model, test).collect()
    correct = sum((r.p_accept >= 0.5) == (r.label == 1.0) for r in scored)
    assert correct / len(scored) >= 0.9
