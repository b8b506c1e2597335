"""The naive Bayes industry classifier against a brute-force scorer and held-out data."""

import math
from collections import Counter, defaultdict

from tidyframe.operators import classify

FEATURES = ["city", "stage"]


def _brute_force(train, test):
    labelled = [r for r in train if r[2] is not None]
    n_c = Counter(r[2] for r in labelled)
    total = len(labelled)
    counts = defaultdict(int)
    values = defaultdict(set)
    for r in labelled:
        for i, f in enumerate(FEATURES):
            v = r[i] if r[i] is not None else classify.MISSING
            counts[(f, v, r[2])] += 1
            values[f].add(v)
    out = []
    for r in test:
        best = None
        for c, n in n_c.items():
            score = math.log(n) - math.log(total)
            for i, f in enumerate(FEATURES):
                v = r[i] if r[i] is not None else classify.MISSING
                score += math.log(counts.get((f, v, c), 0) + 1) - math.log(n + len(values[f]))
            key = (round(score, 6), c)
            best = key if best is None or key > best else best
        out.append(best[1])
    return out


def test_predictions_match_brute_force(spark):
    # Made-up rows: the city mostly decides the label.
    train = [("Oslo", "Seed", "Food")] * 5 + [("Oslo", "Seed", "Retail")] * 2 + [("Lima", None, "Retail")] * 4
    train += [("Pune", "Series A", "Data")] * 3 + [(None, "Seed", "Food")] + [("Oslo", "Seed", None)]
    test = [("Oslo", "Seed", None), ("Lima", "Seed", None), ("Pune", None, None), ("Rome", "Series Z", None),
            (None, None, None), ("Oslo", "Seed", None)]
    schema = "city string, stage string, label string"
    model = classify.fit(spark.createDataFrame(train, schema), "label", FEATURES)
    got = classify.predict(model, spark.createDataFrame(test, schema), "guess").collect()
    assert len(got) == len(test)
    want = Counter(zip([r[0] for r in test], _brute_force(train, test)))
    assert Counter((r.city, r.guess) for r in got) == want


def test_holdout_beats_majority_on_a_planted_signal(spark):
    rows = []
    for i in range(600):
        city = ["A", "B", "C"][i % 3]
        label = {"A": "Food", "B": "Retail", "C": "Data"}[city] if i % 10 else "Food"
        rows.append((city, ["Seed", "Series A"][i % 2], label))
    df = spark.createDataFrame(rows, "city string, stage string, label string")
    result = classify.holdout_accuracy(df, "label", FEATURES).first()
    assert result.test_rows > 50
    assert result.accuracy > 0.85 > result.baseline
