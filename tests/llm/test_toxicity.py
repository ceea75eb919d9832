"""Toxicity scores by held-out accuracy, calibration by brute force, and features of odd texts."""

import itertools
import random

import numpy as np
import pyarrow as pa

from tessera.llm import queries
from tessera.llm.toxicity import FEATURES, Isotonic, features, score_toxicity

SCHEMA = "doc_id long, text string, toxic string"


def test_held_out_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    # A twentieth of the labels contradicts the texts.
    assert sum(r.predicted == r.toxic for r in rows) >= 0.92 * len(rows) > 0
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.01


def test_odd_rows_and_labels(spark):
    # Made-up insults.
    rows = [(1, None, "x"), (2, "", "x"), (None, "you fool", "x"), (4, "you fool", "x"), (4, "you fool", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = lambda *x: spark.createDataFrame(x, "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, labels((9, 1), (1, None))).collect()] == [0.5] * 5
    scores = [r.score for r in score_toxicity(docs, labels((4, 1), (1, 0), (2, 1), (2, 0))).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert score_toxicity(docs.limit(0), labels((4, 1))).count() == 0


def test_features_of_made_up_insults():
    texts = ["You are an idiot.", "you are an 1d10t", "AN IDIOT!!", "", "!", "the cost is $100", "a" * 5]
    found = {name: features(pa.array(texts))[:, k].tolist() for k, name in enumerate(FEATURES)}
    assert found["insults"] == [0.25, 0.25, 0.5, 0, 0, 0, 0]
    assert found["disguised"] == [0, 0.25, 0, 0, 0, 0, 0]
    assert found["near_address"] == [0.25, 0.25, 0, 0, 0, 0, 0]
    assert found["repeated_shouts"][2] == 0.1 and found["stretched_letters"][6] == 0.6
    assert features(pa.array([], pa.string())).shape == (0, len(FEATURES))


def test_isotonic_fit_is_the_best_rising_one():
    draw = random.Random(2)
    for _ in range(30):
        scores = np.array([draw.randrange(5) for _ in range(7)]) / 4
        labels = np.array([draw.randrange(2) for _ in range(7)], float)
        values = np.unique(scores)
        loss = lambda shares: sum((shares[np.searchsorted(values, s)] - y) ** 2 for s, y in zip(scores, labels, strict=True))
        steps = {a / b for b in range(1, 8) for a in range(b + 1)}
        best = min(loss(x) for x in itertools.combinations_with_replacement(sorted(steps), len(values)))
        fit = Isotonic.fitted(scores, labels)
        # Each score belongs to the step of its block, the blocks being in order.
        sizes = np.array([sum(scores <= v) for v in values])
        assert (np.diff(fit.share) > 0).all() and len(fit.share) <= len(values) and sizes[-1] == 7
        shares = [min(fit.share, key=lambda x: abs(x - c)) for c in closest(fit, scores, labels, values)]
        assert abs(loss(shares) - best) < 1e-9


def closest(fit, scores, labels, values):
    """The best rising shares by the formula of largest means of earlier and smallest of later scores."""
    mean = lambda a, b: labels[(scores >= values[a]) & (scores <= values[b])].mean()
    return [max(min(mean(a, b) for b in range(k, len(values))) for a in range(k + 1)) for k in range(len(values))]


def test_insults_of_no_list_are_learned_by_their_beginnings(spark):
    # Made-up words: toxic texts have compounds of one that no list of insults knows, clean ones of its anagram.
    draw = random.Random(4)
    plain = ["".join(draw.choices("aeiou" + "lmnrst" * 2, k=draw.randrange(2, 9))) for _ in range(400)]
    text = lambda toxic: " ".join(draw.choices(plain, k=40) + [("zworbel" if toxic else "zrowbel") + draw.choice(plain) for _ in range(2)])
    rows = [(n, text(n % 5 == 0), n % 5 == 0) for n in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = docs.where("doc_id < 1000").selectExpr("doc_id", "int(toxic) as toxic")
    unseen = score_toxicity(docs, labels).join(docs, "doc_id").where("doc_id >= 1000").collect()
    assert len(unseen) == 500 and all((r.score >= 0.5) == r.toxic for r in unseen)
