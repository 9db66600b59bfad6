import numpy as np

from storeroom.llm.quality_ranking import ACCEPTED, FEATURES, PENALTY, fit_preferences, learn_quality, text_features, with_quality


def test_held_out_accuracy(documents, spark, prose):
    good = [(i, prose(i, 30 + i % 200) + ".", "s") for i in range(300)]
    bad = [(1000 + i, " | ".join(prose(i, 30 + i % 50).upper().split()), "s") for i in range(100)]
    odd = [(5000, None, "s"), (5001, "", "s"), (5002, "x" * 200_000, "s"), (0, good[0][1], "s")]
    docs = documents(good + bad + odd)
    labels = spark.createDataFrame([(i, int(i < 1000), "x") for i, _, _ in good + bad if i % 2] + [(None, 1, ""), (3, None, ""), (9999, 0, "")],
                                   "doc_id long, quality int, text string")
    scored = with_quality(docs, learn_quality(docs, labels), "score")
    assert scored.columns == [c for c in docs.columns if c != "score"] + ["score"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i, _, _ in good + bad if i % 2 == 0]
    assert np.mean([(scores[i] >= ACCEPTED) == (i < 1000) for i in held_out]) > 0.95


def test_without_labels_all_are_accepted(documents, spark):
    docs = documents([(1, "a text", "s"), (2, None, "s")])
    model = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(r.quality_score > ACCEPTED for r in with_quality(docs, model).collect())
    assert with_quality(documents([]), model).count() == 0


def test_ranking_follows_preferences():
    assert len(text_features(b"")) == len(text_features("É!".encode())) == len(FEATURES)
    draw = np.random.default_rng(1)
    good, bad = draw.normal(1, 1, (500, 4)), draw.normal(-1, 1, (500, 4))
    model = fit_preferences(good, bad, 0.5)
    assert (model.scores(good) >= ACCEPTED).mean() > 0.9 > 0.1 > (model.scores(bad) >= ACCEPTED).mean()


def test_all_labelled_documents_count(documents, spark):
    # Made-up texts, more of them than a fit in memory would take: 9,000 good and 9,000 bad ones.
    texts = [f"word{i} of a calm text, {'and more ' * (i % 7)}." if i % 2 else f"X | {i} | {'Y ' * (i % 5)}" for i in range(18_000)]
    docs = documents([(i, text, "s") for i, text in enumerate(texts)])
    labels = spark.range(18_000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    model = learn_quality(docs, labels)
    features = np.array([text_features(t.encode()) for t in texts])
    assert np.allclose(model.mean, features.mean(axis=0), rtol=1e-6, atol=0)
    # The line leaves out as many documents as there are bad ones.
    assert abs(np.sort(model.scores(features))[9_000] - ACCEPTED) < 1e-5


def test_weights_minimise_the_loss_of_all_pairs():
    draw = np.random.default_rng(4)
    good, bad = draw.normal(0.4, 1, (90, 3)), draw.normal(-0.4, 1, (60, 3))
    model = fit_preferences(good, bad, 0.4)
    z_good, z_bad = (np.hstack([z, z * z / 4]) for z in ((part - model.mean) / model.scale for part in (good, bad)))
    lead = (z_good[:, None] - z_bad[None]).reshape(-1, 6)
    lost = 1 / (1 + np.exp(lead @ model.weights))
    assert np.abs(PENALTY * model.weights - lead.T @ lost / len(lead)).max() < 1e-3
