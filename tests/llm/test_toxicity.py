import random
import zlib

import numpy as np

from thermocline.llm.toxicity import Network, labelled_sample, score_toxicity, train


def test_gradients_equal_finite_differences():
    net, r = Network(), np.random.default_rng(1)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    words, at, label = [[0], [5, 6], [7], [8, 9, 5]], r.integers(0, 4, (6, 5)), r.integers(0, 2, 6)

    def loss():
        logit = net.forward(net.gates(words)[0].astype(np.float64), at)
        return np.mean(np.logaddexp(0, logit) - label * logit)

    found = net.gradients(words, at, label)
    for name, value in net.p.items():
        spot = tuple(np.argwhere(np.abs(found[name]) == np.abs(found[name]).max())[0])
        value[spot] += 1e-2
        high = loss()
        value[spot] -= 2e-2
        low = loss()
        value[spot] += 1e-2
        assert np.isclose((high - low) / 2e-2, found[name][spot], rtol=0.02), name


def test_learns_words_and_stems_and_scores_whole_texts(spark):
    r = random.Random(3)
    syllables = ["an", "er", "tion", "th", "re", "ou", "st", "in", "le", "va"]
    word = lambda: "".join(r.choices(syllables, k=r.randrange(1, 4)))
    rude = lambda: r.choice(["grubber", "Snork,", "blorx" + word()])   # made-up insults
    rows, toxic = [], {}
    for i in range(1500):
        text = [word() for _ in range(r.choice([3, 30, 100]))]
        toxic[i] = int(r.random() < 0.2)
        if toxic[i]:
            text.insert(r.randrange(len(text)), rude())
        rows.append((i, " ".join(text), "a"))
    extra = [(9001, " ".join([word() for _ in range(5000)] + ["snork"]), "a"), (9002, " ".join(word() for _ in range(5000)), "a"), (9003, None, "a"), (9003, "", "a"), (None, "ou", None)]
    docs = spark.createDataFrame([*rows, *extra], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*toxic.items(), (None, 1), (9002, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels).collect()
    assert len(got) == len(rows) + len(extra)
    held = [x for x in got if x.held_out and x.doc_id < 9000]
    assert {x.doc_id for x in held} == {i for i in toxic if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(x.predicted == toxic[x.doc_id] for x in held) > 0.95 * len(held)
    late = {x.doc_id: x.predicted for x in got if x.doc_id is None or x.doc_id > 9000}
    assert late == {9001: 1, 9002: 0, 9003: 0, None: 0}


def test_learns_from_long_texts(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choices(["an", "er", "th", "ou", "st", "in"], k=2))
    texts = [[word() for _ in range(1200)] for _ in range(240)]
    for text in texts[::2]:
        text.insert(r.randrange(len(text)), "grubber")                 # a made-up insult
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(len(texts))], "doc_id long, toxic int")
    held = [x for x in score_toxicity(docs, labels).collect() if x.held_out]
    assert len(held) > 50 and all(x.predicted == (x.doc_id + 1) % 2 for x in held)


def test_sample_is_bounded_by_rows_and_characters(spark):
    docs = spark.createDataFrame([(i, "x" * (1000 * (i % 2) + 10)) for i in range(400)] + [(7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    every = labelled_sample(docs, labels, 1000, 10**9)
    assert len(every) == sum(zlib.crc32(str(i).encode()) % 3 != 1 for i in range(400))
    some = labelled_sample(docs, labels, 1000, 20_000)
    assert some == every[: len(some)] and 15_000 < sum(len(t) for t, _ in some) <= 20_000
    assert len(labelled_sample(docs, labels, 50, 10**9)) <= 50


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(docs, none).collect()] == [0]
    assert score_toxicity(docs.limit(0), none).count() == 0
    assert train(["a"], [1]).probability(np.zeros(1)) > 0.9
