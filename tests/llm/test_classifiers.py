"""Language, quality and toxicity on labelled texts that training did not see."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tejido.llm import language, quality, recurrent, samples, toxicity

# The words and the labels are made up for these tests.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ein ung ber tz", "cc": "eau que oi tion é"}


def _word(rng, lang="aa"):
    return "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.choice([1, 2, 3, 4])))


def _scores(df):
    rows = df.collect()
    return {r.doc_id: r for r in rows}


def test_languages(spark, documents):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, " ".join(_word(rng, lang) for _ in range(30)).capitalize(), lang, "web"))
    rows += [(900, None, "aa", None), (901, "", "aa", None), (902, "12 — !", "bb", None), (903, "qqq", None, None)]
    found = _scores(language.identify_languages(documents(rows)))
    assert len(found) == len(rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert found[903].lang_pred in SYLLABLES
    held = [r for r in rows[:300] if found[r[0]].held_out]
    assert held and np.mean([found[r[0]].lang_pred == r[2] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_samples_are_bounded_and_repeatable(spark):
    rows = [(i, i % 7 > 0) for i in range(500)] + [(3, True)] * 9
    labels = spark.createDataFrame(rows, "doc_id long, y boolean")
    first, again = (samples.sample_per_class(labels.repartition(n), "y", 20).collect() for n in (3, 11))
    assert sorted(first) == sorted(again) and len(set(first)) == 40
    assert sum(r.label for r in first) == 20


def test_samples_fill_up_in_large_and_small_classes(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "case when id % 1000 = 0 then 1 when id % 7 = 0 then null else 0 end as y")
    found = samples.sample_per_class(labels, "y", 200).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in found} == {0: 200, 1: 30}


def test_no_known_language(spark, documents):
    docs = documents([(1, "abc", None, None), (2, None, None, None)])
    assert {r.lang_pred for r in language.identify_languages(docs).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, documents, kind):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(500):
        words, label = [_word(rng) for _ in range(rng.choice([8, 60, 200]))], int(rng.random() < 0.3)
        if kind == "toxic" and label:
            words[rng.randrange(len(words))] = "vrok" + rng.choice("aeiou") + _word(rng)
        if kind == "quality" and not label:
            words = [w for w in words[: len(words) // 4 + 1] for _ in range(4)]
        texts.append(" ".join(words))
        labels.append((i, label))
    texts += [None, "", "?!"]
    labels += [(0, labels[0][1]), (500, None), (None, 1), (7777, 0)]
    docs, table = documents(texts), spark.createDataFrame(labels, f"doc_id long, {kind} int")
    found = _scores(quality.score_quality(docs, table) if kind == "quality" else toxicity.score_toxicity(docs, table))
    assert len(found) == len(texts)
    held = [(i, y) for i, y in labels[:500] if found[i].held_out]
    assert np.mean([found[i].predicted == y for i, y in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())


def test_learns_from_long_toxic_documents(spark, documents):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(240):
        label = int(i % 3 == 0)
        words = [_word(rng) for _ in range(2500 if label else 40)]
        if label:
            at = rng.randrange(len(words) - 5)
            words[at : at + 5] = ["vrok" + rng.choice("aeiou") + _word(rng) for _ in range(5)]
        texts.append(" ".join(words))
        labels.append((i, label))
    assert min(len(t) for t, (_, y) in zip(texts, labels) if y) > 10_000
    found = _scores(toxicity.score_toxicity(documents(texts), spark.createDataFrame(labels, "doc_id long, toxic int")))
    assert np.mean([found[i].predicted == y for i, y in labels if found[i].held_out]) > 0.95


def test_without_labels(spark, documents):
    docs, none = documents(["a b", None], extra=["1 as toxicity", "2 as score"]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, none).count() == toxicity.score_toxicity(docs, none).count() == 2
    assert toxicity.drop_toxic(docs, none).columns == docs.columns
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(3)
    spelling = recurrent.Spelling(np.arange(5), np.array([1, 2, 3, 4, 9, 9]), np.array([0, 0, 1, 2, 3, 4]))
    word, label = np.array([[1, 2, 3, 0], [4, 5, 1, 1]]), np.array([1.0, 0.0])
    network = recurrent.Network.start()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    grad = network.slopes(spelling, word, label)

    def loss():
        logit = network.judge(spelling, word)
        return np.mean(np.log1p(np.exp(-logit)) * label + np.log1p(np.exp(logit)) * (1 - label))

    for name, weights in network.weights.items():
        place = tuple(rng.integers(0, min(n, 5)) for n in weights.shape)
        before, step = weights[place], 1e-2
        weights[place] = before + step
        up = loss()
        weights[place] = before - step
        down = loss()
        weights[place] = before
        assert abs((up - down) / (2 * step) - grad[name][place]) < 2e-4, name


def test_windows_cover_every_word(spark):
    import pyarrow as pa

    from tejido.llm.words import split_words

    sizes = [0, 1, 23, 24, 25, 36, 37, 100]
    words = split_words(pa.array(["w " * n for n in sizes]))
    row, word = recurrent.windows(words)
    assert sorted(set(word.ravel()) - {0}) == list(range(1, sum(sizes) + 1))
    assert all(np.ptp(words.row[w[w > 0] - 1]) == 0 and words.row[w[0] - 1] == r for r, w in zip(row, word))
