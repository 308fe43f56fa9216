"""Toxicity scores: the gradients, windows and held-out accuracy on texts made up for the test."""

import numpy as np
import pytest

from handloom.llm import toxicity as T


def _made_up_texts(count, seed):
    """Random syllables; a third of the texts hold made-up insults."""
    random = np.random.default_rng(seed)
    syllables = ["ba", "lo", "mi", "ter", "an", "su", "ko", "re", "ni", "dal"]
    texts, toxic = [], []
    for number in range(count):
        words = ["".join(random.choice(syllables, random.integers(1, 4))) for _ in range(random.integers(5, 250))]
        bad = number % 3 == 0
        for place in random.integers(0, len(words), 1 + len(words) // 40) if bad else []:
            words[place] = random.choice(["grumblewort", "snotfink", "vilestump"])
        texts.append(" ".join(words) + ".")
        toxic.append(float(bad))
    return texts, np.array(toxic)


@pytest.fixture(scope="module")
def net():
    texts, toxic = _made_up_texts(240, seed=1)
    order = sorted(range(len(texts)), key=texts.__getitem__)
    return T.train([texts[i] for i in order], toxic[order])


def test_held_out_texts_are_told_apart(net):
    texts, toxic = _made_up_texts(150, seed=2)
    found = T.score_texts(net, texts) >= 0.3
    assert found[toxic == 1].mean() >= 0.9 and found[toxic == 0].mean() <= 0.1


def test_odd_texts_have_scores(net):
    scores = T.score_texts(net, [None, "", " \n", "!?", "x" * 1000, "🙂 ß İ", "snotfink"])
    assert ((scores >= 0) & (scores <= 1)).all() and len(set(scores[:4].tolist())) == 1
    assert len(T.score_texts(net, [])) == 0


def test_an_insult_late_in_a_very_long_text_is_found(net, monkeypatch):
    calm = " ".join(_made_up_texts(2, seed=3)[0][1:] * 40)
    monkeypatch.setattr(T, "LONG_TEXT", 2000)
    monkeypatch.setattr(T, "STRETCH", 4 * T.STEP)
    base, late = T.score_texts(net, [calm, calm + " snotfink vilestump grumblewort"])
    assert late > base
    pieces = T.score_texts(net, [calm])
    monkeypatch.setattr(T, "LONG_TEXT", 1 << 30)
    assert np.allclose(pieces, T.score_texts(net, [calm]), atol=1e-4)


def test_windows_cover_all_words_and_overlap():
    windows, owner = T.windows_of(np.repeat([0, 2, 3], [5, T.WINDOW, T.WINDOW + 1]), 4)
    assert owner.tolist() == [0, 1, 2, 3, 3]
    assert windows.tolist() == [[0, 5], [5, 0], [5, T.WINDOW], [5 + T.WINDOW, T.WINDOW],
                                [5 + T.WINDOW + T.STEP, T.WINDOW + 1 - T.STEP]]


def test_gradients_match_differences():
    words = T.read_words(["aa bb cc dd ee ff", "gg hh"])
    net = T.ToxicityNet(np.unique(words.spelling), np.zeros((1, 9), np.float32))
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    random = np.random.default_rng(0)
    net.weights["focus"] = random.normal(size=2 * T.SIZE)
    index, filled = T._laid_out(T.windows_of(words.text, 2)[0])
    inputs = random.normal(size=(9, 6 * T.SIZE))
    grads, by_input = net.backward(index, net.forward(inputs, index, filled, True)[1], np.ones(2))
    total = lambda: net.forward(inputs, index, filled)[0].sum()
    for values, at, found in [(net.weights[k], (1,) * net.weights[k].ndim, grads[k][(1,) * net.weights[k].ndim])
                              for k in ("forth", "back", "focus", "out")] + [(inputs, (2, 5), by_input[2, 0, 5]),
                                                                             (inputs, (2, 55), by_input[2, 0, 55])]:
        values[at] += 1e-3
        above = total()
        values[at] -= 2e-3
        assert abs((above - total()) / 2e-3 - found) < 1e-3 * max(1, abs(found))
        values[at] += 1e-3


def test_without_labels_every_text_gets_the_same_score(spark):
    rows = spark.createDataFrame([("some text", None), (None, None)], "text STRING, toxic INT")
    for labelled in (rows, rows.fillna(1)):
        net = T.learn_toxicity(labelled)
        scores = [r[0] for r in rows.select(T.toxicity_of(rows.text, net)).collect()]
        assert len(set(scores)) == 1 and 0 <= scores[0] <= 1
