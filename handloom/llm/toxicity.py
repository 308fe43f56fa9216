"""Toxicity scores from a small recurrent network that reads words and their characters.

Each word enters as a vector of its own, if enough training texts hold it, and as the mean of the
vectors of its character sequences, so that unseen spellings still say something. A gated recurrent
network reads a window of words in both directions; attention picks the words that matter, and a
logistic unit turns them into a probability. A text is as toxic as its most toxic window.

The network is trained in numpy on a bounded sample of labelled texts. First every window carries the
label of its text; then only the most toxic window of each text does, because most windows of a toxic
text are harmless. Scoring reads all windows of whole texts inside the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from handloom.llm.tables import in_slices

# Letters and digits of any script; a longer run counts as several words.
LONGEST_WORD = 64
WORD = re.compile(r"[^\x00-/:-@\[-`{-\xbf\u2000-\u206f\u3000-\u303f]{1,%d}" % LONGEST_WORD)
_IN_WORD = np.array([WORD.match(chr(c)) is not None for c in range(0x3040)] + [True])
WINDOW, STEP = 96, 72
# Texts are read in stretches of this many words, a multiple of STEP.
STRETCH = 60 * STEP
# Texts of up to this many characters are read whole, and short ones together.
LONG_TEXT = 1 << 17
GRAM_BITS = 15
SIZE = 16
BATCH = 256
TABLES = ("word", "gram")
TABLE_RATE = 0.1
FOLDS = 4
LESSON = 128
LEAST_STEPS = 40


@dataclass
class Words:
    """Words of some texts, in order: hashed spelling, character sequences and the text they are from."""

    spelling: np.ndarray
    grams: np.ndarray
    first_gram: np.ndarray
    text: np.ndarray


def read_words(texts: list[str]) -> Words:
    """Split lower-cased texts into words and hash each word and its sequences of 3 and 5 characters."""
    codes = np.frombuffer("\n".join(["", *texts, "\n"]).encode("utf-32-le", "replace"), np.uint32)
    letters = _IN_WORD[np.minimum(codes, len(_IN_WORD) - 1)]
    place = np.flatnonzero(letters)
    run = np.maximum.accumulate(np.where(~letters, np.arange(len(codes)), 0))[place]
    starts = np.flatnonzero((place - run - 1) % LONGEST_WORD == 0)
    symbols = np.where(letters, codes, 0).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    symbols ^= symbols >> np.uint64(29)
    near = [symbols[np.clip(place + shift, 0, len(codes) - 1)] for shift in (-2, -1, 0, 1, 2)]
    three = (near[1] * np.uint64(3) + near[2]) * np.uint64(5) + near[3]
    five = (near[0] * np.uint64(7) + three) * np.uint64(11) + near[4]
    mixed = np.stack([three, five], axis=1) * np.uint64(0xD6E8FEB86659FD93)
    grams = (mixed >> np.uint64(64 - GRAM_BITS)).astype(np.int32)
    order = np.arange(len(place)) - np.repeat(starts, np.diff(starts, append=len(place)))
    odd = 2 * order.astype(np.uint64) + np.uint64(1)
    spelled = near[2] * (odd * odd * odd)
    spelling = np.add.reduceat(spelled, starts) if len(starts) else np.zeros(0, np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(spelling, grams, starts, np.searchsorted(ends, place[starts] - 1, "right"))


def read_many(texts: list[str]) -> Words:
    """``read_words`` for any number of texts, a few at a time, since reading takes far more room than the result."""
    parts, grams = [], 0
    for start in range(0, len(texts), 32):
        part = read_words(texts[start:start + 32])
        parts.append((part.spelling, part.grams, part.first_gram + grams, part.text + start))
        grams += len(part.grams)
    return Words(*map(np.concatenate, zip(*parts))) if parts else read_words([])


def windows_of(text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows over the words of each text: first word and length, and the text they belong to.

    ``text`` holds the text of each word in order. Windows start every STEP words, and the last one
    reaches the end of the text. A text without words has one empty window.
    """
    words = np.bincount(text, minlength=texts)
    count = np.maximum(-(-(words - WINDOW) // STEP), 0) + 1
    owner = np.repeat(np.arange(texts), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(words[owner] - within * STEP, WINDOW)
    first = (np.cumsum(words) - words)[owner] + within * STEP
    return np.stack([first, length], axis=1), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityNet:
    """Word and character vectors, one recurrent layer each way, attention and a logistic unit."""

    def __init__(self, vocabulary: np.ndarray, evidence: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        make = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary, self.evidence = vocabulary, evidence
        self.weights = {
            "word": np.zeros((len(vocabulary) + 1, SIZE), np.float32),
            "gram": (0.1 * random.normal(size=(1 << GRAM_BITS, SIZE))).astype(np.float32),
            "input": make(2 * SIZE, 6 * SIZE), "bias": np.zeros(6 * SIZE, np.float32),
            "forth": make(SIZE, 3 * SIZE), "back": make(SIZE, 3 * SIZE),
            "focus": np.zeros(2 * SIZE, np.float32), "out": make(2 * SIZE), "level": np.zeros(1, np.float32),
        }

    def known(self, spelling: np.ndarray) -> np.ndarray:
        """The place of each word among the word vectors; 0 for words outside the vocabulary."""
        if not len(self.vocabulary):
            return np.zeros(len(spelling), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, spelling), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == spelling, at + 1, 0)

    def vectors(self, words: Words, fold: np.ndarray | int = -1) -> np.ndarray:
        """What the recurrent layer sees of each word; ``fold`` is the row of ``evidence`` to read."""
        sizes = np.diff(words.first_gram, append=len(words.grams))
        order = np.argsort(-sizes, kind="stable")
        first, longer = words.first_gram[order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        added = np.zeros((len(sizes), SIZE), np.float32)
        for place, reach in enumerate(longer):
            for gram in words.grams[first[:reach] + place].T:
                added[:reach] += self.weights["gram"][gram]
        sums = np.empty_like(added)
        sums[order] = added / sizes[order, None]
        known = self.known(words.spelling)
        return np.concatenate([self.evidence[fold, known][:, None], self.weights["word"][known][:, 1:], sums], axis=1)

    def forward(self, inputs: np.ndarray, index: np.ndarray, filled: np.ndarray, learning: bool = False
                ) -> tuple[np.ndarray, tuple]:
        """Log odds of windows, and what ``backward`` needs of them when ``learning``.

        ``index`` (position, window) points into ``inputs``, the projected vectors of the words;
        ``filled`` tells words from padding, which leaves the state as it is. Both directions advance
        together, the second one from the end.
        """
        w, (length, windows) = self.weights, index.shape
        recur = np.stack([w["forth"], w["back"]])
        live = np.stack([filled, filled[::-1]], axis=1)[..., None].astype(np.float32)
        both = inputs.reshape(len(inputs), 2, 3 * SIZE)
        x = np.stack([both[index, 0], both[index[::-1], 1]], axis=1)
        states, state, steps = np.empty((length, 2, windows, SIZE), np.float32), np.zeros((2, windows, SIZE), np.float32), []
        for t in range(length):
            h = state @ recur
            gates = x[t, :, :, :2 * SIZE] + h[:, :, :2 * SIZE]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            keep, reset, recalled = gates[:, :, :SIZE], gates[:, :, SIZE:], h[:, :, 2 * SIZE:]
            new = reset * recalled
            new += x[t, :, :, 2 * SIZE:]
            np.tanh(new, out=new)
            if learning:
                steps.append((state, keep, reset, recalled, new))
            state = state + (1 - keep) * live[t] * (new - state)
            states[t] = state
        seen = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        focus = np.where(filled, seen @ w["focus"], np.float32(-1e9))
        share = np.exp(focus - focus.max(axis=0)) * filled
        share /= np.maximum(share.sum(axis=0), 1e-9)
        pooled = np.einsum("tw,twd->wd", share, seen)
        return pooled @ w["out"] + w["level"][0], (recur, live, steps, seen, share, pooled)

    def backward(self, index: np.ndarray, memory: tuple, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights above the word vectors, and of the projected inputs by position, for
        the slopes of the loss by the log odds."""
        w, (recur, live, steps, seen, share, pooled) = self.weights, memory
        grads = {"out": pooled.T @ slope, "level": slope.sum(keepdims=True)}
        towards = slope[:, None] * w["out"]
        by_focus = share * (np.einsum("twd,wd->tw", seen, towards) - np.einsum("wd,wd->w", pooled, towards))
        grads["focus"] = np.einsum("tw,twd->d", by_focus, seen)
        by_seen = share[:, :, None] * towards + by_focus[:, :, None] * w["focus"]
        by_state = np.stack([by_seen[:, :, :SIZE], by_seen[::-1, :, SIZE:]], axis=1)
        by_input = np.empty((len(steps), 2, index.shape[1], 3 * SIZE), np.float32)
        carried, by_recur = np.zeros_like(by_state[0]), np.zeros_like(recur)
        for t in range(len(steps) - 1, -1, -1):
            before, keep, reset, recalled, new = steps[t]
            carried = carried + by_state[t]
            moved = carried * live[t]
            by_new = moved * (1 - keep) * (1 - new * new)
            by_keep = moved * (before - new) * keep * (1 - keep)
            by_reset = by_new * recalled * reset * (1 - reset)
            by_input[t] = np.concatenate([by_keep, by_reset, by_new], axis=2)
            by_recall = np.concatenate([by_keep, by_reset, by_new * reset], axis=2)
            by_recur += before.transpose(0, 2, 1) @ by_recall
            carried = carried - moved * (1 - keep) + by_recall @ recur.transpose(0, 2, 1)
        grads["forth"], grads["back"] = by_recur
        return grads, np.concatenate([by_input[:, 0], by_input[::-1, 1]], axis=2)

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        """The words' vectors as inputs of the recurrent layer, and a last row for padding."""
        inputs = np.zeros((len(vectors) + 1, 6 * SIZE), np.float32)
        np.matmul(vectors, self.weights["input"], out=inputs[:-1])
        inputs[:-1] += self.weights["bias"]
        return inputs

    def log_odds(self, words: Words, windows: np.ndarray) -> np.ndarray:
        """Log odds of each window (first word and length); windows of like length are read together."""
        _, example, same = np.unique(words.spelling, return_index=True, return_inverse=True)
        inputs = self.projected(self.vectors(_taken(words, example)))
        found, order = np.zeros(len(windows), np.float32), np.argsort(-windows[:, 1], kind="stable")
        same = np.append(same, -1)
        for start in range(0, len(order), BATCH):
            part = order[start:start + BATCH]
            index, filled = _laid_out(windows[part])
            found[part] = self.forward(inputs, same[index], filled)[0]
        return found


def _laid_out(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of windows by position, and which positions are filled; padding points to the last row."""
    position = np.arange(max(windows[:, 1].max(initial=0), 1))[:, None]
    filled = position < windows[:, 1]
    return np.where(filled, windows[:, 0] + position, -1), filled


def _taken(words: Words, chosen: np.ndarray) -> Words:
    """The same words, only those numbered in ``chosen``."""
    sizes = np.diff(words.first_gram, append=len(words.grams))[chosen]
    first = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) - np.repeat(first, sizes)
    return Words(words.spelling[chosen], words.grams[np.repeat(words.first_gram[chosen], sizes) + inside], first,
                 words.text[chosen])


class _Adam:
    """Adam steps. The rows of the two large tables share one scale, so that a row moves as far as its
    evidence goes: a rare word never counts as much as one that many texts hold."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items() if k not in TABLES}
        self.spread = {k: np.zeros_like(v) for k, v in self.mean.items()} | dict.fromkeys(TABLES, 0.0)

    def step(self, grads: dict[str, np.ndarray], rows: dict[str, np.ndarray]) -> None:
        self.turn += 1
        unbiased = np.sqrt(1 - 0.999 ** self.turn)
        for name, grad in grads.items():
            if name in rows:
                self.spread[name] = 0.999 * self.spread[name] + 0.001 * float((grad * grad).sum(axis=1).max(initial=0.0))
                self.weights[name][rows[name]] -= TABLE_RATE * self.rate * unbiased * grad / (np.sqrt(self.spread[name]) + 1e-9)
                continue
            self.mean[name] = 0.9 * self.mean[name] + 0.1 * grad
            self.spread[name] = 0.999 * self.spread[name] + 0.001 * grad * grad
            self.weights[name] -= self.rate * unbiased / (1 - 0.9 ** self.turn) * self.mean[name] / (
                np.sqrt(self.spread[name]) + 1e-7)


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values added up by row number."""
    named, back = np.unique(rows, return_inverse=True)
    total = np.empty((len(named), values.shape[1]), np.float32)
    for column in range(values.shape[1]):
        total[:, column] = np.bincount(back.ravel(), values[:, column], len(named))
    return named, total


def _folds(texts: int) -> np.ndarray:
    """The fold of each text: stretches of neighbours, since near copies lie side by side in sorted texts."""
    return np.arange(texts) * FOLDS // max(texts, 1)


def word_evidence(words: Words, toxic: np.ndarray, least_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that enough texts hold, and how far each leans towards toxic texts.

    A lean is the number of toxic texts with the word beyond what chance gives, in units of three
    standard deviations. Row f leaves out the texts of fold f, so that no text is judged by its own
    label while training; the last row uses all. Column 0 is for other words.
    """
    folds = _folds(len(toxic))
    pairs = np.unique(np.stack([words.spelling, words.text.astype(np.uint64)], axis=1), axis=0)
    spellings, first, held_by = np.unique(pairs[:, 0], return_index=True, return_counts=True)
    often = held_by >= least_texts
    place = np.repeat(np.cumsum(often) * often, held_by)
    text = pairs[:, 1].astype(np.int64)
    evidence = np.zeros((FOLDS + 1, often.sum() + 1), np.float32)
    for fold in range(FOLDS + 1):
        other = folds[text] != fold
        texts = np.bincount(place[other], minlength=evidence.shape[1])
        share = toxic[folds != fold].mean() if len(toxic) >= FOLDS else 0.0
        beyond = np.bincount(place[other], toxic[text[other]], evidence.shape[1]) - texts * share
        scaled = beyond / np.sqrt(texts * share * (1 - share) + 1)
        evidence[fold] = scaled / 3
    evidence[:, 0] = 0
    return spellings[often], evidence


def train(texts: list[str], toxic: np.ndarray, rounds: int = 8, warm_up: int = 1, least_texts: int = 5,
          seed: int = 5) -> ToxicityNet:
    """Fit the network to lower-cased texts, in sorted order, and their labels (0 or 1)."""
    random = np.random.default_rng(seed)
    words = read_many(texts)
    windows, owner = windows_of(words.text, len(texts))
    net = ToxicityNet(*word_evidence(words, toxic, least_texts), seed)
    rate = np.clip(toxic.mean(), 1e-3, 1 - 1e-3) if len(toxic) else 1e-3
    net.weights["level"][0] = np.log(rate / (1 - rate))
    if not 0 < toxic.sum() < len(toxic):
        net.weights["out"][:] = 0
        return net
    adam, folds = _Adam(net.weights, rate=0.01), _folds(len(texts))
    for turn in range(rounds):
        chosen = np.arange(len(windows))
        if turn >= warm_up:
            odds = net.log_odds(words, windows)
            best = np.lexsort((-odds, owner))
            chosen = best[np.unique(owner[best], return_index=True)[1]]
        adam.rate = 0.01 * (1 - turn / rounds)
        random.shuffle(chosen)
        for part in np.array_split(chosen, max(-(-len(chosen) // LESSON), min(LEAST_STEPS, len(chosen)))):
            _learn(net, adam, words, windows[part], toxic[owner[part]], folds, random)
    return net


def _learn(net: ToxicityNet, adam: _Adam, words: Words, windows: np.ndarray, toxic: np.ndarray,
           folds: np.ndarray, random) -> None:
    """One training step. A third of the word vectors are hidden, so that spellings are learned too."""
    index, filled = _laid_out(windows)
    used, back = np.unique(index[filled], return_inverse=True)
    local = np.full(index.shape, len(used))
    local[filled] = back.ravel()
    part = _taken(words, used)
    shown = random.random(len(used)) < 0.67
    vectors = net.vectors(part, folds[part.text])
    vectors[:, 1:SIZE] *= shown[:, None]
    odds, memory = net.forward(net.projected(vectors), local, filled, learning=True)
    slope = ((_sigmoid(odds) - toxic) / len(toxic)).astype(np.float32)
    grads, by_position = net.backward(local, memory, slope)
    by_position = by_position[filled]
    grads["input"], grads["bias"] = vectors[local[filled]].T @ by_position, by_position.sum(axis=0)
    _, by_vector = _summed(local[filled], by_position @ net.weights["input"].T)
    known = net.known(part.spelling)
    told = shown & (known > 0)
    word_rows, grads["word"] = _summed(known[told], by_vector[told, :SIZE])
    sizes = np.diff(part.first_gram, append=len(part.grams))
    spread = np.repeat(by_vector[:, SIZE:] / sizes[:, None], sizes, axis=0)
    gram_rows, grads["gram"] = _summed(part.grams.ravel(), np.repeat(spread, 2, axis=0))
    adam.step(grads, {"word": word_rows, "gram": gram_rows})


def _stretches(text: str) -> Iterator[str]:
    """A long text in stretches that share the words where windows overlap, so that none is missed."""
    if len(text) <= LONG_TEXT:
        yield text
        return
    begins, ends = [], []
    for number, word in enumerate(WORD.finditer(text)):
        if number % STRETCH == 0:
            begins.append(word.start())
        elif number % STRETCH == WINDOW - STEP and number > STRETCH:
            ends.append(word.start())
    for begin, end in zip(begins or [0], [*ends, len(text)]):
        yield text[begin:end]


def score_texts(net: ToxicityNet, texts: list[str | None]) -> np.ndarray:
    """The probability that each text is toxic: that of its most toxic window."""
    found = np.full(len(texts), -np.inf, np.float32)

    def judge(parts: list[str], owner: list[int]) -> None:
        words = read_words(parts)
        windows, part = windows_of(words.text, len(parts))
        np.maximum.at(found, np.array(owner)[part], net.log_odds(words, windows))

    parts, owner, held = [], [], 0
    for number, text in enumerate(texts):
        for part in _stretches((text or "").lower()):
            parts.append(part)
            owner.append(number)
            held += len(part)
            if held > LONG_TEXT:
                judge(parts, owner)
                parts, owner, held = [], [], 0
    if parts:
        judge(parts, owner)
    return _sigmoid(found.astype(np.float64))


def learn_toxicity(texts: DataFrame) -> ToxicityNet:
    """Train the network on ``texts`` (text, toxic): few enough rows for one machine.

    NULL texts count as empty; rows without a label are ignored. Without rows, or with one kind of label
    only, every text gets the share of toxic rows as its score.
    """
    rows = texts.filter("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), "toxic").toArrow()
    # The order of rows depends on the cluster, the result of training on their order.
    lessons = sorted(zip(rows["text"].to_pylist(), rows["toxic"].to_pylist()))
    net = train([text.lower() for text, _ in lessons], np.array([bool(toxic) for _, toxic in lessons], np.float64))
    net.evidence = net.evidence[-1:]
    return net


def toxicity_of(text: Column, net: ToxicityNet) -> Column:
    """A column with the probability, from 0 to 1, that each whole text is toxic. NULL counts as empty."""

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(score_texts(net, part.to_pylist()), pa.float64()), column)

    return score(text)
