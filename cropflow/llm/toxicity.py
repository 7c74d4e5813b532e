"""Toxicity: a convolutional text classifier over hashed word embeddings, trained in numpy."""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.llm.language import LanguageModel, cheapest, entropies
from cropflow.llm.tables import bounded_sample, rows_where, with_text_columns
from cropflow.llm.words import WordTable, letter_words

BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
WORDS_AT_ONCE = 100_000


def word_buckets(words: list[str]) -> np.ndarray:
    """Three buckets per word: the word and its first four and five letters. Bucket 0 stays free."""
    keys = [k for w in words for k in (w, "4" + w[:4], "5" + w[:5])]
    hashed = np.fromiter((zlib.crc32(k.encode("utf-8", "surrogatepass")) for k in keys), np.int64, len(keys))
    return (1 + hashed % (BUCKETS - 1)).astype(np.int32).reshape(-1, 3)


@dataclass
class ToxicityModel:
    """Word vectors pass filters over one to three words; each filter's maximum over the text is weighed.

    ``thresholds`` holds, per language that the text is recognised as, the
    margin at which a text counts as toxic; ``threshold`` serves the rest.
    """

    languages: LanguageModel
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, DIMENSIONS), np.float32))
    filters: dict[int, np.ndarray] = field(default_factory=dict)
    biases: dict[int, np.ndarray] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS))
    bias: float = 0.0
    threshold: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def word_rows(self, words: list[str]) -> np.ndarray:
        """What each word adds to each filter at each place in its window."""
        x = self.vectors[word_buckets(words)].sum(axis=1)
        return np.concatenate([x @ place for w in WIDTHS for place in self.filters[w]], axis=1)

    def word_table(self) -> WordTable:
        return WordTable(self.word_rows, FILTERS * sum(WIDTHS))

    def margins(self, table: WordTable, texts: list[list[str]]) -> np.ndarray:
        """Log-odds of toxicity for texts given as words."""
        gap = [""] * (max(WIDTHS) - 1)  # empty words between texts add nothing to a filter
        sizes = np.array([len(t) for t in texts], np.int64) + len(gap)
        numbers = table.numbers([w for t in texts for w in (*t, *gap)]) if texts else np.empty(0, np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(numbers))  # words from here to the end of the text's gap
        top = np.zeros((len(texts), len(self.weights)))
        for at in range(0, len(numbers), WORDS_AT_ONCE):
            rows = table.values[numbers[at : at + WORDS_AT_ONCE + len(gap)]]
            n = min(WORDS_AT_ONCE, len(numbers) - at)
            rows = np.concatenate([rows, np.zeros((n + len(gap) - len(rows), rows.shape[1]), np.float32)])
            own, starts = np.unique(owner[at : at + n], return_index=True)
            column = 0
            for k, width in enumerate(WIDTHS):
                value = np.zeros((n, FILTERS), np.float32)
                for place in range(width):
                    value += rows[place : place + n, column : column + FILTERS]
                    column += FILTERS
                value[left[at : at + n] < width] = -np.inf  # would reach into the next text
                best = np.maximum.reduceat(value, starts, axis=0) + self.biases[width]
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                top[own, part] = np.maximum(top[own, part], best)
        return top @ self.weights + self.bias


def train(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 8, rate: float = 0.05) -> None:
    """Fit the network to texts given as buckets, by adaptive gradient steps over small batches.

    Buckets found in fewer than three texts keep a zero vector, so that rare
    words cannot mark a text. The first dimension starts at how much more often
    a bucket occurs in toxic texts, held back for small counts.
    """
    random = np.random.default_rng(7)
    share = float(np.clip(toxic.mean(), 0.01, 0.99))
    seen, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, label in zip(texts, toxic):
        own = np.unique(buckets)
        seen[own] += 1
        bad[own] += label
    odds = np.log((bad + 5 * share) / (seen - bad + 5 * (1 - share))) - np.log(share / (1 - share))
    model.vectors = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    model.vectors[:, 0] = np.clip(odds, -1, None)
    trained = seen >= 3
    trained[0] = False
    model.vectors[~trained] = 0
    for w in WIDTHS:
        model.filters[w] = random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32)
        model.filters[w][:, 0] = np.abs(model.filters[w][:, 0]) + 0.3 / w
        model.biases[w] = np.full(FILTERS, -1.0, np.float32)
    model.weights = np.full(len(WIDTHS) * FILTERS, 0.1)
    model.bias = -1.0
    past = {key: 1e-4 for key in ("v", "weights", "bias", *WIDTHS, *(("b", w) for w in WIDTHS))}
    past["v"] = np.full(BUCKETS, 1e-2, np.float32)

    def step(key, gradient):
        past[key] = past[key] + np.square(gradient)
        return rate * gradient / np.sqrt(past[key])

    gap = np.zeros((max(WIDTHS) - 1, 3), np.int32)
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(rounds):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            buckets = np.concatenate([part for i in batch for part in (texts[i], gap)])
            sizes = np.array([len(texts[i]) + len(gap) for i in batch])
            starts = np.cumsum(sizes) - sizes
            x = model.vectors[buckets].sum(axis=1)
            padded = np.concatenate([x, np.zeros((len(gap), DIMENSIONS), np.float32)])
            tops, places = [], []
            for w in WIDTHS:
                z = sum(padded[p : p + len(x)] @ model.filters[w][p] for p in range(w)) + model.biases[w]
                best = np.stack([a + z[a : a + max(n - w + 1, 1)].argmax(axis=0) for a, n in zip(starts, sizes)])
                places.append(best)
                tops.append(z[best, np.arange(FILTERS)])
            hidden = np.maximum(np.concatenate(tops, axis=1), 0)
            p = 1 / (1 + np.exp(-(hidden @ model.weights + model.bias)))
            error = (p - toxic[batch]) * weight[batch] / len(batch)
            back = np.outer(error, model.weights) * (hidden > 0)
            for k, w in enumerate(WIDTHS):
                own, best = back[:, k * FILTERS : (k + 1) * FILTERS], places[k]
                change = np.zeros_like(model.filters[w])
                for place in range(w):
                    change[place] = np.einsum("bf,bfd->df", own, padded[best + place])
                    moved = np.einsum("bf,df->bfd", own, model.filters[w][place])
                    rows = np.minimum(best + place, len(buckets) - 1)
                    touched = buckets[rows].reshape(-1)
                    pull = np.repeat(moved.reshape(-1, DIMENSIONS), 3, axis=0) * trained[touched][:, None]
                    np.add.at(past["v"], touched, np.square(pull).sum(axis=1))
                    np.subtract.at(model.vectors, touched, rate * pull / np.sqrt(past["v"][touched])[:, None])
                model.filters[w] -= step(w, change).astype(np.float32)
                model.biases[w] -= step(("b", w), own.sum(axis=0)).astype(np.float32)
            model.weights -= step("weights", hidden.T @ error)
            model.bias -= float(step("bias", error.sum()))


def _best_threshold(margins: np.ndarray, toxic: np.ndarray, start: float) -> float:
    """The middle of the gap with the fewest errors, the one nearest to ``start`` among equals."""
    if len(np.unique(toxic)) < 2:
        return start
    order = np.argsort(margins)
    m, y = margins[order], toxic[order]
    errors = np.r_[0, np.cumsum(y)] + (1 - y).sum() - np.r_[0, np.cumsum(1 - y)]
    edges = np.r_[m[0] - 1, (m[1:] + m[:-1]) / 2, m[-1] + 1]
    least = edges[errors == errors.min()]
    return float(least[np.argmin(np.abs(least - start))])


def fit_toxicity_model(
    df: DataFrame,
    labels: DataFrame,
    languages: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_texts: int = 6_000,
) -> ToxicityModel:
    """Train on about ``most_texts`` different texts whose label is 0 or 1.

    A quarter of them is kept aside, to set the thresholds by language. If all
    labels are alike or there are none, the model calls every text clean.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("__toxic"))
    sample = bounded_sample(known, F.col(id_col), most_texts)
    texts = df.select(id_col, text_col).join(F.broadcast(sample), id_col)

    def start():
        return lambda batch: {"words": [letter_words(t) for t in batch]}

    split = with_text_columns(texts, text_col, start, "words array<string>", keep=[id_col, "__toxic"])
    rows = split.dropDuplicates(["words"]).where(F.size("words") > 0).orderBy(F.xxhash64(id_col)).toArrow()
    words, toxic = rows["words"], rows["__toxic"].to_numpy().astype(float)
    model = ToxicityModel(languages)
    if len(np.unique(toxic)) < 2:
        for w in WIDTHS:
            model.filters[w] = np.zeros((w, DIMENSIONS, FILTERS), np.float32)
            model.biases[w] = np.zeros(FILTERS, np.float32)
        model.bias = -5.0
        return model
    aside = np.arange(len(words)) % 4 == 3
    train(model, [word_buckets(words[int(i)].as_py()) for i in np.flatnonzero(~aside)], toxic[~aside])
    held, table, speech = np.flatnonzero(aside), model.word_table(), languages.word_table()
    margins, best = np.zeros(len(held)), np.zeros(len(held), int)
    for at, i in enumerate(held):
        own = [words[int(i)].as_py()]
        margins[at], best[at] = model.margins(table, own)[0], cheapest(entropies(speech, own)[0])[0]
    spoken = np.array(languages.names, dtype=object)[best]
    model.threshold = _best_threshold(margins, toxic[aside], 0.0)
    for lang in languages.languages:
        own = spoken == lang
        if own.sum() >= 50:
            model.thresholds[lang] = _best_threshold(margins[own], toxic[aside][own], model.threshold)
    return model


def with_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, for whole texts; at 0.5 and above a text counts as toxic.

    The language that sets the threshold is recognised from the text. Null
    texts and texts without letters are scored as texts without any word.
    """

    def start():
        table, spoken = model.word_table(), model.languages.word_table()
        names = model.languages.names

        def compute(texts):
            words = [letter_words(t) for t in texts]
            cost, chars = entropies(spoken, words)
            limits = np.array([model.thresholds.get(names[i], model.threshold) for i in cheapest(cost)])
            margins = model.margins(table, words) - np.where(chars > 0, limits, max(model.threshold, 0.0))
            return {"toxicity": 1 / (1 + np.exp(-np.clip(margins, -50, 50)))}

        return compute

    return with_text_columns(df, text_col, start, "toxicity double", keep)


def keep_clean(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below 0.5."""
    return rows_where(df, ["toxicity"], lambda d: with_toxicity(d, model, text_col).where("toxicity < 0.5"))
