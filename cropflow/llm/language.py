"""Language identification by interpolated Kneser-Ney models over the characters of words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropflow.llm.tables import hash_share, text_slices, with_text_columns
from cropflow.llm.words import WordTable, letter_words

ORDER = 4
UNDETERMINED = "und"
WORDS_AT_ONCE = 200_000  # distinct words that a task counts before it passes them on


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the four-character windows of the words, and the number of windows of each word.

    A word is preceded by three blanks and ends with one. Each character is
    folded to 16 bits, so that a key's low bits are the key of a shorter window
    and its high bits that of the context.
    """
    text = "".join([f"\0\0\0{w}\0" for w in words])
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = ((chars ^ (chars >> 16)) & 0xFFFF).astype(np.uint64)
    keys = chars.copy()
    for back in range(1, ORDER):
        keys[back:] |= chars[:-back] << np.uint64(16 * back)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes + ORDER - 1)
    keep = np.ones(len(chars), bool)
    for i in range(1, ORDER):
        keep[ends - sizes - i] = False
    return keys[keep], sizes


def _suffix(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << (16 * order)) - 1)


@dataclass(frozen=True)
class _Level:
    """Windows of one length: sorted keys with the log-probability of their last character per language."""

    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_back: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Character models of several languages over shared sorted key arrays."""

    languages: tuple[str, ...]
    levels: tuple[_Level, ...]
    unseen: float
    spread: float = 1.0
    bounds: tuple[float, ...] = ()

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each window's last character, one column per language."""
        out = np.zeros((len(keys), len(self.languages)), np.float64)
        rows = np.arange(len(keys))
        for order in range(len(self.levels), 0, -1):
            level, wanted = self.levels[order - 1], _suffix(keys[rows], order)
            at = np.minimum(np.searchsorted(level.keys, wanted), len(level.keys) - 1)
            hit = level.keys[at] == wanted
            out[rows[hit]] += level.log_p[at[hit]]
            rows, missed = rows[~hit], wanted[~hit] >> np.uint64(16)
            if not len(rows):
                return out
            at = np.minimum(np.searchsorted(level.contexts, missed), len(level.contexts) - 1)
            known = level.contexts[at] == missed
            out[rows[known]] += level.log_back[at[known]]
        out[rows] += self.unseen
        return out

    def word_rows(self, words: list[str]) -> np.ndarray:
        """Per word: summed log-probabilities by language, then the number of characters predicted."""
        keys, sizes = word_grams(words)
        sums = np.add.reduceat(self.log_probabilities(keys), np.cumsum(sizes) - sizes, axis=0)
        return np.column_stack([sums, sizes])

    @property
    def names(self) -> tuple[str, ...]:
        return self.languages or (UNDETERMINED,)

    def word_table(self) -> WordTable:
        return WordTable(self.word_rows, len(self.languages) + 1)


def entropies(table: WordTable, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text in each language, and the characters counted."""
    sums = np.zeros((len(words), table.width))
    for i, own in enumerate(words):
        if own:
            numbers = table.numbers(own)
            sums[i] = table.values[numbers].sum(axis=0, dtype=np.float64)
    return -sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]


def cheapest(costs: np.ndarray) -> np.ndarray:
    """The position of each text's lowest cross-entropy; 0 if no language is known."""
    return costs.argmin(axis=1) if costs.shape[1] else np.zeros(len(costs), int)


def _posterior(costs: np.ndarray, chars: np.ndarray, spread: float) -> np.ndarray:
    scaled = -costs * np.sqrt(np.maximum(chars, 1))[:, None] / spread
    likely = np.exp(scaled - scaled.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def build_model(languages: tuple[str, ...], grams: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Interpolated Kneser-Ney estimates from each language's distinct windows and their counts."""
    by_order = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):
        by_order[order] = [np.unique(_suffix(k, order), return_counts=True) for k, _ in by_order[order + 1]]
    alphabet = len(np.unique(np.concatenate([k for k, _ in by_order[1]])))
    unseen = -float(np.log(alphabet + 1))
    levels: list[_Level] = []
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([k for k, _ in by_order[order]]))
        contexts, starts = np.unique(keys >> np.uint64(16), return_index=True)
        spans = np.diff(np.append(starts, len(keys)))
        shorter = np.full((len(keys), len(languages)), np.exp(unseen))
        if levels:
            shorter = np.exp(levels[-1].log_p[np.searchsorted(levels[-1].keys, _suffix(keys, order - 1))])
        p, back = np.empty_like(shorter), np.empty((len(contexts), len(languages)))
        for i, (own, counts) in enumerate(by_order[order]):
            c = np.zeros(len(keys))
            c[np.searchsorted(keys, own)] = counts
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.add.reduceat(c, starts)
            kinds = np.add.reduceat((c > 0).astype(float), starts)
            back[:, i] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            seen = np.maximum(c - discount, 0) / np.maximum(np.repeat(total, spans), 1)
            p[:, i] = seen + np.repeat(back[:, i], spans) * shorter[:, i]
        levels.append(_Level(keys, np.log(p), contexts, np.log(back)))
    return LanguageModel(languages, tuple(levels), unseen)


def _gram_counts(lang: str, words: Counter[str]) -> pa.RecordBatch:
    keys, sizes = word_grams(list(words))
    times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes)
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    columns = [pa.array([lang] * len(first)), pa.array(keys[first].view(np.int64)), pa.array(np.add.reduceat(times, first))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])


def _count_grams(text_col: str, lang_col: str):
    """Counts each task's words first, as most of them repeat; many distinct words are passed on in parts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter[str]] = defaultdict(Counter)
        for batch in batches:
            for part, texts in text_slices(batch, text_col):
                for lang, text in zip(part.column(lang_col).to_pylist(), texts):
                    held[lang].update(letter_words(text))
                if sum(map(len, held.values())) > WORDS_AT_ONCE:
                    yield from (_gram_counts(lang, words) for lang, words in held.items() if words)
                    held.clear()
        yield from (_gram_counts(lang, words) for lang, words in held.items() if words)

    return run


def _tables(grams: pa.Table) -> tuple[tuple[str, ...], list[tuple[np.ndarray, np.ndarray]]]:
    """The languages of counted windows, and each one's sorted keys with their counts."""
    languages, tables = tuple(sorted(pc.unique(grams["lang"]).to_pylist())), []
    for lang in languages:
        own = grams.filter(pc.equal(grams["lang"], lang))
        keys, at = np.unique(own["gram"].to_numpy().view(np.uint64), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, at, own["n"].to_numpy())
        tables.append((keys, counts))
    return languages, tables


def fit_language_model(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_texts: int = 20_000,
    most_aside: int = 1_000,
) -> LanguageModel:
    """Learn from about ``most_texts`` texts of each language, and from all of a rarer one.

    This bounds the model, whatever the corpus. A twentieth of these texts, up
    to about ``most_aside`` of each language, is first kept aside. It calibrates
    the certainty of predictions and, per language, the cross-entropy above
    which a text is rejected; then its windows are counted too. If no row has
    both a language and a letter, the model knows none and calls every text
    ``und``.
    """
    known = df.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col, lang_col)
    totals = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not totals:
        return LanguageModel((), (), 0.0)

    def below(number: Column, most: int, of: dict[str, float]) -> Column:
        """Whether a number in [0, 1) picks a row so that about ``most`` of each language are picked."""
        shares = F.create_map(*(F.lit(v) for lang, n in of.items() for v in (lang, min(1.0, most / max(n, 1)))))
        return number < shares[F.col(lang_col)]

    known = known.where(below(hash_share(F.col(id_col)), most_texts, totals))
    aside = F.coalesce(F.pmod(F.xxhash64(id_col, F.lit("aside")), F.lit(20)) == 0, F.lit(False))
    marked = known.withColumn(lang_col, F.concat(F.when(aside, "-").otherwise("+"), lang_col))
    counted = marked.mapInArrow(_count_grams(text_col, lang_col), "lang string, gram bigint, n bigint")
    grams = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not grams.num_rows:
        return LanguageModel((), (), 0.0)
    main = grams.filter(pc.starts_with(grams["lang"], "+"))
    model = build_model(*_tables(grams.set_column(0, "lang", pc.utf8_slice_codeunits(grams["lang"], 1))))
    if not main.num_rows:
        return model
    first = build_model(*_tables(main))
    languages = tuple(name[1:] for name in first.languages)

    def start():
        table = first.word_table()

        def costs(texts):
            cost, chars = entropies(table, [letter_words(t) for t in texts])
            return {"cost": list(cost), "chars": chars}

        return costs

    held = {lang: min(n, most_texts) / 20 for lang, n in totals.items()}
    chosen = below(hash_share(F.xxhash64(id_col, F.lit("calibration"))), most_aside, held)
    sample = known.where(aside & chosen & F.col(lang_col).isin(*languages))
    scored = with_text_columns(sample, text_col, start, "cost array<double>, chars double", [lang_col])
    rows = scored.where("chars > 0").collect()
    if not rows:
        return model
    cost, chars = np.array([r["cost"] for r in rows]), np.array([r["chars"] for r in rows])
    truth = np.array([languages.index(r[lang_col]) for r in rows])
    weights = (np.array([totals[lang] for lang in languages]) / np.maximum(np.bincount(truth, minlength=len(languages)), 1))[truth]

    def loss(spread: float) -> float:
        right = _posterior(cost, chars, spread)[np.arange(len(truth)), truth]
        return -np.average(np.log(right + 1e-12), weights=weights)

    spread = min((0.1, 0.2, 0.5, 1.0, 2.0, 5.0), key=loss)
    bounds = dict.fromkeys(model.languages, float("inf"))
    for i, lang in enumerate(languages):
        own = cost[truth == i, i]
        if len(own) > 20:
            bounds[lang] = float(np.quantile(own, 0.99) + 3 * own.std())
    return LanguageModel(model.languages, model.levels, model.unseen, spread, tuple(bounds.values()))


def with_language(df: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_rejected`` from whole texts.

    The language has the lowest cross-entropy per character. The score (0 to
    1) is its calibrated probability. A text whose cross-entropy is above what
    texts of that language have is marked as rejected. A null text and one
    without letters is ``und`` with score 0, and rejected.
    """
    if not model.languages:
        none = {"language": F.lit(UNDETERMINED), "language_score": F.lit(0.0), "language_rejected": F.lit(True)}
        kept = (c for c in (df.columns if keep is None else keep) if c.lower() not in none)
        return df.select(*kept, *(value.alias(name) for name, value in none.items()))

    def start():
        table = model.word_table()
        bounds = np.array(model.bounds or [np.inf] * len(model.languages))

        def compute(texts):
            cost, chars = entropies(table, [letter_words(t) for t in texts])
            best, some = cheapest(cost), chars > 0
            rows = np.arange(len(texts))
            score = _posterior(cost, chars, model.spread)[rows, best]
            return {
                "language": [model.languages[b] if s else UNDETERMINED for b, s in zip(best, some)],
                "language_score": np.where(some, score, 0.0),
                "language_rejected": ~some | (cost[rows, best] > bounds[best]),
            }

        return compute

    fields = "language string, language_score double, language_rejected boolean"
    return with_text_columns(df, text_col, start, fields, keep)
