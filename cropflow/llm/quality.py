"""Quality rules: a decision list learned from labelled text statistics."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropflow.llm.tables import bounded_sample, rows_where, with_text_columns

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
WHITE = b" \t\n\x0b\x0c\r"
LEAST_WORDS = 50

STATISTICS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_upper bigint, n_marks bigint, n_distinct_words bigint"
)

# What the learned rules may test, each a share or mean that does not depend on the text's length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    starts = np.fromiter((w in often for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= starts
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of STATISTICS for one text; all zero for null and empty texts."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(WHITE)]
    letters = data.translate(None, WHITE)
    return (
        len(words),
        len(letters.decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, UPPER)),
        data.count(b"!") + data.count(b"?"),
        len(set(words)),
    )


def with_statistics(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the columns of STATISTICS, computed over whole texts."""
    names = [part.split()[0] for part in STATISTICS.split(", ")]

    def start():
        return lambda texts: dict(zip(names, zip(*map(text_statistics, texts))))

    return with_text_columns(df, text_col, start, STATISTICS, keep)


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature > bound`` (above) or ``feature <= bound``."""

    feature: str
    above: bool
    bound: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.bound) == self.above

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.bound!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; the first whose conditions all hold rejects a text. None: keep."""

    rules: tuple[tuple[Condition, ...], ...]

    def rule_number(self) -> Column:
        """The number of the rejecting rule from 1, or 0."""
        if not self.rules:
            return F.lit(0)
        cases = " ".join(
            f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {i}" for i, rule in enumerate(self.rules, 1)
        )
        return F.expr(f"CASE {cases} ELSE 0 END")


def _covered(rule: list[Condition] | tuple[Condition, ...], values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Condition | None:
    """The threshold with the largest information gain for bad texts among ``rows``."""
    good_all, bad_all = int((rows & ~bad).sum()), int((rows & bad).sum())
    before = np.log2(bad_all / (bad_all + good_all))
    best, found = 1e-9, None
    for name, column in values.items():
        order = np.argsort(column[rows], kind="stable")
        x, y = column[rows][order], bad[rows][order]
        cut = np.flatnonzero(x[1:] > x[:-1])
        if not len(cut):
            continue
        below_bad, below = np.cumsum(y)[cut], cut + 1
        for above in (True, False):
            p = (bad_all - below_bad) if above else below_bad
            n = (len(x) - below) if above else below
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
            i = int(np.argmax(gain))
            if gain[i] > best:
                best, found = gain[i], Condition(name, above, float((x[cut[i]] + x[cut[i] + 1]) / 2))
    return found


def learn_decision_list(
    values: dict[str, np.ndarray],
    bad: np.ndarray,
    least_precision: float = 0.98,
    least_support: int = 5,
    most_conditions: int = 4,
) -> DecisionList:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the rest, repeat.

    A rule grows by the condition of largest gain until it covers no good
    text. Pruning drops trailing conditions while that does not lower its
    worth on the rows kept aside. The list ends with the first rule that falls
    below ``least_precision`` over all rows or covers fewer than
    ``least_support`` bad ones. Without labelled rows of both kinds it is empty.
    """
    aside = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    rules: list[tuple[Condition, ...]] = []
    while (left & bad).sum() >= least_support and (~bad).any():
        rule: list[Condition] = []
        rows = left & ~aside
        while len(rule) < most_conditions and (rows & bad).any() and (rows & ~bad).any():
            condition = _best_condition(values, bad, rows)
            if condition is None:
                break
            rule.append(condition)
            rows = rows & condition.holds(values)

        def worth(r: list[Condition]) -> float:
            c = _covered(r, values, left & aside)
            p, n = int((c & bad).sum()), int((c & ~bad).sum())
            return (p - n) / (p + n) if p + n else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        covered = _covered(rule, values, left)
        hits = int((covered & bad).sum())
        if not rule or hits < least_support or hits < least_precision * covered.sum():
            break
        rules.append(tuple(rule))
        left &= ~covered
    return DecisionList(tuple(rules))


def fit_quality_rules(
    df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_texts: int = 20_000,
) -> DecisionList:
    """Learn the list from about ``most_texts`` labelled texts (0: bad, 1: good)."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("__label"))
    sample = bounded_sample(known, F.col(id_col), most_texts)
    texts = df.select(id_col, text_col).join(F.broadcast(sample), id_col)
    columns = [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    measured = with_statistics(texts, text_col, keep=[id_col, "__label"])
    rows = measured.orderBy(F.xxhash64(id_col)).select("__label", *columns).toArrow()
    values = {name: rows[name].to_numpy() for name in FEATURES}
    return learn_decision_list(values, rows["__label"].to_numpy() == 0)


def keep_good(df: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """The rows whose text passes the base checks and that no rule rejects."""
    names = [part.split()[0] for part in STATISTICS.split(", ")]
    return rows_where(
        df, names, lambda d: with_statistics(d, text_col).where(~base_failed() & (rules.rule_number() == 0))
    )
