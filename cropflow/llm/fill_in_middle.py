"""Fill-in-the-middle: cut texts in three between words or signs, and put the middle part last."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropflow.llm.tables import with_text_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 16  # nodes of a lane that one node of the lane above passes over


class SkipList:
    """Units of a text (a run of Latin letters, or any other character) under express lanes.

    Every node knows how many units and how many characters it passes over.
    The lowest lane has a node for each unit; each lane above joins SPAN nodes.
    """

    def __init__(self, text: str):
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = (chars | 32) - 97 < 26
        starts = np.flatnonzero(~letter | ~np.append(False, letter[:-1]))
        widths = np.diff(np.append(starts, len(chars)))
        self.units = len(starts)
        self.lanes = [(np.ones(self.units, np.int64), widths)]
        while len(widths) > SPAN:
            edges = np.arange(0, len(widths), SPAN)
            units, widths = (np.add.reduceat(w, edges) for w in self.lanes[-1])
            self.lanes.append((units, widths))

    def offset(self, rank: int) -> int:
        """The number of characters in the first ``rank`` units."""
        node, passed, chars = 0, 0, 0
        for units, widths in reversed(self.lanes):
            while node < len(units) and passed + units[node] <= rank:
                passed += int(units[node])
                chars += int(widths[node])
                node += 1
            node *= SPAN
        return chars


def draws(key: Column, seed: int) -> Column:
    """64 hex digits fixed by the seed and the key, from which a text's cuts and form are drawn."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)


def arrange(text: str, digits: str, plain_share: int, suffix_first_share: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the rearranged text."""
    lanes = SkipList(text)
    first, second, plain, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or plain % 100 >= 100 - plain_share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return lanes.units, "plain", None, None, text
    a, b = sorted(lanes.offset(h % (lanes.units + 1)) for h in (first, second))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_share:
        return lanes.units, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return lanes.units, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def with_middle_last(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    seed: int = 1,
    plain_share: int = 10,
    suffix_first_share: int = 20,
) -> DataFrame:
    """Add ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``arranged`` for every whole text.

    The form is ``psm`` (prefix, suffix, middle, each behind its mark), ``spm``
    (suffix first, in ``suffix_first_share`` percent) or ``plain``: the text as
    it is, for ``plain_share`` percent, for null and empty texts and those that
    hold a mark. Cuts depend on the seed and the id alone, so equal ids are cut
    alike; a null id is like an empty one. Columns of these names are replaced.
    """

    fields = "units bigint, form string, prefix_chars bigint, middle_chars bigint, arranged string"
    names = [f.split()[0] for f in fields.split(", ")]
    # The draws travel in front of the text, which is the only column that the pass over texts reads.
    drawn = df.withColumn("__drawn", F.concat(draws(F.col(id_col), seed), F.coalesce(F.col(text_col), F.lit(""))))

    def start():
        def compute(texts):
            made = [arrange(t[64:], t[:64], plain_share, suffix_first_share) for t in texts]
            return dict(zip(names, map(list, zip(*made)))) if made else {n: [] for n in names}

        return compute

    return with_text_columns(drawn, "__drawn", start, fields, df.columns if keep is None else keep)


def restored(arranged: Column, form: Column) -> Column:
    """The text that was rearranged."""
    parts = F.split(arranged, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(arranged)
    )
