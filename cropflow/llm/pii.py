"""Personal data: exact base patterns, and boosted trees over candidate spans for the rest."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.llm.boosting import BoostedTrees
from cropflow.llm.tables import bounded_sample, with_text_columns

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGIT_CHAIN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Looser patterns that propose spans; each may propose what another kind owns.
AT_SIGN = re.compile(r"@|\((?:at|AT)\)|\[(?:at|AT)\]")
ONE_SIDED = re.compile(r"\s(?:@|[(\[]at[)\]])\S|\S(?:@|[(\[]at[)\]])\s", re.I)
DOMAIN_AFTER = re.compile(r"\s?[\w-]+(?:(?:\.|\s\.\s|\s?(?:\((?:dot|DOT)\)|\[(?:dot|DOT)\])\s?)[\w-]+)+")
NUMBER_CANDIDATES = {
    "ip": re.compile(r"(?<![\w.])[0-9]{1,4}(?:\s?(?:\.|\[\.\]|\((?:dot|DOT)\))\s?[0-9]{1,4}){3}(?![\w])"),
    "card": re.compile(r"(?<!\w)[0-9](?:[ ./-]{0,2}[0-9]){11,20}(?!\w)"),
    "phone": re.compile(r"(?<!\w)(?:\+|\()?[0-9](?:[ ()./-]{0,3}[0-9]){6,15}(?!\w)"),
}
# What the number patterns also propose, though its form rules a phone number out.
DAY, MONTH, YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[89]|20)[0-9]{2}"
NOT_A_PHONE = re.compile(
    rf"{YEAR}([./-]){MONTH}\1{DAY}(?: [0-9]{{1,2}})?|(?:{DAY}([./-]){MONTH}\2|{MONTH}([./-]){DAY}\3){YEAR}(?: [0-9]{{1,2}})?"
    rf"|{YEAR} ?[/-] ?{YEAR}|[0-9]{{1,2}}\.[0-9]+"
)
VERSION_BEFORE = re.compile(r"\b(?:v|version|release)[. ]?\Z", re.I)
CONTEXT = 24
VARIANTS_PER_SPAN = 4
HINTS = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|host|server|addr", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start; a match that fails its check is dropped."""
    found = list(_emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split("."))):
            found.append(("ip", *m.span()))
    for m in DIGIT_CHAIN.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub(r"[\x20-]", "", m.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m.group())) <= 15:
                found.append(("phone", *m.span()))
    return found


def _local_start(text: str, sign: int) -> int:
    """Where the name before a sign begins, at most one space apart; ``sign`` itself if there is none."""
    end = start = sign - 1 if sign and text[sign - 1].isspace() else sign
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
        start -= 1
    return start if start < end else sign


def candidate_spans(text: str) -> list[Span]:
    """Spans of the looser patterns; they may overlap each other and the base spans."""
    found: list[Span] = []
    for m in AT_SIGN.finditer(text) if "@" in text or "(" in text or "[" in text else ():
        left, right = _local_start(text, m.start()), DOMAIN_AFTER.match(text, m.end())
        if left < m.start() and right:
            found.append(("email", left, right.end()))
    if DIGIT.search(text):
        for kind, pattern in NUMBER_CANDIDATES.items():
            found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, without the marks that define a base span."""
    kind, start, end = span
    inside, before = text[start:end], text[max(0, start - CONTEXT) : start]
    groups = [len(g) for g in re.findall(r"[0-9]+", inside)] or [0]
    digits = re.sub(r"[^0-9]", "", inside)
    numbers = [int(g) for g in re.findall(r"[0-9]{1,9}", inside)]
    return [
        *(float(kind == k) for k in KINDS),
        len(digits),
        len(groups),
        max(groups),
        min(groups),
        len(inside) - len(digits),
        float(12 < len(digits) < 20 and luhn(digits)),
        float(bool(numbers) and max(numbers) < 256),
        inside.count("."),
        inside.count("-"),
        inside.count(" "),
        inside.count("/") + inside.count(":"),
        float("(" in inside),
        float(bool(re.search(r"[^\W\d_]", inside))),
        len(re.split(r"[.]|dot", inside)[-1].strip(" )]")),
        float(bool(ONE_SIDED.search(inside))),
        float(before[-1:] in "+=:/\"'#"),
        float(text[end : end + 1] in "=:/\"'%"),
        float(bool(HINTS[kind].search(before))),
    ]


def variants(text: str, span: Span) -> list[tuple[str, Span, int]]:
    """Other ways to write a base span (label 1) and near misses (label 0), as invented training examples."""
    kind, start, end = span
    inside, head, tail = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 2]
    digits = re.sub(r"[^0-9]", "", inside)
    if kind == "email":
        same, other = [], ["12 @ 3.50"]
        for address in (inside, re.sub(r"[0-9]", "", inside)):
            local, _, domain = address.partition("@")
            for dots in (domain, ".".join(domain.split(".")[-2:])):
                same += [f"{local} (at) {dots}", f"{local}(at){dots}", f"{local} @ {dots}"]
                same += [f"{local}[at]{dots.replace('.', '[dot]')}", f"{local} (at) {dots.replace('.', ' (dot) ')}"]
                other += [f"{local} @{dots}", f"{local.split('.')[0]} @{dots}"]
    elif kind == "ip":
        same = [inside.replace(".", "[.]"), inside.replace(".", " (dot) ")]
        other = [re.sub(r"^[0-9]+", "999", inside), inside + ".7"]
    elif kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        same = [".".join(re.findall(r"[0-9]{1,4}", digits))]
        other = [wrong, " ".join(re.findall(r"[0-9]{1,4}", wrong))]
    else:
        local = re.sub(r"^\+[0-9]+[\x20.-]*", "", inside)
        groups = re.findall(r"[0-9]+", local)
        same = [local, *(sign.join(groups) for sign in "- ./"), f"{groups[0]}/{''.join(groups[1:])}"]
        day = f"1{digits[-3]}"
        year = f"20{digits[-2:]}"
        other = [f"{year}-01-{day}", f"{year}-01-{day} {day}", f"{day}/12/{year}", f"{day}.11.{year}", f"1999-{year}"]
        other += [f"3.{digits}", f"{day} {digits[-3:]} 000", f"978-{digits[-1]}-{digits[-3:-1]}-{digits[-6:]}-{digits[-2]}"]
    made = [(head, s, 1) for s in same] + [(head, s, 0) for s in other]
    if kind == "phone":  # digits alone are a phone number only where the words before them say so
        for bare in ("".join(groups), digits):
            made += [("phone ", bare, 1), ("order ", bare, 0)]
    return [(h + s + tail, (kind, len(h), len(h) + len(s)), label) for h, s, label in made]


class _Covered:
    """Parts of a text, kept apart and in order, so that a look-up meets only the nearest one."""

    def __init__(self, spans: Iterable[tuple[int, int]] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end) - 1
        return at >= 0 and self.ends[at] > start

    def holds(self, start: int, end: int) -> bool:
        at = bisect_right(self.starts, start) - 1
        return at >= 0 and self.ends[at] >= end

    def add(self, start: int, end: int) -> None:
        """Add a part that touches none of the others."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def something_else(text: str, span: Span, base: dict[str, _Covered]) -> bool:
    """Whether a candidate cannot be what its kind says, by its form or as part of another kind's base span."""
    kind, start, end = span
    inside = text[start:end]
    digits = re.sub(r"[^0-9]", "", inside)
    if any(k != kind and covered.holds(start, end) for k, covered in base.items()):
        return True
    if kind == "email":
        return not re.search(r"[^\W\d_]{2}\Z", inside.rstrip(" )]"))
    if kind == "ip":
        return any(int(n) > 255 for n in re.findall(r"[0-9]+", inside))
    if kind == "card":
        return not 13 <= len(digits) <= 19 or not luhn(digits)
    before = text[max(0, start - CONTEXT) : start]
    return len(digits) > 15 or bool(NOT_A_PHONE.fullmatch(inside) or VERSION_BEFORE.search(before))


def training_examples(text: str) -> list[tuple[str, list[float], int]]:
    """(kind, features, label) of the candidates whose label is certain, and of the variants of the base spans.

    A well-formed candidate that no base pattern matches may be personal data
    in another spelling, so it is no example of either label. Base spans take
    turns with their variants, which keeps the table small.
    """
    base = base_spans(text)
    known = set(base)
    covered = {kind: _Covered((s, e) for k, s, e in base if k == kind) for kind in KINDS}
    rows = []
    for span in candidate_spans(text):
        if span in known or (not covered[span[0]].touches(*span[1:]) and something_else(text, span, covered)):
            rows.append((span[0], features(text, span), int(span in known)))
    for span in base:
        made_up = variants(text, span)
        turn = crc32(text[span[1] : span[2]].encode()) % len(made_up)
        for made, at, label in (made_up * 2)[turn : turn + VARIANTS_PER_SPAN]:
            if at in candidate_spans(made):
                rows.append((span[0], features(made, at), label))
    return rows


@dataclass(frozen=True)
class PersonalDataModel:
    """Scores candidates; a kind's threshold above 1 admits none of them."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """All spans by kind and start, the last item telling base spans; none for null and empty texts.

        Base spans always stay. Candidates are added by falling score where
        they touch nothing that is already selected.
        """
        if not text:
            return []
        chosen = [(*s, True) for s in base_spans(text)]
        taken = _Covered((s, e) for _, s, e, _ in chosen)
        offered = [c for c in candidate_spans(text) if not taken.touches(*c[1:])]
        if offered:
            scores = self.trees.score(np.array([features(text, c) for c in offered]))
            for i in np.argsort(-scores, kind="stable"):
                kind, start, end = offered[i]
                if scores[i] >= self.thresholds[kind] and not taken.touches(start, end):
                    taken.add(start, end)
                    chosen.append((kind, start, end, False))
        return sorted(chosen, key=lambda s: (KINDS.index(s[0]), s[1]))

    def redacted(self, text: str | None) -> str | None:
        """The text with each span replaced by its kind in brackets; overlapping spans become one."""
        if not text:
            return text
        parts, at = [], 0
        for kind, start, end, _ in sorted(self.spans(text), key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])


def _threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the candidates are personal data."""
    order = np.argsort(-scores, kind="stable")
    good = np.cumsum(labels[order]) / np.arange(2, len(order) + 2)
    enough = np.flatnonzero(good >= precision)
    return max(0.5, float(scores[order][enough[-1]])) if len(enough) else 2.0


def fit_personal_data_model(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_texts: int = 20_000, precision: float = 0.98
) -> PersonalDataModel:
    """Train on about ``most_texts`` texts that may hold a candidate; thresholds use a third of them, kept aside."""

    def start():
        def examples(texts):
            made = [training_examples(t or "") for t in texts]
            return {
                "kinds": [bytes(KINDS.index(r[0]) for r in rows) for rows in made],
                "values": [np.array([r[1] for r in rows], "<f8").tobytes() for rows in made],
                "labels": [bytes(r[2] for r in rows) for rows in made],
            }

        return examples

    marked = df.select(id_col, text_col).where(F.col(text_col).rlike("[0-9@]"))
    sample = bounded_sample(marked, F.col(id_col), most_texts)
    # The driver gets packed numbers: as Python objects they would take many times their size.
    fields = "kinds binary, values binary, labels binary"
    rows = with_text_columns(sample, text_col, start, fields, keep=[id_col]).collect()
    rows.sort(key=lambda r: (r[id_col] is not None, r[id_col]))
    kinds = np.frombuffer(b"".join(r["kinds"] for r in rows), np.uint8)
    if not len(kinds):
        return PersonalDataModel(BoostedTrees(), dict.fromkeys(KINDS, 2.0))
    x = np.frombuffer(b"".join(r["values"] for r in rows), "<f8").reshape(len(kinds), -1)
    y = np.frombuffer(b"".join(r["labels"] for r in rows), np.uint8).astype(float)
    aside = np.repeat(np.arange(len(rows)), [len(r["kinds"]) for r in rows]) % 3 == 2
    trees = BoostedTrees().fit(x[~aside], y[~aside])
    scores = trees.score(x[aside])
    return PersonalDataModel(
        trees, {k: _threshold(scores[kinds[aside] == i], y[aside][kinds[aside] == i], precision) for i, k in enumerate(KINDS)}
    )


def with_spans(df: DataFrame, model: PersonalDataModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start, end (exclusive, in characters) and whether a base pattern found it.

    Null and empty texts have none.
    """

    def start():
        names = ("kind", "start", "end", "base")
        return lambda texts: {"spans": [[dict(zip(names, s)) for s in model.spans(t)] for t in texts]}

    fields = "spans array<struct<kind: string, start: int, end: int, base: boolean>>"
    return with_text_columns(df, text_col, start, fields, keep)


def redact(df: DataFrame, model: PersonalDataModel, text_col: str = "text") -> DataFrame:
    """Replace the texts by redacted ones; other columns stay, and a null text stays null."""
    out = with_text_columns(
        df, text_col, lambda: lambda texts: {text_col: [model.redacted(t) for t in texts]}, f"`{text_col}` string"
    )
    return out.select(df.columns)
