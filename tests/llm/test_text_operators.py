"""Corpus operators on single texts and small invented tables, against plain restatements."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropflow.llm import language, pii, quality, toxicity
from cropflow.llm.boosting import BoostedTrees

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Invented texts with the oddities that corpora hold.
ODD_TEXTS = ["", " ", "\n\n", "a", "a b a b a b a b", "x\x1cy z", "É! é? #$", "one two\none two\n\none two", "tab\tand\x0bmore", "a  b"]


def statistics_restated(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@given(st.text(alphabet="ab \n\t#é", max_size=60))
def test_statistics_match_their_definition(text):
    assert quality.text_statistics(text)[:5] == statistics_restated(text)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_statistics_of_odd_texts(text):
    assert quality.text_statistics(text)[:5] == statistics_restated(text)


def test_decision_list_finds_a_conjunction_and_spares_good_rows():
    random = np.random.default_rng(3)
    values = {"upper_share": random.random(3000), "marks_per_word": random.random(3000)}
    bad = (values["upper_share"] > 0.6) & (values["marks_per_word"] > 0.5)
    rules = quality.learn_decision_list(values, bad)
    found = np.zeros(3000, bool)
    for rule in rules.rules:
        found |= np.logical_and.reduce([c.holds(values) for c in rule])
    assert (found == bad).mean() > 0.98


def test_no_labels_give_no_rules():
    assert quality.learn_decision_list({"upper_share": np.empty(0)}, np.empty(0, bool)).rules == ()


def test_quality_filter_keeps_columns_with_clashing_names(spark):
    text = " ".join(f"word{i}" for i in range(60))
    df = spark.createDataFrame([(1, text, "mine"), (2, "too short", "b"), (3, None, "c")], "doc_id int, text string, N_words string")
    kept = quality.keep_good(df, quality.DecisionList(()))
    assert kept.columns == df.columns
    assert [tuple(r) for r in kept.collect()] == [(1, text, "mine")]


def base_restated(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 13 <= len(digits) <= 19 and pii.luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


@settings(max_examples=400)
@given(st.text(alphabet="a1205.@+-_( )\n", max_size=50))
def test_base_spans_match_their_patterns(text):
    assert pii.base_spans(text) == base_restated(text)


def test_personal_data_model_keeps_base_spans_and_clean_texts(spark):
    # Invented contact data.
    rows = [(i, f"write to user{i}@mail.example.com or call +1 (212) 555-{1000 + i} from 10.0.{i % 250}.7 now") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "version 3.0 of 12 plain words")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    model = pii.fit_personal_data_model(df)
    assert model.spans(None) == [] == model.spans("version 3.0 of 12 plain words")
    assert {(k, s, e) for k, s, e, _ in model.spans(rows[5][1])} >= set(base_restated(rows[5][1]))
    out = {r["doc_id"]: r["text"] for r in pii.redact(df, model).collect()}
    assert out[1000] is None and out[1001] == ""
    assert out[5] == "write to [EMAIL] or call [PHONE] from [IP] now"


def test_other_spellings_are_found_however_common_they_are(spark):
    # Invented contact data; most of it is spelled as no base pattern has it.
    rows = [(i, f"write to user{i}@mail.example.com or ring +1 (212) 555-{1000 + i} today") for i in range(300)]
    rows += [(1000 + i, f"ask ann{i} (at) host (dot) com or ring (313) 555-{1000 + i} by 2024-03-{10 + i % 20}") for i in range(900)]
    model = pii.fit_personal_data_model(spark.createDataFrame(rows, "doc_id int, text string"))
    assert model.redacted(rows[700][1]) == "ask [EMAIL] or ring [PHONE] by 2024-03-10"
    assert model.redacted("mail bob (at) host.org. The rest") == "mail [EMAIL]. The rest"
    for text in ("order 31355512345 of 31.01.2024", "see @ann.lee at 3.1415926", "we met (at) noon. Then 12 500 000"):
        assert model.redacted(text) == text


def invented_texts(n, seed=5):
    """Two invented languages with letters of their own, and an invented insult in every fifth text."""
    random = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        syllables = ("ba", "ku", "lo", "mi") if i % 2 else ("sha", "the", "rin", "wo")
        words = ["".join(random.choice(syllables, random.integers(2, 5))) for _ in range(40)]
        if i % 5 == 0:
            words[int(random.integers(40))] = "grumblewort"
        rows.append((i, " ".join(words), "aa" if i % 2 else "bb", int(i % 5 == 0)))
    return rows


def test_language_and_toxicity_on_texts_not_learned_from(spark):
    schema = "doc_id int, text string, lang string, toxic int"
    known = spark.createDataFrame(invented_texts(400), schema)
    fresh = [*invented_texts(100, seed=6), (900, None, None, 0), (901, "12 34", None, 0), (902, "", None, 0)]
    other = spark.createDataFrame(fresh, schema)
    model = language.fit_language_model(known)
    found = {r["doc_id"]: r for r in language.with_language(other, model).collect()}
    assert all(found[i]["language"] == lang for i, _, lang, _ in fresh if lang)
    assert {found[i]["language"] for i in (900, 901, 902)} == {"und"}
    judge = toxicity.fit_toxicity_model(known, known.select("doc_id", "toxic"), model)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(other, judge).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in fresh) >= len(fresh) - 3
    assert all(0 <= s <= 1 for s in scores.values())


def test_rare_language_is_learned_from_all_its_texts(spark):
    # Invented languages: 400,000 short texts of one, and six of another.
    syllable = "element_at(array('ba', 'ku', 'lo', 'mi'), int(pmod(hash(id, i), 4)) + 1)"
    word = f"concat_ws('', transform(sequence(0, 3), i -> {syllable})) text"
    common = spark.range(400_000).selectExpr("id doc_id", word, "'aa' lang")
    rare = spark.createDataFrame([(500_000 + i, "sherin wothe rinsha", "bb") for i in range(6)], common.schema)
    model = language.fit_language_model(common.union(rare))
    assert model.languages == ("aa", "bb")
    fresh = spark.createDataFrame([(1, "rinwo shathe"), (2, "kumi baku")], "doc_id int, text string")
    assert {r["doc_id"]: r["language"] for r in language.with_language(fresh, model).collect()} == {1: "bb", 2: "aa"}


@pytest.mark.parametrize("most", [200_000, 1])
def test_window_counts_match_their_definition(monkeypatch, most):
    monkeypatch.setattr(language, "WORDS_AT_ONCE", most)
    _, texts, langs, _ = zip(*invented_texts(60))
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": langs})
    found = Counter()
    for part in language._count_grams("text", "lang")(batch.slice(i, 20) for i in (0, 20, 40)):
        for lang, gram, n in zip(*(c.to_pylist() for c in part.columns)):
            found[lang, gram] += n
    expected = Counter()
    for text, lang in zip(texts, langs):
        expected.update((lang, k) for k in language.word_grams(text.split())[0].view(np.int64).tolist())
    assert found == expected


def test_kneser_ney_probabilities_sum_to_one():
    keys, _ = language.word_grams(["abba", "baba", "abc"])
    model = language.build_model(("x",), [np.unique(keys, return_counts=True)])
    context = np.uint64(ord("a") << 16 | ord("b") << 32)
    letters = np.array([context | np.uint64(c) for c in (0, ord("a"), ord("b"), ord("c"))])
    unseen = np.exp(model.log_probabilities(np.array([context | np.uint64(ord("z"))])))[0, 0]
    assert np.exp(model.log_probabilities(letters)).sum() + unseen == pytest.approx(1)


def test_models_of_empty_tables_judge_every_text(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, lang string, toxic int, quality int")
    some = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id int, text string")
    model = language.fit_language_model(empty)
    assert {r["language"] for r in language.with_language(some, model).collect()} == {"und"}
    judge = toxicity.fit_toxicity_model(empty, empty, model)
    assert toxicity.keep_clean(some, judge).count() == 2
    assert quality.fit_quality_rules(empty, empty).rules == ()
    assert pii.redact(some, pii.fit_personal_data_model(empty)).count() == 2


def test_zeros_long_names_and_many_addresses_in_one_text():
    # Invented contact data.
    assert pii.base_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)]
    assert pii.base_spans("1.2.3." + "9" * 5000) == []
    name = "n" * 100
    assert ("email", 4, 4 + 100 + 4 + 8) in pii.candidate_spans(f"ask {name}(at)host.org")
    text = " ".join(f"u{i}@h.example.com from 10.0.0.{i % 256}" for i in range(100_000))
    found = pii.PersonalDataModel(pii.BoostedTrees(), dict.fromkeys(pii.KINDS, 2.0)).spans(text)
    assert len(found) == 200_000 and pii.training_examples(text[:50_000])


def test_covered_parts_answer_like_a_plain_search():
    random = np.random.default_rng(1)
    spans = [(int(a), int(a + n)) for a, n in zip(random.integers(0, 300, 25), random.integers(1, 9, 25))]
    covered = pii._Covered(spans)
    for a, b in [(i, i + n) for i in range(310) for n in (1, 4)]:
        assert covered.touches(a, b) == any(a < e and s < b for s, e in spans)
        if not covered.touches(a, b) and random.random() < 0.1:
            covered.add(a, b)
            spans.append((a, b))


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([(i, "sherin wothe", "bb") for i in range(40)], "doc_id int, text string, lang string")
    model = language.fit_language_model(known)
    odd = spark.createDataFrame([(1, "½ ²"), (2, "x² sherin"), (3, "wothe " * 100_000)], "doc_id int, text string")
    assert {r["doc_id"]: r["language"] for r in language.with_language(odd, model).collect()} == {1: "und", 2: "bb", 3: "bb"}


def test_every_language_is_learned_and_common_ones_are_bounded(spark):
    letters = np.random.default_rng(4).integers(97, 123, (4000, 8)).astype(np.uint8)
    rows = [(i, bytes(word).decode(), "aa", "x") for i, word in enumerate(letters)]
    rows += [(10_000 + i, "sherin wothe", f"r{i}", "x") for i in range(60)]  # invented: one text for each language
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string, language_family string")
    model = language.fit_language_model(df, most_texts=200)
    assert model.languages == tuple(sorted({r[2] for r in rows}))
    assert len(model.levels[-1].keys) < len(language.fit_language_model(df).levels[-1].keys)
    unlearned = language.with_language(df, language.fit_language_model(df.limit(0)))
    assert set(unlearned.columns) == {*df.columns, "language", "language_score", "language_rejected"}


def plain_kneser_ney(words, word):
    """Log-probability of a word, each character predicted from up to three before it."""
    padded = [f"\0\0\0{w}\0" for w in words]
    counts = {4: Counter(p[i - 3 : i + 1] for p in padded for i in range(3, len(p)))}
    for n in (3, 2, 1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    alphabet = len(counts[1])

    def p(gram):
        if not gram:
            return 1 / (alphabet + 1)
        own = counts[len(gram)]
        once, twice = (sum(v == k for v in own.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        after = {g: v for g, v in own.items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        total = sum(after.values())
        return max(own[gram] - discount, 0) / total + discount * len(after) / total * p(gram[1:])

    text = f"\0\0\0{word}\0"
    return sum(np.log(p(text[i - 3 : i + 1])) for i in range(3, len(text)))


def test_language_model_equals_a_plain_scorer():
    texts = {"aa": ["baku", "lomi", "baba", "kulo", "baku"], "bb": ["rinsha", "wothe", "sharin", "bathe"]}
    tables = [np.unique(language.word_grams(words)[0], return_counts=True) for words in texts.values()]
    model = language.build_model(tuple(texts), tables)
    # Both languages share one alphabet for characters that neither has seen.
    letters = len({c for words in texts.values() for w in words for c in w} | {"\0"})
    for word in ("baku", "lothe", "sharinku"):
        rows = model.word_rows([word])[0]
        assert rows[-1] == len(word) + 1
        for i, words in enumerate(texts.values()):
            own = len({c for w in words for c in w} | {"\0"})
            if own == letters:
                assert rows[i] == pytest.approx(plain_kneser_ney(words, word))
    alone = language.build_model(("aa",), tables[:1])
    for word in ("baku", "milo", "kubalomi", "xyz"):
        assert alone.word_rows([word])[0, 0] == pytest.approx(plain_kneser_ney(texts["aa"], word))


def test_toxicity_margins_equal_a_plain_loop():
    random = np.random.default_rng(2)
    judge = toxicity.ToxicityModel(language.LanguageModel((), (), 0.0))
    judge.vectors = random.normal(size=judge.vectors.shape).astype(np.float32)
    judge.vectors[0] = 0
    for w in toxicity.WIDTHS:
        judge.filters[w] = random.normal(size=(w, toxicity.DIMENSIONS, toxicity.FILTERS)).astype(np.float32)
        judge.biases[w] = random.normal(size=toxicity.FILTERS).astype(np.float32)
    judge.weights, judge.bias = random.normal(size=len(judge.weights)), 0.3
    texts = [["one"], ["two", "three", "one", "four"], ["five"] * 7, []]
    found = judge.margins(judge.word_table(), texts)
    for text, margin in zip(texts, found):
        vectors = [judge.vectors[toxicity.word_buckets([w])[0]].sum(axis=0) for w in text] + [np.zeros(toxicity.DIMENSIONS)] * 2
        tops = []
        for w in toxicity.WIDTHS:
            windows = [sum(vectors[i + k] @ judge.filters[w][k] for k in range(w)) for i in range(len(vectors) - w + 1)]
            tops.append(np.maximum(np.max(windows, axis=0) + judge.biases[w], 0) if windows else np.zeros(toxicity.FILTERS))
        assert margin == pytest.approx(np.concatenate(tops) @ judge.weights + judge.bias, rel=1e-4)


def test_boosted_trees_need_little_more_memory_than_a_byte_for_each_row_and_cut():
    draws = np.random.default_rng(5)
    x = draws.normal(size=(20_000, 10))
    y = (x[:, 0] + x[:, 3] > 0.5).astype(float)
    tracemalloc.start()
    try:
        trees = BoostedTrees(rounds=3).fit(x, y)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * len(x) * 320
    assert ((trees.score(x) > 0.5) == y).mean() > 0.8
