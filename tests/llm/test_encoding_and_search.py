"""Byte-pair ids, texts with the middle last, and ranked search, against libraries and brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cropflow.llm import byte_pairs, chunks, fill_in_middle, ranking
from tests.llm.test_table_operators import ODD_TEXTS, tokenizer_path

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SIGNS = "abeE 's.,!?\n\t  \r-_09é½²ßñ中あ\x1c\x85　\U0001f600'trell"


def invented_texts(n, longest=60):
    rng = random.Random(5)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("most, common", [(500_000, False), (5, True)])
def test_byte_pair_ids_equal_the_library(spark, monkeypatch, most, common):
    import tiktoken

    monkeypatch.setattr(byte_pairs, "MOST_CHUNKS", most)
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.token_ranks(path), special_tokens={})
    long_texts = ["".join(random.Random(6).choices("abcXYZqkj0", k=4000)), "many words " * 20_000, "=" * 400]
    # Long texts without white space: short sentences, one sign repeated, few letters in any order, and runs.
    long_texts += ["".join(random.Random(7).choices("中日本語の。", k=8000)), "=" * 5001, "".join(random.Random(8).choices("ACGT", k=2500))]
    long_texts += ["".join(c * random.Random(i).randint(1, 9) for i, c in enumerate("eao" * 300)), " " * 3000 + "x"]
    texts = [*ODD_TEXTS, *invented_texts(300), *long_texts]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, decoded string")
    shared = byte_pairs.common_chunks(df, path, "doc_id", "text") if common else None
    assert not common or len(shared) > 10
    if common:
        made = byte_pairs.with_token_ids(df, path, common=shared, decode=True)
    else:
        made = byte_pairs.with_decoded(byte_pairs.with_token_ids(df, path), path)
    rows = made.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or ""), row["text"]
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    empty = df.limit(0)
    assert byte_pairs.with_token_ids(empty, path, common=byte_pairs.common_chunks(empty, path, "doc_id", "text")).count() == 0


def test_encoding_and_decoding_share_one_python_pass(spark, capsys):
    # Every Python pass of a stage has workers of its own, each with a table of words.
    df = spark.createDataFrame([(1, "rain and rain")], "doc_id int, text string")
    byte_pairs.with_token_ids(df, tokenizer_path("byte_bpe_50k.tiktoken"), decode=True).explain("simple")
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_equal_words_are_equal_chunks_whatever_sign_follows():
    cut, places = chunks.cut_texts(pa.array(["rain!! rain,\nrain", None, " a  b", " rain"]))
    assert cut.to_pylist() == ["rain", "!!", " rain", ",", "\nrain", " a ", " b", " rain"]
    assert places.tolist() == [0, 5, 5, 7, 8]


def test_skip_list_finds_every_cut():
    for text in [*invented_texts(40, 900), "", "abc", "word " * 5000]:
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        lanes = fill_in_middle.SkipList(text)
        ranks = range(len(units) + 1) if len(units) < 1000 else (0, 1, 255, 256, 4097, len(units))
        assert [lanes.offset(r) for r in ranks] == [len("".join(units[:r])) for r in ranks]


def test_middle_last_keeps_texts_and_follows_the_draws(spark):
    texts = [*ODD_TEXTS, "has <P> mark", "ends <S", "<", "a<b>c", *invented_texts(200)]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, form string")
    df = df.unionByName(spark.createDataFrame([(None, "no id", "own")], df.schema))
    made = fill_in_middle.with_middle_last(df)
    rows = made.withColumn("back", fill_in_middle.restored(F.col("arranged"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 1
    forms = Counter(r["form"] for r in rows)
    assert forms["psm"] > forms["spm"] > 10 and forms["plain"] > 10
    for row in rows:
        text = row["text"] or ""
        assert row["back"] == text
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        key = "" if row["doc_id"] is None else row["doc_id"]
        digits = hashlib.sha256(f"1:{key}".encode()).hexdigest()
        cuts = sorted(int(digits[i : i + 8], 16) % (len(units) + 1) for i in (0, 8))
        assert row["units"] == len(units)
        if row["form"] == "plain":
            assert (row["prefix_chars"], row["middle_chars"], row["arranged"]) == (None, None, text)
        else:
            assert row["prefix_chars"] == len("".join(units[: cuts[0]]))
            assert row["middle_chars"] == len("".join(units[cuts[0] : cuts[1]]))
    assert fill_in_middle.with_middle_last(df.limit(0)).count() == 0


def plain_ranking(docs, items, k):
    find = lambda text: re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(find(t))) for i, t in docs if i is not None]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + (25 * c.total() * n) // total
            score = 0
            for term in find(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in d for _, d in counts) + 1)))
                score += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 12 * m))
            scored.append((-score, i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k]) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("tile_terms, cells, items_at_once", [(4096, 2_000_000, 2048), (3, 64, 2)])
def test_ranked_search_equals_a_plain_loop(spark, monkeypatch, tile_terms, cells, items_at_once):
    for name, value in (("TILE_TERMS", tile_terms), ("TILE_CELLS", cells), ("ITEMS_AT_ONCE", items_at_once)):
        monkeypatch.setattr(ranking, name, value)
    rng = random.Random(7)
    words = ["The", "the", "Él", "él", "x1", "rain", "soil-type", "42", "crop", "中"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "rain " * 50_000), (None, "rain"), (-5, docs[3][1])]
    items = [(1, "the rain"), (2, "rain rain soil"), (3, None), (4, "unseen"), (5, "Él 42 crop!"), (6, "the é中")]
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id int, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = sorted(tuple(r) for r in ranking.ranked_search(table, asked, k=7).collect())
    assert found == plain_ranking(docs, items, 7)
    assert ranking.ranked_search(table.limit(0), asked).count() == 0
    assert ranking.ranked_search(table, asked.limit(0)).count() == 0


def test_large_products_stay_exact():
    weights, impacts = np.array([[2**40, 1]]), np.array([[999_999], [1]])
    assert ranking._products(weights, impacts).tolist() == [[2**40 * 999_999 + 1]]
