"""Corpus operators that compare, number or store rows, against brute force and exact round trips."""

import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cropflow.llm import chunks, neighbours, packing, range_coder, sharding, simhash, token_files
from cropflow.llm.components import connected_components

ODD_TEXTS = [
    "The cat's hat,  two  spaces\n\nand lines.\n", " lead", "trail ", "\t tab\r\n", "Ünïcode é naïve ﬁ é", "12,345 #!?;: a_b",
    "x\x1cy", " nbsp　wide", "😀 emoji", "<|endoftext|> text", "don't we'll I'M", "a" * 300, "", None, "\n", "  ", "word.\nNext",
]  # invented edge cases


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_ids_equal_the_library(name):
    from tokenizers import Tokenizer

    path = tokenizer_path(name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    table = chunks.tokenizer_chunks(path)
    for text in ODD_TEXTS:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(table.ids(text), "<u4").tolist() == expected, text


def test_piece_ids_and_decoding_equal_the_library():
    codec = chunks.piece_codec(tokenizer_path("piece_bpe_32k.model"))
    for text in ODD_TEXTS:
        ids = codec.encode(text)
        assert ids.tolist() == codec.library.encode(text or ""), text
        assert codec.decode(ids) == codec.library.decode(codec.library.encode(text or ""))


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(4097)), [2**31 - 1, 0, 5] * 900])
def test_range_coder_round_trip(ids):
    assert range_coder.decode(range_coder.encode(np.array(ids, np.int64))).tolist() == ids


def test_mixed_predictions_beat_a_general_compressor():
    # Invented text: phrases of common and rare words that return now and then.
    random = np.random.default_rng(5)
    words = np.minimum(random.zipf(1.3, 60_000), 40_000)
    phrases = [words[i : i + 6] for i in range(0, 3000, 6)]
    ids = np.concatenate([phrases[random.integers(500)] if random.random() < 0.3 else words[i : i + 6] for i in range(3000, 59_000, 6)])
    assert len(range_coder.encode(ids)) < len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_range_coder_reports_damage():
    coded = bytearray(range_coder.encode(np.arange(5000) % 97))
    coded[-300] ^= 255
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode(bytes(coded))


def test_blocks_share_what_follows_an_id():
    # Each id returns only after more than a block, so that no block can learn from itself.
    ids = np.tile(np.random.default_rng(3).permutation(range_coder.BLOCK + 90), 60)
    coded = range_coder.encode(ids)
    assert range_coder.decode(coded).tolist() == ids.tolist()
    assert 8 * len(coded) < 2 * len(ids)


@pytest.mark.parametrize("at, said", [(16, "checksum of the tables"), (40, "checksum of the tables"), (-300, "checksum of block")])
def test_range_coder_tells_damaged_tables_from_damaged_blocks(at, said):
    coded = bytearray(range_coder.encode(np.random.default_rng(4).integers(0, 900, 5000)))
    coded[at] ^= 255  # damage made up for the test
    with pytest.raises(ValueError, match=said):
        range_coder.decode(bytes(coded))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("most", [450_000, 3])
def test_word_table_encodes_batches_like_the_library(name, most):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(name))
    library.encode_special_tokens = True
    texts = [*ODD_TEXTS, "Rain, rain!!\n\nIT'S Über  \n über", "tail  ", "H\u0331 J\u030c E", "\u00e9t\u00e9", "a1b2-c", " \n", None, "E", "\u4e2d  b"]
    table = chunks.WordTable(tokenizer_path(name), most)
    for batch in (pa.array(texts).slice(1), pa.array(texts[::-1]), pa.array([], pa.string())):
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in batch.to_pylist()]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in table.ids(batch)] == expected


def test_token_files_keep_order_and_ids(spark, scratch_dir):
    path = tokenizer_path("word_bpe_49k.json")
    rows = [(100 - i, t) for i, t in enumerate(ODD_TEXTS)]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id int, text string"), f"{scratch_dir}/t", path, end_id=1)
    table, start = chunks.tokenizer_chunks(path), 0
    found = token_files.read_token_files(spark, f"{scratch_dir}/t").orderBy("doc_id").collect()
    for (doc_id, text), row in zip(sorted(rows), found, strict=True):
        ids = table.ids(text) + (1).to_bytes(4, "little")
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4


def test_packing_fills_sequences_without_gaps(spark):
    random = np.random.default_rng(2)
    lengths = [*random.integers(1, 101, 400).tolist(), *[100] * 50, *[1] * 30]
    df = spark.createDataFrame([(i % 300, n, "own") for i, n in enumerate(lengths)], "doc_id int, length int, offset string")
    rows = packing.pack_pieces(df, 100, ["doc_id"]).orderBy("sequence_id", "offset").collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 100
    least = max(sum(lengths) / 100, sum(n > 50 for n in lengths))
    assert len(ends) <= 1.02 * least + 1
    assert packing.pack_pieces(df.limit(0), 100, ["doc_id"]).count() == 0


def test_packed_documents_may_lack_or_share_ids(spark, monkeypatch):
    # Invented pieces of two documents without an id and two with the same one.
    rows = [(i, 0, 0, n, bytes([n]) * 4 * n) for i, n in ((None, 3), (None, 5), (7, 2), (7, 6), (8, 4))]
    pieces = spark.createDataFrame(rows, "doc_id int, piece int, start bigint, length bigint, ids binary")
    monkeypatch.setattr(packing, "token_pieces", lambda *_: pieces)
    packed = packing.pack_documents(pieces, "unused", capacity=10).collect()
    assert sorted((str(r["doc_id"]), r["length"], bytes(r["ids"])) for r in packed) == sorted((str(r[0]), r[3], r[4]) for r in rows)


def test_shards_are_even_numbered_and_stable(spark):
    df = spark.range(4000).withColumn("shard", F.lit("clash")).unionByName(
        spark.createDataFrame([(None, "x"), (5, "x")], "id bigint, shard string")
    )
    rows = sharding.shard_rows(df, "id", 8).collect()
    assert len(rows) == 4002
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {8} and 330 < len(moved) < 560
    assert sharding.shard_rows(df.limit(0), "id", 8).count() == 0


@pytest.mark.parametrize("shards, first_jumps", [(1, 64), (8, 64), (500, 64), (500, 2)])
def test_jump_shards_equal_a_plain_loop(spark, monkeypatch, shards, first_jumps):
    monkeypatch.setattr(sharding, "FIRST_JUMPS", first_jumps)
    draws = F.array(*(F.shiftrightunsigned(F.xxhash64("id", F.lit(i)), 33) for i in range(1, 40)))
    rows = spark.range(300).select("id", draws.alias("draws"), sharding.jump_shard(F.col("id"), shards).alias("shard")).collect()
    for row in rows:
        bucket, following, numbers = 0, 0, iter(row["draws"])
        while following < shards:
            bucket = following
            following = int((bucket + 1) / ((next(numbers) + 1) / (1 << 31)))
        assert row["shard"] == bucket


def test_fingerprints_equal_a_vote_bit_by_bit():
    import xxhash

    random = np.random.default_rng(3)
    for words in (0, 1, 2, 3, 50, 70_000):
        text = " ".join(random.choice(["Aa", "b", "É", "cd"], words))
        parts = text.replace("A", "a").split()
        shingles = [" ".join(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_token_pieces_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = [*ODD_TEXTS, "many words here. " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {}
    for row in packing.token_pieces(df, path, end_id=0, capacity=64).orderBy("doc_id", "piece").collect():
        before = found.setdefault(row["doc_id"], [])
        assert (row["start"], row["length"]) == (len(before), len(row["ids"]) // 4) and (row["length"] == 64 or row["piece"] == 0)
        before += np.frombuffer(row["ids"], "<u4").tolist()
    for i, text in enumerate(texts):
        assert found[i] == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_links_of_busy_ids_reach_their_component(spark):
    links = [(0, i) for i in range(2, 400)] + [(i, 1000) for i in range(2, 300)] + [(2000 + i, 2001 + i) for i in range(50)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys([0, *range(2, 400), 1000], 0), **dict.fromkeys(range(2000, 2051), 2000)}


def test_components_of_a_long_chain_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (200, 201), (201, 200)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 200: 200, 201: 200}


@pytest.mark.parametrize("most", [20_000, 3])
def test_close_fingerprints_are_linked_like_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_IN_CELL", most)
    random = np.random.default_rng(4)
    centres = random.integers(0, 2**63, 12)
    values = {int(c) ^ sum(1 << int(b) for b in random.choice(64, random.integers(0, 5), replace=False)) for c in np.repeat(centres, 12)}
    prints = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    groups = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3 and groups[a] != groups[b]:
            old, new = max(groups[a], groups[b]), min(groups[a], groups[b])
            groups = [new if g == old else g for g in groups]
    table = spark.createDataFrame(list(enumerate(prints)), "id bigint, fingerprint bigint")
    found = {r["id"]: r["component"] for r in connected_components(simhash.close_pairs(table, 3)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == groups


def test_near_copies_of_odd_documents(spark):
    text = " ".join(f"w{i % 83}x{i % 7}" for i in range(500))
    rows = [(3, text), (1, text.upper()), (9, text), (4, None), (5, "  "), (6, "alone here"), (7, "other words"), (None, text)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_copy_groups(df).collect()}
    assert found == {3: 1, 1: 1, 9: 1, 4: 4, 5: 4, 6: 6, 7: 7}
    assert {r["doc_id"] for r in simhash.drop_near_copies(df).collect()} == {1, 4, 6, 7, None}


def test_one_copy_of_repeated_rows_stays(spark):
    # Invented rows with repeated ids.
    text = " ".join(f"w{i % 83}x{i % 7}" for i in range(500))
    rows = [(2, text), (1, text), (1, text), (6, "alone here"), (6, "other words of its own"), (None, text), (None, text)]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows[2:], key=str)


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(900, 24))
    vectors[500:520] = vectors[0] + random.normal(size=(20, 24)) / 100
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 24), (1200, [float("nan")] * 24), (1300, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect()
    assert {r["query_id"] for r in found} == set(range(0, 900, 100))
    hits = 0
    for q in range(0, 900, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r["score"] for r in own] == pytest.approx([distance[r["vec_id"]] for r in own])
        hits += len({r["vec_id"] for r in own} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 90
