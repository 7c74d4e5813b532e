"""Corpus jobs over a folder of tables: each function takes (spark, data_dir).

They return one narrow row per document (or result), with digests in place of
long texts, spans and ids. The operators behind them return those themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropflow.llm import (
    byte_pairs,
    fill_in_middle,
    language,
    neighbours,
    packing,
    pieces,
    pii,
    quality,
    ranking,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from cropflow.session import materialize, workspace

SHARDS = 8
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names; every machine has the folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def held_out() -> Column:
    """A fifth of the documents, by the checksum of the id; models never learn from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents_table(spark, data_dir)
    model = language.fit_language_model(docs.where(~held_out()))
    found = language.with_language(docs, model, keep=["doc_id"])
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_rejected").alias("rejected"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_copy_groups(documents_table(spark, data_dir), words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = documents_table(spark, data_dir)
    rules = quality.fit_quality_rules(docs, labels_table(spark, data_dir))
    return quality.with_statistics(docs, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.base_failed().alias("base_failed"),
        (~quality.base_failed() & (rules.rule_number() == 0)).alias("kept"),
        rules.rule_number().alias("rule"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = documents_table(spark, data_dir)
    known = docs.where(~held_out())
    model = toxicity.fit_toxicity_model(known, labels_table(spark, data_dir), language.fit_language_model(known))
    return toxicity.with_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document by its id, now and with one more shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents_table(spark, data_dir).select(
        "doc_id", (F.length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact patterns, and all spans."""
    docs = documents_table(spark, data_dir)
    found = pii.with_spans(docs, pii.fit_personal_data_model(docs), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["base"])
    counts = [_of_kind(base, kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_span_list(base).cast("binary"), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text decoded from them."""
    encoded = pieces.with_pieces(documents_table(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies among training sequences of 2048 tokens."""
    docs = documents_table(spark, data_dir)
    cut = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS)
    checked = materialize(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack_pieces(checked, SEQUENCE_TOKENS, ["doc_id", "piece"])


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = f"{workspace(spark)}/token_files/{uuid.uuid4().hex}"
    token_files.write_token_files(documents_table(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and a digest of the bytes decoded from them."""
    docs, ranks = documents_table(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken")
    common = byte_pairs.common_chunks(docs, ranks, "doc_id", "text")
    return byte_pairs.with_token_ids(docs, ranks, keep=["doc_id"], common=common, decode=True).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document is cut for filling in the middle, with digests of the new text and of the one restored from it."""
    made = fill_in_middle.with_middle_last(documents_table(spark, data_dir), keep=["doc_id"])
    back = fill_in_middle.restored(F.col("arranged"), F.col("form"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("arranged").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return ranking.ranked_search(documents_table(spark, data_dir), items, k=20)
