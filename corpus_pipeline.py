"""From raw documents to training sequences: filter, deduplicate, redact and pack.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and
returns what it keeps: all but the last return documents with the columns they
got. ``run`` applies them and stores each result, so that a step reads a plain
table and a lost executor costs no more than the step under way. A result is
removed once the next one is stored; only the last stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropflow.llm import language, packing, pii, quality, simhash, toxicity
from cropflow.llm.jobs import SEQUENCE_TOKENS, documents_table, labels_table, tokenizer_file
from cropflow.session import remove_run_folder, workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or a learned quality rule."""
    return quality.keep_good(docs, quality.fit_quality_rules(docs, labels_table(spark, data_dir)))


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the trained classifier calls toxic."""
    languages = language.fit_language_model(docs)
    return toxicity.keep_clean(docs, toxicity.fit_toxicity_model(docs, labels_table(spark, data_dir), languages))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, words=3, radius=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters again."""
    redacted = pii.redact(docs, pii.fit_personal_data_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs, root = documents_table(spark, data_dir), f"{workspace(spark)}/corpus/{uuid.uuid4().hex}"
    before = None
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        if before:
            remove_run_folder(spark, before)
        before = f"{root}/{name}"
    return docs
