"""Training corpus from raw documents, stage by stage.

``run`` takes the documents of a folder through all stages. Each stage gets the
rows that the one before kept, is written as Parquet under the session's
checkpoint directory and read again, so a lost executor repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import decode_texts, encode_texts
from tidewater.llm.jaccard_join import similar_text_groups
from tidewater.llm.mixing import mix_to_targets
from tidewater.llm.personal_data import find_identifiers, redact
from tidewater.llm.quality_classifier import score_quality, train
from tidewater.llm.queries import GOOD_SCORE, WANTED_SHARES, held_out, labelled_domains
from tidewater.operators.scratch import materialize


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train(docs, _labels(spark, folder).where(~held_out()))
    return score_quality(docs, model, "quality_score").where(F.col("quality_score") >= GOOD_SCORE).drop("quality_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of texts that share
    at least 80% of their five-word runs."""
    groups = similar_text_groups(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind."""
    found = find_identifiers(docs).withColumn("text", F.when(F.col("text").isNotNull(), redact(F.col("text"), F.col("spans"))))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents at the rates that give the wanted share of each domain."""
    mixed = mix_to_targets(docs, labelled_domains(_labels(spark, folder)), WANTED_SHARES)
    return mixed.where("draw < rate").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they spell its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode_texts(encode_texts(docs, path), path)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_copy),
    ("personal data", hide_personal_data),
    ("domain mix", mix_domains),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
