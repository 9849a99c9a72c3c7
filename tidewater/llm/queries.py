"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import decode_texts, encode_texts
from tidewater.llm.jaccard_join import similar_text_groups
from tidewater.llm.license_scan import find_licenses
from tidewater.llm.mixing import mix_to_targets
from tidewater.llm.page_archive import archive_pages, read_archive
from tidewater.llm.personal_data import find_identifiers
from tidewater.llm.quality_classifier import score_quality, train
from tidewater.llm.quality_rules import COUNTS, judge_texts
from tidewater.llm.sharding import assign_shards
from tidewater.llm.vector_groups import similar_vector_groups
from tidewater.operators.scratch import scratch_path

GOOD_SCORE = 0.3
WANTED_SHARES = {"clean": 0.96, "broken": 0.02, "toxic": 0.02}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document dealt out to 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_texts(_table(spark, folder, "documents")).select("doc_id", *COUNTS, "base_failed", "kept")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word runs."""
    return similar_text_groups(_table(spark, folder, "documents"), n=3, percent=90)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of ids and text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return decode_texts(coded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(key: str = "doc_id"):
    """Every fifth document by a checksum of its id: never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, _table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal identifiers stand in every document, and how many of each kind."""
    found = find_identifiers(_table(spark, folder, "documents"), keep=["doc_id"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("by_form", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(places("by_form"), 256).alias("base_sha256"), places("spans").alias("spans"),
    )


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, broken or clean text."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "broken").when((F.col("toxic") == 0) & (F.col("quality") == 1), "clean")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document for a corpus of the wanted domain shares."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    mixed = mix_to_targets(docs, labelled_domains(labels), WANTED_SHARES, keep=["doc_id"])
    chances = [(F.col("shares")[i] / 100).alias(f"p_{d}") for i, d in enumerate(WANTED_SHARES)]
    return mixed.select("doc_id", "tokens", *chances, "rate", (F.col("draw") < F.col("rate")).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return similar_vector_groups(_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives, as read back from them."""
    archive = scratch_path(spark, "warc")
    archive_pages(_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        "page_id", "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", "refers_to"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes, and how sure that is."""
    found = find_licenses(_table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda p: p["label"]) for c in columns)))), ",")
    share = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(share).alias("score"),
    )
