"""Jobs over the corpus tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.llm import (centroid_clusters, filter_audit, language_id, language_model, near_duplicates, packing, secret_scan, sharding,
                         source_mix, tokenization, toxicity, vector_links, vector_search)
from voxdesk.llm.storage import remainder_of_id
from voxdesk.session import read_table


# Documents that score this much count as toxic.
TOXIC_SCORE = 0.3


def _word_tokenizer() -> str:
    """The tokenizer file of the corpus, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return tokenization.token_digests(read_table(spark, data_dir, "documents"), _word_tokenizer())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _word_tokenizer(), keep_ids=False)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(f.kind) for f in secret_scan.FORMS),
                        F.sha2(secret_scan.written("known"), 256).alias("base_sha256"), secret_scan.written("spans").alias("spans"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likelihood; a seventh of the documents, by id, is not learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", remainder_of_id("doc_id", 7) == 2)
    return language_model.score_texts(docs, "held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, by id, is not learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn("learned_from", remainder_of_id("doc_id", 4) != 2)
    found = language_id.identify_languages(docs, "learned_from")
    return found.select("doc_id", (~F.col("learned_from")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, by id, is not learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn("learned_from", remainder_of_id("doc_id", 4) != 2)
    found = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"), "learned_from", spans=True)
    return found.select("doc_id", (~F.col("learned_from")).alias("held_out"), "score",
                        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_spans")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, columns=["doc_id"]).select("document.doc_id", "group_id", "kept")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links among embeddings of the same label with a cosine of 0.98 or more."""
    return vector_links.link_vectors(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def filter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return filter_audit.audit_filters(filter_audit.failing_documents(docs, labels))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, and its distance from the centroid."""
    return centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
