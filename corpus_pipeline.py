"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, calls one operator
on all of them and returns what goes on.  run() writes every stage's result as
Parquet in the shared checkpoint folder and reads it again, so a stage that
fails can start over from the last one that finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.llm import language_id, near_duplicates, packing, secret_scan, toxicity
from voxdesk.llm.storage import materialize
from voxdesk.session import read_table

# Documents whose toxicity reaches this go.
TOXIC_SCORE = 0.3


def _free_name(docs: DataFrame) -> str:
    """A name that none of the documents' columns has."""
    return "_" + "_".join(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    labelled = _free_name(docs)
    found = language_id.identify_languages(docs.withColumn(labelled, F.col("lang").isNotNull()), labelled, whole_rows=True)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("document.*").drop(labelled)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the model learned from the table `labels` scores as toxic."""
    labels = read_table(spark, data_dir, "labels")
    every = _free_name(docs)
    found = toxicity.score_toxicity(docs.withColumn(every, F.lit(True)), labels, every, whole_rows=True)
    return found.where(F.col("score") < TOXIC_SCORE).select("document.*").drop(every)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.find_near_duplicates(docs).where("kept").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mask in the place of every secret; all documents stay."""
    found = secret_scan.find_secrets(docs, whole_rows=True)
    clean = found.withColumn("clean", secret_scan.masked("document.text", "spans"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
