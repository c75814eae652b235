"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the
one before it kept, and is stored as Parquet before the next one reads it.  All
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm import langid, minhash, packing, secrets
from gridform.llm.queries import WORD_VOCABULARY, table, vocabulary
from gridform.session import materialize, staged

#: Texts long enough to judge are dropped when no language reaches this score.
LEAST_LANGUAGE_SCORE = 0.4
SHORT_TEXT = 200


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels show."""
    found = langid.identify(docs, docs)
    return found.where((F.col("lang_pred") != langid.UNDETERMINED)
                       & ((F.col("score") >= LEAST_LANGUAGE_SCORE)
                          | (F.length("text") < SHORT_TEXT))).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and repeated rows once."""
    gone = minhash.near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def secret_masks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    models = secrets.train_models(secrets.labelled_tokens(docs))
    clean = secrets.find_secrets(docs, models).withColumn(
        "text", secrets.masked(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long"))
                            .otherwise(F.col("n_chars"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY))


STAGES = [("language", language), ("near_duplicates", near_duplicates),
          ("secret_masks", secret_masks), ("packed", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``.

    What a stage stores for itself is removed once its result is stored; the
    results stay, so that each can be looked at.
    """
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        with staged(spark):
            docs = materialize(stage(spark, docs, data_dir), keep=True)
    return docs
