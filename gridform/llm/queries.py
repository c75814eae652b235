"""Corpus queries over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each applies one operator to a whole table and returns one row per document,
vector, piece or page.  Vocabulary files are looked up in ``tokenizer_dir``,
which defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm import (bytepairs, covertree, langid, minhash, mixing, packing, pii, secrets,
                          tokenfiles, vectordups, warc, whitening)
from gridform.llm.storage import new_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    found = vectordups.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links",
                        F.col("component").alias("component_id"), "kept")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read every document back."""
    folder = new_folder(spark, "tokens")
    tokenfiles.write_token_files(table(spark, data_dir, "documents"),
                                 vocabulary(WORD_VOCABULARY, tokenizer_dir), folder)
    return tokenfiles.read_documents(spark, folder)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best whole-number inner products of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"),
                              lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 64).cast("double"))
                              ).alias("embedding"))
    return covertree.top_k(vectors, F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def _described(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by rules and by the trained tagger."""
    docs = table(spark, data_dir, "documents")
    net = pii.fit_tagger(pii.sample_passages(docs))
    found = docs.select("doc_id", pii.personal_data(F.col("text"), net).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.KINDS],
                        _digest(_described(F.col("found.base"))).alias("base_sha256"),
                        _described(F.col("found.spans")).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode the ids."""
    coder = bytepairs.SharedBytePairs(spark, vocabulary(BYTE_RANKS, tokenizer_dir), bytepairs.SPACED_WORDS)
    ids = table(spark, data_dir, "documents").select("doc_id", coder.encode(F.col("text")).alias("ids"))
    return (ids.select("doc_id", "ids", coder.decode(F.col("ids")).alias("decoded"))
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80% the same."""
    return minhash.near_duplicates(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("component").alias("component_id"), "kept")


def packed_sequences(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"),
                                  vocabulary(WORD_VOCABULARY, tokenizer_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = langid.identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, index them, and read every page back
    through the index."""
    folder = new_folder(spark, "archives")
    pages = table(spark, data_dir, "pages")
    warc.write_index(warc.write_archives(pages, folder), folder)
    found = warc.read_records(warc.look_up(pages, folder), payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by rules and by the character models."""
    docs = table(spark, data_dir, "documents")
    models = secrets.train_models(secrets.labelled_tokens(docs))
    found = secrets.find_secrets(docs.select("doc_id", "text"), models)
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *[count(r).alias(f"n_{k}") for r, k in enumerate(secrets.KINDS[:3])],
                        _digest(secrets.described(F.col("base"))).alias("base_sha256"),
                        secrets.described(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source, weighing the sources 1, 2, 3 in turn, to as
    many words as the corpus has."""
    mixed = mixing.mix(table(spark, data_dir, "documents"), mixing.weights_in_turn,
                       mixing.word_count(F.col("text")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken",
                        "source", "times", "part")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors, in whole 64ths, on their 32 main components of equal variance."""
    most = float(2 ** 52)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(
        F.abs(c) < float("inf"), F.greatest(F.least(F.floor(c * 64), F.lit(most)), F.lit(-most)).cast("long") + 1_000_000))
    vectors = table(spark, data_dir, "embeddings").select("vec_id", whole.alias("x"))
    return whitening.whiten(vectors, "vec_id").select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error")
