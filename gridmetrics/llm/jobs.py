"""One runnable job per text operator: each takes (spark, folder) and applies the operator,
with production parameters, to its whole table in that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.bpe import decode_ids, encode_texts, frequent_words, share_lexicon
from gridmetrics.llm.distinct_words import decode_tokens, encode_by_distinct_words, share_ranks
from gridmetrics.llm.filter_audit import audit_filters
from gridmetrics.llm.main_text import extract_main_text
from gridmetrics.llm.mixing import mix_sources
from gridmetrics.llm.near_duplicates import near_duplicates
from gridmetrics.llm.perspectives import rotate_perspectives
from gridmetrics.llm.pseudonyms import pseudonymize
from gridmetrics.llm.quality import passes, quality_ledger
from gridmetrics.llm.repeated_text import remove_repeated_text
from gridmetrics.llm.toxicity import score_toxicity, train
from gridmetrics.llm.whitening import fit_whitening, whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose two-word shingles are at least 80 % alike, and the one kept of each."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, the rules it fails, and whether the current policy keeps it."""
    ledger = quality_ledger(table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from every document so that sources meet their weights."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are removed."""
    kept = remove_repeated_text(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))


def byte_pair_tokens(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again, as digests.

    The vocabulary defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    docs = table(spark, folder, "documents")
    lexicon = share_lexicon(spark, vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), frequent_words(docs))
    encoded = encode_texts(docs, lexicon)
    digests = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, lexicon).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind all pseudonyms: the session's spark.gridmetrics.pseudonymKey.  Sessions
    without one share a fixed key, which links values but protects nothing."""
    return spark.conf.get("spark.gridmetrics.pseudonymKey", "unprotected")


def documents_with_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark), count_column="n_replaced")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once per participant, with that speaker as the assistant."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = train(docs.where(~held_out).join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clause_sum")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 components of most variance, scaled to variance 1.

    deviation is null where the exact number is too large for a long."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), F.expr("try_cast(deviation AS long)").alias("deviation")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def distinct_word_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Every document encoded through the corpus's distinct words and decoded again, as digests.

    The vocabulary defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    ranks = share_ranks(spark, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_by_distinct_words(table(spark, folder, "documents"), ranks)
    digests = encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return decode_tokens(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
