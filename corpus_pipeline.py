"""From raw documents to token ids for training a language model.

Each stage takes (spark, docs, folder) and returns the documents that the next one reads:

1. quality          drop documents that fail the current quality policy
2. near_duplicates  keep one document of each group of near-duplicates
3. pseudonyms       replace personal data by format-preserving pseudonyms
4. mixing           take documents so that every source meets its share of words
5. tokens           encode the texts as token ids
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.bpe import encode_texts, frequent_words, share_lexicon
from gridmetrics.llm.jobs import pseudonym_key, table
from gridmetrics.llm.mixing import mixed_documents
from gridmetrics.llm.near_duplicates import without_near_duplicates
from gridmetrics.llm.pseudonyms import pseudonymize
from gridmetrics.llm.quality import passing_documents
from gridmetrics.sources.store import scratch_tables, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass every rule; those without words fail."""
    return passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; those too short to compare stay."""
    return without_near_duplicates(docs)


def pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced and n_chars as the text has them now."""
    return pseudonymize(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, so some go and others repeat."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids by the vocabulary byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(docs, share_lexicon(spark, vocabulary, frequent_words(docs)))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("pseudonyms", pseudonyms),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is stored before the next reads it.
    What a stage needed on the way, and the result before it, is then deleted."""
    docs = table(spark, folder, "documents")
    with scratch_tables(spark) as scratch:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), name)
            scratch.clear(keep=docs)
    return docs
