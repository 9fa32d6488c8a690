"""From raw documents to packed training sequences.

    language ID -> exact duplicates -> near duplicates -> source mix -> packing

Each stage gets all documents that the one before it kept, as a written table, and returns the
documents it keeps with all their columns; the last one returns the place of every piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.corpus import keep, read
from clickpulse.llm.exact_duplicates import without_exact_duplicates
from clickpulse.llm.language_id import UNKNOWN, identify_languages, labelled_sample, train
from clickpulse.llm.mixing import mix_sources, size_in_words, source_targets
from clickpulse.llm.near_duplicates import without_near_duplicates
from clickpulse.llm.packing import VOCABULARY, pack_documents


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or have no letters; fill in ``lang`` where it is null. It stays
    null if no document has a label to learn from."""
    model = train(labelled_sample(docs, F.lit(True)))
    known = F.nullif(F.col("lang_pred"), F.lit(UNKNOWN))
    found = (identify_languages(docs.select(F.struct("*").alias("document"), "text"), model)
             .where(known.isNotNull() | F.col("text").rlike(r"\p{L}")))
    return found.select(*(F.coalesce("document.lang", known).alias("lang") if name == "lang" else F.col("document")[name].alias(name)
                          for name in docs.columns))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest of texts that are equal but for white space."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their target weights."""
    sizes = docs.select("source", size_in_words(F.col("text")).alias("size"))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source", size_in_words(F.col("text")).alias("size"))
    mixed = mix_sources(rows, keep(source_targets(sizes)), whole_documents=True).where("taken > 0")
    times = (F.col("taken") / F.col("size")).cast("int")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language ID", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each result written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
