"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return documents with the columns they came with.  Language identification drops
texts in no known language, the two deduplication stages leave one document of
each group, mixing repeats or leaves out documents to meet the sources' weights,
and packing cuts what is left into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import exact_dedup, language, mixing, near_dedup, packing
from courtside.llm.tokens import default_tokenizer_file
from courtside.session import run_folder
from courtside.sources.tables import read_table

# Mean of the highest probability in each of a text's windows below which its languages count as unknown.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has letters and one or more languages that the labelled documents taught."""
    network = language.fit_language_model(docs)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("certainty") >= MIN_LANGUAGE_SCORE)
    return language.identify_languages(docs, network).where(known).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask, cut where a target ends inside one."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in 2048-token sequences, with their token ids."""
    return packing.pack_sequences(docs, default_tokenizer_file(), end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is kept as Parquet in the run's folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
