"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables
that ``docs`` began in, and returns the documents for the next one. ``run``
writes every stage's result and reads it again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.llm import mixing, personal_data, pieces, quality
from invsync.llm.minhash import without_near_duplicates
from invsync.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    model = quality.fitted_quality(docs, quality.training_labels(spark.read.parquet(f"{root}/labels.parquet")))
    return quality.scored_quality(docs, model).filter(F.col("quality_score") >= quality.GOOD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    done = personal_data.masked(docs)
    return done.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else done


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that large sources, languages and topics weigh less."""
    return mixing.mixed(docs).filter("mix.drawn").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The ids of each text in place of the text."""
    return pieces.encoded(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
