"""From raw documents to packed training sequences, in stages that each keep what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.llm import mixing, packing, personal_data, simhash, toxicity
from addrforge.llm.storage import saved
from addrforge.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, as learned from the labels beside them."""
    model = toxicity.trained_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask_personal_data(docs, personal_data.trained_field(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many tokens as there are, in the target proportions: what is short is repeated, and a
    corpus that has them already stays whole."""
    mixed = mixing.mix_to_weights(docs, mixing.document_levels(), mixing.WEIGHTS)
    return mixed.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
