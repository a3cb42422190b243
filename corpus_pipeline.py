"""Preparation of a training corpus: five stages from raw documents to a weighted mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.boilerplate import drop_site_boilerplate
from revspark.llm.contamination import drop_contaminated
from revspark.llm.languages import UNDECIDED, identify_languages, learn_languages
from revspark.llm.mixing import MIX_COLUMNS, mix_sources
from revspark.llm.near_duplicates import drop_near_duplicates
from revspark.llm.storage import apart, saved


# Of 2,499 held-out labelled texts none scored below 0.71; random letters scored 0.02, unlabelled languages up to 0.32.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language of the labelled ones.

    Null texts, texts without letters and texts that score below
    ``MIN_LANGUAGE_SCORE`` in every such language go.
    """
    own = apart(docs, "lang_pred", "score")
    found = identify_languages(own, learn_languages(docs))
    known = found.where((F.col("lang_pred") != UNDECIDED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.select(*own.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages; n_chars follows the text."""
    cleaned = drop_site_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with ``copies``: how often.  A column of that name is replaced."""
    docs = docs.drop("copies")
    own = apart(docs, *MIX_COLUMNS)
    mixed = mix_sources(own).where("_copies > 0")
    return mixed.select(*own.columns, "_copies").toDF(*docs.columns, "copies")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources", weigh_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
