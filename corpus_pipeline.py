"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, as a Parquet table in the
shared folder of the session, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm import decontamination, ngram_join, packing, substring_dedup, toxicity
from segmentry.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic; those without an id stay."""
    model = toxicity.learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = toxicity.score(docs, model).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; those without an id stay."""
    found = ngram_join.similar_documents(docs, size=5, percent=80)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less passages of 50 words seen earlier; rows without an id go.

    A document that consists of such passages alone goes as well.
    """
    cut = substring_dedup.remove_repeats(docs, window=50, keep_layout=True).where("n_removed = 0 OR n_removed < n_words")
    rest = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    return rest.join(cut.select("doc_id", "text"), "doc_id").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less benchmark passages; those that are mostly benchmark go."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # Dealt anew, so that no task keeps one Python worker for the search and another for the removal.
    found = found.where(F.size("spans") > 0).repartition("doc_id", "text")
    changed = decontamination.remove_passages(found).select(
        "doc_id", F.col("text").alias("rest"), F.lit(True).alias("hit")).dropDuplicates(["doc_id"])
    return (docs.join(changed, "doc_id", "left").where("hit IS NULL OR rest IS NOT NULL")
            .withColumn("text", F.coalesce("rest", "text"))
            .withColumn("n_chars", F.when(F.col("hit"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
