"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm import chat, decontamination, embedding_dedup, license_scan, ngram_join, packing, sequence_filling
from segmentry.llm import substring_dedup, token_files, toxicity, vector_codes
from segmentry.llm.shared import checkpointed
from segmentry.session import new_work_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is left after removing passages of 20 words seen earlier."""
    cut = substring_dedup.remove_repeats(table(spark, sf_dir, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _read_back(batches):
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch[name][at] for name in batch.schema.names}
            formatted = row["formatted"].as_py()
            turns = chat.parse(formatted)
            marks = (np.asarray(row[k].values) for k in ("token_starts", "token_ends"))
            loss = row["loss"].values.to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": row["conv_id"].as_py(), "n_turns": len(turns),
                "loss_text": "".join(chat.loss_texts(formatted, *marks, loss)),
                "turns_text": "".join(f"{role}\n{text}\n" for role, text in turns),
                "formatted_chars": len(formatted)}])


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, taken from the formatted text and its mask."""
    back = chat.format_conversations(turns).mapInArrow(
        _read_back, "conv_id long, n_turns long, loss_text string, turns_text string, formatted_chars long")
    return back.select("conv_id", "n_turns", F.sha2(F.col("turns_text").cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.learn_from(docs, table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return decontamination.count_hits(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and index what reads back."""
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(table(spark, sf_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which embeddings are near copies of each other, and which one to keep."""
    found = embedding_dedup.near_duplicates(table(spark, sf_dir, "embeddings"), threshold=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(table(spark, sf_dir, "documents"), size=3, percent=90)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every license notice in the documents, and where it stands."""
    return license_scan.find_licenses(table(spark, sf_dir, "documents"))


def filled_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document stands in as few training sequences of 1024 tokens as possible."""
    return sequence_filling.fill_sequences(table(spark, sf_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of each label."""
    found, books = vector_codes.compress(table(spark, sf_dir, "embeddings"))
    found = checkpointed(found)
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
