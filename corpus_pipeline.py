"""From raw documents to token ids: toxic texts, near duplicates and benchmark leaks go first.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before it kept. All
but the last return the columns of ``documents``. ``run`` writes each stage's result as Parquet and
reads it again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.llm.byte_bpe import encode_texts
from lotstats.llm.decontamination import WINDOW_WORDS, find_leaks
from lotstats.llm.near_duplicates import near_duplicates
from lotstats.llm.toxicity import learn_toxicity, score_toxicity
from lotstats.llm.words import PATTERN
from lotstats.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose chance of being toxic is below one half."""
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).filter(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    others = near_duplicates(docs.select("doc_id", "text")).filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark.

    Items with fewer words, such as the answer "yes", are no passage: many clean documents hold them.
    """
    passages = spark.read.parquet(f"{folder}/benchmark.parquet").filter(F.regexp_count("text", F.lit(PATTERN)) >= WINDOW_WORDS)
    return find_leaks(docs, passages).filter(F.size("leaked_spans") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids."""
    return encode_texts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).select("doc_id", "token_ids")


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("decontamination", drop_benchmark_leaks), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
