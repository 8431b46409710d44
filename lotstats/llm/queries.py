"""The operators applied to whole tables, each as a job ``(spark, folder) -> DataFrame``.

Tables are read from ``<folder>/<name>.parquet``. Texts, spans and ids, which can be large, are
reduced to digests and counts here; the operators themselves return them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstats.llm import (byte_bpe, chat_format, decontamination, embedding_duplicates, html_text, importance, licenses, near_duplicates,
                          periodic_runs, secrets, token_store, toxicity, url_filter)
from lotstats.session import run_folder

#: Rules for page addresses: host with its subdomains, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Id that ends each document in the token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(parts: Column) -> Column:
    """SHA-256 of comma-joined values."""
    return F.sha2(F.concat_ws(",", parts.cast("array<string>")).cast("binary"), 256)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of which items."""
    found = decontamination.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hit = decontamination.leaked_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("bigint").alias("n_items"),
                        _digest(F.col("leaked_items")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    vocabulary = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), _digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = _table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), rules, url_filter.page_links(pages.select("url", "html")))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from compressed token files."""
    path = run_folder(spark, "token-files")
    token_store.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID, path)
    return token_store.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    found = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document: how many, and the names of the licences in alphabetical order."""
    found = licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("bigint").alias("n_notices"),
                        F.concat_ws(",", F.array_sort(F.array_distinct("licenses.license"))).alias("licenses"),
                        F.array_max("licenses.coverage").alias("best_coverage"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document from models that never saw the labels of the held-out fold."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (toxicity.fold("doc_id") == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links, its group and whether it is the one that stays."""
    found = embedding_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss, read back from the formatted chats."""
    chats = chat_format.read_chats(chat_format.format_chats(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return chats.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: how many, the strongest, and digests of all and of the text without the repeats."""
    found = periodic_runs.find_periodic_runs(documents.select("doc_id", "text"))
    lines = F.array_join(F.transform("word_runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("word_runs").cast("bigint").alias("n_runs"), "strongest_run.*",
                        F.expr("1000 * strongest_run.length div strongest_run.period").alias("exponent_milli"),
                        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, and how many there are of the kinds that have no checksum."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    unchecked = ["assign", "access", "hex"]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in unchecked],
                        F.sha2(joined(of_kind(*unchecked)).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much their words are like the benchmark's, with weight, score and rank."""
    found = importance.resample(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
