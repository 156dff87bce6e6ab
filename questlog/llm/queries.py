"""Corpus jobs over a folder of tables: each is a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from questlog.config import fresh_work_dir
from questlog.llm.contamination import find_benchmark_items
from questlog.llm.language_model import score_by_cross_entropy_difference
from questlog.llm.lines import drop_boilerplate_lines
from questlog.llm.ngram_join import ngram_jaccard_join
from questlog.llm.packing import pack_documents
from questlog.llm.quality import fit_quality_model, fold, score_texts
from questlog.llm.substrings import drop_repeated_passages
from questlog.llm.toxicity import fit_toxicity_model, fold as toxicity_fold, score_toxicity
from questlog.llm.vectors import near_duplicate_vectors
from questlog.llm.warc import archived_pages, read_archives, write_archives

#: Documents that score below are of low quality.
GOOD_QUALITY = 0.3
#: Documents that score at least this are toxic.
TOXIC = 0.3


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into 1024-token sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 5-word shingle similarity of at least 0.8."""
    return ngram_jaccard_join(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label grouped by cosine similarity of at least 0.93."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 20-word passages that occur earlier are cut."""
    left = drop_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back: one row for each page record."""
    path = fresh_work_dir(spark, "archives") + "/warc"
    write_archives(_table(spark, folder, "pages"), path)
    return archived_pages(read_archives(spark, path))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a model that has not seen the held-out fold."""
    docs = _table(spark, folder, "documents")
    model = fit_quality_model(docs, _table(spark, folder, "labels"))
    scored = score_texts(docs.select("doc_id", "text"), model, "text", "score")
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity_model(docs, _table(spark, folder, "labels")), "text", "score")
    return scored.select(
        "doc_id",
        (toxicity_fold(F.col("doc_id")) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def in_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How typical each document is of those labelled good and not toxic (lower: more typical)."""
    good = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return score_by_cross_entropy_difference(_table(spark, folder, "documents"), good)


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many documents of their source share."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, count_col="n_removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item, up to a tenth of its words changed."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
