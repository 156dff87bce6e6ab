"""From raw documents to training sequences: five stages, each on what the one before has kept.

A stage takes (spark, docs, folder of tables) and returns the documents that go on, with the columns
of the documents table; the last one returns packed sequences. `run` writes each stage's result as
Parquet below the session's checkpoint folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from questlog.config import fresh_work_dir
from questlog.llm.contamination import drop_contaminated
from questlog.llm.lines import drop_boilerplate_lines
from questlog.llm.ngram_join import ngram_jaccard_join
from questlog.llm.packing import pack_documents
from questlog.llm.quality import fit_quality_model, score_texts
from questlog.llm.queries import GOOD_QUALITY, tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model rejects. Empty tables give an empty table."""
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_texts(docs, model, "text", "quality_score").where(
        F.col("quality_score") >= GOOD_QUALITY
    ).drop("quality_score")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents of a source share. All documents stay, even if left empty."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id stay or go together; documents without id stay.
    """
    others = ngram_jaccard_join(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_texts),
    ("boilerplate lines", cut_boilerplate),
    ("near duplicates", keep_one_of_similar),
    ("benchmark items", leave_out_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; returns the packed pieces."""
    work = fresh_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
