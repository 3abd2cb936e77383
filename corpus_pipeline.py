"""Prepare a document collection for training: filter, de-duplicate, decontaminate and tokenize it.

``run(spark, tables_dir)`` applies all stages to the ``documents`` table of a folder. Every stage is
stored under the folder that ``spark.checkpoint.dir`` names and read again by the next, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm import bpe, decontaminate, line_dedup, prefix_tree, quality
from ledgerflow.llm.text import read_documents, row_key
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = quality.measure(docs)
    return quality.judge(measured, quality.group_limits(measured)).where("kept").select("source.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that at least three documents share, except in one of them."""
    out = line_dedup.drop_repeated_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return out.select(*[changed[name].alias(name) if name in changed else F.col(f"source.{name}") for name in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    keepers = prefix_tree.first_of_each_group(docs)
    rows = docs.select(row_key("doc_id").alias("row"), F.struct("*").alias("source"))
    return rows.join(keepers, "row", "left_semi").dropDuplicates(["row"]).select("source.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, items)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text as token ids and decode them again, with the tokenizer in TOKENIZER_DIR."""
    definition_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = bpe.tokenize(docs.select("doc_id", "lang", "source", "text"), definition_file)
    return out.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("line_dedup", drop_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one stored."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
