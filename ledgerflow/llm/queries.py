"""Named queries over the text tables of a folder: each applies one operator to a whole table.

Texts and lists are returned as hashes, so that results of different runs can be compared cheaply;
the operators themselves return the texts, spans and lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerflow.llm import bpe, decontaminate, hidden_markov, line_dedup, personal_data, prefix_tree, quality, sentence_spans, shards, url_filter, web_archive
from ledgerflow.llm.labelled_urls import labelled_urls
from ledgerflow.llm.text import read_documents
from ledgerflow.llm.url_filter import Rule
from ledgerflow.session import run_folder

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them share (see ``line_dedup``)."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    out = line_dedup.drop_repeated_lines(docs)
    return out.select("source.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def deal_into_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal counts and the same mixture of sources (see ``shards``)."""
    out = shards.interleave_shards(read_documents(spark, tables_dir), 24)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document under rules that follow its group (see ``quality``)."""
    measured = quality.store_measures(read_documents(spark, tables_dir))
    judged = quality.judge(measured, quality.group_limits(measured))
    return judged.select(
        "source.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL: by rules, and else by a classifier that learns from labelled sites."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    out = url_filter.judge_urls(pages, URL_RULES, labelled_urls(spark))
    return out.select("source.page_id", "host", "path", "rule", "verdict")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which (see ``decontaminate``)."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    out = decontaminate.mark_contaminated(docs, items)
    return out.select(
        "source.doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and where each span lies (see ``personal_data``)."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text"))
    formed = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(formed))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in formed]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def encode_and_decode(spark: SparkSession, tables_dir: str, definition_file: str | None = None) -> DataFrame:
    """Every document's text as token ids and back (see ``bpe``).

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = definition_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = bpe.tokenize(read_documents(spark, tables_dir).select("doc_id", "text"), file)
    return out.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_with_hidden_markov(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document (see ``hidden_markov``); one in seven is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = read_documents(spark, tables_dir).select("doc_id", held_out.alias("held_out"), "text")
    out = hidden_markov.score_texts(docs, ~F.col("held_out"))
    return out.select("source.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to (see ``prefix_tree``)."""
    return prefix_tree.near_copies(read_documents(spark, tables_dir)).drop("set_id")


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages that occur earlier in the corpus (see ``sentence_spans``)."""
    out = sentence_spans.drop_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    return out.select("source.doc_id", F.size("removed").cast("bigint").alias("n_removed"), "text")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in web archives and list the records as they read back (see ``web_archive``)."""
    folder = run_folder(spark, "web-archives")
    web_archive.write_packages(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), folder)

    def page(record: str) -> Column:
        return F.expr(f"try_cast(substring_index({record}, ':', -1) AS bigint)")

    records = web_archive.read_packages(spark, folder)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
