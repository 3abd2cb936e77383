"""Every stage of the corpus pipeline on a few made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    rng = random.Random(6)
    folder = f"{tmp_path_factory.mktemp('tables')}"

    def prose(words: int) -> str:
        return " ".join("".join(rng.choices(["ba", "do", "ki", "lu", "mo", "ne", "ra", "ti"], k=4)) for _ in range(words))

    notice = "This notice stands at the end of several pages."
    texts = {i: prose(60) for i in range(1, 9)}
    texts |= {i: f"{prose(60)}\n{notice}" for i in (11, 12, 13)}
    question = prose(14)
    near = texts[1].split()
    texts |= {20: " ".join([*near[:-1], "other"]), 21: texts[2], 30: f"{prose(40)} {question} {prose(5)}", 40: None, 41: "", 42: "too short", 43: "again " * 80}
    rows = [(i, text, None if i == 3 else "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_clean_documents_pass(spark, tables_dir):
    docs, ids = spark.read.parquet(f"{tables_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables_dir).cache()
        assert name == "tokens" or docs.columns == COLUMNS
        ids[name] = {row.doc_id: row.asDict() for row in docs.collect()}
    clean = {*range(1, 9), 11, 12, 13}
    assert set(ids["quality_rules"]) == clean | {20, 21, 30}
    with_notice = {i for i, row in ids["line_dedup"].items() if "notice" in row["text"]}
    assert with_notice == {13} and all(row["n_chars"] == len(row["text"]) for row in ids["line_dedup"].values())
    assert set(ids["near_copies"]) == clean | {30}
    assert set(ids["decontamination"]) == set(ids["tokens"]) == clean
    assert all(row["n_tokens"] > 0 for row in ids["tokens"].values())


def test_no_documents_pass_through_all_stages(spark, tables_dir, tmp_path):
    spark.read.parquet(f"{tables_dir}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
