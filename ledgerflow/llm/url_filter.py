"""Decide which URLs to keep: listed rules first, a small text classifier for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.text import ascii_lower

FEATURES = 1 << 13
GRAM = 3
# Labelled rows the classifier is fitted on at most; beyond that, those with the smallest hashes.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return host & F.startswith("path", F.lit(self.path))

    def __str__(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of ``text`` between boundary marks, each led by ``mark``."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(framed) - GRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(GRAM))))


def _features(pages: DataFrame) -> DataFrame:
    grams = pages.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(grams)


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``host``, ``path`` and the longest fitting ``rule`` with its ``verdict`` (NULL if none fits), and the row as ``source``."""
    host, path = split_url(F.col("source.url"))
    parts = pages.select(F.struct("*").alias("source")).select("source", host.alias("host"), path.alias("path"))
    by_length = sorted(rules, key=lambda rule: -len(str(rule)))
    found = F.coalesce(
        *[F.when(r.fits(), F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
    return parts.withColumn("found", found).select("source", "host", "path", "found.rule", "found.verdict")


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame) -> DataFrame:
    """Every row of ``pages`` (column ``url``) with ``host``, ``path``, ``rule`` and a ``verdict`` allow or block.

    Where no rule fits, a logistic regression on hashed character n-grams of host and path decides.
    It is fitted on ``labelled`` (``url``, ``blocked`` boolean; rows with NULL are left out), on at
    most ``TRAINING_ROWS`` rows. Labels of one kind only decide all; without labels all is allowed.
    """
    host, path = split_url(F.col("url"))
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", "blocked")
    sample = rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(TRAINING_ROWS)
    training = sample.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label")).cache()
    kinds = [r[0] for r in training.select("label").distinct().collect()]
    judged = apply_rules(pages, rules)
    if len(kinds) < 2:
        decided = judged.withColumn("prediction", F.lit(max(kinds, default=0.0)))
    else:
        decided = LogisticRegression(maxIter=50, regParam=0.001).fit(_features(training)).transform(_features(judged))
    training.unpersist()
    guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return decided.select("source", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
