"""Allow or block URLs: explicit rules first, a small classifier for the rest.

Rules name a host and a path prefix; the longest rule that fits decides.  URLs
that no rule covers are judged by a logistic regression over hashed character
n-grams of host and path, trained on a small labelled URL table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.staging import corpus_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Size of the n-grams and of the hashed feature space.
GRAM = 4
FEATURES = 1 << 16
# At most so many labelled URLs train the classifier.
MAX_LABELLED = 20_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path.  A null URL or one without
    ``://`` has neither: both are empty."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule fitting the host (or a parent domain) and path, as
    text, and its verdict; both null where no rule fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((host == rule.host) | host.endswith("." + rule.host))
                & path.startswith(rule.path))
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _grams(text: Column, mark: str) -> Column:
    chars = F.split(text, "")
    gram = lambda i: F.concat(F.lit(mark), *[F.get(chars, i + k) for k in range(GRAM)])
    return F.when(F.length(text) >= GRAM,
                  F.transform(F.sequence(F.lit(0), F.length(text) - GRAM), gram)
                  ).otherwise(F.array().cast("array<string>"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add ``url_features``: hashed n-grams of the columns host and path."""
    urls = urls.withColumn("url_host_text", F.concat(F.lit("."), "host", F.lit("/")))
    grams = F.concat(_grams(F.col("url_host_text"), "h"), _grams(F.col("path"), "p"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="url_grams",
                        outputCol="url_features")
    return (hashing.transform(urls.withColumn("url_grams", grams))
            .drop("url_host_text", "url_grams"))


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED) -> LogisticRegressionModel | str:
    """Fit the classifier on rows (host, path, verdict).

    Of a larger table, the ``max_rows`` rows with the smallest hash are used.
    A table with a single verdict gives that verdict as the whole model, and an
    empty one gives ``allow``.
    """
    chosen = (labelled.select("host", "path", "verdict").distinct()
              .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(max_rows))
    rows = (with_features(chosen)
            .select("url_features", (F.col("verdict") == "block").cast("double").alias("label"))
            .cache())
    kinds = [r[0] for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return "block" if kinds == [1.0] else "allow"
    model = LogisticRegression(featuresCol="url_features", labelCol="label", maxIter=40,
                               regParam=1e-3).fit(rows)
    rows.unpersist()
    return model


def judge(urls: DataFrame, model: LogisticRegressionModel | str, rules: Sequence[Rule] = RULES
          ) -> DataFrame:
    """Add rule, verdict and block_score (the classifier's probability of
    ``block``; 0 or 1 for a one-verdict model) to rows with host and path."""
    name, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    if isinstance(model, str):
        scored = urls.withColumn("block_score", F.lit(float(model == "block")))
    else:
        model.setProbabilityCol("url_probability").setRawPredictionCol("").setPredictionCol("")
        scored = (model.transform(with_features(urls))
                  .withColumn("block_score", vector_to_array("url_probability")[1])
                  .drop("url_features", "url_probability"))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.withColumns({"rule": name, "verdict": F.coalesce(verdict, learned)})


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page.

    The labelled table is made of the pages' URLs that the rules decide, so the
    classifier carries the policy behind the rules over to the other URLs.
    """
    pages = corpus_table(spark, tables_dir, "pages")
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    _, verdict = deciding_rule(F.col("host"), F.col("path"), RULES)
    labelled = urls.withColumn("verdict", verdict).where("verdict IS NOT NULL")
    return (judge(urls, train(labelled))
            .select("page_id", "host", "path", "rule", "verdict", "block_score"))
