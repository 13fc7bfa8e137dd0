"""Allow or block pages by URL, using rules first and a trained model as a fallback."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier
from propmart.llm.tasks import stage_and_free_shuffles
from propmart.llm.text import lower_ascii
from propmart.llm.url_model import ModelSettings, predict_rejection_probabilities
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.joins import balanced_join

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "score", "block_probability")


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules from pairs such as ``("block", "example.org/es/")``."""
    rows = [[verdict, *rule.partition("/")] for verdict, rule in rules]
    rules_df = spark.range(1).select(
        F.explode(F.lit(rows).cast("array<array<string>>")).alias("r")
    )
    return rules_df.selectExpr(
        "r[1] AS host", "r[2] || r[3] AS path", "r[0] AS verdict"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_threshold: float = 0.5,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` by its ``url``, adding a ``verdict`` and supporting columns.

    ``host`` is the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, and
    ``path`` runs from there up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains by
    path prefix. The longest matching ``rule`` takes precedence; ties go to the longer host, then to
    block rules. Unmatched pages are scored by language models trained on the rule-labelled URLs,
    and blocked if ``block_probability`` is at least ``block_threshold``. They are allowed if both
    host and path are empty, or if the rules labelled too little data to train on.

    Duplicate rows are preserved, but each distinct host and path counts once in training. Columns
    of ``pages`` that share a name with a result column are replaced. Empty input returns no rows.
    """
    parsed = pages.select(*_parse_url("url"), F.struct("*").alias("row"))
    distinct_urls = (
        parsed.select("host", "path").distinct().filter("host != '' OR path != ''")
    )
    urls = stage_and_free_shuffles(
        distinct_urls.withColumn("id", F.monotonically_increasing_id())
    )
    urls_with_rules = stage_and_free_shuffles(
        urls.join(_match_rules(urls, rules), "id", "left")
    )
    examples = urls_with_rules.selectExpr("id", "host || path AS address", "rejected")
    scored = urls_with_rules.join(
        predict_rejection_probabilities(examples, settings), "id"
    )

    is_blocked = F.coalesce("rejected", F.col("probability") >= block_threshold)
    passthrough_columns = [
        name for name in pages.columns if name.lower() not in _RESULT_COLUMNS
    ]
    return (
        balanced_join(parsed, scored, ["host", "path"], "left")
        .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
        .withColumnRenamed("probability", "block_probability")
        .select(
            *(f"row.{identifier(name)}" for name in passthrough_columns),
            *_RESULT_COLUMNS,
        )
    )


def _parse_url(url_column: str) -> tuple[Column, Column]:
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return lower_ascii(host).alias("host"), path.alias("path")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``rejected`` flag for each matched ``id``."""
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        lower_ascii("host").alias("domain"),
        F.expr("coalesce(path, '') AS prefix"),
        (F.col("verdict") == BLOCK).alias("rejected"),
    )
    max_labels = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    domains = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    url_domains = urls.selectExpr(
        "id", "path", f"explode(array_distinct({domains})) AS domain"
    )
    matches = balanced_join(url_domains, rules, ["domain"]).filter(
        "startswith(path, prefix)"
    )
    matches = matches.selectExpr("id", "domain", "domain || prefix AS rule", "rejected")
    precedence = [
        F.length("rule").desc(),
        F.length("domain").desc(),
        F.desc("rejected"),
    ]
    return dedup_keep_first(matches, ["id"], precedence).drop("domain")
