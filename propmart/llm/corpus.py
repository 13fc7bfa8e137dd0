"""Read corpus tables from a data directory and deduplicate their rows into documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propmart.operators.dedup import dedup_keep_first


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id``, preserving all columns.

    Rows with a null id are dropped because no result could reference them. Among duplicates, the
    row whose text sorts last is kept. The uniqueness check reads only the ids, so a table without
    duplicates is not shuffled.
    """
    valid_df = docs.filter("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    nested_df = valid_df.select("doc_id", F.struct("*").alias("row"))
    order_by = [F.desc_nulls_last("row.text"), F.to_json("row")]
    return dedup_keep_first(nested_df, ["doc_id"], order_by).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and select ``doc_id`` and ``text``, treating null text as empty."""
    return select_texts(deduplicate_by_id(docs))


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join annotations on ``doc_id``. They grow with the corpus, so they are not broadcast."""
    return docs.join(annotations_df.hint("merge"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, with columns unchanged."""
    nested_df = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return join_annotations(
        nested_df, excluded_df.select("doc_id"), "left_anti"
    ).select("row.*")
