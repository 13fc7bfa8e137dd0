"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.

Until source mixing, rows are deduplicated by ``doc_id`` and rows with a null id are dropped.
Extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propmart.llm.corpus import read_table
from propmart.llm.line_dedup import remove_duplicate_lines
from propmart.llm.mixing import assign_cyclic_weights, mix_sources
from propmart.llm.quality import drop_low_quality
from propmart.llm.queries import SOURCE_WEIGHTS, build_packing_plan
from propmart.llm.simhash import drop_near_duplicates
from propmart.llm.tasks import stage_and_free_shuffles
from propmart.sources.scratch import release_staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents failing base rules (e.g. null text) or thresholds learned from ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents that lose all their words."""
    return _update_char_counts(remove_duplicate_lines(docs, drop_emptied=True))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents repeat with the same id."""
    return _update_char_counts(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences; return one row per chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    staged_dfs = []
    for _, stage_fn in STAGES:
        docs = stage_and_free_shuffles(stage_fn(spark, docs, sf_dir))
        release_staged(*staged_dfs)
        staged_dfs = [docs]
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")
    )
