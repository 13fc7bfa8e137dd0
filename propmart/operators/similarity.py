"""Find all near-duplicate strings within a group, without an all-pairs comparison.

Two filters generate candidate pairs, and neither has false negatives:

* Segment filter: split a string into three segments. Two edits leave one intact, which the other
  string must contain at about the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). This
  is cheap, but a frequent segment such as "rue de la" yields too many candidates.
* Deletion neighbourhood: strings that share a frequent segment are instead matched on the variants
  produced by deleting up to two characters (Bocek, Hunt and Stiller, "Fast Similarity Search",
  2007). This costs more per string, but only pairs strings that are at most four edits apart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.operators.joins import balanced_join
from propmart.sources.scratch import materialize, stage

MAX_EDITS = 2

_SEGMENT_COUNT = MAX_EDITS + 1
# Possible positions of segment ``piece`` in a string with ``longer`` extra characters: offset by
# ``shift``, with at most ``piece`` edits before the segment and the remaining edits after it.
_PLACEMENTS = [
    (longer, piece, shift)
    for longer in range(MAX_EDITS + 1)
    for piece in range(_SEGMENT_COUNT)
    for shift in range(-piece, piece + 1)
    if abs(longer - shift) <= MAX_EDITS - piece
]


def find_near_duplicates(
    df: DataFrame, keys: Sequence[str], column: str, skew_threshold: int = 64
) -> DataFrame:
    """Return pairs of strings in ``column`` that share ``keys`` and are one or two edits apart.

    Strings must be unique within a group, and these columns must be non-null. The result has
    ``keys``, ``text_a`` and the greater ``text_b``, and their ``edit_distance`` over code points.
    ``skew_threshold`` only selects which filter handles a string; it does not affect the result.
    """
    texts = df.select(*keys, F.col(column).alias("text"))
    bucket_keys = ["bucket", *keys]
    segments = _explode_segments(
        texts, [(0, segment, 0) for segment in range(_SEGMENT_COUNT)]
    )
    probes = _explode_segments(texts, _PLACEMENTS)
    skewed_buckets = stage(
        segments.groupBy(*bucket_keys).count().filter(f"count > {skew_threshold}")
    )

    candidates = _join_on_bucket(
        balanced_join(segments, skewed_buckets, bucket_keys, "left_anti"),
        probes,
        bucket_keys,
    )
    if not skewed_buckets.isEmpty():
        skewed_texts = (
            balanced_join(probes, skewed_buckets, bucket_keys, "left_semi")
            .drop("bucket")
            .distinct()
        )
        variants = _shared_deletion_variants(skewed_texts, keys)
        candidates = candidates.unionByName(
            _join_on_bucket(variants, variants, bucket_keys).filter("text < other")
        )

    return (
        candidates.selectExpr(
            *keys,
            "least(text, other) AS text_a",
            "greatest(text, other) AS text_b",
            f"levenshtein(text, other, {MAX_EDITS}) AS edit_distance",
        )
        .filter("edit_distance > 0")
        .distinct()
    )


def _join_on_bucket(
    left: DataFrame, right: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    renamed_right = right.withColumnRenamed("text", "other")
    return balanced_join(left, renamed_right, bucket_keys).filter("text != other")


def _explode_segments(
    texts: DataFrame, placements: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode strings by placement, hashing length, segment index and content into ``bucket``."""
    placement_structs = ", ".join(f"struct{placement}" for placement in placements)
    base_length = "(length(text) - longer)"
    start, end = (
        f"int({base_length} * {index} DIV {_SEGMENT_COUNT})"
        for index in ("piece", "(piece + 1)")
    )
    segment_expr = f"substring(text, {start} + shift + 1, {end} - {start})"
    return texts.selectExpr(
        "*", f"inline(array({placement_structs})) AS (longer, piece, shift)"
    ).selectExpr(
        *texts.columns, f"xxhash64({base_length}, piece, {segment_expr}) AS bucket"
    )


def _shared_deletion_variants(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each string with a ``bucket`` hash for every deletion variant it shares with another.

    A deletion variant is the string with up to two characters removed.
    """
    # A position past the end deletes nothing.
    past_end = "length(text) + 1"
    variant_expr = "concat(left(text, i - 1), substring(text, i + 1, j - i - 1), substring(text, j + 1))"
    # Deletions within a run of identical characters are equivalent, so start only at its first.
    is_run_start = "i = 1 OR substring(text, i, 1) != substring(text, i - 1, 1)"
    # The small input explodes roughly 100x, so repartition it across all cores first.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (
        materialize(texts.repartition(num_partitions))
        .selectExpr("*", f"explode(sequence(1, {past_end})) AS i")
        .filter(is_run_start)
        .selectExpr(
            "*", f"explode(sequence(least(i + 1, {past_end}), {past_end})) AS j"
        )
        .select(*texts.columns, F.xxhash64(*keys, F.expr(variant_expr)).alias("bucket"))
    )
    # Nearly all variants are unique. Identify those from hashes alone, without the full strings.
    bucket_flags = variants.groupBy("bucket").agg(
        F.expr("min(xxhash64(text)) < max(xxhash64(text)) AS several")
    )
    return stage(
        variants.join(stage(bucket_flags.filter("several")), "bucket", "left_semi")
    )
