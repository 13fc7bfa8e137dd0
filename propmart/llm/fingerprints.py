"""Scaled MinHash fingerprints: keep the shingle hashes below a fixed fraction of the hash range.

All texts use the same threshold, so a sketch grows with its text and the sketch of a union is the
union of the sketches. Unlike a fixed-size sketch, it can estimate the containment of a short
document in a book or an entire source. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propmart.functions.quoting import identifier
from propmart.llm.corpus import documents
from propmart.llm.text import let, lower_ascii, shingle_hashes
from propmart.operators.joins import balanced_join

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class ScaledSketch:
    """Builds sketches that sample one in ``scale`` distinct shingles of ``shingle_words`` words."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be positive")

    def of(self, text: Column | str) -> Column:
        """Return the sketch of the ASCII-lowercased ``text`` as a sorted array of hashes.

        A short text may have no hash below the threshold. Its minimum hash is then kept so that
        short texts stay distinguishable. The sketch is empty only for null text or no words.
        """

        def build_sketch(hashes: Column) -> Column:
            min_hash = F.filter(
                F.array(F.array_min(hashes)), lambda value: value.isNotNull()
            )
            return F.sort_array(F.array_union(self.sample(hashes), min_hash))

        hashes = shingle_hashes(lower_ascii(text), self.shingle_words)
        return let(
            F.transform(hashes, lambda value: F.shiftrightunsigned(value, 1)),
            build_sketch,
        )

    def sample(self, sketch: Column | str) -> Column:
        """Return the hashes below the threshold, which are an unbiased sample of the shingles."""
        return F.filter(sketch, lambda value: value <= _MAX_HASH // self.scale)

    def shingle_count(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles."""
        return F.size(self.sample(sketch)).cast("long") * self.scale

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; null if none is sampled."""

        def overlap_ratio(sample: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(sample, reference)), F.size(sample)
            )

        return let(self.sample(query), overlap_ratio)


def resemblance(first: Column | str, second: Column | str) -> Column:
    """Estimate Jaccard similarity from two sketches; return 1 if both are empty."""
    intersection = F.array_intersect(first, second)
    union = F.array_union(first, second)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda n: F.lpad(F.hex(n), 16, "0")), "")
    )


def sketch_documents(
    docs: DataFrame, sketcher: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Return each ``doc_id`` with the ``sketch`` of its text.

    Rows are deduplicated by id, rows with a null id are dropped, extra columns are ignored, and
    empty input produces empty output.
    """
    return documents(docs).select("doc_id", sketcher.of("text").alias("sketch"))


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    sketcher: ScaledSketch = ScaledSketch(),
) -> DataFrame:
    """Compare ``text_col`` with ``other_cols`` in each row, treating null as empty text.

    All rows are preserved. Adds ``x_sketch`` for every compared column ``x``. For ``other_cols``,
    also adds ``x_resemblance`` and ``x_containment``, the fraction of ``text_col`` found in ``x``.
    Existing columns with these names are overwritten.
    """
    sketch_cols = {
        name: F.col(identifier(f"{name}_sketch")) for name in (text_col, *other_cols)
    }
    sketches_df = df.withColumns(
        {f"{name}_sketch": sketcher.of(identifier(name)) for name in sketch_cols}
    )
    metrics = {"resemblance": resemblance, "containment": sketcher.containment}
    return sketches_df.withColumns(
        {
            f"{name}_{metric_name}": metric_fn(sketch_cols[text_col], sketch_cols[name])
            for name in other_cols
            for metric_name, metric_fn in metrics.items()
        }
    )


def merge_sketches(
    sketches_df: DataFrame, sketcher: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Union the ``sketch`` column into one row per ``hash``, so the result scales to any size."""
    return sketches_df.select(
        F.explode(sketcher.sample("sketch")).alias("hash")
    ).distinct()


def estimate_containment(
    sketches_df: DataFrame,
    merged_df: DataFrame,
    sketcher: ScaledSketch = ScaledSketch(),
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in the output of ``merge_sketches``.

    ``sampled`` is the number of hashes used for the estimate. If it is 0, the estimate is null.
    """
    hashes_df = sketches_df.select(
        "doc_id", F.explode_outer(sketcher.sample("sketch")).alias("hash")
    )
    reference_df = merged_df.selectExpr("hash", "true AS found").hint("merge")
    return (
        balanced_join(hashes_df, reference_df, ["hash"], "left")
        .groupBy("doc_id")
        .agg(
            F.expr("count(hash) AS sampled"),
            F.expr("try_divide(count(found), count(hash)) AS containment"),
        )
    )
