"""Find the k nearest earlier neighbours of each dated geographic point.

Points are matched to candidates by an equi-join on spatiotemporal grid cells. In dense areas a
full-size cell would degenerate into a cross join, so the search starts with a small range and
expands it iteratively. A point with enough neighbours in the current range is excluded from wider
searches, since any remaining candidates would rank lower.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from propmart.functions.geo import EARTH_RADIUS_M, distance_m
from propmart.operators.dedup import top_per_group
from propmart.operators.joins import balanced_join
from propmart.operators.reshape import union_all
from propmart.operators.sizing import task_count
from propmart.session import temporary_settings
from propmart.sources.scratch import materialize, stage

_NARROWING_FACTOR = 4
_MAX_PAIRS_IN_CELL = 2_000_000
# Pairs are narrow and only need sorting, so this many count as one row when sizing tasks.
_PAIRS_PER_ROW = 5
_SPACE_TIME_COLUMNS = ("longitude", "latitude", "day")


@dataclass(frozen=True)
class Reach:
    """A search range: rounded distance up to ``metres``, and a lookback of 1 to ``days`` days."""

    metres: int
    days: int

    def narrower(self) -> "Reach | None":
        """Return a smaller range whose candidates outrank all others in this range, or None."""
        if self.metres:
            return Reach(self.metres // _NARROWING_FACTOR, self.days)
        return (
            Reach(0, self.days // _NARROWING_FACTOR**2)
            if self.days >= _NARROWING_FACTOR**2
            else None
        )

    @property
    def in_time(self) -> str:
        """SQL predicate checking that a neighbour's day is within the lookback window."""
        return f"day - neighbour_day BETWEEN 1 AND {self.days}"

    @property
    def cell_degrees(self) -> float:
        """Cell height in degrees: twice the radius, so a search spans two cells per axis."""
        return math.degrees(2 * (self.metres + 0.501) / EARTH_RADIUS_M)


def find_nearest_earlier(
    points: DataFrame,
    keys: Sequence[str],
    search_range: Reach,
    k: int,
    density_threshold: int = 100,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours with the same ``keys`` within ``search_range``.

    ``points`` has a unique ``id``, ``longitude`` and ``latitude`` as doubles, a ``day`` number and
    a ``value``. Neighbours rank by distance in whole metres, then latest day, then id. The result
    has ``id``, ``rank``, ``neighbour_id``, ``distance_m`` and ``neighbour_value``.
    ``density_threshold`` is the average number of candidates allowed in a point's cell. It
    determines the initial search range but does not affect the result.
    """
    points = materialize(points)
    point_keys = [*keys, *_SPACE_TIME_COLUMNS]
    # Points with the same location and day share neighbours, and only the first k can be selected.
    candidates = materialize(
        top_per_group(points, point_keys, ["id"], k, "place_on_spot")
    )
    query_points = candidates.filter("place_on_spot = 1").select(*point_keys)

    steps, cell_stats = _plan_search_steps(
        query_points, candidates, keys, search_range, density_threshold
    )
    results = []
    for step in steps:
        # Each query probes four surrounding cells; candidates are replicated to the next period.
        probes = _assign_grid_cells(query_points, step, offsets=(-0.5, 0.5))
        grid_index = _assign_grid_cells(candidates, step, periods=(0, 1)).selectExpr(
            *keys,
            "cell",
            *(
                f"{name} AS neighbour_{name}"
                for name in ("id", "value", *_SPACE_TIME_COLUMNS)
            ),
        )
        if step != steps[0]:
            probes, grid_index = _isolate_skewed_days(
                probes, grid_index, keys, step, density_threshold
            )
            cell_stats = _compute_cell_load(query_points, candidates, keys, step)
        with _size_search_shuffles(points.sparkSession, cell_stats):
            neighbours = stage(_top_k_pairs(probes, grid_index, keys, step, k))
        if step != search_range:
            resolved_points = neighbours.filter(f"rank = {k}").select(*point_keys)
            query_points = materialize(
                query_points.join(resolved_points, point_keys, "left_anti")
            )
            neighbours = neighbours.join(resolved_points, point_keys, "left_semi")
        results.append(neighbours)
    return balanced_join(points, union_all(results), point_keys).select(
        "id", "rank", "neighbour_id", "distance_m", "neighbour_value"
    )


def _plan_search_steps(
    query_points: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    search_range: Reach,
    density_threshold: int,
) -> tuple[list[Reach], Row]:
    """Return increasing ranges up to ``search_range``, and the cell statistics of the first.

    The first is the widest range within the density limits, or the narrowest if none qualifies.
    """
    steps = [search_range]
    while True:
        cell_stats = _compute_cell_load(query_points, candidates, keys, steps[0])
        is_dense = (
            cell_stats.pairs > density_threshold * cell_stats.spots
            or cell_stats.most_pairs > _MAX_PAIRS_IN_CELL
        )
        if not (is_dense and steps[0].narrower()):
            return steps, cell_stats
        steps.insert(0, steps[0].narrower())


def _compute_cell_load(
    query_points: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    search_range: Reach,
) -> Row:
    """Count query points (``spots``), ``candidates`` and their same-cell ``pairs``.

    ``most_pairs`` is the maximum number of pairs in a single cell.
    """
    tagged_queries = query_points.selectExpr(
        *keys, *_SPACE_TIME_COLUMNS, "true AS searches"
    )
    all_points = tagged_queries.union(
        candidates.selectExpr(*keys, *_SPACE_TIME_COLUMNS, "false AS searches")
    )
    cell_counts = (
        _assign_grid_cells(all_points, search_range)
        .groupBy(*keys, "cell")
        .agg(
            F.expr("count_if(searches) AS spots"),
            F.expr("count_if(NOT searches) AS size"),
        )
    )
    totals = cell_counts.selectExpr(
        "sum(spots) AS spots",
        "sum(size) AS candidates",
        "sum(spots * size) AS pairs",
        "max(spots * size) AS most_pairs",
    )
    return totals.fillna(0).first()


def _size_search_shuffles(
    spark: SparkSession, cell_stats: Row
) -> AbstractContextManager[None]:
    """Temporarily set shuffle partitions from the rows to sort: probes, candidates and pairs.

    Unlike an explicit repartition, this still lets AQE split a skewed cell.
    """
    rows_to_sort = 4 * cell_stats.spots + 2 * cell_stats.candidates + cell_stats.pairs
    settings = {
        "spark.sql.shuffle.partitions": str(
            task_count(spark, rows_to_sort / _PAIRS_PER_ROW)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return temporary_settings(spark, settings)


def _isolate_skewed_days(
    probes: DataFrame,
    grid_index: DataFrame,
    keys: Sequence[str],
    search_range: Reach,
    density_threshold: int,
) -> tuple[DataFrame, DataFrame]:
    """Move a cell's skewed days to dedicated cells, probed only when within a query's lookback.

    Points on the same day cannot be neighbours. Without this, a dense same-day cluster would find
    no matches in the narrow searches and then be cross joined in the wide ones.
    """
    cell_day_keys = ["cell", *keys, "neighbour_day"]
    skewed_days = (
        grid_index.groupBy(*cell_day_keys)
        .count()
        .filter(f"count > {density_threshold}")
    )
    skewed_days = stage(
        skewed_days.selectExpr(
            *cell_day_keys, "xxhash64(cell, neighbour_day) AS own_cell"
        )
    )
    if skewed_days.isEmpty():
        return probes, grid_index

    def reassign_cells(df: DataFrame, template_df: DataFrame) -> DataFrame:
        return df.withColumn("cell", F.coalesce("own_cell", "cell")).select(
            *template_df.columns
        )

    extra_probes = balanced_join(probes, skewed_days, ["cell", *keys]).filter(
        search_range.in_time
    )
    tagged_index = balanced_join(grid_index, skewed_days, cell_day_keys, "left")
    return probes.unionByName(reassign_cells(extra_probes, probes)), reassign_cells(
        tagged_index, grid_index
    )


def _top_k_pairs(
    probes: DataFrame,
    grid_index: DataFrame,
    keys: Sequence[str],
    search_range: Reach,
    k: int,
) -> DataFrame:
    """Rank the candidates within ``search_range`` of each query point and keep the top ``k``."""
    distance_expr = distance_m(
        "longitude", "latitude", "neighbour_longitude", "neighbour_latitude"
    )
    # Use a sort-merge join: a broadcast would limit parallelism to the streamed side's partitions.
    pairs = (
        balanced_join(probes, grid_index.hint("merge"), ["cell", *keys])
        .filter(search_range.in_time)
        .filter(
            f"abs(latitude - neighbour_latitude) <= {search_range.cell_degrees / 2}D"
        )
        .selectExpr("*", f"int(floor({distance_expr} + 0.5)) AS distance_m")
        .filter(f"distance_m <= {search_range.metres}")
        .drop("cell", "neighbour_longitude", "neighbour_latitude")
    )
    order = ["distance_m", F.desc("neighbour_day"), "neighbour_id"]
    return top_per_group(pairs, [*keys, *_SPACE_TIME_COLUMNS], order, k, "rank")


def _assign_grid_cells(
    points: DataFrame,
    search_range: Reach,
    offsets: Sequence[float] = (0,),
    periods: Sequence[int] = (0,),
) -> DataFrame:
    """Return one row per point and grid ``cell``, after shifting by ``offsets`` and ``periods``.

    The globe is divided into latitude bands, and each band into as many cells as are still wide
    enough at its poleward edge. Cells wrap around at the antimeridian; a polar band is one cell.
    """
    cell_height = f"{search_range.cell_degrees}D"
    poleward_lat = f"least((abs(band + 0.5D) + 1.5D) * {cell_height}, 90)"
    cells_in_band = (
        f"greatest(floor(360 * cos(radians({poleward_lat})) / {cell_height}), 1)"
    )
    shifts = [f"{offset}D" for offset in offsets]
    lat_indices = ", ".join(
        f"floor(latitude / {cell_height} + {shift})" for shift in shifts
    )
    lon_indices = ", ".join(
        f"pmod(floor(longitude / 360 * cells + {shift}), cells)" for shift in shifts
    )
    return (
        points.selectExpr("*", f"explode(array({lat_indices})) AS band")
        .selectExpr("*", f"{cells_in_band} AS cells")
        .selectExpr("*", f"explode(array_distinct(array({lon_indices}))) AS col")
        .selectExpr("*", f"explode(array({', '.join(map(str, periods))})) AS later")
        .selectExpr(
            *points.columns,
            f"xxhash64(band, col, floor(day / {search_range.days}) + later) cell",
        )
    )
