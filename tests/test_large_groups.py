"""Test operators that must handle groups too large for one task against brute-force results."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from propmart.operators.constraints import (
    DUPLICATE_KEY,
    enforce_not_null,
    enforce_primary_key,
    settle_key,
)
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.joins import (
    balanced_join,
    left_join_children,
    many_to_many_join,
)
from propmart.operators.keys import add_sequential_ids, add_surrogate_keys
from propmart.operators.ordered import rank_in_group, running_totals, with_previous
from propmart.operators.quantiles import discrete_quantile, exact_quantiles
from propmart.operators.sizing import ROWS_PER_TASK_SETTING
from propmart.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    aggregate_per_group,
    split_by_group_size,
)
from propmart.plans.quality.queries import key_dependency_report
from propmart.plans.registers.queries import sale_summary
from tests.awkward import RELEASES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted,
    work_done,
    write_data_folder,
)

SCHEMA = "key STRING, position INT, value INT"


def make_rows():
    """Generate skewed rows: two large groups, one with a null key, and many small groups."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            position,
            rng.randrange(-9, 90),
        )
        for position in rng.sample(range(10_000), 600)
    ]


ROWS = make_rows()
GROUPS = defaultdict(list)
for row in sorted(ROWS, key=lambda row: row[1]):
    GROUPS[row[0]].append(row)


@pytest.fixture(params=["spark", "strained"])
def table(request):
    return create_df(request.getfixturevalue(request.param), SCHEMA, ROWS)


@pytest.fixture
def skew_aware(spark):
    """Return a session with the AQE skewed partition threshold lowered to 10 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_running_totals(table):
    expected = [
        (*row, running_total, sum(value for *_, value in group))
        for group in GROUPS.values()
        for row, running_total in zip(group, accumulate(value for *_, value in group))
    ]
    assert_same_rows(
        collect_sorted(running_totals(table, ["key"], ["position"], ["value"])),
        expected,
    )


def test_rank_in_group(table):
    expected = [
        (*row, rank) for group in GROUPS.values() for rank, row in enumerate(group, 1)
    ]
    assert_same_rows(
        collect_sorted(rank_in_group(table, ["key"], ["position"])), expected
    )


def test_with_previous(table):
    result_df = with_previous(table, ["key"], ["position"], ["position"])
    expected = {
        row[1]: previous_row and previous_row[1]
        for group in GROUPS.values()
        for previous_row, row in zip([None, *group], group)
    }
    assert dict(result_df.select("position", "previous.position").collect()) == expected


def test_large_group_is_ranked_across_multiple_tasks(strained):
    ranked_df = rank_in_group(
        strained.range(4000).withColumn("key", F.lit(1)), ["key"], ["id"]
    )
    rows = ranked_df.select(F.spark_partition_id().alias("task"), "rank").collect()
    assert len({row.task for row in rows}) > 1


def test_chained_aggregations_on_small_groups_use_one_shuffle(table):
    def count_distinct_values(df):
        return df.groupBy("key", "value").count().groupBy("key").count()

    result_df = aggregate_per_group(table, ["key"], count_distinct_values)
    assert dict(result_df.collect()) == {
        key: len({row[2] for row in GROUPS[key]}) for key in GROUPS
    }
    plan = get_final_plan(result_df).split("Initial Plan")[0]
    # Without broadcast joins, flagging the rows of large groups requires additional shuffles.
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange" in line and "_group" not in line
    ]
    assert len(shuffles) == (3 if "Union" in plan else 1)


def test_split_by_group_size_handles_many_large_groups(strained):
    df = strained.range(12_000 * 9 + 5).selectExpr("id DIV 9 AS key")
    small_groups_df, large_groups_df = split_by_group_size(df, ["key"])
    assert (small_groups_df.count(), large_groups_df.count()) == (5, 12_000 * 9)


def test_exact_quantiles(table):
    quantiles = {"lowest": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1}
    expected = [
        (
            key,
            len(group),
            *map(float, np.quantile([row[2] for row in group], [*quantiles.values()])),
        )
        for key, group in GROUPS.items()
    ]
    assert_same_rows(
        collect_sorted(exact_quantiles(table, ["key"], "value", quantiles)), expected
    )


def test_discrete_quantile(table):
    expected = {
        key: sorted(row[2] for row in group)[-(-9 * len(group) // 10) - 1]
        for key, group in GROUPS.items()
    }
    assert (
        dict(discrete_quantile(table, ["key"], "value", 0.9, "p90").collect())
        == expected
    )


def test_sequential_ids_follow_sort_order_without_gaps(table):
    sorted_rows = sorted(ROWS, key=lambda row: row[1])
    expected = [(row_id, *row) for row_id, row in enumerate(sorted_rows, start=10)]
    assert (
        collect_sorted(add_sequential_ids(table, ["position"], "id", start=10))
        == expected
    )


def test_unordered_surrogate_keys_are_contiguous_and_stable(table):
    keyed_df = add_surrogate_keys(
        table.repartition(20, "key").filter("value > 0"), [], "id"
    )
    rows = collect_sorted(keyed_df)
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert collect_sorted(keyed_df.repartition(3)) == rows


def test_dedup_keeps_entire_first_row_and_prunes_before_shuffle(table):
    deduplicated_df = dedup_keep_first(table, ["key"], ["position"])
    assert_same_rows(
        collect_sorted(deduplicated_df), [group[0] for group in GROUPS.values()]
    )
    assert "row_number(), 1, Partial" in get_final_plan(deduplicated_df)


@pytest.mark.parametrize("enforce", [enforce_primary_key, settle_key])
def test_key_constraint_accepts_first_row_passing_other_checks(spark, enforce):
    rows = [("a", 1, None), ("a", 2, 5), ("a", 3, 6), ("a", 4, None), ("b", 5, 7)]
    checked_df = enforce_not_null(create_df(spark, SCHEMA, rows), ["value"])
    result_df = enforce(checked_df, ["key"], ["position"]).select("position", "reason")
    reasons = [row[-1] for row in collect_sorted(result_df)]
    assert reasons == ["missing_value", None, DUPLICATE_KEY, "missing_value", None]


def test_balanced_join_with_aggregate_splits_skewed_key(skew_aware):
    df = skew_aware.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS payload"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(counts_df, "key"))
    assert "skew=true" in get_final_plan(balanced_join(df, counts_df, ["key"]))


def test_left_join_children_splits_skewed_parent_key(skew_aware):
    children_df = skew_aware.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS name"
    )
    parents_df = skew_aware.range(30_000).toDF("key")
    assert "skew=true" not in get_final_plan(
        parents_df.join(children_df, "key", "left")
    )
    assert "skew=true" in get_final_plan(
        left_join_children(parents_df, children_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("block_rows", [1, 16, 1000])
def test_many_to_many_join_matches_standard_join(spark, how, block_rows):
    left_df = create_df(spark, SCHEMA, ROWS[:90] + ROWS[:5])
    right_df = create_df(spark, SCHEMA, ROWS[-120:]).selectExpr(
        "key", "value AS partner"
    )
    result_df = many_to_many_join(left_df, right_df, ["key"], how, block_rows)
    assert collect_sorted(result_df) == collect_sorted(
        left_df.join(right_df, "key", how)
    )


def test_key_skewed_on_both_sides_is_joined_across_multiple_tasks(strained):
    left_df, right_df = (
        strained.range(600).selectExpr("0 AS key", f"id AS {side}") for side in "ab"
    )
    by_partition = many_to_many_join(left_df, right_df, ["key"], block_rows=20).groupBy(
        F.spark_partition_id()
    )
    partition_sizes = [row["count"] for row in by_partition.count().collect()]
    assert (
        sum(partition_sizes) == 600 * 600
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        balanced_join(
            create_df(spark, "key INT", [(1,)]),
            create_df(spark, "key BIGINT", [(1,)]),
            ["key"],
        )


@pytest.fixture
def many_sales_dir(tmp_path):
    rows = [
        {"row_order": n, "date_publication": RELEASES[0], "valeur_fonciere": str(n)}
        | {"id_mutation": f"S{n // 2}", "id_parcelle": f"P{n // 3}"}
        for n in range(4000)
    ]
    return write_data_folder(tmp_path, mutation_rows=rows)


def test_key_dependency_report_has_bounded_task_size(small_tasks, many_sales_dir):
    report_df = key_dependency_report(small_tasks, many_sales_dir)
    with work_done(small_tasks) as metrics:
        assert_matches_sql(report_df, "key_dependency_report", many_sales_dir)
    assert 0 < metrics["largest_task"] < 400


def test_sale_summary_has_bounded_task_size(small_tasks, many_sales_dir):
    summary_df = sale_summary(small_tasks, many_sales_dir)
    with work_done(small_tasks) as metrics:
        assert_matches_sql(summary_df, "sale_summary", many_sales_dir)
    assert 0 < metrics["largest_task"] < 200


def test_sale_summary_has_bounded_task_size_with_skewed_sale(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "100")
    rows = [
        {"row_order": n, "date_publication": RELEASES[0], "valeur_fonciere": str(n)}
        | {"id_mutation": "huge" if n % 100 else f"S{n}", "id_parcelle": f"P{n}"}
        for n in range(500 * spark.sparkContext.defaultParallelism)
    ]
    data_dir = write_data_folder(tmp_path, mutation_rows=rows)
    with work_done(session) as metrics:
        assert_matches_sql(sale_summary(session, data_dir), "sale_summary", data_dir)
    # Each of a task's 100 input rows expands to at most six intermediate rows.
    assert 0 < metrics["largest_task"] <= 600
