"""Top-N rankings by count descending, with ties broken by item ascending."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.ordered import SLICE, OrderedRows
from clicktide.operators.windows import (
    WINDOW_BOUNDS,
    Windows,
    merge_panes_into_runs,
    explode_windows,
)

SEPARATOR_LINE = "=" * 26


def top_n(
    counts: DataFrame, group_cols: Sequence[str], item_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` items by ``cnt``, numbered from 1 in ``rn``.

    Spark applies the limit in every task before the shuffle, so no task receives all of a large
    group.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("cnt"), item_col)
    return (
        counts.withColumn("rn", F.row_number().over(rank_window))
        .filter(F.col("rn") <= n)
        .select(*group_cols, F.col("rn").cast("long").alias("rn"), item_col, "cnt")
    )


def top_n_per_window(
    panes: DataFrame, item_col: str, windows: Windows, n: int
) -> DataFrame:
    """Compute ``top_n`` for every window from the per-item ``pane_counts``.

    Items whose counts are constant over the same run of windows are ranked against each other
    first. Only their top ``n`` can rank in any window, so the long tail is never exploded.
    """
    candidates = top_n(
        merge_panes_into_runs(panes, [item_col]), ["first_start", "stop"], item_col, n
    )
    return top_n(
        explode_windows(candidates.drop("rn"), windows), WINDOW_BOUNDS, item_col, n
    )


def format_ranking_reports(
    ranked: DataFrame, group_cols: Sequence[str], heading: Column, entry: Column, n: int
) -> DataFrame:
    """Format each ``top_n`` ranking as a ``report``: a heading, then entries between separators.

    Groups with fewer than ``n`` entries are dropped.
    """
    entries = F.sort_array(F.collect_list(F.struct("rn", entry.alias("text"))))["text"]
    report = F.concat_ws(
        "\n",
        heading,
        F.lit(SEPARATOR_LINE),
        "_entries",
        F.lit(SEPARATOR_LINE),
        F.lit(""),
    )
    return (
        ranked.groupBy(*group_cols)
        .agg(entries.alias("_entries"))
        .filter(F.size("_entries") == n)
        .select(*group_cols, report.alias("report"))
    )


def running_top_n(
    counts: DataFrame, group_cols: Sequence[str], item_col: str, n: int
) -> DataFrame:
    """Scan each group's items in ascending order and emit the running top ``n`` after each one.

    Returns ``group_cols, step, item_col, leaders`` from step ``n`` onward, where ``leaders`` is an
    array of ``(item, cnt)`` in rank order. A large group is split into slices, and each slice is
    seeded with the top ``n`` of the preceding slices.
    """
    ordered = OrderedRows.of(
        counts.select(*group_cols, item_col, "cnt"), group_cols, [item_col]
    )
    df = ordered.sliced.withColumns(
        {"_steps": F.lit(1), "_own": F.lit(True)}
    ).unionByName(_top_n_from_prior_slices(ordered, item_col, n))
    preceding_window = ordered.window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns(
        {
            "step": F.coalesce(F.sum("_steps").over(preceding_window), F.lit(0)) + 1,
            "_contender": F.struct(
                (-F.col("cnt")).alias("score"), F.col(item_col).alias("item")
            ),
        }
    )
    # Each rank keeps its best candidate so far; the runner-up is the candidate for the next rank.
    previous_best = F.col("_holder")
    candidate = F.col("_contender")
    for rank in range(n):
        runner_up = F.when(previous_best < candidate, candidate).when(
            candidate < previous_best, previous_best
        )
        df = df.withColumn(
            "_holder", F.min(candidate).over(preceding_window)
        ).withColumns(
            {
                f"_place{rank}": F.least(previous_best, candidate),
                "_contender": runner_up,
            }
        )
    top_items = (
        F.struct(entry["item"].alias("item"), (-entry["score"]).alias("cnt"))
        for entry in (F.col(f"_place{rank}") for rank in range(n))
    )
    return df.filter(F.col("_own") & (F.col("step") >= n)).select(
        *group_cols, "step", item_col, F.array(*top_items).alias("leaders")
    )


def _top_n_from_prior_slices(ordered: OrderedRows, item_col: str, n: int) -> DataFrame:
    """Build seed rows with the top ``n`` items and total step count of a group's prior slices."""
    group_cols = ordered.keys
    continuing_rows = ordered.sliced.filter(ordered.continues)
    slice_sizes = continuing_rows.groupBy(*group_cols, SLICE).agg(
        F.count("*").alias("_size")
    )
    slice_top_n = top_n(continuing_rows, [*group_cols, SLICE], item_col, n).select(
        *group_cols,
        SLICE,
        F.struct((-F.col("cnt")).alias("score"), item_col).alias("_leader"),
    )
    per_slice = (
        slice_top_n.unionByName(slice_sizes, allowMissingColumns=True)
        .groupBy(*group_cols, SLICE)
        .agg(F.collect_list("_leader").alias("_leaders"), F.sum("_size").alias("_size"))
    )
    running_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    top_items = F.slice(
        F.sort_array(F.flatten(F.collect_list("_leaders").over(running_window))), 1, n
    )
    return (
        per_slice.withColumns(
            {"_leaders": top_items, "_size": F.sum("_size").over(running_window)}
        )
        .select(
            *group_cols,
            SLICE,
            "_size",
            F.posexplode("_leaders").alias("_place", "_leader"),
        )
        .select(
            *group_cols,
            F.col("_leader")[item_col].alias(item_col),
            (-F.col("_leader.score")).alias("cnt"),
            (F.col(SLICE) + 1).alias(SLICE),
            F.when(F.col("_place") == 0, F.col("_size")).otherwise(0).alias("_steps"),
            F.lit(False).alias("_own"),
        )
    )
