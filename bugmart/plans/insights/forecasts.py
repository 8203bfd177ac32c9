"""Per-project forecasts of the backlog and of new bug reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    expr,
    greatest,
    last,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from bugmart.functions.dates import monday_on_or_before
from bugmart.model.star import Star
from bugmart.operators.versioning import VERSION_KEY, version_window
from bugmart.sources.tables import read_star


def backlog_projection(
    spark: SparkSession, data_dir: str, weeks: int = 12
) -> DataFrame:
    """Forecast weekly bug counts per project and workflow state with a Markov chain.

    Transition probabilities are estimated from versions exactly one week apart; a state with no
    observed transitions is absorbing. Each bug is attributed to the project of its latest
    version. The history is aggregated to one small matrix per project, bounded in size by the
    status dimension, and all weekly steps are then computed within that row.
    """

    def append_next_week(acc: Column, _: Column) -> Column:
        previous_counts = element_at(acc, -1)
        return array_append(
            acc, _inflow(lambda cell: previous_counts[cell.source] * cell.chance)
        )

    initial_counts = _inflow(lambda cell: cell.bugs)
    weekly_counts = aggregate(
        array_repeat(lit(0), weeks), array(initial_counts), append_next_week
    )
    return (
        _build_transition_matrices(read_star(spark, data_dir))
        .select(
            "project_id", posexplode(weekly_counts).alias("weeks_ahead", "expected")
        )
        .where("weeks_ahead > 0")
        .select("project_id", "weeks_ahead", explode("expected"))
        .withColumnsRenamed({"key": "status_name", "value": "expected_bugs"})
    )


def forecast_weekly_reports(
    spark: SparkSession, data_dir: str, past_weeks: int = 12, coming_weeks: int = 4
) -> DataFrame:
    """Forecast each project's new bugs per week by extrapolating a linear trend.

    The trend is fitted to the full weeks before the week of the latest load. A least-squares fit
    needs only the number of bugs and the sum of their week numbers, so empty weeks need no rows.
    """
    if past_weeks < 2 or coming_weeks < 1:
        raise ValueError(
            "A forecast needs two past weeks and one coming week at least."
        )
    star = read_star(spark, data_dir)
    mean_week_no = (past_weeks + 1) / 2
    sum_of_squares = past_weeks * (past_weeks**2 - 1) / 12
    weeks_ago = ceil(datediff("this_week", "submitted_on") / 7)
    week_no = when(weeks_ago.between(1, past_weeks), past_weeks + 1 - weeks_ago)
    trends = (
        star.latest()
        .select("project_name", "submitted_on")
        .withColumn("this_week", monday_on_or_before(star.last_load()))
        .groupBy("project_name")
        .agg(
            F.max("this_week").alias("this_week"),
            (count(week_no) / past_weeks).alias("mean"),
            (zeroifnull(F.sum(week_no - mean_week_no)) / sum_of_squares).alias("slope"),
        )
        .where("this_week IS NOT NULL")
    )
    forecast = col("mean") + col("slope") * (
        col("ahead") + past_weeks + 1 - mean_week_no
    )
    return trends.withColumn(
        "ahead", expr(f"explode(sequence(0, {coming_weeks - 1}))")
    ).select(
        "project_name",
        expr("date_add(this_week, 7 * ahead) AS week_start"),
        F.round(greatest(forecast, lit(0.0)), 4).alias("forecast_bugs"),
        F.round("slope", 4).alias("weekly_slope"),
    )


def _build_transition_matrices(star: Star) -> DataFrame:
    """Return each project's ``states`` and the ``cells`` of its weekly transition matrix.

    A cell holds the transition probability (``chance``) from ``source`` to ``destination``.
    Diagonal cells also hold the number of ``bugs`` currently in that state.
    """
    bug_window = version_window()
    full_history_window = bug_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_days = datediff(lead("started_on").over(bug_window), "started_on")
    source_total = F.sum("moves").over(Window.partitionBy("project_id", "source"))
    return (
        star.versions()
        .select(*VERSION_KEY, "started_on", "project_id", "status_name")
        .select(
            last("project_id").over(full_history_window).alias("project_id"),
            col("status_name").alias("source"),
            when(gap_days == 7, lead("status_name").over(bug_window)).alias("target"),
            gap_days.isNull().alias("is_last"),
        )
        .groupBy(
            "project_id", "source", coalesce("target", "source").alias("destination")
        )
        .agg(count("target").alias("moves"), count_if("is_last").alias("bugs"))
        .repartition("project_id")
        .withColumn("chance", coalesce(try_divide("moves", source_total), lit(1.0)))
        .groupBy("project_id")
        .agg(
            sort_array(collect_set("source")).alias("states"),
            expr(
                "sort_array(collect_list(struct(source, destination, chance, bugs))) AS cells"
            ),
        )
    )


def _inflow(value_fn: Callable[[Column], Column]) -> Column:
    """Build a map from each state to the sum of ``value_fn`` over its incoming transitions."""

    def sum_incoming(state: Column) -> Column:
        incoming_cells = F.filter("cells", lambda cell: cell.destination == state)
        return aggregate(
            incoming_cells, lit(0.0), lambda acc, cell: acc + value_fn(cell)
        )

    return map_from_arrays("states", transform("states", sum_incoming))
