"""Monitoring checks and alerts for stores and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal, period_start
from tillcast.functions.history import HISTORY_ROWS
from tillcast.functions.numeric import relative_change
from tillcast.functions.trading import is_trading
from tillcast.operators.accuracy import accuracy_by
from tillcast.operators.issued import join_actuals
from tillcast.operators.panel import current_plans, filter_to_date_range_of
from tillcast.operators.quality import conflict_counts
from tillcast.operators.quantiles import table_medians
from tillcast.operators.skew import lookup_join
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.workspace import materialize

REVIEW_DAYS = 42
LEVEL_SHIFT_LIMIT = 0.15


def join_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Inner join days or reports to their latest plan, returning ``planned_open`` and ``actual_open``.

    Rows whose latest plan has a null open status are dropped.
    """
    latest_plans = current_plans(plans).selectExpr(
        *DAY_KEY, "plan_id", "is_open AS planned_open"
    )
    actuals = filter_to_date_range_of(rows, plans, "plan_date").withColumnRenamed(
        "is_open", "actual_open"
    )
    return actuals.join(latest_plans.filter("planned_open IS NOT NULL"), DAY_KEY)


def schedule_mismatches(days: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the store-days whose actual open status differs from the plan."""
    mismatches = join_plans(days, plans).filter("planned_open != actual_open")
    return mismatches.select(
        *DAY_KEY, "plan_id", "planned_open", "actual_open", "sales_amount"
    )


def schedule_alerts(reports: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one alert per report that contradicts the plan, ``resolved`` if the day's latest report matches the plan.

    ``statuses`` summarizes all reports for the affected days. It holds the highest ``report_id``
    per store-day and ``actual_open``, in the format returned by :func:`join_plans`.
    """
    latest_status = F.max_by("actual_open", "report_id").over(
        Window.partitionBy(DAY_KEY)
    )
    mismatches = (
        statuses.withColumn("resolved", latest_status.eqNullSafe(F.col("planned_open")))
        .filter("planned_open != actual_open")
        .select(*DAY_KEY, "planned_open", "actual_open", "resolved")
        .distinct()
    )
    alerts = lookup_join(
        reports, mismatches, [*DAY_KEY, "actual_open"], spread=F.col("report_id")
    )
    return alerts.select("report_id", *mismatches.columns).dropDuplicates(["report_id"])


def level_shifts(
    days: DataFrame,
    last_day: date | None,
    review_days: int = REVIEW_DAYS,
    limit: float = LEVEL_SHIFT_LIMIT,
) -> DataFrame:
    """Compare each store's mean trading-day sales between the recent and prior periods.

    ``relative_change`` is adjusted for seasonality using the median change across stores, and ``is_shifted``
    flags an absolute adjusted change above ``limit``. Stores need sales on at least a third of each period's days.
    """
    age = F.datediff(date_literal(last_day), "sale_date")
    recent, prior = (
        F.when(period, F.col("sales_amount"))
        for period in (age < review_days, age >= review_days)
    )
    trading_days = days.filter(
        is_trading()
        & (F.col("sale_date") >= date_literal(period_start(last_day, 2 * review_days)))
    )
    levels = materialize(
        trading_days.groupBy("store_id")
        .agg(
            F.least(F.count(recent), F.count(prior)).alias("fewest_days"),
            F.avg(prior).alias("prior_average"),
            F.avg(recent).alias("recent_average"),
        )
        .filter(f"3 * fewest_days >= {review_days}")
        .selectExpr(
            "* EXCEPT (fewest_days)",
            "recent_average / prior_average - 1 AS sales_change",
        )
    )
    median_change = F.lit(table_medians(levels, ["sales_change"])["sales_change"])
    adjusted_change = relative_change(F.col("sales_change") + 1, median_change + 1)
    return levels.withColumns(
        {
            "relative_change": adjusted_change,
            "is_shifted": F.abs(adjusted_change) > limit,
        }
    )


def store_scorecard(
    days: DataFrame,
    coverage: DataFrame,
    plans: DataFrame,
    forecasts: DataFrame,
    last_day: date | None,
    review_days: int = REVIEW_DAYS,
) -> DataFrame:
    """Build a data quality and forecast accuracy scorecard for each store in ``coverage``.

    Includes recent missing days and conflicts, and one forecast source's error for the recent and prior periods.
    """
    recent_start = date_literal(period_start(last_day, review_days))
    prior_start = date_literal(period_start(last_day, 2 * review_days))
    actuals = materialize(
        days.filter(F.col("sale_date") >= prior_start).select(
            *DAY_KEY, "sales_amount", "is_open", "promo"
        )
    )
    recent = actuals.filter(F.col("sale_date") >= recent_start)

    quality_counts = recent.groupBy("store_id").agg(
        F.count("*").alias("recent_days"), *conflict_counts()
    )
    mismatch_counts = (
        schedule_mismatches(recent, plans)
        .groupBy("store_id")
        .agg(F.count("*").alias("plan_mismatches"))
    )
    pairs = join_actuals(forecasts, actuals).withColumn(
        "is_recent", F.col("target_date") >= recent_start
    )
    errors = (
        accuracy_by(pairs, ["store_id", "is_recent"], ["wape", "bias"])
        .groupBy("store_id")
        .agg(
            *[
                F.expr(f"max({name}) FILTER (WHERE is_recent) AS {name}")
                for name in ("pair_count", "wape", "bias")
            ],
            F.expr("max(wape) FILTER (WHERE NOT is_recent) AS prior_wape"),
        )
    )
    scorecard = coverage.join(quality_counts, "store_id", "left").join(
        mismatch_counts, "store_id", "left"
    )
    return scorecard.join(errors, "store_id", "left").selectExpr(
        "store_id",
        f"reported_days <= {HISTORY_ROWS} AS is_new",
        f"int({review_days} - nvl(recent_days, 0)) AS missing_days",
        "nvl(sales_while_closed + zero_sales_while_open, 0) AS status_conflicts",
        "nvl(plan_mismatches, 0) AS plan_mismatches",
        "nvl(pair_count, 0) AS pair_count",
        "wape",
        "bias",
        "prior_wape",
        "wape - prior_wape AS wape_change",
    )
