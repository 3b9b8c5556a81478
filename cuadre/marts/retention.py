"""Client retention and repeat-purchase metrics.

To limit skew, sales are aggregated to one row per client and day (or month) before applying window
functions. Window partition size is therefore bounded by the number of dates, even for a walk-in
placeholder client that accounts for a third of all sales.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.catalog import BUSINESS_LINES, CLIENT_KEY
from cuadre.functions.money import round_to_cents, total
from cuadre.marts.clients import first_channel
from cuadre.marts.facts import (
    is_in_reporting_range,
    filter_sales_as_of,
    filter_sales_with_client,
)
from cuadre.operators.periods import (
    fill_missing_months,
    truncate_to_month,
    calendar_months_between,
)
from cuadre.operators.quantiles import order_statistics
from cuadre.operators.skew import salted_join
from cuadre.policy import CLOSING_DATE, LAPSE_DAYS
from cuadre.sources.scratch import materialize

_NUM_QUINTILES = 5


def get_visit_days(sales: DataFrame, as_of: date = CLOSING_DATE) -> DataFrame:
    """Return one row per client and purchase ``day``, with ``previous_day`` and ``next_day``."""
    visit_window = Window.partitionBy(*CLIENT_KEY).orderBy("day")
    return (
        filter_sales_as_of(filter_sales_with_client(sales), as_of)
        .select(*CLIENT_KEY, F.col("transaction_date").alias("day"))
        .distinct()
        .withColumns(
            {
                "previous_day": F.lag("day").over(visit_window),
                "next_day": F.lead("day").over(visit_window),
            }
        )
    )


def compute_cohort_retention(sales: DataFrame, as_of: date = CLOSING_DATE) -> DataFrame:
    """Compute monthly active clients, retention and revenue for each first-visit month cohort."""
    cohort_cols = ("workbook_id", "cohort_month")
    return (
        filter_sales_as_of(filter_sales_with_client(sales), as_of)
        .groupBy(
            *CLIENT_KEY, truncate_to_month("transaction_date").alias("month_start")
        )
        .agg(F.sum("price_clp").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy(*CLIENT_KEY))
        )
        .groupBy(
            *cohort_cols,
            calendar_months_between("cohort_month", "month_start").alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_clients"), total("spent").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_clients").over(Window.partitionBy(*cohort_cols)),
        )
        .selectExpr(
            *cohort_cols,
            "months_since",
            "cohort_size",
            "active_clients",
            "active_clients / cohort_size AS retention",
            "revenue",
        )
    )


def compute_growth_accounting(
    sales: DataFrame, as_of: date = CLOSING_DATE, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Count new, lapsed and reactivated clients per month, with a running active-client total."""
    day = F.col("day")
    lapse_day = F.date_add(day, lapse_days + 1)
    has_lapsed = (lapse_day <= as_of) & F.coalesce(
        F.col("next_day") >= lapse_day, F.lit(True)
    )
    event_days = {
        "new_clients": F.when(F.isnull("previous_day"), day),
        "lapsed": F.when(has_lapsed, lapse_day),
        "won_back": F.when(F.datediff(day, "previous_day") > lapse_days, day),
    }
    monthly_counts = (
        get_visit_days(sales, as_of)
        .withColumns(event_days)
        .unpivot("workbook_id", list(event_days), "event", "event_day")
        .filter("event_day IS NOT NULL")
        .groupBy("workbook_id", truncate_to_month("event_day").alias("month_start"))
        .agg(
            *(F.count_if(F.col("event") == event).alias(event) for event in event_days)
        )
    )
    cumulative_window = Window.partitionBy("workbook_id").orderBy("month_start")
    return fill_missing_months(
        monthly_counts, ["workbook_id"], through=as_of
    ).withColumn(
        "active_clients",
        F.sum(F.expr("new_clients + won_back - lapsed")).over(cumulative_window),
    )


def compute_visit_cadence(sales: DataFrame, as_of: date = CLOSING_DATE) -> DataFrame:
    """Compute the median and maximum days between visits for each returning client.

    A client is ``overdue`` when inactive for more than twice their median gap.
    """
    gap_days = F.datediff("day", "previous_day")
    return (
        get_visit_days(sales, as_of)
        .filter("previous_day IS NOT NULL")
        .groupBy(*CLIENT_KEY)
        .agg(
            (F.count("*") + 1).alias("visit_days"),
            F.median(gap_days).alias("median_gap"),
            F.max(gap_days).alias("max_gap"),
            F.datediff(F.lit(as_of), F.max("day")).alias("days_inactive"),
        )
        .withColumn("overdue", F.expr("days_inactive > 2 * median_gap"))
    )


def compute_survival_curves(sales: DataFrame, as_of: date = CLOSING_DATE) -> DataFrame:
    """Compute Kaplan-Meier survival curves for days to second visit, by acquisition channel.

    Clients who have not returned by ``as_of`` are right-censored at that date.
    """
    day = F.col("transaction_date")
    visit_days = F.sort_array(
        F.collect_set(F.when(is_in_reporting_range(day, as_of), day))
    )
    first_visit = F.get("days_seen", 0)
    second_visit = F.get("days_seen", 1)
    durations = (
        filter_sales_with_client(sales)
        .groupBy(*CLIENT_KEY)
        .agg(first_channel().alias("channel"), visit_days.alias("days_seen"))
        .filter(first_visit.isNotNull())
        .select(
            "channel",
            F.datediff(F.coalesce(second_visit, F.lit(as_of)), first_visit).alias(
                "days"
            ),
            second_visit.isNotNull().alias("has_returned"),
        )
    )
    channel_window = Window.partitionBy("channel")
    return (
        durations.groupBy("channel", "days")
        .agg(
            F.count("*").alias("clients"), F.count_if("has_returned").alias("returned")
        )
        .withColumn(
            "at_risk", F.sum("clients").over(channel_window.orderBy(F.desc("days")))
        )
        .filter("returned > 0")
        .select(
            "channel",
            "days",
            "at_risk",
            "returned",
            F.product(F.expr("1 - returned / at_risk"))
            .over(channel_window.orderBy("days"))
            .alias("survival"),
        )
    )


def compute_cross_sell(sales: DataFrame) -> DataFrame:
    """Count shared clients and cross-sell conversions for each ordered pair of business lines."""

    def aggregate_line_activity(line: str) -> Column:
        is_line = F.col("business_line") == line
        first_purchase = F.min(F.when(is_line, F.col("transaction_date")))
        return F.struct(
            F.bool_or(is_line).alias("buys"), first_purchase.alias("start")
        ).alias(line)

    def aggregate_line_pair(source: str, target: str) -> Column:
        days_to_convert = F.datediff(f"{target}.start", f"{source}.start")
        return F.struct(
            F.lit(source).alias("from_line"),
            F.lit(target).alias("to_line"),
            F.count_if(f"{source}.buys").alias("from_clients"),
            F.count_if(F.col(f"{source}.buys") & F.col(f"{target}.buys")).alias(
                "shared_clients"
            ),
            F.count_if(days_to_convert > 0).alias("moved_clients"),
            F.avg(F.when(days_to_convert > 0, days_to_convert)).alias(
                "mean_days_to_move"
            ),
        )

    pair_metrics = F.array(
        *(aggregate_line_pair(*pair) for pair in permutations(BUSINESS_LINES, 2))
    )
    return (
        filter_sales_with_client(sales)
        .groupBy(*CLIENT_KEY)
        .agg(*map(aggregate_line_activity, BUSINESS_LINES))
        .groupBy("workbook_id")
        .agg(pair_metrics.alias("crossings"))
        .select("workbook_id", F.inline("crossings"))
        .filter("from_clients > 0")
    )


def compute_rfm_measures(sales: DataFrame, as_of: date = CLOSING_DATE) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each client."""
    return (
        filter_sales_as_of(filter_sales_with_client(sales), as_of)
        .groupBy(*CLIENT_KEY)
        .agg(
            F.datediff(F.lit(as_of), F.max("transaction_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            total("price_clp").alias("monetary"),
        )
    )


def score_rfm_quintiles(sales: DataFrame, as_of: date = CLOSING_DATE) -> DataFrame:
    """Score the output of ``compute_rfm_measures`` from 1 to 5 by quintile within each workbook.

    Each quintile boundary a client strictly exceeds adds one point, so ties get the same score.
    Using four thresholds per workbook and measure avoids ranking every client.
    """
    clients = materialize(compute_rfm_measures(sales, as_of))
    measures = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": round_to_cents("monetary"),
    }
    quintile_ranks = {
        f"fifth_{index}": partial(_quintile_boundary_rank, index)
        for index in range(1, _NUM_QUINTILES)
    }
    unpivoted = clients.withColumns(measures).unpivot(
        "workbook_id", list(measures), "score", "merit"
    )
    thresholds = (
        order_statistics(unpivoted, ["workbook_id", "score"], "merit", quintile_ranks)
        .groupBy("workbook_id")
        .agg(
            *(
                F.max(F.when(F.col("score") == score, F.col(quintile))).alias(
                    f"{score}_{quintile}"
                )
                for score in measures
                for quintile in quintile_ranks
            )
        )
    )
    scores = (
        (
            1
            + sum(
                (measure > F.col(f"{score}_{quintile}")).cast("int")
                for quintile in quintile_ranks
            )
        ).alias(score)
        for score, measure in measures.items()
    )
    clients_with_thresholds = salted_join(
        clients, thresholds, ["workbook_id"], ["client_key"]
    )
    return clients_with_thresholds.select(*clients.columns, *scores)


def _quintile_boundary_rank(count: int, size: Column) -> Column:
    return F.ceil(size * count / _NUM_QUINTILES)
