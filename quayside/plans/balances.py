"""Month-end client balances and payment behaviour, derived from the balance change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.dates import calendar_days, period_of
from quayside.functions.money import MONEY_TOTAL, or_zero, sum_money
from quayside.operators.columns import union_by_name
from quayside.operators.joins import lookup
from quayside.operators.ordering import Lag, apply_group_windows
from quayside.operators.quantiles import exact_median
from quayside.operators.skew import find_hot_keys
from quayside.plans.receivables import get_aged_invoices, balance_flags
from quayside.sources.tables import read_tables
from quayside.workspace import materialize

CHANGE_ORDER = ("changed_at", "change_id")


def compute_month_end_balances(changes: DataFrame, receivables: DataFrame) -> DataFrame:
    """Compute monthly movements and closing balances per client, from its first change to the feed's last month.

    A movement counts toward the balance from its own month onward, and toward the overdue balance from
    the later of that month and the invoice's due month. All month-end figures are therefore running
    totals, which avoids exploding each invoice into one row per month it stayed open.
    """
    last_month = F.lit(
        changes.agg(F.max(_truncate_to_month("changed_at"))).first()[0]
    ).cast("date")
    lagged_changes = apply_group_windows(
        changes.drop("recorded_at"),
        ["receivable_id"],
        CHANGE_ORDER,
        before=Lag("balance"),
    )
    invoice_terms = get_aged_invoices(receivables).select(
        "receivable_id", "client", "due_on"
    )
    movement = or_zero("balance") - or_zero("before")
    month = _truncate_to_month("changed_at")
    overdue_from = F.when(
        F.isnotnull("due_on"), F.greatest(month, _truncate_to_month("due_on"))
    )
    monthly_movements = materialize(
        lookup(
            lagged_changes,
            invoice_terms,
            ["receivable_id"],
            "inner",
            salt="rows",
            hot=find_hot_keys(changes, ["receivable_id"]),
        )
        .groupBy("client", month.alias("month"), overdue_from.alias("overdue_from"))
        .agg(
            sum_money(movement, movement > 0).alias("increases"),
            sum_money(-movement, movement < 0).alias("decreases"),
            F.sum(
                balance_flags("balance")["open"] - balance_flags("before")["open"]
            ).alias("opened"),
        )
    )

    net_change = F.col("increases") - F.col("decreases")
    overdue_movements = monthly_movements.select(
        "client", F.col("overdue_from").alias("month"), net_change.alias("fell_due")
    )
    month_series = F.explode(
        F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH"))
    ).alias("month")
    month_spine = (
        monthly_movements.groupBy("client")
        .agg(F.min("month").alias("first"))
        .select("client", month_series)
    )
    sum_exprs = (
        sum_money(name).alias(name) for name in ("increases", "decreases", "fell_due")
    )
    monthly_totals = (
        union_by_name(
            [
                monthly_movements,
                overdue_movements.filter(F.col("month") <= last_month),
                month_spine,
            ]
        )
        .groupBy("client", "month")
        .agg(*sum_exprs, F.sum("opened").alias("opened"))
    )
    running_window = Window.partitionBy("client").orderBy("month")
    closing_balance = F.sum(net_change).over(running_window).cast(MONEY_TOTAL)
    return monthly_totals.select(
        "client",
        period_of("month").alias("period"),
        (closing_balance - net_change).cast(MONEY_TOTAL).alias("opening_balance"),
        "increases",
        "decreases",
        closing_balance.alias("closing_balance"),
        F.sum("fell_due")
        .over(running_window)
        .cast(MONEY_TOTAL)
        .alias("overdue_balance"),
        F.sum("opened").over(running_window).alias("open_count"),
    )


def find_settlement_dates(changes: DataFrame) -> DataFrame:
    """Return ``settled_on`` for each invoice that ever had a positive balance.

    This is the date of the first change after the last positive balance, or null if still outstanding.
    """
    valid_changes = changes.filter(F.isnotnull("balance")).withColumn(
        "moment", F.struct(*CHANGE_ORDER)
    )
    last_outstanding = (
        valid_changes.filter(F.col("balance") > 0)
        .groupBy("receivable_id")
        .agg(F.max("moment").alias("last_owed"))
    )
    changes_by_invoice = lookup(
        valid_changes, last_outstanding, ["receivable_id"], "inner", salt="rows"
    ).groupBy("receivable_id")
    candidate_date = F.when(
        F.col("moment") > F.col("last_owed"), F.to_date("changed_at")
    )
    return changes_by_invoice.agg(F.min(candidate_date).alias("settled_on"))


def _truncate_to_month(time_col: str) -> Column:
    return F.trunc(F.to_date(time_col), "month")


def receivables_month_end_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's month-end balances, with monthly movements and overdue amounts."""
    return compute_month_end_balances(
        *read_tables(spark, data_dir, "balance_changes", "receivables")
    )


def client_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to settlement and count invoices settled after their credit terms, per client and year."""
    changes, receivables = read_tables(
        spark, data_dir, "balance_changes", "receivables"
    )
    invoices = get_aged_invoices(receivables).filter(F.isnotnull("invoiced_on"))
    year = F.year("invoiced_on").alias("invoice_year")
    days = calendar_days("invoiced_on", "settled_on").alias("days")
    settlements = invoices.join(find_settlement_dates(changes), "receivable_id")
    durations = materialize(settlements.select("client", year, days, "credit_days"))
    group_cols = ["client", "invoice_year"]
    summary = durations.groupBy(*group_cols).agg(
        F.count("*").alias("invoice_count"),
        F.count("days").alias("settled_count"),
        F.count_if(F.col("days") > or_zero("credit_days")).alias("late_count"),
        F.avg("days").alias("mean_days"),
    )
    return summary.join(
        exact_median(durations, group_cols, "days").withColumnRenamed(
            "median", "median_days"
        ),
        group_cols,
        "left",
    )
