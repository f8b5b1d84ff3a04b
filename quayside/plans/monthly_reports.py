"""Build the seven monthly reports from the store and publish them as one bundle per month.

The raw tables are loaded once, and all cross-month work happens at load time: intake notes are looked up,
and bills are co-located with their invoices. Each run therefore reads only the months it publishes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.money import sum_money
from quayside.operators.columns import union_by_name
from quayside.operators.filters import ClientScope
from quayside.plans import operation_reports
from quayside.plans.billing_load import AMOUNT_COLUMNS, write_billing_tables
from quayside.plans.clearance import paid_operations
from quayside.plans.defaults import CUT_OFF
from quayside.plans.goods import resolve_description
from quayside.plans.kpis import ALL, select_kpi_facts, compute_kpi_rows
from quayside.plans.layout import (
    DIRECTIONS,
    LAYOUT_ORDER,
    add_container_lists,
    build_customs_layout,
)
from quayside.plans.ledger import LEDGER_ORDER
from quayside.plans.publishing import build_month_calendar
from quayside.plans.store import (
    BILLING_CALENDAR,
    PAID_CALENDAR,
    PAID_OPERATIONS,
    Store,
    build_month_filter,
)
from quayside.session import run_concurrently
from quayside.sources.bundles import MonthlyBundles, PublishRun, read_bundles
from quayside.sources.sinks import write_tables
from quayside.sources.tables import read_tables
from quayside.sources.warehouse import TableLayout, save_table
from quayside.workspace import new_shared_path

# Maps each report to the column summed for its control total, which recipients use to verify completeness.
CONTROL_COLUMNS = {
    "layout": "taxes",
    **dict.fromkeys(DIRECTIONS, "container_count"),
    "times": "entry_to_payment",
    "correspondents": None,
    "ledger": "total",
    "kpis": "value",
}
LABEL_TABLES = ("goods_catalog", "label_rules")
REPORT_SOURCES = (*AMOUNT_COLUMNS, *operation_reports.GOODS_TABLES)

ReviewCallback = Callable[[str, DataFrame], None]


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the run number, row count, distinct goods count and control sum per period and non-empty report."""
    combined_df = union_by_name(
        df.select(
            "period",
            F.lit(name).alias("report"),
            F.col("revision").alias("run_no"),
            (F.col("goods") if "goods" in df.columns else F.lit(None)).alias("goods"),
            (F.col(CONTROL_COLUMNS[name]) if CONTROL_COLUMNS[name] else F.lit(0)).alias(
                "control"
            ),
        )
        for name, df in reports.items()
    )
    return combined_df.groupBy("period", "report", "run_no").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("goods").alias("goods_count"),
        sum_money("control").alias("control_sum"),
    )


def read_published_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the control totals for the current revision of every bundle under ``output``."""
    return compute_control_totals(read_bundles(spark, output, CONTROL_COLUMNS))


def write_report_store(
    raw_tables: Mapping[str, DataFrame],
    output: str,
    buckets: int | None = None,
    *,
    fixed: bool = False,
) -> Store:
    """Publish the ``REPORT_SOURCES`` as the next revision of the store at ``output``.

    Set ``fixed`` for immutable sources, such as Parquet files, to load them without a staging copy.
    """
    run = PublishRun(raw_tables["operations"].sparkSession, output)
    paid_df = paid_operations(raw_tables["operations"])

    def write_paid_operations() -> None:
        described_df = resolve_description(paid_df, raw_tables["entry_references"])
        save_table(
            described_df, f"{run.staging}/{PAID_OPERATIONS}", TableLayout("period")
        )

    lookup_tables = {
        PAID_CALENDAR: build_month_calendar(paid_df, "paid_on").filter("row_count > 0")
    }
    lookup_tables |= {name: raw_tables[name] for name in LABEL_TABLES}
    write_billing = partial(
        write_billing_tables, raw_tables, run.staging, buckets, fixed=fixed
    )
    run_concurrently(
        write_billing,
        write_paid_operations,
        partial(write_tables, lookup_tables, run.staging),
    )
    return Store(run.spark, run.publish())


def load_report_store(
    spark: SparkSession, data_dir: str, *, output: str, buckets: int | None = None
) -> DataFrame:
    """Load the monthly report sources into a store and return its billing table metrics.

    The store matches the one ``checked_billing_load`` builds, plus paid operations partitioned by month.
    """
    raw_tables = dict(
        zip(REPORT_SOURCES, read_tables(spark, data_dir, *REPORT_SOURCES))
    )
    return write_report_store(raw_tables, output, buckets, fixed=True).plain("figures")


def publish_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] = (),
    spans: Sequence[str] = (),
    publish_on: date | None = None,
    scope: ClientScope | None = None,
    as_of: date = CUT_OFF,
    review: ReviewCallback | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the selected months' reports from the store at ``data_dir`` and return their control totals.

    Select months by period, two-month span or publish date; the default is all months. The ledger is
    partitioned by invoice month and the other reports by payment month. ``review`` is called with each
    staged report. If it raises, or any other step fails, the previously published bundles remain current.
    """
    store = Store.open(spark, data_dir)
    month_filter = build_month_filter(periods, spans, publish_on)
    paid_df = store.paid_operations(month_filter)
    label_tables = [store.plain(name) for name in LABEL_TABLES]
    data_periods = run_concurrently(
        *(
            partial(store.periods, name, month_filter)
            for name in (PAID_CALENDAR, BILLING_CALENDAR)
        )
    )
    bundles = MonthlyBundles(
        spark,
        output or new_shared_path(spark, "monthly-reports"),
        set(periods).union(*data_periods),
    )

    def review_reports(*names: str) -> None:
        for name in names if review else ():
            review(name, bundles.staged(name))

    def add_report(
        name: str, df: DataFrame, sort_by: Sequence[str] = (), nulls_first: bool = False
    ) -> None:
        bundles.add(name, df, sort_by, nulls_first)
        review_reports(name)

    def add_containers() -> None:
        add_container_lists(bundles, bundles.staged("layout"))
        review_reports(*DIRECTIONS)

    def add_times_and_kpis() -> None:
        times_df = operation_reports.build_operation_times(
            paid_df, None, *label_tables, scope, as_of=as_of
        )
        add_report("times", times_df.select(*operation_reports.TIMES_COLUMNS))
        add_report(
            "kpis",
            compute_kpi_rows(select_kpi_facts(bundles.staged("times"))).filter(
                F.col("period") != ALL
            ),
        )

    def add_correspondents() -> None:
        correspondent_df = operation_reports.build_correspondent_operations(
            paid_df, None, *label_tables, scope
        )
        add_report(
            "correspondents",
            correspondent_df.select(*operation_reports.CORRESPONDENT_COLUMNS),
        )

    def add_ledger() -> None:
        add_report("ledger", store.ledger(month_filter, scope), LEDGER_ORDER)

    add_report(
        "layout",
        build_customs_layout(paid_df, None, scope),
        LAYOUT_ORDER,
        nulls_first=True,
    )
    run_concurrently(add_containers, add_times_and_kpis, add_correspondents, add_ledger)
    published = bundles.publish().items()
    return compute_control_totals(
        {
            name: df.withColumn("revision", F.lit(bundles.number))
            for name, df in published
        }
    )
