"""Monthly customs layout report and its import and export container lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import customs
from quayside.functions.dates import month_name
from quayside.functions.text import contains_any, count_items, first_non_blank
from quayside.operators.columns import project_layout, union_by_name
from quayside.operators.filters import ClientScope, DateRange, filter_positive
from quayside.plans.clearance import (
    PAID_DATE_COLUMNS,
    paid_operations,
    payment_days,
    with_dates,
)
from quayside.plans.goods import DESCRIPTION_COLUMNS, resolve_description
from quayside.sources.bundles import MonthlyBundles
from quayside.sources.tables import SCHEMAS, read_table
from quayside.workspace import new_shared_path

# Maps each container list's direction to the operation_type substring that identifies it.
DIRECTIONS = {"import": "Importación", "export": "Exportación"}

LAYOUT_COLUMNS = """
    operation_id period branch branch_type reference client licence
    original_no amended_no operation_type declaration_code exchange_rate customs_office
    containers container_count gross_weight container_type pallets packages
    commercial_value customs_value insurance freight packing other_charges
    duty_rate duty surcharge processing_fee vat prevalidation prevalidation_vat taxes funding_tier
    supplier_invoices suppliers incoterm origin_country seller_country currency
    master_waybill house_waybill tariff_codes goods goods_type refrigerated vehicle plates
    entry_date paid_on clearance_days reason expense_account permits
""".split()
CONTAINER_COLUMNS = """
    direction operation_id period original_no amended_no operation_type declaration_code
    containers container_count gross_weight origin_country goods paid_on month_name container_type pallets packages
""".split()
LAYOUT_ORDER = ("branch", "operation_id")
# Source columns needed for derived columns, whether or not they appear in the output.
CARGO_INPUTS = (*PAID_DATE_COLUMNS, *DESCRIPTION_COLUMNS, "packaging")
VEHICLE_INPUTS = ("rented_unit", "express_unit", "rented_plates", "express_plates")
LAYOUT_INPUTS = (*CARGO_INPUTS, *VEHICLE_INPUTS, "delay_reason", "delay_reason_other")


def with_packaging(operations: DataFrame) -> DataFrame:
    """Add the count of listed containers and the fields parsed from the packaging text."""
    return operations.withColumns(
        {"container_count": count_items("containers"), **customs.parse_packaging()}
    )


def build_customs_layout(
    operations: DataFrame,
    entries: DataFrame | None,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Build one layout row per paid operation, with values, duties, funding tier, cargo and clearance days."""
    cargo = _with_cargo_details(
        paid_operations(operations, scope, dates), entries, bool(scope or dates)
    )
    derived_cols = {
        "branch_type": customs.branch_type(),
        "taxes": customs.total_taxes(),
        "vehicle": first_non_blank("rented_unit", "express_unit"),
        "plates": first_non_blank("rented_plates", "express_plates"),
        "clearance_days": payment_days(),
        "reason": customs.delay_reason(),
    }
    layout = (
        with_dates(cargo, "entered_on")
        .withColumns(derived_cols)
        .withColumn("funding_tier", customs.funding_tier())
    )
    return layout.select(*LAYOUT_COLUMNS)


def get_container_moves(layout: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode layout rows with containers into one row per matching ``direction``, also selecting ``extra_cols``."""
    direction_exprs = (
        F.when(contains_any("operation_type", keyword), direction)
        for direction, keyword in DIRECTIONS.items()
    )
    exploded = filter_positive(layout, "container_count").withColumn(
        "direction", F.explode(F.array(*direction_exprs))
    )
    moves = exploded.filter(F.isnotnull("direction")).withColumn(
        "month_name", month_name("paid_on")
    )
    return project_layout(moves, [*CONTAINER_COLUMNS, *extra_cols], source="layout")


def build_container_lists(layout: DataFrame, *extra_cols: str) -> dict[str, DataFrame]:
    """Split the output of ``get_container_moves`` into one DataFrame per direction in ``DIRECTIONS``."""
    moves = get_container_moves(layout, *extra_cols)
    return {
        direction: moves.filter(F.col("direction") == direction)
        for direction in DIRECTIONS
    }


def add_container_lists(bundles: MonthlyBundles, layout: DataFrame) -> None:
    """Write both container lists to each period's bundle in a single pass over the layout."""
    moves = get_container_moves(layout).withColumn("report", F.col("direction"))
    bundles.add_arranged(list(DIRECTIONS), moves.hint("rebalance", "report", "period"))


def _with_cargo_details(
    paid: DataFrame, entries: DataFrame | None, selective: bool
) -> DataFrame:
    return with_packaging(resolve_description(paid, entries, selective)).withColumns(
        customs.split_amendments()
    )


def _read_operations(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    source_cols = SCHEMAS["operations"].names
    return read_table(
        spark, data_dir, "operations", [name for name in columns if name in source_cols]
    )


def packaging_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's packaging details, flagging mismatches between stated and listed container counts."""
    return with_packaging(read_table(spark, data_dir, "operations")).select(
        "operation_id",
        "container_count",
        "stated_count",
        "container_type",
        "pallets",
        "packages",
        F.coalesce(
            F.col("stated_count") != F.col("container_count"), F.lit(False)
        ).alias("count_differs"),
    )


def customs_layout_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish each month's customs layout, sorted by branch, and its two container lists as one bundle."""
    operations = _read_operations(spark, data_dir, (*LAYOUT_COLUMNS, *LAYOUT_INPUTS))
    layout = build_customs_layout(
        operations, read_table(spark, data_dir, "entry_references"), scope, dates
    )
    bundles = MonthlyBundles(
        spark,
        output or new_shared_path(spark, "customs-layout"),
        dates.periods if dates else (),
    )
    bundles.add("layout", layout, LAYOUT_ORDER, nulls_first=True)
    add_container_lists(bundles, bundles.staged("layout"))
    return bundles.publish()["layout"]


def container_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ClientScope | None = None,
    dates: DateRange | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish each month's import and export container lists as one bundle, without the full layout."""
    operations = _read_operations(spark, data_dir, (*CONTAINER_COLUMNS, *CARGO_INPUTS))
    paid = paid_operations(
        filter_positive(operations, count_items("containers")), scope, dates
    )
    cargo = _with_cargo_details(
        paid, read_table(spark, data_dir, "entry_references"), bool(scope or dates)
    )
    bundles = MonthlyBundles(
        spark,
        output or new_shared_path(spark, "containers"),
        dates.periods if dates else (),
    )
    add_container_lists(bundles, cargo)
    return union_by_name(bundles.publish().values())
