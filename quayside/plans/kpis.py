"""KPIs for the bimonthly client review: shipment volumes, delays and mean lead times.

Volumes count distinct shipment references, as one shipment may have several declarations. Spark
shuffles a distinct count by both grouping key and reference, so a dominant client does not cause skew.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import customs
from quayside.functions.dates import (
    first_day_of,
    parse_date,
    period_of,
    bimonthly_period_of,
)
from quayside.functions.text import any_of, blank_to_null
from quayside.operators.columns import require_columns, resolve_columns, union_by_name
from quayside.operators.filters import (
    ClientScope,
    DateRange,
    filter_client_scope,
    filter_months,
    filter_not_null,
    resolve_legal_entity,
)
from quayside.operators.ordering import top_k
from quayside.plans import clearance
from quayside.plans.defaults import LEGAL_ENTITIES, REVIEWED_GROUPS
from quayside.plans.goods import classify_family, resolve_description
from quayside.plans.operation_reports import (
    GOODS_TABLES,
    TIMES_INPUTS,
    build_operation_times,
)
from quayside.session import run_concurrently
from quayside.sources.bundles import write_bundle
from quayside.sources.files import escape_name, require_path
from quayside.sources.tables import read_table, read_tables
from quayside.workspace import new_shared_path, stage_table

log = logging.getLogger(__name__)

ALL = "ALL"
# Maps each branch reported as a port (exact match) to its short name.
PORTS = {
    "CIUDAD DE MÉXICO": "AICM",
    "AIFA ESTADO DE MEXICO": "AIFA",
    "VERACRUZ": "VERACRUZ",
    "LAREDO": "LAREDO",
    "MANZANILLO": "MANZANILLO",
}
# Responsible parties included in the delay crosstab.
PARTIES = {"agency": "AGENCIA", "client": "CLIENTE"}
# KPI input columns and their header aliases in exported reports.
FACT_SYNONYMS = {
    "paid_on": ["Fecha de Pago"],
    "client": ["Cliente", "RAZON_SOCIAL"],
    "business_unit": ["Unidad de Negocio"],
    "branch": ["Sucursal"],
    "reference": ["Referencia"],
    "family": ["Familia"],
    "declaration_code": ["Clave Pedimento"],
    "entry_to_crossing": ["Entrada a Cruce", "EntradaCruce", "ENTRADA_A_CRUCE"],
    "entry_to_stamp": ["Entrada a Factura", "EntradaFactura", "ENTRADA_A_FACTURA"],
    "reason": ["MOTIVO DE RETRASO COMPLETO", "MOTIVO_RETRASO", "MotivoRetraso"],
    "delay_party": ["IMPUTABLE A"],
    "status": ["ESTATUS"],
    "completeness": ["VERIFICADOR"],
}
REQUIRED_FACT_COLUMNS = ("paid_on", "client", "branch", "reference", "family")
KPI_COLUMNS = ("kpi", "span", "period", "member", "value")


def reference_count(condition: Column | None = None) -> Column:
    """Count distinct non-null references, without normalization, in rows matching ``condition``."""
    return F.count_distinct(
        "reference" if condition is None else F.when(condition, F.col("reference"))
    )


def mean_days(metric: str) -> Column:
    """Average ``metric`` over rows, rounded half-even to whole days; null if there are no values."""
    return F.bround(F.avg(metric)).cast("int")


def aggregate_volumes(df: DataFrame, *by: str) -> DataFrame:
    """Compute ``reference_count`` per group, excluding rows with a null in any grouping column."""
    return (
        filter_not_null(df, *by)
        .groupBy(*by)
        .agg(reference_count().alias("reference_count"))
    )


def sla_status(facts: DataFrame, by_target: bool = False) -> Column:
    """Derive the SLA status from the first available source: status, completeness or crossing target.

    ``by_target`` skips the first two. Defaults to on time if no source column is available.
    """
    if "status" in facts.columns and not by_target:
        return F.col("status")
    if "completeness" in facts.columns and not by_target:
        return customs.completeness_status()
    if "entry_to_crossing" in facts.columns:
        return customs.target_status("entry_to_crossing", customs.branch_type())
    return F.lit(customs.ON_TIME)


def volume_by_port(facts: DataFrame, ports: Mapping[str, str] = PORTS) -> DataFrame:
    """Rank ports by shipment count within each ``span``, including ports with no shipments."""
    port = _map_branch_to_port(ports)
    counts = facts.groupBy("span", port.alias("port")).agg(
        reference_count(port.isNotNull()).alias("reference_count")
    )
    port_aggs = (
        _sum_references_if(F.col("port") == name).alias(name) for name in ports.values()
    )
    all_port_counts = (
        counts.groupBy("span")
        .agg(*port_aggs)
        .unpivot("span", None, "port", "reference_count")
    )
    return top_k(all_port_counts, ["span"], "reference_count", "port", len(ports))


def pivot_volumes(
    facts: DataFrame,
    by: Sequence[str],
    pivot_col: Column,
    pivot_values: Iterable[str],
    **mean_metrics: str,
) -> DataFrame:
    """Pivot each group into a ``<value>_count`` shipment count and mean columns per pivot value.

    ``mean_metrics`` maps an output column suffix to the day-count column to average. Missing counts
    are filled with 0; missing means stay null.
    """
    names = [name.lower() for name in pivot_values]
    measures = {
        "count": reference_count(),
        **{suffix: mean_days(metric) for suffix, metric in mean_metrics.items()},
    }
    aggregated = facts.groupBy(*by, F.lower(pivot_col).alias("member")).agg(
        *(measure.alias(suffix) for suffix, measure in measures.items())
    )
    pivoted = aggregated.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("member") == name, F.col(suffix))).alias(
                f"{name}_{suffix}"
            )
            for suffix in measures
            for name in names
        )
    )
    return pivoted.fillna(0, [f"{name}_count" for name in names])


def count_delay_reasons(facts: DataFrame) -> DataFrame:
    """Count delayed shipments per period, branch, reason and responsible party."""
    return aggregate_volumes(
        facts.filter(F.col("status") == customs.DELAYED),
        "span",
        "period",
        "branch",
        "reason",
        "delay_party",
    )


def crosstab_delay_reasons(counts: DataFrame) -> DataFrame:
    """Pivot ``count_delay_reasons`` output into one column per month of the span and party in ``PARTIES``."""
    is_first_month = F.col("period") == F.col("span")
    agg_exprs = (
        _sum_references_if(in_month & (F.col("delay_party") == party)).alias(
            f"{month}_{name}"
        )
        for month, in_month in (("first", is_first_month), ("second", ~is_first_month))
        for name, party in PARTIES.items()
    )
    return counts.groupBy("span", "branch", "reason").agg(*agg_exprs)


def select_kpi_facts(
    report: DataFrame,
    year: int | None = None,
    months: Sequence[int] = (),
    by_target: bool = False,
    scope: ClientScope | None = None,
) -> DataFrame:
    """Standardize the column names of an operation times report and filter it by month and client.

    Missing optional columns default to null, except ``delay_party``, which defaults to the client.
    """
    resolved = resolve_columns(report, FACT_SYNONYMS, REQUIRED_FACT_COLUMNS)
    if scope and scope.unit_prefixes:
        require_columns(resolved, ["business_unit"], "the report")
    resolved = filter_client_scope(resolved, scope)
    if ("paid_on", "string") in resolved.dtypes:
        resolved = resolved.withColumn("paid_on", parse_date("paid_on"))
    null_string = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    defaults = {
        "declaration_code": null_string,
        "entry_to_crossing": null_int,
        "entry_to_stamp": null_int,
        "reason": null_string,
        "delay_party": F.lit(PARTIES["client"]),
    }
    return filter_months(resolved, "paid_on", year, months).withColumns(
        {
            **{
                name: value
                for name, value in defaults.items()
                if name not in resolved.columns
            },
            "status": sla_status(resolved, by_target),
            "client": F.trim("client"),
            "period": period_of("paid_on"),
            "span": bimonthly_period_of("paid_on"),
        }
    )


def kpi_groupings() -> list[tuple[Column, Column, dict[str, Column]]]:
    """Return ``(period, member, measures)`` for each KPI grouping; ``ALL`` marks a rolled-up dimension."""
    period_col = F.col("period")
    all_label = F.lit(ALL)

    def build_measures(dimension: str) -> dict[str, Column]:
        return {
            f"{dimension}_volume": reference_count(),
            f"crossing_by_{dimension}": mean_days("entry_to_crossing"),
            f"billing_by_{dimension}": mean_days("entry_to_stamp"),
        }

    return [
        (period_col, F.col("client"), build_measures("client")),
        (period_col, F.col("branch"), build_measures("branch")),
        (all_label, F.col("family"), {"family_volume": reference_count()}),
        (all_label, all_label, {"amendments": reference_count(customs.is_amendment())}),
        (period_col, all_label, {"row_count": F.count("*")}),
    ]


def compute_kpi_rows(facts: DataFrame) -> DataFrame:
    """Compute all KPIs as ``(kpi, span, period, member, value)`` rows, aggregating once per grouping."""
    return union_by_name(
        facts.filter(member.isNotNull())
        .groupBy("span", period.alias("period"), member.alias("member"))
        .agg(*(measure.cast("bigint").alias(kpi) for kpi, measure in measures.items()))
        .unpivot(["span", "period", "member"], None, "kpi", "value")
        for period, member, measures in kpi_groupings()
    ).select(*KPI_COLUMNS)


def build_kpi_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """Stage the output of ``compute_kpi_rows`` and split it into one DataFrame per KPI."""
    kpi_rows = stage_table(compute_kpi_rows(facts), "kpi-rows")
    return {
        kpi: kpi_rows.filter(F.col("kpi") == kpi)
        for *_, measures in kpi_groupings()
        for kpi in measures
    }


def compute_on_time_rates(operations: DataFrame, **status_cols: str) -> DataFrame:
    """Compute the on-time shipment rate per basis, period and branch type, with an ``ALL`` rollup.

    A shipment is on time if all its operations are. ``status_cols`` maps each basis to its status column.
    """
    shipments = (
        operations.filter(F.isnotnull("reference"))
        .withColumn(
            "branch_type", F.explode(F.array(customs.branch_type(), F.lit(ALL)))
        )
        .groupBy("period", "branch_type", "reference")
        .agg(
            *(
                F.bool_and(F.col(status_col) == customs.ON_TIME).alias(basis)
                for basis, status_col in status_cols.items()
            )
        )
    )
    return (
        shipments.unpivot(
            ["period", "branch_type"], list(status_cols), "basis", "on_time"
        )
        .groupBy("basis", "period", "branch_type")
        .agg(
            F.count("*").alias("reference_count"),
            F.count_if("on_time").alias("on_time_count"),
        )
        .withColumn(
            "on_time_pct", F.expr("100 * on_time_count div reference_count").cast("int")
        )
    )


def write_kpi_pack(facts: DataFrame, output: str) -> DataFrame:
    """Write every KPI table, the port ranking and the delay crosstab, and return the KPI rows."""
    facts = stage_table(facts, "kpi-facts")
    return _write_pack(
        facts, build_kpi_tables(facts), output, port_volumes=volume_by_port(facts)
    )


def write_review_pack(facts: DataFrame, output: str) -> DataFrame:
    """Write a KPI pack from already materialized facts, with port volume and on-time rate as extra KPIs."""
    port_counts = volume_by_port(facts)
    on_time_rates = compute_on_time_rates(facts, completeness="status")
    span = bimonthly_period_of(first_day_of("period"))
    extra_kpis = {
        "port_volume": port_counts.select(
            "span", F.lit(ALL), "port", "reference_count"
        ),
        "on_time_pct": on_time_rates.select(
            span, "period", "branch_type", F.col("on_time_pct").cast("bigint")
        ),
    }
    extra_kpi_tables = {
        kpi: df.select(F.lit(kpi), "*").toDF(*KPI_COLUMNS)
        for kpi, df in extra_kpis.items()
    }
    return _write_pack(facts, build_kpi_tables(facts) | extra_kpi_tables, output)


def _write_pack(
    facts: DataFrame,
    kpi_tables: Mapping[str, DataFrame],
    output: str,
    **extra_tables: DataFrame,
) -> DataFrame:
    if facts.isEmpty():
        log.warning(
            "the chosen months hold no operations, so the tables in %s are empty",
            output,
        )
    extra_tables["delay_reason_crosstab"] = crosstab_delay_reasons(
        count_delay_reasons(facts)
    )
    written_tables = write_bundle({**extra_tables, **kpi_tables}, output)
    return union_by_name(written_tables[kpi] for kpi in kpi_tables)


def _read_operation_times(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[ClientScope],
    year: int | None,
    months: Sequence[int],
) -> DataFrame:
    """Build the operation times report from the first selected month through the last.

    Includes clients matching any of ``scopes``, or all clients if ``scopes`` is empty.
    """
    operations = read_table(spark, data_dir, "operations", TIMES_INPUTS)
    if scopes:
        operations = operations.filter(any_of(scope.covers() for scope in scopes))
    dates = (
        DateRange.of_periods(
            *(f"{year:04d}-{month:02d}" for month in months or (1, 12))
        )
        if year
        else None
    )
    return build_operation_times(
        operations, *read_tables(spark, data_dir, *GOODS_TABLES), dates=dates
    )


def _map_branch_to_port(ports: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(F.col("branch") == branch, port) for branch, port in ports.items())
    )


def _sum_references_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("reference_count")).otherwise(0))


def _read_paid_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    paid = clearance.paid_operations(read_table(spark, data_dir, "operations"))
    return paid.withColumns(
        {"span": bimonthly_period_of("paid_on"), "client": F.trim("client")}
    )


def _read_delayed_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    delayed = clearance.with_status(_read_paid_operations(spark, data_dir)).filter(
        F.col("status") == customs.DELAYED
    )
    entries = read_table(spark, data_dir, "entry_references")
    return resolve_description(filter_not_null(delayed, "branch", "reference"), entries)


def kpi_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    months: Sequence[int] = (),
    by_target: bool = False,
    scope: ClientScope | None = None,
    report_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all tables for the bimonthly review: volumes, amendments, lead times and delays.

    Reads the raw tables, or the operation times report at ``report_path`` if given. That report
    may use the export headers and include its own status column.
    """
    if report_path:
        report = spark.read.parquet(
            require_path(spark, report_path, "operation times report")
        )
    else:
        report = _read_operation_times(
            spark, data_dir, [scope] if scope else [], year, months
        )
    return write_kpi_pack(
        select_kpi_facts(report, year, months, by_target, scope),
        output or new_shared_path(spark, "kpis"),
    )


def client_group_review(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: Mapping[str, ClientScope] = REVIEWED_GROUPS,
    year: int | None = None,
    months: Sequence[int] = (),
    output: str | None = None,
) -> DataFrame:
    """Write each client group's review pack to a separate directory containing only that group's data."""
    output = output or new_shared_path(spark, "group-reviews")
    report = _read_operation_times(spark, data_dir, list(groups.values()), year, months)
    facts = stage_table(select_kpi_facts(report, year, months), "kpi-facts")

    def write_group_review(name: str, scope: ClientScope) -> DataFrame:
        kpi_rows = write_review_pack(
            filter_client_scope(facts, scope), f"{output}/{escape_name(name)}"
        )
        return kpi_rows.select(F.lit(name).alias("client_group"), "*")

    return union_by_name(
        run_concurrently(
            *(partial(write_group_review, *group) for group in groups.items())
        )
    )


def port_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five ports by shipment count within each two-month span."""
    return volume_by_port(_read_paid_operations(spark, data_dir))


def client_branch_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each client's monthly shipment count and mean days to crossing by port."""
    paid = clearance.with_dates(
        _read_paid_operations(spark, data_dir).filter(F.isnotnull("client")),
        "entered_on",
    )
    lead_times = paid.withColumn("entry_to_crossing", clearance.crossing_days())
    return pivot_volumes(
        lead_times,
        ["client", "period"],
        _map_branch_to_port(PORTS),
        PORTS.values(),
        days="entry_to_crossing",
    )


def entity_month_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    entities: Mapping[str, ClientScope] = LEGAL_ENTITIES,
) -> DataFrame:
    """Pivot a client group's monthly shipment count and mean days to crossing and billing by legal entity."""
    lead_times = clearance.with_lead_times(
        _read_paid_operations(spark, data_dir)
    ).withColumn("entity", resolve_legal_entity(entities))
    mean_metrics = {
        "crossing_days": "entry_to_crossing",
        "billing_days": "entry_to_stamp",
    }
    return pivot_volumes(
        lead_times.filter(F.isnotnull("entity")),
        ["period"],
        F.col("entity"),
        entities,
        **mean_metrics,
    )


def top_families(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` product families by shipment count per client and two-month span."""
    entries, rules = read_tables(spark, data_dir, "entry_references", "label_rules")
    paid = filter_not_null(
        _read_paid_operations(spark, data_dir), "client", "reference"
    )
    counts = aggregate_volumes(
        classify_family(resolve_description(paid, entries), rules),
        "client",
        "span",
        "family",
    )
    ranked = top_k(counts, ["client", "span"], "reference_count", "family", limit)
    return ranked.select("client", "span", "rank_no", "family", "reference_count")


def delay_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed shipments per month, branch, reason and responsible party, including authorities."""
    return count_delay_reasons(
        clearance.with_status(_read_paid_operations(spark, data_dir))
    )


def delay_reason_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed shipments per branch and reason, pivoted by month of the span and party (agency or client)."""
    return crosstab_delay_reasons(delay_reason_counts(spark, data_dir))


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly percentage of shipments with no delayed operation, under both delay definitions."""
    paid = clearance.with_target_status(
        clearance.with_status(_read_paid_operations(spark, data_dir))
    )
    return compute_on_time_rates(paid, completeness="status", target="target_status")


def delayed_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed shipments per two-month span, branch and product."""
    delayed = classify_family(
        _read_delayed_goods(spark, data_dir), read_table(spark, data_dir, "label_rules")
    )
    return aggregate_volumes(delayed, "span", "branch", "family", "goods")


def delayed_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delayed shipments per branch and two-month span, with their distinct delayed goods."""
    goods = F.sort_array(F.collect_set(blank_to_null("goods")))
    return (
        _read_delayed_goods(spark, data_dir)
        .groupBy("span", "branch", "reference")
        .agg(goods.alias("goods"))
    )
