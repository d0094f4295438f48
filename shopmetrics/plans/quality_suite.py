"""The default suite of 45 data checks over staging and marts, and reports.

Checks are data (:class:`Check`); :func:`run_suite` evaluates a suite and
gives each check a failure count and a status. Row-level checks on one table
share a single aggregation; key checks group by their column; relationship
checks anti-join distinct child values against the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions import FUNNEL_STAGES
from shopmetrics.operators import quality as q
from shopmetrics.operators.relational import union_all
from shopmetrics.plans.marts import MILESTONES

COUNTRIES = ("DE", "AT", "CH", "NL", "FR")
ORDER_STATUSES = ("completed", "cancelled", "returned", "test")


@dataclass(frozen=True)
class Check:
    table: str
    kind: str  # unique, not_null, accepted_values, relationship, expression, positive_line_total, grain, milestone_order
    column: str | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_key: str | None = None
    predicate: str | None = None  # SQL; the rule holds where TRUE (NULL passes)
    rule: str | None = None
    severity: str = "error"

    @property
    def name(self) -> str:
        if self.rule:
            return self.rule
        return f"{self.kind}:{self.table}.{self.column}"


def _pair(table: str, column: str) -> list[Check]:
    return [Check(table, "unique", column), Check(table, "not_null", column)]


DEFAULT_SUITE: tuple[Check, ...] = (
    # staging
    *_pair("stg_customers", "customer_id"),
    Check("stg_customers", "not_null", "signup_at"),
    Check("stg_customers", "accepted_values", "country", COUNTRIES),
    *_pair("stg_products", "product_id"),
    Check("stg_products", "not_null", "category"),
    Check("stg_orders", "not_null", "order_id"),
    Check("stg_orders", "not_null", "ordered_at"),
    Check("stg_orders", "relationship", "customer_id", parent="stg_customers", parent_key="customer_id"),
    Check("stg_orders", "relationship", "product_id", parent="stg_products", parent_key="product_id"),
    Check("stg_orders", "accepted_values", "status", ORDER_STATUSES),
    Check("stg_orders", "positive_line_total", rule="positive_line_total"),
    Check("stg_orders", "grain", rule="order_line_grain"),
    *_pair("stg_events", "event_id"),
    Check("stg_events", "not_null", "event_at"),
    Check("stg_events", "relationship", "customer_id", parent="stg_customers", parent_key="customer_id"),
    Check("stg_events", "accepted_values", "event_type", FUNNEL_STAGES, severity="warn"),
    # marts
    *_pair("dim_customers", "customer_sk"),
    *_pair("dim_customers", "customer_id"),
    *_pair("dim_products", "product_sk"),
    *_pair("dim_products", "product_id"),
    Check("fct_orders", "not_null", "ordered_at"),
    Check("fct_orders", "relationship", "customer_sk", parent="dim_customers", parent_key="customer_sk"),
    Check("fct_orders", "relationship", "product_sk", parent="dim_products", parent_key="product_sk"),
    *_pair("fct_events", "event_id"),
    Check("fct_events", "relationship", "customer_sk", parent="dim_customers", parent_key="customer_sk"),
    *_pair("fct_funnel", "session_sk"),
    *_pair("fct_funnel", "session_id"),
    Check("fct_funnel", "milestone_order", rule="milestone_order"),
    *_pair("mart_kpi_daily", "order_date"),
    Check("mart_kpi_daily", "expression", "revenue", predicate="revenue >= 0", rule="kpi_revenue"),
    Check(
        "mart_cohort_retention",
        "expression",
        "retention_rate",
        predicate="months_since_first > 0 OR retention_rate = 1",
        rule="retention_first_month",
    ),
    Check(
        "mart_cohort_retention",
        "expression",
        "retention_rate",
        predicate="retention_rate >= 0 AND retention_rate <= 1",
        rule="retention_range",
    ),
    Check("mart_funnel_conversion", "accepted_values", "stage_name", FUNNEL_STAGES),
    Check(
        "mart_funnel_conversion",
        "expression",
        "step_conversion_rate",
        predicate="step_conversion_rate > 0 AND step_conversion_rate <= 1",
        rule="step_rate_range",
    ),
)

ROW_LEVEL = ("not_null", "expression", "positive_line_total", "milestone_order", "accepted_values")

REPORT_COLUMNS = ("check_name", "table_name", "check_type", "column_name", "severity", "failures", "status")


def _row_violation(check: Check):
    """A boolean column that is TRUE on a violating row (row-level checks)."""
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "expression":
        return ~F.coalesce(F.expr(check.predicate), F.lit(True))
    if check.kind == "positive_line_total":
        return F.coalesce(F.col("is_valid_line") & (F.col("line_total") <= 0), F.lit(False))
    if check.kind == "milestone_order":
        return q.milestone_out_of_order(MILESTONES)
    if check.kind == "accepted_values":
        return F.col(check.column).isNotNull() & ~F.col(check.column).isin(list(check.values))
    raise ValueError(check.kind)


def violations(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows (or grouped values) a check reports."""
    df = tables[check.table]
    if check.kind == "unique":
        return q.check_unique(df, check.column)
    if check.kind == "accepted_values":
        return q.check_accepted_values(df, check.column, check.values)
    if check.kind == "relationship":
        return q.check_relationship(df, check.column, tables[check.parent], check.parent_key)
    if check.kind == "grain":
        return q.check_grain(df, ["order_id", "line_no"])
    return df.where(_row_violation(check))


def _status(failures, severity):
    return F.when(failures == 0, "pass").otherwise(severity if isinstance(severity, Column) else F.lit(severity))


def _sql_text(value: str | None) -> str:
    """A SQL string literal (or a typed NULL) for ``value``."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_suite(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DEFAULT_SUITE) -> DataFrame:
    """Evaluate ``checks``: one row per check with its failure count and status.

    A check fails with the number of rows its query returns (distinct values
    for unique and accepted-values checks, child rows for relationships).
    Row-level checks of one table are counted in one pass over that table.
    """
    parts: list[DataFrame] = []

    def meta(c: Check):
        return [
            F.lit(c.name).alias("check_name"),
            F.lit(c.table).alias("table_name"),
            F.lit(c.kind).alias("check_type"),
            F.lit(c.column).cast("string").alias("column_name"),
            F.lit(c.severity).alias("severity"),
        ]

    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ROW_LEVEL:
            by_table.setdefault(c.table, []).append(c)
    for table, row_checks in by_table.items():
        aggs = []
        for i, c in enumerate(row_checks):
            bad = _row_violation(c)
            if c.kind == "accepted_values":
                aggs.append(F.count_distinct(F.when(bad, F.col(c.column))).alias(f"c{i}"))
            else:
                aggs.append(F.count_if(bad).alias(f"c{i}"))
        counted = tables[table].agg(*aggs)
        rows = ", ".join(
            f"{_sql_text(c.name)}, {_sql_text(c.table)}, {_sql_text(c.kind)}, "
            f"{_sql_text(c.column)}, {_sql_text(c.severity)}, CAST(c{i} AS BIGINT)"
            for i, c in enumerate(row_checks)
        )
        stacked = counted.selectExpr(
            f"stack({len(row_checks)}, {rows}) AS (check_name, table_name, check_type, column_name, severity, failures)"
        )
        parts.append(stacked.withColumn("status", _status(F.col("failures"), F.col("severity"))))
    for c in checks:
        if c.kind in ROW_LEVEL:
            continue
        if c.kind == "relationship":
            counted = violations(c, tables).agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("n"))
        else:
            counted = violations(c, tables).agg(F.count(F.lit(1)).alias("n"))
        failures = F.col("n").cast("bigint")
        parts.append(counted.select(*meta(c), failures.alias("failures"), _status(failures, c.severity).alias("status")))
    return union_all(parts)


# ------------------------------------------------------- focused reports


def unique_key_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DEFAULT_SUITE) -> DataFrame:
    """Repeated values in columns declared unique: table, column, value, occurrences."""
    parts = [
        q.check_unique(tables[c.table], c.column).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            F.col("occurrences").cast("bigint"),
        )
        for c in checks
        if c.kind == "unique"
    ]
    return union_all(parts)


def relationship_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DEFAULT_SUITE) -> DataFrame:
    """Child values with no parent: 'child_table.column', value, child_rows."""
    parts = [
        violations(c, tables).select(
            F.lit(f"{c.table}.{c.column}").alias("check_name"),
            F.col("value").cast("string").alias("value"),
            F.col("child_rows").cast("bigint"),
        )
        for c in checks
        if c.kind == "relationship"
    ]
    return union_all(parts)


def accepted_values_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DEFAULT_SUITE) -> DataFrame:
    """Values outside their accepted lists: 'table.column', value, occurrences, severity."""
    parts = [
        violations(c, tables).select(
            F.lit(f"{c.table}.{c.column}").alias("check_name"),
            F.col("value").cast("string").alias("value"),
            F.col("occurrences").cast("bigint"),
            F.lit(c.severity).alias("severity"),
        )
        for c in checks
        if c.kind == "accepted_values"
    ]
    return union_all(parts)


ROW_RULES: tuple[Check, ...] = (
    Check("stg_orders", "not_null", "order_id", rule="not_null:stg_orders.order_id"),
    Check("stg_orders", "not_null", "ordered_at", rule="not_null:stg_orders.ordered_at"),
    Check("stg_events", "not_null", "event_at", rule="not_null:stg_events.event_at"),
    Check("fct_orders", "not_null", "ordered_at", rule="not_null:fct_orders.ordered_at"),
    Check("stg_orders", "positive_line_total", rule="positive_line_total"),
    Check("mart_kpi_daily", "expression", "revenue", predicate="revenue >= 0", rule="kpi_revenue"),
    Check(
        "mart_cohort_retention",
        "expression",
        "retention_rate",
        predicate="retention_rate >= 0 AND retention_rate <= 1 AND (months_since_first <> 0 OR retention_rate = 1)",
        rule="retention_range",
    ),
    Check(
        "mart_funnel_conversion",
        "expression",
        "step_conversion_rate",
        predicate="step_conversion_rate > 0 AND step_conversion_rate <= 1",
        rule="step_rate_range",
    ),
    Check("fct_funnel", "milestone_order", rule="milestone_order"),
)


def row_rules_report(tables: Mapping[str, DataFrame], rules: Sequence[Check] = ROW_RULES) -> DataFrame:
    """Violations per named row rule; one row per rule, 0 included."""
    return run_suite(tables, rules).select(F.col("check_name").alias("rule_name"), F.col("failures").alias("violations"))


def order_line_grain_report(stg_orders: DataFrame) -> DataFrame:
    """(order_id, line_no) pairs occurring more than once, NULLs grouped."""
    return q.check_grain(stg_orders, ["order_id", "line_no"]).select(
        "order_id", "line_no", F.col("occurrences").cast("bigint")
    )


MART_KEYS = (
    ("mart_kpi_daily", "order_date"),
    ("mart_cohort_retention", "cohort_month"),
    ("mart_funnel_conversion", "stage_name"),
)


def health_report(tables: Mapping[str, DataFrame], marts: Sequence[tuple[str, str]] = MART_KEYS) -> DataFrame:
    """Per mart: total rows, rows with a non-NULL key, and whether it is healthy."""
    parts = [
        tables[name]
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count(F.col(key)).alias("non_null_keys"))
        .select(F.lit(name).alias("table_name"), "total_rows", "non_null_keys")
        for name, key in marts
    ]
    return union_all(parts).select(
        "table_name",
        F.col("total_rows").cast("bigint"),
        F.col("non_null_keys").cast("bigint"),
        ((F.col("total_rows") > 0) & (F.col("non_null_keys") > 0)).alias("healthy"),
    )
