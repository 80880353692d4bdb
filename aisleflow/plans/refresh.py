"""Refresh staging, dimensions and marts in order, with quality checks gating each layer.

Every write is atomic and every step is idempotent, so an interrupted refresh is safe to rerun
with the same run time.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aisleflow.plans.rollback import record_run_start
from aisleflow.quality.checks import (
    Check,
    CheckResult,
    any_failed,
    count_rows,
    run_checks,
)
from aisleflow.quality.suite import WAREHOUSE_CHECKS
from aisleflow.schema import CHECK_RESULTS
from aisleflow.session import cached, run_in_parallel, create_small_dataframe
from aisleflow.sources.lake import Lake
from aisleflow.sources.table import Table
from aisleflow.warehouse.dimensions import (
    PRODUCTS,
    USERS,
    Dimension,
    prefilter_latest_events,
    get_latest_attributes,
    snapshot,
)
from aisleflow.warehouse.facts import event_facts, load_incremental, purchase_facts
from aisleflow.warehouse.funnel import conversion_funnel
from aisleflow.warehouse.staging import (
    upsert_new_deliveries,
    register_view,
    stage_events,
    stage_revenue,
    normalize_events,
)
from aisleflow.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

LAYER_BY_MODEL = {
    "stg_events": "staging",
    "stg_total_revenue": "staging",
    "dim_products": "dimensions",
    "dim_user": "dimensions",
    "fact_events": "marts",
    "fact_purchases": "marts",
    "mart_conversion_funnel": "marts",
}


@dataclass
class RefreshReport:
    """Summary of a refresh run.

    ``row_counts`` holds the row count of each refreshed table, and ``rows_changed`` the number of
    SCD versions closed or facts replaced. ``table_versions`` maps each checked model to the
    version of its underlying table.
    """

    run_time: datetime
    layers: list[str] = field(default_factory=list)
    results: list[CheckResult] = field(default_factory=list)
    row_counts: dict[str, int] = field(default_factory=dict)
    rows_changed: dict[str, int] = field(default_factory=dict)
    table_versions: dict[str, int] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        """Whether an error-level check failed. Warnings don't fail a refresh."""
        return any_failed(self.results)

    def refreshed(self, table_name: str) -> bool:
        """Return whether the table's layer ran."""
        return LAYER_BY_MODEL[table_name] in self.layers

    def count_checks(self, table_name: str, status: str) -> int | None:
        """Count a table's checks with the given status, or return None if its layer was skipped."""
        statuses = [
            result.status for result in self.results if result.check.table == table_name
        ]
        return statuses.count(status) if self.refreshed(table_name) else None

    def check_results(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with its layer, failure count and status."""

        def to_row(result: CheckResult) -> tuple:
            check = result.check
            check_fields = (
                check.table,
                check.column,
                check.name,
                LAYER_BY_MODEL[check.table],
            )
            return (
                self.run_time,
                *check_fields,
                check.severity,
                result.failures,
                result.status,
            )

        return create_small_dataframe(spark, map(to_row, self.results), CHECK_RESULTS)


def publish_models(
    lake: Lake, warehouse: Warehouse, layer: str | None = None
) -> dict[str, DataFrame]:
    """Register the current state of each model as a view, optionally for a single layer."""
    readers = {
        "stg_events": lambda: stage_events(lake.clean.read()),
        "stg_total_revenue": lambda: stage_revenue(lake.revenue.read()),
        **{name: table.read for name, table in warehouse.models().items()},
    }
    names = [name for name in readers if layer in (None, LAYER_BY_MODEL[name])]
    models = run_in_parallel(lake.spark, *[readers[name] for name in names])
    return {name: register_view(df, name) for name, df in zip(names, models)}


def _table_versions(lake: Lake, warehouse: Warehouse) -> dict[str, int]:
    staging_tables = {
        "stg_events": warehouse.newest_copies,
        "stg_total_revenue": lake.revenue,
    }
    return {
        name: table.version().number
        for name, table in (staging_tables | warehouse.models()).items()
    }


def _write_dimensions(
    staged: DataFrame, warehouse: Warehouse, at: datetime
) -> dict[str, int]:
    dimensions = [PRODUCTS, USERS]
    candidates_df = prefilter_latest_events(staged, *dimensions)

    def merge_dimension(table: Table, dimension: Dimension) -> int:
        dimension_events_df = candidates_df.filter(
            col("dimension") == dimensions.index(dimension)
        )
        # The snapshot reads these attributes twice, and Spark won't reuse a shuffle of cached rows.
        with cached(get_latest_attributes(dimension_events_df, dimension)):
            return snapshot(table, dimension_events_df, dimension, at)

    with cached(candidates_df):
        # Materialize the cache first, or both merges would race to compute it.
        candidates_df.count()
        products_changed, users_changed = run_in_parallel(
            warehouse.spark,
            partial(merge_dimension, warehouse.dim_products, PRODUCTS),
            partial(merge_dimension, warehouse.dim_user, USERS),
        )
    return {"dim_products": products_changed, "dim_user": users_changed}


def _write_marts(newest: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    def load_facts(table: Table, to_facts: Callable[[DataFrame], DataFrame]) -> int:
        return load_incremental(
            table, newest, lambda df: to_facts(normalize_events(df)), arranged=True
        )

    events_changed, purchases_changed = run_in_parallel(
        warehouse.spark,
        partial(load_facts, warehouse.fact_events, event_facts),
        partial(load_facts, warehouse.fact_purchases, purchase_facts),
    )
    funnel_df = conversion_funnel(
        warehouse.fact_events.read(), warehouse.current_users()
    )
    warehouse.funnel.overwrite(funnel_df)
    return {"fact_events": events_changed, "fact_purchases": purchases_changed}


def refresh(
    lake: Lake,
    warehouse: Warehouse,
    run_time: datetime,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    gated: bool = True,
    progress: RefreshReport | None = None,
) -> RefreshReport:
    """Update the warehouse from the lake and publish its models as views.

    Each layer is written and then checked. A failed error-level check does not roll back any
    writes, but skips the downstream layers unless ``gated`` is false. Check results are stored in
    the warehouse.

    Only rows added to the lake since the last refresh are staged, regardless of event date.
    Snapshots and checks then scan the full staged history, reading only the columns they need. All
    layers see a consistent snapshot of the lake, even if ingestion commits concurrently.

    Attempts at the same run may share a ``progress`` report, which records each layer once it is
    checked. A retry resumes after those layers, unless one of their tables has changed.
    """
    record_run_start(warehouse, run_time)
    upsert_new_deliveries(warehouse.newest_copies, lake.clean)
    initial_versions = _table_versions(lake, warehouse)
    can_resume = (
        progress is not None
        and progress.table_versions.items() <= initial_versions.items()
    )
    report = progress if can_resume else RefreshReport(run_time)
    latest_df = warehouse.newest_copies.read()
    models = {
        "stg_events": register_view(normalize_events(latest_df), "stg_events"),
        "stg_total_revenue": register_view(
            stage_revenue(lake.revenue.read()), "stg_total_revenue"
        ),
    }

    def get_layer_checks(layer: str) -> list[Check]:
        return [check for check in checks if LAYER_BY_MODEL[check.table] == layer]

    def check_layer(layer: str, versions: dict[str, int]) -> None:
        layer_models = {
            name: df for name, df in models.items() if LAYER_BY_MODEL[name] == layer
        }
        results = run_checks(models, get_layer_checks(layer))
        row_counts = count_rows(layer_models, results)
        report.layers.append(layer)
        report.results += results
        report.row_counts |= row_counts
        report.table_versions |= {name: versions[name] for name in layer_models}

    if "staging" not in report.layers:
        check_layer("staging", initial_versions)
    skipped_results = []
    for layer, write_layer in [
        (
            "dimensions",
            partial(_write_dimensions, models["stg_events"], warehouse, run_time),
        ),
        ("marts", partial(_write_marts, latest_df, warehouse)),
    ]:
        if layer in report.layers:
            models |= publish_models(lake, warehouse, layer)
        elif gated and report.failed:
            skipped_results += [
                CheckResult(check, None) for check in get_layer_checks(layer)
            ]
        else:
            report.rows_changed |= write_layer()
            written_versions = _table_versions(lake, warehouse)
            models |= publish_models(lake, warehouse, layer)
            check_layer(layer, written_versions)
    report = replace(report, results=report.results + skipped_results)
    warehouse.check_results.append(report.check_results(warehouse.spark).coalesce(1))
    if report.failed:
        failed_checks = [
            result.check for result in report.results if result.status == "fail"
        ]
        log.error("The refresh of %s failed these checks: %s", run_time, failed_checks)
    return report
