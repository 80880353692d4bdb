"""Data quality checks. Each check returns its violations and passes if there are none."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import or_
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from aisleflow.operators.joins import skew_join
from aisleflow.operators.sieve import Sieve

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class for a check on one table column. Only ``error`` severity can fail a suite."""

    table: str
    column: str
    _: KW_ONLY
    severity: Literal["error", "warn"] = "error"

    name: ClassVar[str]

    def offenders(self, tables: Tables) -> DataFrame:
        """Return one row per violation."""
        raise NotImplementedError


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check. All row-level checks on a table share a single scan."""

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""
        raise NotImplementedError

    def offenders(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null in rows matching the SQL condition ``where``."""

    where: str = "true"

    name = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull() & expr(self.where)


@dataclass(frozen=True)
class Satisfies(RowCheck):
    """Check that rows satisfy the SQL condition ``rule``. A null result counts as a pass."""

    rule: str
    label: str = "expression"

    @property
    def name(self) -> str:
        return self.label

    def broken(self) -> Column:
        return ~expr(self.rule)


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique, reporting each duplicate with its ``row_count``."""

    name = "unique"

    def offenders(self, tables: Tables) -> DataFrame:
        non_null_df = tables[self.table].filter(col(self.column).isNotNull())
        return (
            Sieve.of_repeats(self.column, non_null_df)
            .caught(non_null_df)
            .groupBy(col(self.column).alias("repeated_value"))
            .agg(count("*").alias("row_count"))
            .filter(col("row_count") > 1)
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: non-null values must exist in ``parent.parent_column``."""

    parent: str
    parent_column: str

    name = "relationship"

    def offenders(self, tables: Tables) -> DataFrame:
        child_df = tables[self.table].filter(col(self.column).isNotNull())
        parent_df = tables[self.parent].select(
            col(self.parent_column).alias(self.column)
        )
        return skew_join(child_df, parent_df.distinct(), [self.column], "left_anti")


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. ``failures`` is ``None`` if the check was skipped.

    A :class:`RowCheck` scans the full table, so it also reports the row count in ``table_size``.
    """

    check: Check
    failures: int | None
    table_size: int | None = None

    @property
    def status(self) -> str:
        """One of ``skipped``, ``pass``, ``warn`` or ``fail``."""
        if self.failures is None:
            return "skipped"
        if self.failures == 0:
            return "pass"
        return "warn" if self.check.severity == "warn" else "fail"


def any_failed(results: Iterable[CheckResult]) -> bool:
    """Return whether any error-level check failed."""
    return any(result.status == "fail" for result in results)


def run_checks(tables: Tables, checks: Sequence[Check]) -> list[CheckResult]:
    """Count the failures of every check in one Spark query. Only the counts are collected."""
    if not checks:
        return []

    def build_metric(index: int, failures: Column, row_count: Column) -> Column:
        counts = [failures.alias("failures"), row_count.alias("table_size")]
        return struct(lit(index).alias("check"), *counts)

    metrics_by_table: dict[str, list[Column]] = {}
    scans = []
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            metric = build_metric(index, count_if(check.broken()), count("*"))
            metrics_by_table.setdefault(check.table, []).append(metric)
        else:
            scans.append(
                (check.offenders(tables), [build_metric(index, count("*"), lit(None))])
            )
    scans += [(tables[name], metrics) for name, metrics in metrics_by_table.items()]
    metric_dfs = [df.agg(array(*metrics).alias("tallies")) for df, metrics in scans]
    rows = reduce(DataFrame.union, metric_dfs).select(inline("tallies")).collect()
    return [
        CheckResult(checks[index], failures, size)
        for index, failures, size in sorted(rows)
    ]


def count_rows(tables: Tables, results: Iterable[CheckResult] = ()) -> dict[str, int]:
    """Return each table's row count, reusing ``results`` and counting the rest in one query."""
    counts = {
        res.check.table: res.table_size for res in results if res.table_size is not None
    }
    count_dfs = [
        tables[name].agg(lit(name), count("*")) for name in tables if name not in counts
    ]
    if count_dfs:
        counts |= dict(reduce(DataFrame.union, count_dfs).collect())
    return {name: counts[name] for name in tables}


def find_column_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per check it violates, with that check's ``column_name``."""
    failed_columns = array(*[when(check.broken(), check.column) for check in checks])
    invalid_df = df.filter(reduce(or_, [check.broken() for check in checks]))
    return invalid_df.withColumn("column_name", explode(array_compact(failed_columns)))
