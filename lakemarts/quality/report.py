"""Run configured data quality checks and report their results."""

import hashlib
import inspect
import logging
import tomllib
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators.counted import WEIGHT_COLUMN, count_rows
from lakemarts.quality import comparisons, groups, rows, sequences
from lakemarts.session import SPARK_ERRORS, persisted, run_concurrently
from lakemarts.sources import Tables

logger = logging.getLogger(__name__)

_CHECK_ERRORS = (*SPARK_ERRORS, OSError, KeyError, ValueError)


@dataclass(frozen=True)
class Rule:
    """A type of data quality check.

    ``find`` returns the violations. If ``counts_bad_rows`` is set, they are rows of the checked
    table and each counts as a failure; otherwise ``failures`` aggregates them into a count.
    ``condition`` flags invalid rows for rules that can be evaluated on each row independently.
    """

    find: Callable[..., DataFrame]
    failures: Callable[[], Column] = lambda: F.count("*")
    condition: Callable[..., Column] | None = None
    counts_bad_rows: bool = False


def _row_rule(
    find: Callable[..., DataFrame], condition: Callable[..., Column] | None = None
) -> Rule:
    return Rule(find, condition=condition, counts_bad_rows=True)


RULES = {
    "not_null": _row_rule(rows.not_null, rows.is_missing),
    "expression_is_true": _row_rule(rows.expression_is_true, rows.is_false),
    "accepted_range": _row_rule(rows.accepted_range, rows.is_out_of_range),
    "not_empty_string": _row_rule(rows.not_empty_string, rows.is_blank),
    "accepted_values": Rule(rows.accepted_values, condition=rows.is_unlisted),
    "not_accepted_values": Rule(rows.not_accepted_values, condition=rows.is_listed),
    "unique": Rule(groups.unique),
    "unique_combination": Rule(groups.unique_combination_of_columns),
    "at_least_one": Rule(groups.at_least_one),
    "not_constant": Rule(groups.not_constant),
    "not_null_proportion": Rule(groups.not_null_proportion),
    "recency": Rule(groups.recency),
    "relationships": _row_rule(comparisons.relationships),
    "relationships_where": _row_rule(comparisons.relationships_where),
    "cardinality_equality": Rule(comparisons.cardinality_equality),
    "equal_rowcount": Rule(comparisons.equal_rowcount, lambda: F.sum("diff_count")),
    "fewer_rows_than": Rule(
        comparisons.fewer_rows_than, lambda: F.sum("row_count_delta")
    ),
    "equality": Rule(comparisons.equality, comparisons.equality_failures),
    "sequential_values": Rule(sequences.sequential_values),
    "mutually_exclusive_ranges": Rule(sequences.mutually_exclusive_ranges),
    "missing_dates": Rule(sequences.missing_dates),
}


@dataclass(frozen=True)
class Check:
    """A rule from :data:`RULES` applied to the rows of ``table`` matching the ``where`` filter.

    ``options`` holds extra arguments for the rule's function; ``to`` names a second table. Without
    thresholds, any failure sets the status to ``fail``. With thresholds, the status is ``error``
    or ``warn`` when the failure count exceeds ``error_above`` or ``warn_above``, respectively.
    """

    table: str
    rule: str
    column: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)
    where: str = "true"
    warn_above: int | None = None
    error_above: int | None = None
    name: str | None = None

    def __post_init__(self) -> None:
        if self.rule not in RULES:
            raise ValueError(f"unknown rule {self.rule!r}; choose from {sorted(RULES)}")
        try:
            inspect.signature(RULES[self.rule].find).bind(
                self.table, **self._arguments()
            )
        except TypeError as error:
            raise ValueError(
                f"bad options for {self.rule} on {self.table}: {error}"
            ) from None

    def labels(self) -> list[Column]:
        """Return the ``check_name`` and ``column_name`` columns for the report."""
        column_name = self.column or ",".join(self.options.get("columns", ())) or None
        return [
            F.lit(self.name or self.rule).alias("check_name"),
            F.lit(column_name).cast("string").alias("column_name"),
        ]

    def find(self, tables: Tables) -> DataFrame:
        """Apply the rule's function to the filtered table."""
        arguments = self._arguments()
        if "to" in arguments:
            arguments["to"] = tables[arguments["to"]]
        return RULES[self.rule].find(tables[self.table].filter(self.where), **arguments)

    def condition(self) -> Column:
        """Return a predicate for rows that match the filter and violate the rule."""
        return F.expr(self.where) & RULES[self.rule].condition(**self._arguments())

    def tables(self) -> list[str]:
        """Return the names of the tables that the check reads."""
        return [self.table, self.options.get("to", self.table)]

    def question(self) -> str:
        """Return a column name shared by checks with the same rule, column, options and filter."""
        definition = repr((self.rule, self.column, self.options, self.where))
        return f"{self.rule}_{hashlib.sha256(definition.encode()).hexdigest()[:16]}"

    def evidence(self) -> Column | None:
        """Return the per-row value needed to evaluate the check, null for rows known to pass.

        Returns ``None`` for rules that compare rows with each other.
        """
        rule = RULES[self.rule]
        if rule.condition is None:
            return (
                F.when(F.expr(self.where), F.col(self.column))
                if rule.counts_bad_rows
                else None
            )
        return F.when(
            self.condition(), True if rule.counts_bad_rows else F.col(self.column)
        )

    def status(self, failure_count: Column) -> Column:
        """Map a failure count to a check status."""
        thresholds = {"error": self.error_above, "warn": self.warn_above}
        thresholds = {
            name: limit for name, limit in thresholds.items() if limit is not None
        }
        status = F.when(failure_count.isNull(), "broken")
        for name, limit in (thresholds or {"fail": 0}).items():
            status = status.when(failure_count > limit, name)
        return status.otherwise("pass")

    def _arguments(self) -> dict[str, Any]:
        return (
            {**self.options, "column": self.column}
            if self.column
            else dict(self.options)
        )


def checks_from_toml(text: str) -> list[Check]:
    """Parse ``[[check]]`` entries. Keys that are not :class:`Check` fields become its options."""
    field_names = {check_field.name for check_field in fields(Check)} - {"options"}
    return [
        Check(
            **{key: value for key, value in entry.items() if key in field_names},
            options={
                key: value for key, value in entry.items() if key not in field_names
            },
        )
        for entry in tomllib.loads(text).get("check", [])
    ]


def quality_report(
    spark: SparkSession,
    tables: Tables,
    checks: Sequence[Check],
    tallies: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the checks eagerly and concurrently, and return one row per check.

    The columns are ``table_name``, ``check_name``, ``column_name``, ``failures`` and ``status``.
    Row-level checks on a table share a single scan through :func:`compute_check_counts`; pass
    ``tallies`` to supply precomputed counts. A check that raises during planning or execution gets
    the status ``broken`` and does not stop the others.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    existing_tables = _get_existing_tables(
        tables, {name for check in checks for name in check.tables()}
    )
    batches: dict[tuple, list[Check]] = defaultdict(list)
    for check in checks:
        # Table names that refer to the same DataFrame share scans.
        scan_key = None if check.evidence() is not None else check.question()
        batches[id(existing_tables.get(check.table)), scan_key].append(check)
    jobs = (
        partial(_count_failures, existing_tables, batch, tallies or {})
        for batch in batches.values()
    )
    results = [
        _check_result(check, F.lit(failure_count).cast("bigint"))
        for batch, counts in zip(batches.values(), run_concurrently(*jobs))
        for check, failure_count in zip(batch, counts)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*results)))


def compute_check_counts(
    df: DataFrame, checks: Sequence[Check], by: Sequence[Column] = ()
) -> DataFrame:
    """Count rows grouped by the ``by`` columns and each row-level check's ``evidence`` value."""
    check_columns = {check.question(): check.evidence() for check in checks}
    keys = [
        column.alias(name)
        for name, column in check_columns.items()
        if column is not None
    ]
    return df.groupBy(*by, *keys).agg(count_rows(df).alias(WEIGHT_COLUMN))


def list_violations(
    tables: Tables, checks: Sequence[Check], id_columns: Sequence[str]
) -> DataFrame:
    """Return ``id_columns`` and the check's labels for each invalid row and check that it fails.

    Only row-level rules are supported. Those that need no second table share a single scan.
    """
    violation_dfs = []
    checks_by_table = defaultdict(list)
    for check in checks:
        if RULES[check.rule].condition:
            checks_by_table[check.table].append(check)
        elif RULES[check.rule].counts_bad_rows:
            violation_dfs.append(
                check.find(tables).select(*id_columns, *check.labels())
            )
        else:
            raise ValueError(f"{check.rule} is not a rule about single rows")
    for table, table_checks in checks_by_table.items():
        failure_labels = [
            F.when(check.condition(), F.struct(*check.labels()))
            for check in table_checks
        ]
        invalid_df = tables[table].filter(F.isnotnull(F.coalesce(*failure_labels)))
        violation_dfs.append(
            invalid_df.select(
                *id_columns, F.inline(F.array_compact(F.array(*failure_labels)))
            )
        )
    return reduce(DataFrame.union, violation_dfs)


def _get_existing_tables(tables: Tables, names: Iterable[str]) -> dict[str, DataFrame]:
    existing_tables = {}
    for name in names:
        try:
            existing_tables[name] = tables[name]
        except _CHECK_ERRORS as error:
            logger.error("cannot read %s: %s", name, error)
    return existing_tables


def _count_failures(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    tallies: Mapping[str, DataFrame],
) -> Sequence[int | None]:
    """Count failures for checks that share a scan. On error, retry each check individually."""
    first_check = checks[0]
    rule = RULES[checks[0].rule]
    try:
        if first_check.evidence() is None:
            violations = first_check.find(tables)
            failure_count = (
                count_rows(violations) if rule.counts_bad_rows else rule.failures()
            )
            return [violations.agg(failure_count).first()[0] or 0] * len(checks)
        counts_df = tallies.get(first_check.table) or compute_check_counts(
            tables[first_check.table], checks
        )
        with persisted(counts_df):
            return _failures_from_counts(tables, checks, counts_df)
    except _CHECK_ERRORS as error:
        if len(checks) > 1:
            return [
                count
                for check in checks
                for count in _count_failures(tables, [check], {})
            ]
        logger.error("cannot run %s: %s", first_check, error)
        return [None]


def _failures_from_counts(
    tables: Tables, checks: Sequence[Check], counts_df: DataFrame
) -> list[int]:
    def build_failure_count(check: Check) -> Column:
        rule = RULES[check.rule]
        check_column = check.question()
        if rule.condition is None:
            unmatched_df = replace(
                check, table=check_column, column=check_column, where="true"
            ).find({**tables, check_column: counts_df})
            return F.lit(unmatched_df.agg(count_rows(unmatched_df)).first()[0])
        if rule.counts_bad_rows:
            return count_rows(counts_df, F.isnotnull(check_column))
        return F.count_distinct(check_column)

    return list(counts_df.agg(*map(build_failure_count, checks)).first())


def _check_result(check: Check, failure_count: Column) -> Column:
    return F.struct(
        F.lit(check.table).alias("table_name"),
        *check.labels(),
        failure_count.alias("failures"),
        check.status(failure_count).alias("status"),
    )
