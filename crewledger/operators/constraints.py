"""Constraint checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, floor, length, lit, struct

from crewledger.functions.columns import any_of, explode_matches
from crewledger.operators.joins import flag_unknown_keys, lookup, union_all
from crewledger.schema import CheckConstraint, TableSchema
from crewledger.sources.draft import Draft
from crewledger.sources.snapshot import Tables


def run_checks(
    df: DataFrame, checks: Iterable[tuple[Column, object]], label_col: str
) -> DataFrame:
    """Return each row once per (condition, label) it matches, with the label in ``label_col``.

    All checks share one scan, and rows that match none are filtered out before labels are built.
    """
    checks = list(checks) or [(lit(False), "")]
    return df.filter(any_of(cond for cond, _ in checks)).withColumn(
        label_col, explode_matches(checks)
    )


def find_null_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``row_id`` and ``column_name`` for each null in a required column."""
    nulls = run_checks(
        df, ((col(name).isNull(), name) for name in columns), "column_name"
    )
    return nulls.select(col("id").alias("row_id"), "column_name")


def find_oversized_values(
    df: DataFrame,
    max_lengths: Mapping[str, int],
    max_digits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return ``row_id``, ``column_name``, ``allowed_size`` and ``actual_size`` of oversized values.

    ``max_lengths`` limits string length in code points, and ``max_digits`` limits the number of
    digits before the decimal point.
    """
    size_limits = [(name, limit, length(name)) for name, limit in max_lengths.items()]
    size_limits += [
        (name, limit, length(floor(F.abs(name)).cast("string")))
        for name, limit in (max_digits or {}).items()
    ]
    checks = (
        (
            size > limit,
            struct(
                lit(name).alias("column_name"),
                lit(limit).alias("allowed_size"),
                size.alias("actual_size"),
            ),
        )
        for name, limit, size in size_limits
    )
    return run_checks(df, checks, "excess").select(
        col("id").alias("row_id"), "excess.*"
    )


def find_rule_violations(df: DataFrame, rules: Iterable[CheckConstraint]) -> DataFrame:
    """Return rows for which a rule is false, with its ``rule_name``. A null result passes."""
    return run_checks(
        df, ((~expr(rule.condition), rule.name) for rule in rules), "rule_name"
    )


def find_dangling_references(
    df: DataFrame, foreign_keys: Mapping[str, str], tables: Tables
) -> DataFrame:
    """Return ``column_name``, ``row_id`` and ``missing_id`` for unmatched non-null foreign keys.

    ``foreign_keys`` maps each column to its parent table. All columns are checked in one pass.
    """
    flagged_df, checks = df, []
    for column, parent in foreign_keys.items():
        flagged_df = flag_unknown_keys(
            flagged_df, column, tables[parent], f"unknown_{column}", among=df
        )
        violation = struct(
            lit(column).alias("column_name"), col(column).alias("missing_id")
        )
        checks.append((col(f"unknown_{column}"), violation))
    return run_checks(flagged_df, checks, "found").select(
        "found.column_name", col("id").alias("row_id"), "found.missing_id"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``key`` with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*key).agg(count("*").alias("row_count")).filter(col("row_count") > 1)
    )


def find_constraint_violations(
    changed_df: DataFrame,
    schema: TableSchema,
    tables: Tables,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Return ``row_id`` and ``constraint`` for each declared constraint a changed row violates.

    ``tables`` is the state after the change. Only constraints on the updated ``columns`` (default:
    all except ``id``) are checked, so existing violations elsewhere never block a valid change.
    """
    columns = set(schema.columns) - {"id"} if columns is None else set(columns)

    def label_violations(df: DataFrame, kind: str, detail: Column) -> DataFrame:
        return df.select("row_id", concat(lit(f"{kind}: "), detail).alias("constraint"))

    column_name = col("column_name")
    required = [name for name in ("id", *schema.required) if name in columns]
    violations = [
        label_violations(
            find_null_values(changed_df, required), "not null", column_name
        )
    ]
    if max_lengths := {
        name: size for name, size in schema.max_lengths.items() if name in columns
    }:
        violations.append(
            label_violations(
                find_oversized_values(changed_df, max_lengths), "length", column_name
            )
        )
    if rules := [rule for rule in schema.rules if rule.enforced]:
        rule_violations = find_rule_violations(changed_df, rules).withColumnRenamed(
            "id", "row_id"
        )
        violations.append(label_violations(rule_violations, "rule", col("rule_name")))
    foreign_keys = {
        name: schema.references[name]
        for name in sorted(columns & schema.references.keys())
    }
    if foreign_keys := {
        name: parent for name, parent in foreign_keys.items() if parent in tables
    }:
        dangling_refs = find_dangling_references(changed_df, foreign_keys, tables)
        violations.append(label_violations(dangling_refs, "foreign key", column_name))
    for key in (("id",), *schema.unique):
        if columns.intersection(key):
            changed_keys = changed_df.select(col("id").alias("row_id"), *key)
            duplicate_keys = find_duplicate_keys(tables[schema.name], key)
            conflicts = lookup(
                changed_keys, duplicate_keys, key, "left_semi", match_nulls=True
            )
            violations.append(
                label_violations(conflicts, "unique", lit(", ".join(key)))
            )
    return union_all(violations)


def enforce_constraints(
    draft: Draft,
    changed_df: DataFrame,
    schema: TableSchema,
    columns: Collection[str] | None = None,
) -> None:
    """Reject the draft with a ``violations`` report if any changed row violates a constraint."""
    _reject_on_violations(
        draft, find_constraint_violations(changed_df, schema, draft, columns), schema
    )


def enforce_column_types(draft: Draft, df: DataFrame, schema: TableSchema) -> None:
    """Like ``enforce_constraints``, but for values that cannot be cast to their column's type."""
    checks = (
        (col(name).isNotNull() & col(name).try_cast(dtype).isNull(), f"type: {name}")
        for name, dtype in schema.types.items()
        if name in df.columns
    )
    violations = run_checks(df, checks, "constraint").select(
        col("id").alias("row_id"), "constraint"
    )
    _reject_on_violations(draft, violations, schema)


def _reject_on_violations(
    draft: Draft, violations: DataFrame, schema: TableSchema
) -> None:
    if not violations.isEmpty():
        draft.add_report("violations", violations)
        draft.refuse(f"changed rows of {schema.name} break its constraints")
