"""Migrate unvalidated tables into a warehouse that enforces every constraint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, when

from crewledger.functions.columns import any_of, first_match
from crewledger.operators.hierarchy import find_roots
from crewledger.operators.id_sets import count_rows_and_ids
from crewledger.operators.joins import (
    lookup,
    salted_lookup,
    with_known_size,
    union_all,
    find_unknown_keys,
)
from crewledger.quality.checks import offending_ids
from crewledger.schema import EMPLOYEES, STORED_TABLES, TableSchema
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Source, Warehouse, open_tables

QUARANTINE_TABLE_TEMPLATE = "quarantined_{}"

_UNKNOWN_PARENT = "unknown_parent"
_QUARANTINED_PARENT = "quarantined_parent"


def migrate_with_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite a warehouse with the valid rows of the eight tables and list the quarantined rows.

    A row's ``reason`` is the first that applies: ``too_long``, ``not_positive``, ``duplicate`` (a
    row with a lower id has the same unique key), ``unknown_parent``, ``missing`` (a required value
    is null), or ``quarantined_parent`` (it references an invalid row, directly or transitively).
    These rows are stored in full in ``quarantined_<table>``. Null or duplicate ids raise
    ``StepRefused``.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    warehouse.run("migrate", lambda draft: _migrate(draft, tables)).require_applied()
    return union_all(
        warehouse.tables[QUARANTINE_TABLE_TEMPLATE.format(table.name)].select(
            lit(table.name).alias("table_name"), col("id").alias("row_id"), "reason"
        )
        for table in STORED_TABLES
    )


def _migrate(draft: Draft, source_tables: Tables) -> None:
    source_dfs = {table.name: source_tables[table.name] for table in STORED_TABLES}
    id_counts = count_rows_and_ids(source_dfs)
    if not all(counts.is_key for counts in id_counts.values()):
        draft.add_report("offending_ids", offending_ids(source_dfs, id_counts))
        draft.refuse("ids are null or repeated")
        return

    draft.drop_everything()
    # Tables are declared in dependency order, so parents are migrated before their children.
    for table in STORED_TABLES:
        flagged_df = _with_quarantine_reason(table, source_dfs, draft)
        quarantine_table = QUARANTINE_TABLE_TEMPLATE.format(table.name)
        if table == EMPLOYEES:
            flagged_df = _quarantine_subordinates(materialize(flagged_df))
        draft.create(table.name, table.types, table.month_of)
        draft.append(table.name, flagged_df.filter(col("reason").isNull()))
        draft.create(quarantine_table, table.types | {"reason": "string"})
        draft.append(quarantine_table, flagged_df.dropna(subset="reason"))

    for name, counts in id_counts.items():
        if (
            draft.row_count(name)
            + draft.row_count(QUARANTINE_TABLE_TEMPLATE.format(name))
            != counts.rows
        ):
            draft.refuse(
                f"the kept and quarantined rows of {name} do not add up to its input"
            )
            return


def _with_quarantine_reason(
    table: TableSchema, source_tables: Tables, draft: Draft
) -> DataFrame:
    """Add the quarantine ``reason`` to each row, without propagating it through self-references.

    Rows are joined only to the violating keys, which avoids shuffling them when those keys are few.
    """
    source_df = source_tables[table.name]
    is_duplicate = lit(False)
    flagged_df, fk_violations = source_df, []
    for index, key in enumerate(table.unique):
        min_id_column = f"first_holder_{index}"
        key_counts_df = source_df.groupBy(*key).agg(
            F.min("id").alias(min_id_column), count("*").alias("holders")
        )
        duplicate_keys_df = with_known_size(
            key_counts_df.filter("holders > 1").drop("holders")
        )
        flagged_df = lookup(flagged_df, duplicate_keys_df, key, match_nulls=True)
        is_duplicate |= col("id") > col(min_id_column)
    for column, parent in table.references.items():
        invalid_keys_df = find_unknown_keys(
            source_df, column, source_tables[parent]
        ).select("*", lit(_UNKNOWN_PARENT))
        if parent != table.name:
            quarantined_df = draft[QUARANTINE_TABLE_TEMPLATE.format(parent)]
            invalid_keys_df = invalid_keys_df.union(
                quarantined_df.select("id", lit(_QUARANTINED_PARENT))
            )
        flagged_df = salted_lookup(
            flagged_df,
            with_known_size(invalid_keys_df.toDF(column, f"{column}_trouble")),
            column,
        )
        fk_violations.append(col(f"{column}_trouble"))

    def has_fk_violation(violation_type: str) -> Column:
        return any_of(violation == violation_type for violation in fk_violations)

    conditions = {
        "too_long": any_of(
            length(name) > limit for name, limit in table.max_lengths.items()
        ),
        "not_positive": any_of(
            ~expr(rule.condition) for rule in table.rules if rule.enforced
        ),
        "duplicate": is_duplicate,
        _UNKNOWN_PARENT: has_fk_violation(_UNKNOWN_PARENT),
        "missing": any_of(col(name).isNull() for name in table.required),
        _QUARANTINED_PARENT: has_fk_violation(_QUARANTINED_PARENT),
    }
    reason = first_match((condition, name) for name, condition in conditions.items())
    return flagged_df.select(*table.columns, reason.alias("reason"))


def _quarantine_subordinates(employees_df: DataFrame) -> DataFrame:
    """Quarantine all direct and indirect reports of quarantined employees."""
    is_valid = col("reason").isNull()
    # Null out the manager of invalid employees so each chain ends at its first invalid employee.
    edges_df = employees_df.select(
        "id", when(is_valid, col("manager_id")).alias("manager_id")
    )
    invalid_roots_df = employees_df.filter(~is_valid).select(col("id").alias("root_id"))
    descendants_df = salted_lookup(
        find_roots(edges_df), invalid_roots_df, "root_id", "left_semi"
    )
    inherited_reasons_df = descendants_df.select(
        "id", lit(_QUARANTINED_PARENT).alias("inherited")
    )
    reason = coalesce("reason", "inherited")
    return employees_df.join(inherited_reasons_df, "id", "left").withColumn(
        "reason", reason
    )
