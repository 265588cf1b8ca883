"""Jobs that insert new employees from a hiring plan or individual hire requests.

Hiring does not create salary history; ``history.loading.initial_load`` does that afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crewledger.functions.columns import any_of, format_template
from crewledger.operators.constraints import enforce_constraints
from crewledger.operators.joins import (
    flag_unknown_keys,
    lookup,
    deduplicate_feed,
    union_all,
)
from crewledger.operators.windows import with_running_totals
from crewledger.policy import PlaceholderHire
from crewledger.schema import EMPLOYEES, HIRE_REQUESTS
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Source, open_tables, open_warehouse

HIRED = "hired"

# Plan rows are exploded in chunks of this many hires to spread a large quantity across tasks.
_CHUNK_SIZE = 1000

_PLANNED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "salary",
    "bonus_percent",
    "hire_date",
)


def hire_from_plan(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    placeholder: PlaceholderHire = PlaceholderHire(),
    step: str = "hire from plan",
) -> DataFrame:
    """Expand the hiring plan into new employees with placeholder details, and return them.

    A plan has no key, so the ``step`` name serves as the idempotency key. Raises ``StepRefused``
    without inserting any rows if a generated email address already exists.
    """
    plan = open_tables(spark, source)["hiring_plan"]
    warehouse = open_warehouse(spark, source, target)
    result = warehouse.run_once(
        step, lambda draft: hire_planned(draft, plan, placeholder)
    )
    hires = result.require_applied().reports["hires"]
    return hires.select(
        col("id").alias("employee_id"), "position_id", "seq", *_PLANNED_COLUMNS
    )


def hire_planned(draft: Draft, plan: DataFrame, placeholder: PlaceholderHire) -> None:
    """Append planned hires to ``employees``; add ``hires`` and ``unplaced_plan_rows`` reports."""
    positions = draft["positions"].select(col("id").alias("position_id"))
    draft.add_report(
        "unplaced_plan_rows", plan.join(positions, "position_id", "left_anti")
    )

    valid_plan = plan.join(positions, "position_id", "left_semi")
    hires = generate_planned_hires(valid_plan, placeholder, draft.last_id("employees"))
    draft.append("employees", hires, report="hires")
    enforce_constraints(draft, draft.report("hires"), EMPLOYEES, _PLANNED_COLUMNS)


def generate_planned_hires(
    plan: DataFrame, placeholder: PlaceholderHire, last_id: int
) -> DataFrame:
    """Generate one row per planned hire, with sequential ids starting after ``last_id``.

    ``seq`` numbers each position's hires by ascending salary. Hire dates are derived from a hash
    of position and ``seq``, so they are deterministic across reruns and task retries.
    """
    quantity = col("quantity")
    chunk_start = col("start")
    last_seq = col("last")
    salary_levels = (
        plan.filter(quantity > 0).groupBy("position_id", "salary").sum("quantity")
    )
    salary_levels = materialize(salary_levels.toDF("position_id", "salary", "quantity"))
    # Running totals give each salary level an id range, which avoids sorting the exploded rows.
    # The unpartitioned window only processes one row per position.
    hire_count = F.sum(quantity)
    preceding_count = F.sum(hire_count).over(Window.orderBy("position_id")) - hire_count
    offsets = salary_levels.groupBy("position_id").agg(
        (last_id + preceding_count).alias("offset")
    )
    hires = (
        with_running_totals(
            salary_levels, ["position_id"], ["salary"], {"last": quantity}
        )
        .transform(lookup, offsets, "position_id")
        .withColumn(
            "start",
            explode(sequence(last_seq - quantity + 1, last_seq, lit(_CHUNK_SIZE))),
        )
        .repartition(int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(
            "seq",
            explode(
                sequence(chunk_start, least(chunk_start + _CHUNK_SIZE - 1, last_seq))
            ),
        )
        .select(
            (col("offset") + col("seq")).alias("id"), "position_id", "salary", "seq"
        )
    )

    row_hash = xxhash64(lit(placeholder.seed), "position_id", "seq")
    days_ago = pmod(row_hash, lit(placeholder.spread_days)).cast("int")
    placeholder_columns = {
        "first_name": format_template(placeholder.first_name),
        "last_name": format_template(placeholder.last_name),
        "email": format_template(placeholder.email),
        "bonus_percent": lit(placeholder.bonus_percent),
        "hire_date": date_sub(lit(placeholder.latest_hire_date), days_ago),
    }
    return hires.withColumns(placeholder_columns)


def hire_intake(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate hire requests individually and insert accepted hires with the next available ids.

    Returns ``hire_verdicts``, which holds every request processed so far. Requests already in it
    are skipped on redelivery. Rejected requests are stored in full, with their verdict, in
    ``refused_hires``.
    """
    requests = open_tables(spark, source)["hire_requests"]
    warehouse = open_warehouse(spark, source, target)
    with warehouse.change() as draft:
        new_requests = deduplicate_feed(
            requests, draft.get("hire_verdicts"), "request_id"
        )
        is_hired = col("verdict") == HIRED
        validated = validate_hire_requests(new_requests, draft)
        validated = draft.with_new_ids(
            "employees", validated, [~is_hired, "id"], "number"
        )
        draft.append(
            "employees", validated.filter(is_hired).withColumn("id", col("number"))
        )
        draft.append("refused_hires", validated.filter(~is_hired).drop("number"))
        draft.append(
            "hire_verdicts",
            validated.select(
                col("id").alias("request_id"),
                "verdict",
                when(is_hired, col("number")).alias("employee_id"),
            ),
        )
    return warehouse.tables["hire_verdicts"]


def validate_hire_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``verdict`` to deduplicated requests, as if inserting them one by one in id order.

    Only email uniqueness depends on earlier requests: an unused address goes to the valid request
    with the lowest id. This is a ``min`` aggregate per address, so even a heavily skewed address
    needs no sequential processing.
    """
    flagged = flag_unknown_keys(
        requests, "position_id", tables["positions"], "unknown_position"
    )
    flagged = flag_unknown_keys(
        flagged, "manager_id", tables["employees"], "unknown_manager"
    )
    is_too_long = any_of(
        length(name) > limit for name, limit in EMPLOYEES.max_lengths.items()
    )
    rejection_reason = (
        when(any_of(col(name).isNull() for name in EMPLOYEES.required), "missing")
        .when(is_too_long, "too_long")
        .when(col("unknown_position"), "unknown_position")
        .when(col("unknown_manager"), "unknown_manager")
    )
    validated = materialize(
        flagged.select(*HIRE_REQUESTS.columns, rejection_reason.alias("fault"))
    )

    requested_emails = validated.filter(col("fault").isNull()).select("email", "id")
    existing_emails = tables["employees"].select("email", lit(True).alias("stored"))
    accepted = (
        union_all([requested_emails, existing_emails])
        .groupBy("email")
        .agg(F.min("id").alias("id"), count("stored").alias("holders"))
        .filter(col("holders") == 0)
        .select("id", lit(HIRED).alias("won"))
    )
    verdict = coalesce("fault", "won", lit("email_taken"))
    return validated.join(accepted, "id", "left").select(
        *HIRE_REQUESTS.columns, verdict.alias("verdict")
    )
