from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from crewledger import open_tables
from crewledger.catalogue import EDITS, JOBS, STREAMS
from crewledger.cli import EXIT_BAD_INPUT, EXIT_REJECTED, main
from crewledger.plans.pay_cycle import PayCycleConfig
from crewledger.policy import Cohort, Period
from crewledger.rules import load_rules
from crewledger.schema import EMPLOYEES
from tests.records import employee, dismissal_entry, payment, write_table
from tests.results import collect_lines, rows


@pytest.mark.parametrize("job", [*JOBS, *EDITS, *STREAMS])
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert "--source" in capsys.readouterr().out


def test_report_accepts_parameters_and_writes_output(spark, company, tmp_path):
    source = company(employees=[employee(1)], payroll=[payment(1, 1, 30, "2020-06-05")])
    output = str(tmp_path / "result")
    options = [
        "--source",
        source,
        "--output",
        output,
        "--current",
        "2020-06-01..2020-06-30",
    ]
    assert main(["report_accrual_by_department", *options]) == 0
    assert rows(spark.read.parquet(output), "quarter_total") == [30]


def test_exit_code_indicates_whether_current_run_was_rejected(spark, company, target):
    source = company(employees=[employee(1, bonus_percent=None)])
    options = [
        "--source",
        source,
        "--target",
        target,
        "--calendars",
        "2026-01-05",
        "2026-02-05",
    ]
    assert main(["payroll_bonus_run", *options]) == EXIT_REJECTED
    assert main(["payroll_salary_run", *options]) == 0
    assert open_tables(spark, target)["payroll"].count() == 2


def test_missing_table_error_includes_table_name(spark, tmp_path, caplog):
    write_table(tmp_path / "employees.parquet", EMPLOYEES, [employee(1)])
    assert main(["report_overview", "--source", str(tmp_path)]) == EXIT_BAD_INPUT
    assert "no table 'payroll'" in caplog.text


def test_stream_processes_landing_directory(spark, company, target, tmp_path):
    [feed] = STREAMS["stream_dismissals"].feeds
    write_table(
        tmp_path / feed.name / "monday.parquet",
        feed,
        [dismissal_entry(1, 1, "2026-03-01")],
    )
    source = company(employees=[employee(1)])
    options = ["--source", source, "--target", target, "--landing", str(tmp_path)]
    assert main(["stream_dismissals", *options]) == 0
    assert rows(open_tables(spark, target)["employees"], "dismiss_date") == [
        date(2026, 3, 1)
    ]


def test_single_inserts_and_updates(spark, company, target, tmp_path):
    options = [
        "--source",
        company(employees=[employee(1), employee(2)]),
        "--target",
        target,
    ]
    rows_path = str(tmp_path / "new")
    spark.sql(
        "SELECT 103 AS id, 'Clerk' AS position_name, 1L AS department_id"
    ).write.parquet(rows_path)
    update_options = [
        "--where",
        "id = 2",
        "--assign",
        "position_id=103",
        "salary = salary + 1",
    ]
    assert main(["edit_employees", *options, *update_options]) == EXIT_REJECTED
    assert (
        main(["insert_rows", *options, "--table", "positions", "--rows", rows_path])
        == 0
    )
    assert main(["edit_employees", *options, *update_options]) == 0
    employees = open_tables(spark, target)["employees"]
    assert rows(employees, "id", "position_id", "salary") == [
        (1, 101, 1000),
        (2, 103, 1001),
    ]


def test_today_option_defaults_to_current_date(spark, company, tmp_path):
    source = company(employees=[employee(1, hire_date="2000-01-01")])
    for options, year in (([], date.today().year), (["--today", "2010-01-01"], 2010)):
        output = str(tmp_path / str(year))
        assert (
            main(
                ["view_employee_core", "--source", source, "--output", output, *options]
            )
            == 0
        )
        assert rows(spark.read.parquet(output), "seniority_years") == [year - 2000]


def test_loads_rules_from_file(spark, company, target, tmp_path):
    rules_path = tmp_path / "raise.json"
    rules_path.write_text('{"salaries": {"2": 1234.56}, "raises": {"0": 10}}')
    options = [
        "--source",
        company(employees=[employee(1), employee(2)]),
        "--target",
        target,
    ]
    assert main(["index_salaries", *options, "--indexation", str(rules_path)]) == 0
    employees = open_tables(spark, target)["employees"]
    assert collect_lines(employees, "id", "salary") == ["1 1010.00", "2 1234.56"]


def test_nested_rules_use_defaults_and_supplied_timestamp(tmp_path):
    rules_path = tmp_path / "cycle.json"
    now = datetime(2030, 1, 2, 3, 4)
    hire_period = {"first": "2020-01-01", "last": "2020-12-31"}
    rules_path.write_text(
        json.dumps(
            {"cohorts": [{"position_id": 1, "hired": hire_period, "reason_id": 2}]}
        )
    )
    cohort = Cohort(1, Period(date(2020, 1, 1), date(2020, 12, 31)), 2)
    assert load_rules(str(rules_path), PayCycleConfig, now) == PayCycleConfig(
        now=now, cohorts=(cohort,)
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('{"salaries": {}, "rises": {}}', "has no 'rises'"),
        ('{"salaries": {}}', "raises"),
        ('{"salaries": {}, "raises": {"1": "much"}}', "found 'much'"),
    ],
)
def test_invalid_rules_file_reports_error(tmp_path, capsys, content, complaint):
    rules_path = tmp_path / "raise.json"
    rules_path.write_text(content)
    with pytest.raises(SystemExit):
        main(
            [
                "index_salaries",
                "--source",
                "any",
                "--target",
                "any",
                "--indexation",
                str(rules_path),
            ]
        )
    assert complaint in capsys.readouterr().err
