from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from crewledger.functions import dates, money
from crewledger.functions.parsing import parse_amount, parse_date
from crewledger.policy import Period
from crewledger.schema import MONEY, MONEY_TOTAL
from crewledger.sources.literals import create_literal_df
from tests.messy import MAX_AMOUNT


@pytest.fixture(params=["spark", "cluster_like"])
def session(request):
    """Run each test with ANSI mode on and off, and in two time zones."""
    return request.getfixturevalue(request.param)


def evaluate(session, expression, inputs, **types):
    return [
        value
        for (value,) in create_literal_df(session, inputs, types)
        .select(expression)
        .collect()
    ]


def round_half_up(value: Fraction, places: int) -> Decimal:
    magnitude = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(f"{magnitude if value >= 0 else -magnitude}e-{places}")


@pytest.mark.parametrize("places", [2, 4])
def test_ratios_avoid_double_rounding_at_any_magnitude(session, places):
    rng = random.Random(0)
    cents = [(a, b) for a in range(-30, 31) for b in (-200, -8, 3, 40, 200, 20000)]
    cents += [
        (rng.randrange(10**20), rng.randrange(1, 10 ** rng.randint(1, 27)))
        for _ in cents
    ]
    # One cent below a rounding midpoint, a difference too small for decimal division to retain.
    cents += [(125 * 10**23 - 1, 10**26), (12345 * 10**21 - 1, 10**26)]
    inputs = [(f"{a}e-2", f"{b}e-2") for a, b in cents]
    types = {"a": MONEY_TOTAL, "b": MONEY_TOTAL}

    assert evaluate(session, money.ratio("a", "b", places, 28), inputs, **types) == [
        round_half_up(Fraction(a, b), places) for a, b in cents
    ]
    assert evaluate(
        session, money.growth_rate("a", "b", places, 28), inputs, **types
    ) == [round_half_up(Fraction(a, b) - 1, places) for a, b in cents]


def test_ratio_is_null_when_undefined_or_on_overflow(session):
    inputs = [(1, 0), (1, None), (None, 1), (10**8, 1), (10**8 - 1, 1)]
    actual = evaluate(session, money.ratio("a", "b"), inputs, a="bigint", b="bigint")
    assert actual == [None, None, None, None, 10**8 - 1]


def test_total_paid_is_exact_beyond_bigint_range(session):
    amounts = [MAX_AMOUNT] * 2000 + ["-0.01", "-12345678.90", "0.07"]
    payments = create_literal_df(
        session, [(amount,) for amount in amounts], {"amount": MONEY}
    )
    sums = payments.agg(
        money.total_paid(),
        money.total_paid(col("amount") < 0),
        money.total_paid(lit(False)),
    )
    assert tuple(sums.first()) == (
        sum(map(Decimal, amounts)),
        Decimal("-12345678.91"),
        None,
    )


def test_percentages_round_half_away_from_zero(session):
    inputs = [
        ("10.05", 10),
        ("-10.05", 10),
        ("0.01", "49.99"),
        (MAX_AMOUNT, 200),
        (None, 1),
    ]
    actual = evaluate(session, money.percent_of("a", "b"), inputs, a=MONEY, b=MONEY)
    assert actual == [Decimal("1.01"), Decimal("-1.01"), 0, None, None]


def test_amounts_truncate_toward_zero(session):
    assert evaluate(
        session, money.truncate_amount("a"), [("7.99",), ("-7.99",)], a=MONEY
    ) == [7, -7]


def test_amounts_parse_strictly(session):
    valid = {
        "400": "400",
        "548.5": "548.50",
        "310.005": "310.01",
        "0.004": "0",
        MAX_AMOUNT: MAX_AMOUNT,
    }
    # Synthetic data entry errors.
    invalid = [
        " 75",
        "75\n",
        "-1",
        "1e3",
        "1.",
        ".5",
        "",
        "1 250,00",
        "٣",
        MAX_AMOUNT + "5",
        None,
    ]
    actual = evaluate(
        session, parse_amount("a"), [(text,) for text in [*valid, *invalid]], a="string"
    )
    assert actual == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_dates_parse_strictly(session):
    valid = ["2024-02-29", "20240229"]
    # Synthetic data entry errors.
    invalid = [
        "2026-02-30",
        "2026-9-5",
        "2026-09",
        "202609-05",
        "2026-09-05 ",
        "00000101",
        "",
        None,
    ]
    actual = evaluate(
        session, parse_date("a"), [(text,) for text in [*valid, *invalid]], a="string"
    )
    assert actual == [date(2024, 2, 29)] * 2 + [None] * len(invalid)


def test_calendar_years_between_counts_year_boundaries(session):
    years = dates.calendar_years_between("a", date(2026, 1, 1))
    assert evaluate(session, years, [("2025-12-31",), ("2026-12-31",)], a="date") == [
        1,
        0,
    ]


def test_accrual_quarter_is_based_on_previous_month(session):
    quarter_start = dates.quarter_start(dates.accrual_quarter_number("a")).cast(
        "string"
    )
    inputs = [
        ("2026-01-31",),
        ("2026-02-01",),
        ("2026-04-30",),
        ("2026-05-01",),
        ("1969-12-31",),
    ]
    actual = evaluate(session, quarter_start, inputs, a="date")
    assert actual == [
        "2025-10-01",
        "2026-01-01",
        "2026-01-01",
        "2026-04-01",
        "1969-10-01",
    ]


def test_timestamp_ntz_literal_ignores_session_time_zone(session):
    timestamp = dates.timestamp_ntz_literal(datetime(2026, 8, 15, 9)).cast("string")
    assert evaluate(session, timestamp, [(1,)], a="int") == ["2026-08-15 09:00:00"]


def test_calendar_periods():
    assert dates.calendar_period(date(2024, 2, 9), 1) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert dates.calendar_period(date(2025, 12, 31), 3).first == date(2025, 10, 1)
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2026, 1, 2), date(2026, 1, 1))
