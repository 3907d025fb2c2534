"""Reports on small hand-worked ledgers; all invoices are made up for the tests."""

import datetime as dt

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.dimensions import organization_dimension
from ledgerlens.operators.reports import balance_by_country, daily_fx_rate_reference, monthly_organization_summary
from ledgerlens.operators.staging import stage_invoices, stage_organizations
from tests.helpers import invoice, invoices_frame, organization, organizations_frame

ROWS = [
    invoice(1, 1, "paid", 100, 1, 1, "2024-01-05T00:00:00Z"),
    invoice(2, 1, "paid", -30, 1, 1, "2024-01-05T00:00:00Z"),
    invoice(3, 1, "refunded", 20, 2, 1, "2024-01-09T00:00:00Z"),
    invoice(4, 1, "paid", 7, 1, 1, None),
    invoice(5, None, "paid", 9, 1, 1, None),
    invoice(6, 2, "open", None, 1, None, "2024-02-01T00:00:00Z"),
]
JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_monthly_summary(spark):
    staged = stage_invoices(invoices_frame(spark, ROWS))
    got = {(r[0], r[1]): tuple(map(float, r[2:])) for r in monthly_organization_summary(staged, daily_balances(staged)).collect()}
    # the row without a date follows the dated ones: 100 - 30 - 40 + 7
    assert got == {(1, JANUARY): (100, 40, 3, 30), (1, None): (7, 0, 1, 37), (None, None): (9, 0, 1, 9), (2, FEBRUARY): (0, 0, 1, 0)}


def test_balance_by_country(spark):
    fact = daily_balances(stage_invoices(invoices_frame(spark, ROWS)))
    dim = organization_dimension(stage_organizations(organizations_frame(spark, [organization(1, country=5), organization(2, country=5)])), "2025-01-01")
    got = {(r[0], r[1]): tuple(map(float, r[2:])) for r in balance_by_country(fact, dim).collect()}
    assert got == {(5, JANUARY): (1, 30, 30), (5, None): (1, 37, 7), (None, None): (0, 9, 9), (5, FEBRUARY): (1, 0, 0)}


def test_median_rates_with_ties_even_counts_and_no_day(spark):
    rates = {("eur", "2024-05-01T08:00:00Z"): [1, 1, 1, 1.2], ("eur", None): [3, 0.0001], ("usd", "2024-05-01T08:00:00Z"): [1, 2, 900]}
    rows = [invoice(i, 1, "open", 1, rate, 1, at, currency=c) for (c, at), v in rates.items() for i, rate in enumerate([*v, 0, None])]
    got = {(r[0], r[1] and str(r[1])): tuple(map(float, r[2:])) for r in daily_fx_rate_reference(stage_invoices(invoices_frame(spark, rows))).collect()}
    assert got == {
        ("eur", "2024-05-01"): (4, 1, 1, 1.2, 1),
        ("eur", None): (2, 1.50005, 0.0001, 3, 2),
        ("usd", "2024-05-01"): (3, 2, 1, 900, 2),
    }
