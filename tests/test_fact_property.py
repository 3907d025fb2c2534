"""The balance fact against a brute-force computation on random small ledgers."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.staging import stage_invoices
from tests.helpers import invoice, invoices_frame

STATUSES = ["paid", "PAID", "refunded", "Refunded", " paid", "open", None]
AMOUNTS = [None, 0, 1, 10, 12.5, 100, 2500.75]
RATES = [None, 0.5, 1, 1.1, 1.25]
DAY0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# made-up ledger rows: organization, status, amount, invoice rate, payment rate, hour offset (None: no time)
row = st.tuples(
    st.sampled_from([1, -1, 2, 3, None]),
    st.sampled_from(STATUSES),
    st.sampled_from(AMOUNTS),
    st.sampled_from(RATES),
    st.sampled_from(RATES),
    st.one_of(st.none(), st.integers(min_value=0, max_value=24 * 6)),
)


def brute_force(rows):
    days = {}
    for org, status, amount, rate, prate, hours in rows:
        org = None if org is None else abs(org)
        day = None if hours is None else (DAY0 + dt.timedelta(hours=hours)).date()
        s = None if status is None else status.lower()
        if s == "paid":
            v = None if amount is None or prate is None else Decimal(str(amount)) * Decimal(str(prate))
        elif s == "refunded":
            v = None if amount is None or rate is None else -(Decimal(str(amount)) * Decimal(str(rate)))
        else:
            v = Decimal(0)
        g = days.setdefault((org, day), {"vals": [], "n": 0, "paid": 0, "ref": 0})
        g["vals"].append(v)
        g["n"] += 1
        g["paid"] += s == "paid"
        g["ref"] += s == "refunded"
    out = {}
    by_org = {}
    for (org, day), g in days.items():
        vals = [v for v in g["vals"] if v is not None]
        by_org.setdefault(org, []).append((day, sum(vals) if vals else None, g))
    for org, items in by_org.items():
        items.sort(key=lambda t: (t[0] is None, t[0] or dt.date.min))
        running, prev_bal, prev_day = None, None, None
        for i, (day, change, g) in enumerate(items):
            if change is not None:
                running = change if running is None else running + change
            pct = None
            if i > 0 and prev_bal is not None and prev_bal != 0 and running is not None:
                pct = round(float(running - prev_bal) / abs(float(prev_bal)) * 100, 6)
            gap = None if i == 0 or day is None or prev_day is None else (day - prev_day).days
            out[(org, day)] = (change, g["n"], g["paid"], g["ref"], running, prev_bal if i else None, prev_day if i else None, gap, pct)
            prev_bal, prev_day = running, day
    return out


def _num(v):
    return None if v is None else Decimal(v).quantize(Decimal("1e-14"))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_fact_matches_brute_force(spark, rows):
    landing = [
        invoice(i + 1, org, status, amount, rate, prate, None if hours is None else DAY0 + dt.timedelta(hours=hours))
        for i, (org, status, amount, rate, prate, hours) in enumerate(rows)
    ]
    got = {(r[0], r[1]): tuple(r[2:]) for r in daily_balances(stage_invoices(invoices_frame(spark, landing))).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert _num(g[0]) == _num(w[0]) and g[1:4] == w[1:4]
        assert _num(g[4]) == _num(w[4]) and _num(g[5]) == _num(w[5]) and g[6] == w[6] and g[7] == w[7]
        assert (g[8] is None and w[8] is None) or abs(g[8] - w[8]) < 1e-6
