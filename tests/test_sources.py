"""Caller SQL reads and strict CSV seed loading."""

import os
import tempfile

import pytest

from ledgerlens.sources import MonitoringError, load_seed, read_query
from ledgerlens.sources.store import TableStore

HEADER_INV = (
    "invoice_id,parent_invoice_id,transaction_id,organization_id,type,status,currency,payment_currency,"
    "payment_method,amount,payment_amount,fx_rate,fx_rate_payment,created_at"
)
HEADER_ORG = "organization_id,first_payment_date,last_payment_date,legal_entity_country_code,count_total_contracts_active,created_date"


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_read_query_returns_lower_case_columns_and_binds_parameters(spark):
    spark.createDataFrame([(1, "PAID"), (2, "open"), (3, None)], "id long, status string").createOrReplaceTempView("q_invoices")
    out = read_query(spark, "SELECT lower(status) AS STATUS, count(*) AS N FROM q_invoices WHERE id > :low GROUP BY 1", {"low": 1})
    assert out.columns == ["status", "n"]
    assert sorted(out.collect(), key=str) == sorted([("open", 1), (None, 1)], key=str)


def test_read_query_wraps_errors(spark):
    with pytest.raises(MonitoringError) as err:
        read_query(spark, "SELECT * FROM table_that_does_not_exist")
    assert str(err.value).startswith("Error running monitoring: ")
    assert "table_that_does_not_exist" in str(err.value)


def test_seed_rows_are_kept_exactly(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    # made-up seed rows: untrimmed and non-ASCII text, a repeated row, an empty field
    inv = _write(folder, "invoices", [
        HEADER_INV,
        '1,,10,-5, Fee,paid ,usd,USD,"wire, intl",12.5000,12.5000,1.0000000000,1.0000000000,2024-03-31T01:30:00.000000+02:00',
        '1,,10,-5, Fee,paid ,usd,USD,"wire, intl",12.5000,12.5000,1.0000000000,1.0000000000,2024-03-31T01:30:00.000000+02:00',
        "2,1,,7,Crédit,Refunded,eur,,,3.0000,,1.1000000000,,2024-01-01T00:00:00.000000Z",
    ])
    org = _write(folder, "organizations", [HEADER_ORG, "7,2024-01-01,2024-02-01,-3,4,2020-01-01T00:00:00.000000Z"])
    loaded = load_seed(spark, inv, org)
    rows = loaded["invoices"].collect()
    assert len(rows) == 3
    assert rows[0]["status"] == "paid " and rows[0]["type"] == " Fee" and rows[0]["payment_method"] == "wire, intl"
    assert rows[2]["type"] == "Crédit" and rows[2]["transaction_id"] is None
    assert rows[0]["created_at"].isoformat().startswith("2024-03-30T23:30")
    assert loaded["organizations"].count() == 1


def test_malformed_seed_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    # made-up seed with an amount that is not a number
    inv = _write(folder, "invoices", [
        HEADER_INV,
        "1,,10,5,fee,paid,usd,usd,card,not-a-number,1.0000,1.0000000000,1.0000000000,2024-01-01T00:00:00.000000Z",
    ])
    org = _write(folder, "organizations", [HEADER_ORG])
    with pytest.raises(Exception):
        load_seed(spark, inv, org)["invoices"].collect()


def test_seed_row_with_wrong_field_count_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    # made-up seed with a row missing its last two fields
    inv = _write(folder, "invoices", [HEADER_INV, "1,,10,5,fee,paid,usd,usd,card,1.0000,1.0000,1.0000000000"])
    org = _write(folder, "organizations", [HEADER_ORG])
    with pytest.raises(Exception):
        load_seed(spark, inv, org)["invoices"].collect()


def test_a_stored_query_reports_errors_in_its_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="queries-"))
    assert read_query(spark, "SELECT 1 AS ONE", store=store).collect() == [(1,)]
    with pytest.raises(MonitoringError, match="^Error running monitoring: "):
        read_query(spark, "SELECT raise_error('broken row ' || id) AS x FROM range(3)", store=store)
