"""The stream of missing payments on small files made up for the test, stopped and resumed."""

import tempfile

from ledgerlens.sources.store import TableStore
from ledgerlens.streaming import missing_payments as job
from tests.helpers import invoice, invoices_frame, ts
from tests.test_payments import payment, payments_frame


def test_alerts_change_as_rows_arrive(spark, monkeypatch):
    monkeypatch.setattr(job, "COMPACT_EVERY", 2)
    invoices, payments = tempfile.mkdtemp(prefix="invoices-"), tempfile.mkdtemp(prefix="payments-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="missing-store-"))

    def arrive(invoice_rows, payment_rows):
        invoices_frame(spark, invoice_rows).coalesce(1).write.mode("append").parquet(invoices)
        payments_frame(spark, *payment_rows).coalesce(1).write.mode("append").parquet(payments)

    def alerts(now=None):
        table = job.maintain_missing_payments(spark, invoices, payments, store, max_files_per_trigger=1)
        rows = job.missing_payments(store, table, now).collect()
        found = {r["invoice_id"]: r["money_at"] and r["money_at"].day for r in rows}
        assert len(found) == len(rows)
        return found

    noon = "2024-01-01T12:00:00Z"
    paid = [invoice(i, 1, status, 1, 1, 1, noon) for i, status in ((1, "PAID"), (-2, "paid"), (3, "paid"), (4, "open"), (5, " paid"), (7, "paid"))]
    arrive(paid + [invoice(6, 1, "paid", 1, 1, 1, None)], [payment(1, 2, "Payment", 1, "2024-01-08"), payment(2, 1, "refund", 1, "2024-01-01")])
    assert alerts() == {1: None, 3: None, 7: None}, "money after exactly a week is in time"
    assert alerts(ts("2024-01-08T12:00:00Z")) == {}
    assert alerts(ts("2024-01-08T12:00:01Z")) == {1: None, 3: None, 7: None}
    # late money ends one alert and dates another; an earlier paid row starts one; the rest repeats
    arrive(paid + [invoice(2, 1, "paid", 1, 1, 1, "2023-12-31T12:00:00Z")], [payment(3, -1, "payment", 1, "2023-06-01"), payment(4, 3, "payment", 1, "2024-01-09"), payment(5, 7, "payment", 1, None)])
    for _ in range(2):
        assert alerts() == {2: 8, 3: 9, 7: None}
    arrive([invoice(4, 1, "paid", 1, 1, 1, noon)], [payment(6, 3, "payment", 1, "2024-01-02")])
    assert alerts() == {2: 8, 4: None, 7: None}
