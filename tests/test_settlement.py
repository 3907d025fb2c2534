"""Settlement and double payments on small ledgers made up for the tests."""

from ledgerlens.operators.balances import daily_balances, invoice_ledger
from ledgerlens.operators.settlement import payment_allocation, suspected_double_payments
from ledgerlens.operators.staging import stage_invoices
from tests.helpers import invoice, invoices_frame
from tests.test_payments import payment, payments_frame, plain

DAY = "2024-01-0{}T00:00:00Z".format


def test_oldest_open_invoices_are_settled_first(spark):
    rows = [
        invoice(1, 7, "open", 10, 1, 1, DAY(2)), invoice(2, -7, "paid", 20, 1, 1, DAY(1)), invoice(3, 7, "open", 5, 1, 1, None),
        invoice(4, 7, "paid", 10, 1, 1, DAY(1)), invoice(5, 7, "refunded", 9, 1, 1, DAY(3)),
        invoice(6, None, "open", 4, 1, 1, DAY(1)), invoice(7, None, "paid", 1, 1, 1, DAY(1)), invoice(8, 8, "paid", 1, 1, 1, DAY(1)),
        invoice(9, 9, "paid", 3, 1, 1, DAY(1)),
    ]
    moved = payments_frame(
        spark, payment(1, 4, "payment", 22, "2024-01-01"), payment(2, 5, "payment", 15, "2024-01-01"),
        payment(3, 7, "payment", 3, None), payment(4, 9, "payment", 9, None),
    )
    want = {
        # 12 from invoice 4 and 15 from invoice 5 meet 20, 10 and 5 that are open
        (7, "usd", 4, 2, 12), (7, "usd", 5, 2, 8), (7, "usd", 5, 1, 7), (7, "usd", None, 1, 3), (7, "usd", None, 3, 5),
        (None, "usd", None, 6, 4), (None, "usd", 7, None, 2), (8, "usd", None, 8, 1), (9, "usd", 9, None, 6),
    }
    for repeated in (rows, rows + rows):
        assert plain(payment_allocation(moved, stage_invoices(invoices_frame(spark, repeated)))) == want


def test_payments_repeated_within_a_week(spark):
    staged = stage_invoices(invoices_frame(spark, [invoice(1, 7, "paid", 1, 1, 1, DAY(1)), invoice(2, -7, "open", 1, 1, 1, DAY(1)), invoice(3, 8, "paid", 1, 1, 1, DAY(1))]))
    rows = [
        payment(1, 1, "payment", 5, "2024-01-01"), payment(2, -2, "PAYMENT", 5, "2024-01-08"), payment(3, 1, "payment", 5, "2024-01-08"),
        payment(3, 1, "payment", 5, "2024-01-09"), payment(4, 1, "payment", 5, "2024-01-17"), payment(5, 3, "payment", 5, "2024-01-08"),
        payment(6, 1, "refund", 5, "2024-01-08"), payment(7, 1, "payment", 5, None), payment(8, 9, "payment", 5, "2024-01-08"),
    ]
    for repeated in (rows, rows + rows):
        got = {(r.payment_id, r.moved_at.day, r.earlier_payment_id) for r in suspected_double_payments(payments_frame(spark, *repeated), staged).collect()}
        assert got == {(2, 8, 1), (3, 8, 2), (3, 9, 2)}
