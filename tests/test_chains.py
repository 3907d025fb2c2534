"""Parent chains against a brute-force walk, on made-up chains with breaks and cycles."""

import os

from ledgerlens.operators.chains import _initial_state, invoice_root_chain
from ledgerlens.operators.snapshot import invoice_current_snapshot
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.sources import read_landing


def brute_force(parents: dict):
    out = {}
    for start in parents:
        seen, order, node = {}, [], start
        while True:
            if node in seen:
                cycle = order[seen[node]:]
                out[start] = (min(cycle), seen[node], False, True)
                break
            seen[node] = len(order)
            order.append(node)
            parent = parents[node]
            if parent is None:
                out[start] = (node, len(order) - 1, False, False)
                break
            if parent not in parents:
                out[start] = (node, len(order) - 1, True, False)
                break
            node = parent
    return out


# Made-up parent links: a long chain, a broken link, a self loop, a cycle with a tail.
PARENTS = {
    1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9, 11: 10,
    20: 999, 21: 20, 22: 21,
    30: 30, 31: 30,
    40: 41, 41: 42, 42: 40, 43: 42, 44: 43, 45: 44,
    50: None,
}


def test_chains_match_brute_force(spark):
    df = spark.createDataFrame(list(PARENTS.items()), "invoice_id long, parent_invoice_id long")
    got = {r["invoice_id"]: (r["root_id"], r["depth"], r["broken"], r["in_cycle"]) for r in invoice_root_chain(df).collect()}
    assert got == brute_force(PARENTS)


def test_chains_on_odd_data(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    snap = invoice_current_snapshot(stage_invoices(read_landing(spark, data, "invoices")))
    parents = {r[0]: r[1] for r in snap.select("invoice_id", "parent_invoice_id").collect()}
    got = {r["invoice_id"]: (r["root_id"], r["depth"], r["broken"], r["in_cycle"]) for r in invoice_root_chain(snap).collect()}
    assert got == brute_force(parents)


def test_invoices_without_a_parent_stay_out_of_the_join(spark):
    """They are most invoices, and a join would send all of their nulls to one task."""
    df = spark.createDataFrame(list(PARENTS.items()), "invoice_id long, parent_invoice_id long")
    plan = _initial_state(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(parent_invoice_id" in plan.split("Join LeftOuter")[1]
