"""Parent chains of invoices: root, depth, broken links and cycles.

Chains are resolved by pointer jumping: every invoice keeps a pointer that
is replaced, each round, by its target's pointer, so after ``k`` rounds it
points ``2**k`` links ahead and a chain of any length resolves in
logarithmically many rounds.  Each round is one join on the pointer (a key
with one row on the target side, so a parent with very many children is a
skewed probe side that adaptive execution splits) and one reliable
``checkpoint()`` that cuts the lineage; a lost executor costs at most one
round.  Only the invoices still unresolved take part in a round.

An invoice whose chain never reaches a root leads into a cycle.  Those
invoices (normally very few) are handled in a second phase: members of a
cycle are the image of ``f**N`` for ``N`` at least the number of such
invoices, the cycle's smallest id is found by doubling a running minimum,
and the invoices leading into a cycle are resolved by a second jump with
the cycle members as roots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

STATE = ["node", "hop", "dist", "root", "depth", "broken", "done"]


def _jump(state: DataFrame) -> DataFrame:
    """Advance unresolved pointers until no further invoice resolves.

    Resolved invoices never change again, so they are kept as append-only
    checkpointed pieces; each round checkpoints only the (shrinking)
    unresolved set.  The round's join pairs the unresolved set with every
    invoice as a target; when the unresolved set is measured small, adaptive
    execution broadcasts it instead of shuffling the targets.
    """
    done_pieces = [state.where(F.col("done"))]
    active = state.where(~F.col("done")).checkpoint()
    previous = None
    while True:
        active_count = active.count()
        if active_count == 0 or active_count == previous:
            break
        previous = active_count
        everything = done_pieces[0]
        for piece in done_pieces[1:]:
            everything = everything.unionByName(piece)
        everything = everything.unionByName(active)
        target = everything.select(
            F.col("node").alias("t_node"),
            F.col("hop").alias("t_hop"),
            F.col("dist").alias("t_dist"),
            F.col("root").alias("t_root"),
            F.col("depth").alias("t_depth"),
            F.col("broken").alias("t_broken"),
            F.col("done").alias("t_done"),
        )
        stepped = active.join(target, active["hop"] == target["t_node"], "inner").select(
            "node",
            F.when(F.col("t_done"), F.lit(None)).otherwise(F.col("t_hop")).alias("hop"),
            F.when(F.col("t_done"), F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root"),
            F.when(F.col("t_done"), F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(F.col("t_done"), F.col("t_broken")).alias("broken"),
            F.col("t_done").alias("done"),
        ).checkpoint()
        done_pieces.append(stepped.where(F.col("done")))
        active = stepped.where(~F.col("done"))
    out = active
    for piece in done_pieces:
        out = out.unionByName(piece)
    return out


def _initial_state(snapshot: DataFrame) -> DataFrame:
    """Every invoice with a pointer to its parent; those without one don't join, as all nulls would meet in one task."""
    nodes = snapshot.select(F.col("invoice_id").alias("node"), F.col("parent_invoice_id").alias("parent"))
    known = nodes.select(F.col("node").alias("known"))
    children = nodes.where("parent IS NOT NULL")
    linked = children.join(known, children["parent"] == known["known"], "left")
    linked = linked.unionByName(nodes.where("parent IS NULL").withColumn("known", F.lit(None).cast("long")))
    has_edge = F.col("known").isNotNull()
    return linked.select(
        "node",
        F.when(has_edge, F.col("parent")).alias("hop"),
        F.when(has_edge, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.when(~has_edge, F.col("node")).alias("root"),
        F.when(~has_edge, F.lit(0)).cast("long").alias("depth"),
        F.when(~has_edge, F.col("parent").isNotNull()).alias("broken"),
        (~has_edge).alias("done"),
    )


def _cycle_members(cyclic: DataFrame, size: int) -> DataFrame:
    """Members of cycles among ``cyclic`` (node, next) rows, with each cycle's smallest id."""
    power = cyclic.select("node", F.col("next").alias("far"))
    steps = 1
    while steps < size + 1:
        other = power.select(F.col("node").alias("o_node"), F.col("far").alias("o_far"))
        power = power.join(other, power["far"] == other["o_node"]).select("node", F.col("o_far").alias("far")).checkpoint()
        steps *= 2
    members = power.select(F.col("far").alias("node")).distinct()
    ring = cyclic.join(members, "node").select("node", "next", F.col("node").alias("least"))
    span = 1
    while span < size + 1:
        other = ring.select(F.col("node").alias("o_node"), F.col("next").alias("o_next"), F.col("least").alias("o_least"))
        ring = ring.join(other, ring["next"] == other["o_node"]).select(
            "node", F.col("o_next").alias("next"), F.least("least", "o_least").alias("least")
        ).checkpoint()
        span *= 2
    return ring.select("node", "least")


def invoice_root_chain(snapshot: DataFrame) -> DataFrame:
    """For each invoice of a one-row-per-invoice snapshot: root, depth, broken and in_cycle.

    ``root_id`` is the last invoice reached whose parent is null or missing
    from the snapshot, ``depth`` the links followed to reach it and
    ``broken`` whether the chain ended at a missing parent.  When the chain
    revisits an invoice, ``in_cycle`` is true, ``root_id`` is the smallest id
    of the cycle and ``depth`` the links followed to first reach the cycle.
    """
    ensure_checkpoint_dir(snapshot.sparkSession)
    snap = snapshot.select("invoice_id", "parent_invoice_id").where(F.col("invoice_id").isNotNull()).checkpoint()
    state = _jump(_initial_state(snap).checkpoint())
    resolved = state.where("done").select(
        F.col("node").alias("invoice_id"), F.col("root").alias("root_id"), "depth", "broken", F.lit(False).alias("in_cycle")
    )
    cyclic_nodes = state.where(~F.col("done")).select("node")
    size = cyclic_nodes.count()
    if size == 0:
        return resolved
    cyclic = cyclic_nodes.join(snap, cyclic_nodes["node"] == snap["invoice_id"]).select(
        "node", F.col("parent_invoice_id").alias("next")
    )
    members = _cycle_members(cyclic, size)
    tail = cyclic.join(members, "node", "left").select(
        "node",
        F.when(F.col("least").isNull(), F.col("next")).alias("hop"),
        F.when(F.col("least").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.col("least").alias("root"),
        F.when(F.col("least").isNotNull(), F.lit(0)).cast("long").alias("depth"),
        F.when(F.col("least").isNotNull(), F.lit(False)).alias("broken"),
        F.col("least").isNotNull().alias("done"),
    )
    looped = _jump(tail.checkpoint()).select(
        F.col("node").alias("invoice_id"), F.col("root").alias("root_id"), "depth", F.lit(False).alias("broken"),
        F.lit(True).alias("in_cycle"),
    )
    return resolved.unionByName(looped)
