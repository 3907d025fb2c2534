"""Documents with nearly equal sets of word shingles, found with an index that skips.

Every set is listed under the rarest of its shingles, enough of them that two
sets which may link share a list.  A list is divided into blocks by set size,
and the position of a shingle in its set tells which blocks can be skipped
(after Wang et al., "Leveraging Set Relations in Exact Set Similarity Join",
VLDB 2017).  In a long block one set answers first: the others are compared with
it.  What they have in common with each other follows from how they differ from
that set, so similar sets are compared through their few differences alone.
The few sets of a short block are paired directly, unless their parities (a bit
for each class of shingles, set where their number is odd) differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.hashing import mixed, run_hashes, word_hashes
from ledgerlens.llm.scratch import row_key, settled, written

SHINGLE = 3
PERCENT = 90
#: So many of the most frequent shingles are known by their counts; all others count as equally rare.
FREQUENT = 1 << 17
#: Blocks of up to so many sets are short.
SHORT = 16
#: Bytes of sets that one task compares at a time.
PART_BYTES = 1 << 25


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Hashes of the distinct runs of ``shingle`` words, in order; shorter texts are one run."""
    words, _, _ = word_hashes((text or "").encode().lower())
    return np.unique(run_hashes(words, min(len(words), shingle))) if len(words) else words


def _frequent(shingle: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(x, shingle) for x in batch["text"]]
            tokens, n = np.unique(np.concatenate(sets), return_counts=True)
            # Those that are rare in all batches need no place among the frequent ones.
            often = n > 3
            yield pd.DataFrame({"token": tokens[often].view(np.int64), "n": n[often]})

    return count


def frequent_shingles(documents: DataFrame, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, by hash, and their counts; at most ``FREQUENT``.

    They only decide the order of lists, so that common shingles come last.
    Any order gives the same links.
    """
    counts = documents.select("text").mapInPandas(_frequent(shingle), "token long, n long")
    rows = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy(np.int64)[order]


def _size_blocks(percent: int) -> np.ndarray:
    """Least set size of each block; sets that link lie in the same block or in neighbours."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def list_keys(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The list blocks under which a set is found: at least one is shared by any two that link."""
    n = len(tokens)
    prefix = n + percent * n // -100 + 1
    known, counts = frequent
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        common = known[at] == tokens
        last = np.flatnonzero(common)
        tokens = np.concatenate([tokens[~common], tokens[last[np.argsort(counts[at[last]], kind="stable")]]])
    first = tokens[:prefix]
    blocks = _size_blocks(percent)
    home = int(np.searchsorted(blocks, n, side="right")) - 1
    # With the first common shingle at a position, no more than the rest can be shared.
    partner = (100 + percent) * (n - np.arange(len(first))) // percent - n
    above = first[partner >= blocks[home + 1]]
    return mixed(np.concatenate([first + np.uint64(home), above + np.uint64(home + 1)]))


def parities(tokens: np.ndarray) -> np.ndarray:
    """Whether each class of hashes holds an odd number of ``tokens``; there is a class for one or two of them.

    Sets differ in at least as many shingles as their parities differ in places.
    """
    classes = 1 << max(6, (len(tokens) // 2).bit_length())
    return np.bincount((tokens & np.uint64(classes - 1)).astype(np.int64), minlength=classes).astype(np.uint8) & 1


def _parities_differ(a: bytes, b: bytes) -> int:
    a, b = (np.frombuffer(x, np.uint8) for x in sorted((a, b), key=len))
    while len(b) > len(a):
        # With half as many classes, two become one.
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _may_link(percent: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            most = (100 - percent) * (batch["n"] + batch["head_n"]) // (100 + percent)
            apart = [_parities_differ(a, b) for a, b in zip(batch["parities"], batch["head_parities"], strict=True)]
            yield batch.loc[np.array(apart, np.int64) <= most, ["head", "id"]]

    return check


def _sets(shingle: int, percent: int, frequent):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(x, shingle) for x in batch.pop("text")]
            with np.errstate(over="ignore"):
                ids = np.array([np.sum(mixed(x)) + np.uint64(len(x)) for x in sets], np.uint64)
            lists = [list_keys(x, frequent, percent).view(np.int64) if len(x) else [] for x in sets]
            yield batch.assign(id=ids.view(np.int64), n_shingles=[len(x) for x in sets], lists=lists, parities=[np.packbits(parities(x), bitorder="little").tobytes() for x in sets])

    return listed


def _members(shingle: int):
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(tokens=[shingle_set(x, shingle).tobytes() for x in batch.pop("text")])

    return members


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Pieces of sorted rows with equal ``keys``; a group that spans batches comes in several pieces."""
    for batch in batches:
        if len(batch):
            values = batch[keys].to_numpy()
            edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:], strict=False):
                yield tuple(values[a].tolist()), batch.iloc[a:b]


def _links(shared, union, percent: int):
    return 100 * shared >= percent * union


def _differences(percent: int):
    """Compare each set with the one that answers first in its group; that one heads the group."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, head = None, None
        for new, rows in _groups(batches, ["head", "part"]):
            found = []
            for id_, data in zip(rows["id"], rows["tokens"], strict=True):
                tokens = np.frombuffer(data, np.uint64)
                if new != key:
                    key, head = new, tokens
                    continue
                apart = np.setxor1d(tokens, head, assume_unique=True)
                shared = (len(tokens) + len(head) - len(apart)) // 2
                found.append((new[0], id_, len(tokens), bool(_links(shared, shared + len(apart), percent)), apart.tobytes()))
            yield pd.DataFrame(found, columns=["head", "id", "n", "linked", "apart"])

    return compare


class _Compared:
    """Sets of one group, held as differences from its head and ordered by how many these are."""

    def __init__(self, pieces: list[pd.DataFrame]):
        rows = pd.concat(pieces)
        rows = rows.assign(size=rows["apart"].map(len) // 8).sort_values(["size", "id"])
        self.id, self.n, self.size = (rows[x].to_numpy(np.int64) for x in ("id", "n", "size"))
        self.apart = np.frombuffer(b"".join(rows["apart"]), np.uint64)
        self.ends = np.r_[0, np.cumsum(self.size)]
        # Sets that link to the head are connected already.
        self.label = np.where(rows["linked"], -1, np.arange(len(rows)))

    def links(self, id_: int, n: int, apart: np.ndarray, percent: int) -> list[int]:
        """Sets that link to the given one, one of each part that isn't connected yet."""
        # Two linked sets differ in so many shingles at most, and so do their differences from the head.
        most = (100 - percent) * (n + n * 100 // percent) // (100 + percent)
        low, high = np.searchsorted(self.size, [len(apart) - most, len(apart) + most + 1])
        here = slice(low, high)
        values = self.apart[self.ends[low] : self.ends[high]]
        at = np.searchsorted(apart, values)
        same = np.r_[0, np.cumsum(apart[np.minimum(at, len(apart) - 1)] == values)]
        begins = self.ends[low : high + 1] - self.ends[low]
        differing = self.size[here] + len(apart) - 2 * (same[begins[1:]] - same[begins[:-1]])
        shared = (self.n[here] + n - differing) // 2
        near = np.flatnonzero(_links(shared, shared + differing, percent)) + low
        labels, one = np.unique(self.label[near], return_index=True)
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]
        found = self.id[near[one]]
        return found[found != id_].tolist() if len(labels) > 1 or id_ not in self.id[near] else []


def _remaining(percent: int):
    """Links between sets of a group of which at least one isn't linked to the head."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, pieces, group = None, [], None
        for new, rows in _groups(batches, ["head", "part"]):
            if new != key:
                key, pieces, group = new, [], None
            asking = rows["asks"].to_numpy(bool)
            if not asking.all():
                pieces.append(rows[~asking])
            if not pieces:
                continue  # nothing to compare with fell into this part
            found = []
            for id_, n, apart in rows.loc[asking, ["id", "n", "apart"]].itertuples(index=False):
                group = group or _Compared(pieces)
                found += [(id_, x) for x in group.links(id_, n, np.frombuffer(apart, np.uint64), percent)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _in_parts(df: DataFrame, keys: list[str], role: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, role)


def _pairs(distinct: DataFrame, percent: int) -> DataFrame:
    """Pairs ``head, id`` to compare: in short blocks all that may link, in long ones each set with the block's head."""
    lists = written(distinct.select("id", F.explode("lists").alias("list")), "set-lists")
    heads = lists.groupBy("list").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = written(lists.join(heads, "list"), "shared-lists")
    short = shared.where(F.col("n") <= SHORT).select("list", "id")
    paired = short.withColumnRenamed("id", "head").join(short, "list").where("head < id").select("head", "id").distinct()
    traits = distinct.select("id", F.col("n_shingles").alias("n"), "parities")
    one = traits.select(F.col("id").alias("head"), F.col("n").alias("head_n"), F.col("parities").alias("head_parities"))
    paired = paired.join(traits, "id").join(one, "head")
    paired = paired.where(100 * F.least("n", "head_n") >= percent * F.greatest("n", "head_n"))
    paired = paired.mapInPandas(_may_link(percent), "head long, id long")
    return paired.unionByName(shared.where((F.col("n") > SHORT) & (F.col("head") != F.col("id"))).select("head", "id")).distinct()


def set_links(documents: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` between ids of ``sets`` that connect all sets which link, directly or through others."""
    distinct = sets.where("n_shingles > 0").dropDuplicates(["id"])
    pairs = written(_pairs(distinct, percent), "set-pairs")

    wanted = pairs.select(F.explode(F.array("head", "id")).alias("id")).distinct().join(distinct.select("id", "key"), "id")
    texts = documents.select(row_key().alias("key"), "text").join(wanted.hint("merge"), "key")
    tokens = texts.mapInPandas(_members(shingle), "key long, id long, tokens binary").dropDuplicates(["id"])
    tokens = written(tokens.select("id", "tokens", F.length("tokens").alias("bytes")), "set-tokens")

    # A head goes to every part of its group and comes first there.
    members = pairs.join(tokens, "id")
    parts = members.groupBy("head").agg((F.sum("bytes") / PART_BYTES + 1).cast("int").alias("parts"))
    firsts = parts.withColumnRenamed("head", "id").join(tokens, "id")
    firsts = firsts.select(F.col("id").alias("head"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "tokens", F.lit(0).alias("role"))
    members = members.join(parts, "head").select("head", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "tokens", F.lit(1).alias("role"))
    compared = _in_parts(firsts.unionByName(members), ["head", "part"], "role").select("head", "part", "id", "tokens")
    compared = written(compared.mapInPandas(_differences(percent), "head long, id long, n long, linked boolean, apart binary"), "set-differences")

    open_groups = compared.groupBy("head").agg(
        (F.sum(F.length("apart")) / PART_BYTES + 1).cast("int").alias("parts"), F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("unlinked"),
    )
    rows = compared.join(open_groups.where("unlinked > 0 AND n > 1").select("head", "parts"), "head")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    held = rows.select("head", own.alias("part"), "id", "n", "linked", "apart", F.lit(False).alias("asks"))
    asking = rows.where("NOT linked").select(
        "head", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "n", "linked", "apart", F.lit(True).alias("asks")
    )
    further = _in_parts(held.unionByName(asking), ["head", "part"], "asks").mapInPandas(_remaining(percent), "a long, b long")
    return compared.where("linked").select(F.col("head").alias("a"), F.col("id").alias("b")).unionByName(further)


def similar_sets(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    A set holds the distinct runs of ``shingle`` words, A-Z in lower case; words
    are runs without ASCII white space.  A text with fewer words is one run.
    Null and wordless texts have no set and link with nothing.  Documents with
    equal sets link; repeated rows share a group.

    Returns for every row ``doc_id, n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links reach, itself included.  Null ids count only
    where a group has no other.
    """
    frequent = frequent_shingles(documents, shingle)
    rows = documents.select("doc_id", row_key().alias("key"), "text")
    sets = rows.mapInPandas(_sets(shingle, percent, frequent), "doc_id long, key long, id long, n_shingles long, lists array<long>, parities binary")
    sets = written(sets, "shingle-sets")
    links = settled(lambda: connected_components(set_links(documents, sets, shingle, percent)), "set-components")
    ids = sets.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("least"))
    ids = ids.join(links.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    named = written(ids.join(least, "component").select("id", "component_id"), "set-groups")
    empty = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return sets.where("n_shingles > 0").join(named, "id").select("doc_id", "n_shingles", "component_id").unionByName(empty)
