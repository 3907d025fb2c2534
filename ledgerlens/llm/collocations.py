"""Phrases whose words keep company more often than chance, per language.

Phrases are counted in counting quotient filters: the ids of their words are
packed into one number, which an invertible permutation spreads evenly.  Its
leading bits name a slot and only the rest is stored, so the filter is compact
and loses nothing.  Every task fills filters of its own; sorted as they are,
they are merged slot by slot across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.hashing import byte_table, mixed, unmixed, word_hashes
from ledgerlens.llm.scratch import written

#: Characters that end a piece of text; phrases never reach across them.
BREAKS = b".,;:!?\n\v\f\r"
WORDS_PER_PHRASE = 4
#: So many words at most are handed to all tasks at a time.
DICTIONARY = 1 << 22
#: Classes of two-word phrases that tell which longer ones can be frequent.
PAIR_CLASSES = 1 << 24
#: Bits in one of Spark's bitmaps.
BITMAP = 1 << 15
#: Phrases that a task counts before it passes its filters on, and those that one section of all filters holds.
SHARD, SECTION = 1 << 20, 1 << 17
#: Bytes of text that are taken apart at a time, unless one text is longer.
TEXT_BYTES = 1 << 22

_U = np.uint64
_HASH = _U(1 << 63)
FILTER = "section int, slots binary, rests binary, lows binary, counts binary, large binary"


def _by_language(batch: pd.DataFrame) -> Iterator[tuple[str, bytes]]:
    """The texts of each language joined to larger ones, with a break between them."""
    for language, texts in batch["text"].groupby(batch["lang"], sort=False):
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > TEXT_BYTES:
                yield language, "\n".join(held).encode().lower()
                held, size = [], 0
        if held:
            yield language, "\n".join(held).encode().lower()


def _one_after_the_other(steps: list):
    """One function for several steps, so that one Python worker does them all."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def _codes(language: str, hashes: np.ndarray) -> np.ndarray:
    """Numbers of words, different ones for each language; their highest bit is set."""
    return mixed(hashes + word_hashes(language.encode() + b"-", b"")[0]) | _HASH


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, data in _by_language(batch):
            hashes, begins, ends = word_hashes(data, b" \t" + BREAKS)
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            words = [data[a:b].decode() for a, b in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
            yield pd.DataFrame({"lang": language, "word": words, "n": n})


def _with_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        codes = [_codes(x, word_hashes(y.encode(), b"")[0])[0] for x, y in zip(batch["lang"], batch["word"], strict=True)]
        yield batch.assign(code=np.array(codes, np.uint64).view(np.int64))


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All words as codes, with a zero between pieces."""
    ending = byte_table(BREAKS)
    for batch in batches:
        for language, data in _by_language(batch):
            hashes, begins, _ = word_hashes(data, b" \t" + BREAKS)
            piece = np.searchsorted(np.flatnonzero(ending[np.frombuffer(data, np.uint8)]), begins)
            new = np.r_[False, piece[1:] != piece[:-1]][: len(piece)]
            words = np.zeros(len(hashes) + int(new.sum()), np.uint64)
            words[np.arange(len(hashes)) + np.cumsum(new)] = _codes(language, hashes)
            yield pd.DataFrame({"words": [words.tobytes()]})


def _joined_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"codes": [batch["code"].to_numpy(np.int64).tobytes()]})


def _known(vocabulary: DataFrame) -> np.ndarray:
    """The codes of a vocabulary in order.  They come as bytes, eight for a word, where a row for each would take a hundred or more."""
    found = vocabulary.select("code").mapInPandas(_joined_codes, "codes binary").collect()
    return np.sort(np.frombuffer(b"".join(bytes(row["codes"]) for row in found), np.uint64))


def _numbered(codes: np.ndarray, known: np.ndarray, first: int) -> np.ndarray:
    """Replace each code found in ``known`` (in order) by its place there, counted from ``first``."""
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, (at + first).astype(np.uint64), codes)


def _with_ids(known: np.ndarray, first: int):
    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": [_numbered(np.frombuffer(x, np.uint64), known, first).tobytes() for x in batch["words"]]})

    return replace


def _only_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        codes = (np.frombuffer(x, np.uint64) for x in batch["words"])
        yield pd.DataFrame({"words": [np.where(x < _HASH, x, _U(0)).astype(np.uint32).tobytes() for x in codes]})


def _identify(known: np.ndarray, first: int):
    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = batch.pop("code").to_numpy().view(np.uint64)
            yield batch.assign(id=_numbered(codes, known, first).astype(np.int64))

    return identify


def combined(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order of ``high``, with their counts summed."""
    order = np.lexsort((low, high)) if low.any() else np.argsort(high)
    high, low, n = high[order], low[order], n[order]
    first = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])][: len(high)])
    return high[first], low[first], np.add.reduceat(n, first) if len(first) else n


def packed(high: np.ndarray, low: np.ndarray, n: np.ndarray, section_bits: int) -> Iterator[tuple]:
    """Counting quotient filters of sorted distinct keys, one for each value of the first ``section_bits``."""
    sections = high >> _U(64 - section_bits) if section_bits else np.zeros(len(high), np.uint64)
    edges = np.r_[0, np.flatnonzero(sections[1:] != sections[:-1]) + 1, len(high)] if len(high) else [0]
    for a, b in zip(edges, edges[1:], strict=False):
        # About four keys for a slot; what the slot tells is left out of the rest.
        bits = max(1, int(b - a).bit_length() - 2)
        rest_bits = 64 - section_bits - bits
        slots = (high[a:b] >> _U(rest_bits)) & _U((1 << bits) - 1)
        rests = (high[a:b] & _U((1 << rest_bits) - 1)).view(np.uint8).reshape(-1, 8)[:, : -(-rest_bits // 8)]
        large = n[a:b] > 254
        yield (
            int(sections[a]), np.bincount(slots.astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes(), rests.tobytes(),
            low[a:b].tobytes() if low[a:b].any() else b"", np.where(large, 255, n[a:b]).astype(np.uint8).tobytes(), n[a:b][large].tobytes(),
        )


def unpacked(section: int, slots: bytes, rests: bytes, lows: bytes, counts: bytes, large: bytes, section_bits: int) -> tuple:
    """Keys and counts of a filter."""
    slots, n = np.frombuffer(slots, np.uint8), np.frombuffer(counts, np.uint8).astype(np.int64)
    rest_bits = 64 - section_bits - len(slots).bit_length() + 1
    high = np.zeros((len(n), 8), np.uint8)
    high[:, : -(-rest_bits // 8)] = np.frombuffer(rests, np.uint8).reshape(len(n), -1)
    high = high.view(np.uint64).ravel() | np.repeat(np.arange(len(slots), dtype=np.uint64), slots) << _U(rest_bits)
    if section_bits:
        high |= _U(section << 64 - section_bits)
    n[n == 255] = np.frombuffer(large, np.int64)
    return high, np.frombuffer(lows, np.uint64) if lows else np.zeros(len(n), np.uint64), n


def _windows(words: np.ndarray, frequent_pairs: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Packed ids of all runs of known words: of two, or of three and four if the frequent pairs are given."""
    words = words.astype(np.uint64)
    pairs = (words[:-1] << _U(32)) | words[1:]
    known = (words[:-1] > 0) & (words[1:] > 0)
    if frequent_pairs is None:
        yield pairs[known], np.zeros(int(known.sum()), np.uint64)
        return
    known &= frequent_pairs[(mixed(pairs) % _U(PAIR_CLASSES)).astype(np.int64)]
    three = np.flatnonzero(known[:-1] & known[1:])
    yield pairs[three], words[three + 2] << _U(32)
    four = three[:-1][three[1:] == three[:-1] + 1]
    yield pairs[four], pairs[four + 2]


def _classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"class": np.unique(mixed(batch["pair"].to_numpy().view(np.uint64)) % _U(PAIR_CLASSES)).astype(np.int64)})


def _class_bits(pairs: DataFrame) -> np.ndarray:
    """One bit for each class of pairs, set if it holds a frequent one.

    The executors fill the bits, so two megabytes come back however many pairs there are.
    """
    packed_pair = F.shiftleft(F.col("words")[0], 32).bitwiseOR(F.col("words")[1])
    # Spark's bitmaps count positions from one.
    place = pairs.select(packed_pair.alias("pair")).mapInPandas(_classes, "class long").select((F.col("class") + 1).alias("place"))
    blocks = place.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros((PAIR_CLASSES // BITMAP, BITMAP // 8), np.uint8)
    for row in blocks.collect():
        table[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _filters(section_bits: int, frequent_pairs: np.ndarray | None):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        frequent = None if frequent_pairs is None else np.unpackbits(frequent_pairs, bitorder="little").view(bool)

        def passed_on():
            keys = combined(*map(np.concatenate, zip(*held, strict=True)))
            return pd.DataFrame(list(packed(*keys, section_bits)), columns=FILTER.replace(" int", "").replace(" binary", "").split(", "))

        for batch in batches:
            for data in batch["words"]:
                for high, low in _windows(np.frombuffer(data, np.uint32), frequent):
                    keys = combined(mixed(high ^ mixed(low)), low, np.ones(len(high), np.int64))
                    held.append(keys)
                    size += len(keys[0])
                if size > SHARD:
                    yield passed_on()
                    held, size = [], 0
        if size:
            yield passed_on()

    return count


def _merge(section_bits: int, least: int):
    def frequent(section: list) -> pd.DataFrame:
        high, low, n = combined(*map(np.concatenate, zip(*section, strict=True)))
        high, low, n = high[n >= least], low[n >= least], n[n >= least]
        ids = np.stack([(x >> _U(shift)) & _U(0xFFFFFFFF) for x in (unmixed(high) ^ mixed(low), low) for shift in (32, 0)], axis=1)
        phrases = pd.Series([[x for x in row if x] for row in ids.astype(np.int64).tolist()], dtype=object)
        return pd.DataFrame({"words": phrases, "a": n})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.section != current and held:
                    yield frequent(held)
                    held = []
                current = row.section
                held.append(unpacked(*row, section_bits))
                if sum(len(x[0]) for x in held[1:]) > 4 * SECTION:
                    held = [combined(*map(np.concatenate, zip(*held, strict=True)))]
        if held:
            yield frequent(held)

    return merge


def _phrases(words: DataFrame, total: int, least: int, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases that occur ``least`` times or more, as arrays of word ids, and their counts."""
    bits = max(0, (total // SECTION).bit_length())
    filters = words.mapInPandas(_filters(bits, frequent_pairs), FILTER)
    return filters.repartition("section").sortWithinPartitions("section").mapInPandas(_merge(bits, least), "words array<long>, a long")


def _encoded(documents: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents as runs of word ids (0 for rare words and between pieces), and the vocabulary with these ids."""
    size = vocabulary.count()
    parts = -(-size // DICTIONARY) or 1
    words, steps, named, first = documents, [_coded], [], 1
    for i in range(parts):
        # Codes are spread evenly, so that their ranges hold about equally many words.
        here = vocabulary.where(F.col("code").between(-(1 << 63) + (i << 63) // parts, -(1 << 63) + ((i + 1) << 63) // parts - 1))
        known = _known(here)
        if len(known):
            steps.append(_with_ids(known, first))
            if i < parts - 1:
                words, steps = written(words.mapInPandas(_one_after_the_other(steps), "words binary"), "partly-encoded"), []
            # Written at once, so that no more than one part of the dictionary is held.
            named.append(written(here.mapInPandas(_identify(known, first), "lang string, word string, n long, id long"), "vocabulary"))
        first += len(known)
    words = written(words.mapInPandas(_one_after_the_other([*steps, _only_ids]), "words binary"), "encoded-words")
    union = named[0] if named else vocabulary.withColumnRenamed("code", "id")
    for other in named[1:]:
        union = union.unionByName(other)
    return words, union


def _scored(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each phrase of several words at its weakest cut."""
    counts = phrases.unionByName(vocabulary.select(F.array("id").alias("words"), F.col("n").alias("a")))
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("tail"))
    cuts = cuts.join(counts.select(F.col("words").alias("head"), F.col("a").alias("l")), "head")
    cuts = cuts.join(counts.select(F.col("words").alias("tail"), F.col("a").alias("r")), "tail")
    score = F.expr("(CAST(a AS decimal(20, 0)) * 2000000BD) div (CAST(l AS decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words").agg(F.first("a").alias("a"), weakest).select("words", "a", "cut.l", "cut.r", "cut.score")


def _not_covered(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that mostly occur inside one longer phrase."""
    size = F.size("words")
    inner = scored.where(size > 2).select("words", F.col("a").alias("longer"), F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
    inner = inner.select("words", "longer", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("at"))
    inner = inner.select(F.slice("words", F.col("at"), F.col("n")).alias("words"), "longer").groupBy("words").agg(F.max("longer").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= percent * F.col("a"), F.lit(False))
    return scored.join(inner, "words", "left").where(~covered).drop("longer")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The phrases of two to four words in each language that hold together best.

    Words are runs without spaces and tabs, A-Z in lower case; phrases stay
    within pieces of text between ``.,;:!?`` and line ends.  A phrase must occur
    ``least`` times.  Cut in two, it scores two million times its count over the
    sum of its parts' counts, and its weakest cut decides.  Phrases with
    ``covered_percent`` of their occurrences inside a longer one are left out.

    Returns for each language (null: ``und``) its first ``top`` phrases by score,
    count ``a`` and text: ``lang, rank, phrase, a, l, r, n, score``, where ``l``
    and ``r`` count the parts and ``n`` all words of the language.  Null and
    wordless texts add nothing; repeated rows count as often as they occur.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = documents.where("text IS NOT NULL").select(language, "text")
    counted = texts.mapInPandas(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = written(counted, "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = written(counted.where(F.col("n") >= least).mapInPandas(_with_codes, "lang string, word string, n long, code long"), "frequent-words")
    words, vocabulary = _encoded(texts, frequent)

    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = written(_phrases(words, total, least), "frequent-pairs")
    phrases = written(pairs.unionByName(_phrases(words, total, least, _class_bits(pairs))), "frequent-phrases")

    best = _not_covered(written(_scored(phrases, vocabulary), "scored-phrases"), covered_percent)
    best = best.join(vocabulary.select("lang", F.col("id").alias("first")), F.col("words")[0] == F.col("first")).drop("first")
    order = [F.desc("score"), F.desc("a")]
    best = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelled = best.select("words", F.posexplode("words").alias("at", "id")).join(vocabulary.select("id", "word"), "id")
    spelled = spelled.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    best = best.join(spelled, "words").withColumn("phrase", F.array_join(F.col("spelled.word"), " "))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
