"""Quality rules for documents, judged together with the host that a document comes from."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written

SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Counts over one text; words are runs without ASCII white space, null has none.

    Words, their characters, symbols, lines equal to an earlier line, and words
    in five-word windows that occur more than once in the text.
    """
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 5 - max(i, end)
                end = i + 5
    chars = len(b"".join(words).decode())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in MEASURES.split(", ")]
    for batch in batches:
        found = pd.DataFrame([measure(x) for x in batch.pop("text")], columns=names, index=batch.index)
        yield pd.concat([batch, found], axis=1)


def judge(documents: DataFrame, host: Column | None = None, max_failure_rate: float = 0.5) -> DataFrame:
    """Apply the rules to every document, then to every host.

    A document fails with fewer than 10 words, or when more than a fifth of its
    words lie in repeated five-word windows.  The failure rate of a host is
    shrunk towards the overall rate by a beta prior fitted to all hosts, so a
    host with few documents needs strong evidence.  Documents of a host whose
    shrunk rate exceeds ``max_failure_rate`` go as well.

    ``host`` defaults to the column ``source``.  Documents without a host are
    judged on their own.  Null texts have no words and fail.  Returns one row
    for every input row: ``doc_id``, the counts, ``base_failed``, ``host_rate``
    (null without a host) and ``kept``.
    """
    host = F.col("source") if host is None else host
    rows = documents.select("doc_id", host.cast("string").alias("host"), "text")
    rows = rows.mapInPandas(_measured, f"doc_id long, host string, {MEASURES}")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = written(rows.withColumn("base_failed", failed), "quality")
    hosts = (
        rows.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failures"))
    )
    alpha, beta = _beta_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("n") + alpha + beta)
    return (
        rows.join(hosts.select("host", rate.alias("host_rate")), "host", "left")
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_failure_rate))
        .drop("host")
    )


def _beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta distribution of the hosts' failure rates by the method of moments.

    The spread that counting alone causes is taken off the observed variance.
    """
    rate = F.col("failures") / F.col("n")
    found = hosts.agg(
        F.count("*").alias("hosts"), F.sum("failures").alias("failures"), F.sum("n").alias("n"),
        F.avg(rate).alias("centre"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise"),
    ).first()
    if not found["hosts"]:
        return 1.0, 1.0
    mean = (found["failures"] + 1) / (found["n"] + 2)
    variance = max(found["spread"] - mean * (1 - mean) * found["noise"], 1e-4)
    weight = min(max(mean * (1 - mean) / variance - 1, 2.0), 1000.0)
    return mean * weight, (1 - mean) * weight
