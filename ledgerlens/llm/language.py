"""Language identification by averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import row_key, unpacked

#: Runs of 1 to this many characters are the subwords; each is hashed to one of so many rows.
LONGEST = 4
ROWS = 1 << 16
DIMENSIONS = 16
UNKNOWN = "und"
PER_LANGUAGE = 400

_letter = regex.compile(r"\p{L}").search


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of ``texts`` as embedding rows (characters x lengths), and where each text ends.

    Letters count in lower case, other ASCII characters as spaces.  Texts are
    set apart by spaces, so none sees its neighbour.
    """
    padded = [f" {x.lower()}{' ' * LONGEST}" for x in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    codes = np.where((codes < 97) | (codes > 122) & (codes < 170), np.uint32(32), codes)
    rows, hashed = np.zeros((len(codes), LONGEST), np.uint16), np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        hashed[: len(codes) - n] = (hashed[: len(codes) - n] ^ codes[n:]) * np.uint32(2654435761) + np.uint32(n)
        rows[:, n] = (hashed ^ (hashed >> np.uint32(16))) & np.uint32(ROWS - 1)
    return rows, np.cumsum([len(x) for x in padded])


@dataclass
class LanguageModel:
    languages: list[str]
    #: For each subword row, its embedding times the softmax weights.
    weights: np.ndarray
    #: Sharpness of the softmax and the least accepted score, set on texts kept out of training.
    sharpness: float = 1.0
    least_score: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        rows, ends = subwords(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        begins = np.r_[0, ends[:-1]]
        for n in range(LONGEST):
            sums += np.add.reduceat(self.weights[rows[:, n]], begins, axis=0)
        logits = self.sharpness * sums / (LONGEST * (ends - begins))[:, None]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def _snippets(text: str, size: int = 300, most: int = 3) -> list[str]:
    """Up to ``most`` parts spread over the text, as short texts are the hard ones."""
    starts = np.linspace(0, max(0, len(text) - size), min(most, len(text) // size + 1)).astype(int)
    return [text[x : x + size] for x in starts]


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE, epochs: int = 3, rate: float = 20.0) -> LanguageModel:
    """Fit a model to ``text, lang`` by stochastic gradient descent.

    The sample is bounded: at most ``per_language`` texts of each language,
    those with the smallest hashes.  Rows without text, letters or language
    teach nothing.  Without any usable row, the model knows no language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy("hash")
    picked = rows.select("lang", F.xxhash64("text", "lang").alias("hash")).distinct()
    picked = picked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    hashes = [r["hash"] for r in picked.select("hash").collect()]
    sample = rows.select("text", "lang", F.xxhash64("text", "lang").alias("hash")).join(
        F.broadcast(labelled.sparkSession.createDataFrame([(x,) for x in hashes], "hash long")), "hash"
    )
    sample = sample.dropDuplicates(["hash"]).toPandas().sort_values("hash", ignore_index=True)
    sample = sample[np.array([bool(_letter(x)) for x in sample["text"]], bool)]
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((ROWS, 0), np.float32))
    random = np.random.default_rng(1)
    target = np.searchsorted(languages, sample["lang"])
    kept_out = np.arange(len(sample)) % 5 == 4
    lessons = [(x, t) for text, t, out in zip(sample["text"], target, kept_out, strict=True) if not out for x in _snippets(text)]
    features = [np.unique(subwords([x])[0] + 0, return_counts=True) for x, _ in lessons]
    embeddings = random.normal(0, 0.1, (ROWS, DIMENSIONS))
    softmax = random.normal(0, 0.1, (DIMENSIONS, len(languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(lessons)):
            rows_, counts = features[i]
            share = counts / counts.sum()
            centre = share @ embeddings[rows_]
            logits = centre @ softmax
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[lessons[i][1]] -= 1
            back = softmax @ error
            softmax -= 0.05 * step * np.outer(centre, error)
            embeddings[rows_] -= step * np.outer(share, back)
    model = LanguageModel(languages, (embeddings @ softmax).astype(np.float32))
    _calibrate(model, list(sample["text"][kept_out]), target[kept_out])
    return model


def _calibrate(model: LanguageModel, texts: list[str], target: np.ndarray) -> None:
    """Make scores match how often they are right, and reject what scores below nearly all right answers."""
    pairs = [(x, t) for text, t in zip(texts, target, strict=True) for x in _snippets(text, size=100)]
    if not pairs:
        return
    right = np.array([t for _, t in pairs])

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(model.scores([x for x, _ in pairs])[np.arange(len(right)), right] + 1e-9).mean()

    model.sharpness = min((0.25 * 2 ** (i / 2) for i in range(12)), key=loss)
    scores = model.scores([x for x, _ in pairs])
    good = scores.max(axis=1)[scores.argmax(axis=1) == right]
    model.least_score = min(0.5, float(np.quantile(good, 0.001))) if len(good) else 0.0


def _predicted(model: LanguageModel):
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [x or "" for x in batch.pop("text")]
            known = np.array([bool(_letter(x)) for x in texts], bool) & bool(model.languages)
            names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            pack, held = [], 0
            for i in [*np.flatnonzero(known).tolist(), -1]:
                if i >= 0:
                    pack.append(i)
                    held += len(texts[i])
                if pack and (i < 0 or held > 100_000):
                    scores = model.scores([texts[x] for x in pack])
                    names[pack] = np.array(model.languages, object)[scores.argmax(axis=1)]
                    best[pack] = scores.max(axis=1)
                    pack, held = [], 0
            yield batch.assign(lang_pred=names, score=best, rejected=~known | (best < model.least_score))

    return predict


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text, as ``doc_id, lang_pred, score, rejected``.

    Texts without a letter, null ones included, are ``und`` with score 0 and
    rejected.  Others are rejected if their score is below the model's least
    score.  Repeated rows give repeated results.
    """
    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(_predicted(model), "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` without the rows whose language is rejected; all columns stay as they are."""
    keyed = documents.select(row_key().alias("doc_id"), "text")
    kept = identify(keyed, model).where("NOT rejected").select(F.col("doc_id").alias("key")).distinct()
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    return unpacked(rows.join(kept, "key", "left_semi"), documents)
