"""A toxicity classifier that does not punish the mention of a group.

A logistic model over words and word beginnings is fitted on labelled texts.
Each labelled sentence that names a group is repeated with another group's
name in its place, and the fit is penalised by how much that changes the
sentence's score. Neutral mentions of a group that is often attacked then
keep a low score.

The fit takes a bounded sample of the labelled rows, ``SAMPLE_ROWS``, in one task
on an executor; scoring takes every row and every whole text. The terms that name
groups are English by default; ``groups`` takes those of other languages.

Defined results: null and empty texts get the score of a text without any
known word; with no labelled row, or only one label, every score is that
label's share (0 without rows).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import words

SAMPLE_ROWS = 12_000
"""At most this many labelled rows are used in a fit, picked by a hash of their id."""

MAX_FEATURES = 4_000
"""At most this many words and word beginnings get a weight, the most telling ones."""

BEGINNINGS = (4, 5, 6)
"""Bytes of a word that count as a feature of their own, for inflected languages."""

IDENTITY_TERMS = (
    ("women", "men"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens", "locals"),
)
"""Groups of terms that may stand for one another in a sentence."""


class Model(NamedTuple):
    features: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature hash of every word and word beginning."""
    w = words.split(texts, words.ALPHANUMERIC)
    text = words.text_of(w, np.arange(len(w.hash)))
    found, owner = [w.hash], [text]
    for n in BEGINNINGS:
        longer = np.flatnonzero(w.end - w.start > n)
        hashes = words.hash_spans(words.ALPHANUMERIC.code[w.data], w.start[longer], w.start[longer] + n)
        found.append(hashes + np.uint64(n))
        owner.append(text[longer])
    return np.concatenate(owner), np.concatenate(found)


def _rows(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, known feature) that occurs, once."""
    if not len(features):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    owner, found = _features(texts)
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    known = features[at] == found
    pairs = np.unique(owner[known] * np.int64(len(features)) + at[known])
    return pairs // len(features), pairs % len(features)


def _telling_features(batches: list[pa.RecordBatch], toxic: np.ndarray) -> np.ndarray:
    """Features whose share of texts differs most surely between the labels."""
    cells = 1 << 21
    counts = np.zeros((2, cells), dtype=np.int32)
    for repeat in (False, True):
        picked, at = [], 0
        for batch in batches:
            owner, found = _features(batch.column("text"))
            cell = (found >> np.uint64(43)).astype(np.int64)
            if repeat:
                picked.append(np.unique(found[score[cell] > 0]))
            else:
                seen = np.unique(owner * np.int64(cells) + cell)
                label = toxic[at + seen // cells]
                np.add.at(counts, (label, seen % cells), 1)
            at += batch.num_rows
        if not repeat:
            n = np.maximum(np.bincount(toxic, minlength=2), 1).astype(np.float32)[:, None]
            share = counts / n
            pooled = (counts.sum(axis=0) + 1) / n.sum()
            score = np.abs(share[1] - share[0]) / np.sqrt(pooled * (1 / n[0] + 1 / n[1]))
            best = np.sort(score)[-MAX_FEATURES]
            score[(score < max(best, 4.0)) | (counts.sum(axis=0) < 3)] = 0
    return np.unique(np.concatenate(picked)) if picked else np.zeros(0, dtype=np.uint64)


def counterfactuals(texts: Iterable[str | None], groups: Sequence[Sequence[str]]) -> tuple[list[str], list[str]]:
    """Sentences that name a group, and the same sentences naming the next one."""
    next_term = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    if not next_term:
        return [], []
    names = re.compile(rf"\b(?:{'|'.join(map(re.escape, next_term))})\b", re.I)
    before, after = [], []
    for text in texts:
        if text and names.search(text):
            for sentence in re.split(r"[.!?\n]+", text):
                swapped = names.sub(lambda m: next_term[m[0].lower()], sentence)
                if swapped != sentence:
                    before.append(sentence)
                    after.append(swapped)
    return before, after


def fit(
    labelled: pa.Table,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
    ridge: float = 0.02,
    steps: int = 400,
) -> Model:
    """Fit on columns text and toxic (0 or 1) by accelerated gradient descent."""
    toxic = np.asarray(labelled.column("toxic").to_pylist(), dtype=np.int64)
    if not len(toxic) or toxic.min() == toxic.max():
        share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    batches = list(words.slices(labelled.select(["text"]).combine_chunks().to_batches()))
    terms = pa.array([term for group in groups for term in group], pa.string())
    features = np.union1d(_telling_features(batches, toxic), _features(terms)[1])
    rows, columns, at = [], [], 0
    for batch in batches:
        r, c = _rows(batch.column("text"), features)
        rows.append(r + at)
        columns.append(c)
        at += batch.num_rows
    row, column = np.concatenate(rows), np.concatenate(columns)

    before, after = counterfactuals((t for b in batches for t in b.column("text").to_pylist()), groups)
    swaps = max(1, len(before))
    (r0, c0), (r1, c1) = (_rows(pa.array(x, pa.string()), features) for x in (before, after))
    swap_row, swap_column = np.concatenate([r0, r1]), np.concatenate([c0, c1])
    change = np.concatenate([np.full(len(r0), -1.0), np.ones(len(r1))])

    n, k = len(toxic), len(features)
    weights, bias = np.zeros(k), float(np.log(toxic.mean() / (1 - toxic.mean())))
    ahead, ahead_bias = weights.copy(), bias
    # per weight, a bound on how fast its slope changes; rare words may then move as fast as frequent ones
    known, swapped = np.bincount(row, minlength=n) + 1, np.bincount(swap_row, minlength=swaps)
    curve = np.bincount(column, known[row], minlength=k) / (4 * n) + ridge / n
    curve += swap_penalty / swaps * np.bincount(swap_column, swapped[swap_row], minlength=k)
    bias_curve = known.mean() / 4
    for step in range(1, steps + 1):
        margin = np.bincount(row, ahead[column], minlength=n) + ahead_bias
        error = (1 / (1 + np.exp(-margin)) - toxic) / n
        shift = np.bincount(swap_row, change * ahead[swap_column], minlength=swaps) / swaps
        slope = np.bincount(column, error[row], minlength=k) + ridge / n * ahead
        slope += swap_penalty * np.bincount(swap_column, change * shift[swap_row], minlength=k)
        new, new_bias = ahead - slope / curve, ahead_bias - error.sum() / bias_curve
        momentum = (step - 1) / (step + 2)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return Model(features, weights, bias)


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Toxicity of each text, 0 to 1."""
    row, column = _rows(texts, model.features)
    margin = np.bincount(row, model.weights[column], minlength=len(texts)) + model.bias
    return 1 / (1 + np.exp(-margin))


def held_out(doc_id: Column) -> Column:
    """Rows that no fit may learn from, a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Model:
    """Fit on labelled texts that are not held out; ``labels`` has doc_id and toxic."""

    def fit_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(pa.Table.from_batches(batches, schema), groups)
        values = [pa.array([v], t) for v, t in ((model.features.tobytes(), pa.binary()), (model.weights.tobytes(), pa.binary()), (model.bias, pa.float64()))]
        yield pa.RecordBatch.from_arrays(values, ["features", "weights", "bias"])

    schema = pa.schema([("text", pa.string()), ("toxic", pa.int64())])
    known = labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("text").cast("string"), F.col("toxic").cast("long"))
    fitted = rows.repartition(1).mapInArrow(fit_all, "features binary, weights binary, bias double").first()
    if fitted is None:  # no labelled text
        return fit(schema.empty_table(), groups)
    return Model(np.frombuffer(fitted["features"], np.uint64), np.frombuffer(fitted["weights"], np.float64), fitted["bias"])


def score_documents(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of every whole text as a new column.

    A column of that name in ``docs`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.array(batch, pa.large_string(), from_pandas=True)], ["text"])
            found = [scores(part.column("text"), model.value) for part in words.slices([texts])]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(column, score(F.col("text")))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score reaches ``limit``."""
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return score_documents(docs, train(docs, labels), name).where(F.col(name) < limit).drop(name)
