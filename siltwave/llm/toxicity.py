"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight per term and a weight per pair of terms, the product
of their factors, so that an insult next to a mention of a group can count for
more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from siltwave.llm.steps import few_rows
from siltwave.llm.textbytes import LOWER_CODES, mix, row_groups, span_hashes, utf8, word_spans

PREFIXES = (4, 5, 6)  # bytes of a word's beginning, which inflected forms share
SAMPLE_ROWS = 10_000
TERMS, FACTORS = 1_500, 4


def document_terms(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) of the distinct hashed terms of each text; only those in the sorted ``keep``, if given, as their index.

    Terms are whole words and their first bytes, with A to Z in lower case and
    outer punctuation left off.
    """
    starts, ends, first = word_spans(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    letter = (data >= 0x80) | ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | (data >= 0x30) & (data <= 0x39)
    for _ in range(3):  # enough for quotes, brackets and full stops around a word
        long = ends - starts > 1
        ends = ends - (long & ~letter[ends - 1])
        long = ends - starts > 1
        starts = starts + (long & ~letter[starts])
    rows, terms = [], []
    wanted = None
    if keep is not None:
        wanted = np.zeros(1 << 16, bool)
        wanted[keep >> np.uint64(48)] = True
    for size in (0, *PREFIXES):
        some = slice(None) if size == 0 else ends - starts >= size
        low = starts[some]
        hashes = mix(span_hashes(data, low, ends[some] if size == 0 else low + size, LOWER_CODES) + np.uint64(size))
        own = row[some]
        if keep is not None:
            likely = wanted[hashes >> np.uint64(48)]
            own, hashes = own[likely], hashes[likely]
            at = np.minimum(np.searchsorted(keep, hashes), len(keep) - 1)
            same = keep[at] == hashes
            own, hashes = own[same], at[same].astype(np.uint64)
        rows.append(own)
        terms.append(hashes)
    row, term = np.concatenate(rows), np.concatenate(terms)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[:len(row)]
    return row[new], term[new]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted machine: term hashes in order, their weights and factors, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def scores(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Probabilities of texts given as (row, index of term) pairs."""
        total = self.bias + np.bincount(row, self.weights[term], rows)
        for factor in self.factors.T:
            total += 0.5 * (np.bincount(row, factor[term], rows) ** 2 - np.bincount(row, factor[term] ** 2, rows))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _train(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, terms: np.ndarray, steps: int = 300) -> ToxicityModel:
    """Fit by gradient descent on the log loss, both classes weighing the same."""
    size = len(terms)
    seen = np.zeros((len(toxic), size), np.float32)
    seen[row, term] = 1
    balance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())).astype(np.float32)
    draws = np.random.default_rng(5)
    # One array holds bias, weights and factors, so one rule updates them all.
    values = np.concatenate([np.zeros(1 + size), draws.normal(0, 0.01, size * FACTORS)]).astype(np.float32)
    speed, power = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, factors = values[1:1 + size], values[1 + size:].reshape(size, FACTORS)
        sums = seen @ factors
        total = values[0] + seen @ weights + 0.5 * ((sums ** 2).sum(1) - seen @ (factors ** 2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) * balance
        pull = seen.T @ error
        by_factor = seen.T @ (error[:, None] * sums) - pull[:, None] * factors
        slope = np.concatenate([[error.sum()], pull + 1e-4 * weights, (by_factor + 1e-3 * factors).ravel()])
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope ** 2
        values = values - 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
        values = values.astype(np.float32)
    return ToxicityModel(terms, values[1:1 + size].astype(float), values[1 + size:].reshape(size, FACTORS).astype(float), float(values[0]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, most_terms: int = TERMS) -> ToxicityModel:
    """Learn from about ``sample_rows`` documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    The sample is drawn by a hash of doc_id.  The model keeps ``most_terms``
    terms, chosen by how much oftener toxic texts have them from the 20 times
    as many that are commonest in toxic texts.  Both numbers bound what the
    driver holds, whatever the size of the tables.  Without labels of both kinds the model
    knows no terms and gives every text the share of toxic labels, or 0.
    """
    marks = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    toxic_rows, clean_rows = counts.get(1, 0), counts.get(0, 0)
    if not toxic_rows or not clean_rows:
        share = toxic_rows and 1.0
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), np.zeros((1, FACTORS)), 5.0 if share else -5.0)
    share = min(1.0, sample_rows / (toxic_rows + clean_rows))
    drawn = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = documents.select("doc_id", "text").join(drawn, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")).checkpoint()

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for low, high in row_groups(offsets):
                _, found = document_terms(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                found, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], names=["term", "texts"])

    least = max(2, round(0.004 * share * toxic_rows))
    common = (sample.where("toxic = 1").mapInArrow(terms, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
              .where(F.col("texts") >= least).orderBy(F.desc("texts"), "term").limit(20 * most_terms).collect())
    known = np.sort(np.array([r["term"] for r in common], np.int64).astype(np.uint64))
    if not len(known):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), np.zeros((1, FACTORS)), -5.0)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for low, high in row_groups(offsets):
                row, term = document_terms(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], known)
                cuts = np.searchsorted(row, np.arange(1, high - low))
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(low, high - low), pa.array(
                    [t.astype("<u4").tobytes() for t in np.split(term, cuts)], pa.binary())], names=["toxic", "terms"])

    texts = sample.mapInArrow(found, "toxic int, terms binary").collect()
    toxic = np.array([t["toxic"] for t in texts], bool)
    held = [np.frombuffer(t["terms"], "<u4").astype(np.int64) for t in texts]
    row, term = np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate(held)
    rates = [(np.bincount(term[toxic[row] == kind], minlength=len(known)) + 0.5) / ((toxic == kind).sum() + 1) for kind in (True, False)]
    gain = np.abs(rates[0] - rates[1]) / np.sqrt(rates[0] + rates[1])
    chosen = np.sort(np.argsort(-gain, kind="stable")[:most_terms])
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[term] >= 0
    return _train(row[used], place[term[used]], toxic, known[chosen])


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with the probability, from 0 to 1, that a text is toxic.

    Only the whole text counts; null and empty texts get the score of a text
    without known terms.  A column of the same name is replaced.
    """
    names = [c for c in documents.columns if c != column]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            data, offsets = utf8(batch["text"])
            scores = [np.empty(0)]
            for low, high in row_groups(offsets):
                row, term = document_terms(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], model.terms)
                scores.append(model.scores(row, term.astype(np.int64), high - low))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*names, column])

    kept = documents.select(*names)
    return kept.mapInArrow(scored, StructType([*kept.schema.fields, StructField(column, DoubleType())]))
