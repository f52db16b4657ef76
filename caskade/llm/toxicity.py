"""Severity of toxic texts by cumulative-link ordinal regression on sparse text features.

One weight vector scores a text; ordered thresholds turn the score into the
chance that its severity exceeds each grade, and the sum of these chances is
the expected severity. Features are the distinct words of a text and their
beginnings, so that inflected and compounded forms share evidence. The model
is fitted on the driver from a bounded sample of labelled texts; every text is
scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskade.llm.schemas import extended
from caskade.llm.textbytes import letters, lower_ascii, span_hashes, text_blocks, utf8_buffer, word_bounds
from caskade.session import saved

# Labelled texts of each kind, toxic and clean, that the model is fitted on at most.
SAMPLE_ROWS = 4000
# Bytes of the beginnings that count as features beside the whole word.
_BEGINNINGS = (4, 5, 6)
# A feature must be in so many sampled texts, and tell the kinds apart with such a z-score.
_LEAST_TEXTS, _LEAST_SCORE = 5, 5.0
_SLOT_BITS = 20


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features, text): feature hashes with the text each is of, repeats included."""
    starts, ends, first = word_bounds(data, offsets, letters)
    lengths, lowered = ends - starts, lower_ascii(data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, of = [span_hashes(lowered, starts, lengths)], [text]
    for size in _BEGINNINGS:
        longer = np.flatnonzero(lengths > size)
        # Marked apart from the word that is just this beginning.
        found.append(span_hashes(lowered, starts[longer], np.full(len(longer), size)) ^ np.uint64(size))
        of.append(text[longer])
    return np.concatenate(found), np.concatenate(of)


@dataclass(frozen=True)
class SeverityModel:
    """Weights of feature hashes (ascending) and the ordered thresholds between the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, scores: np.ndarray) -> np.ndarray:
        """(texts, thresholds): chance that the severity lies above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int,
                penalty: float = 1e-5, steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of the proportional-odds model for 0/1 features at (rows, columns), by Adam."""
    top = max(1, int(grades.max(initial=0)))
    above = grades[:, None] > np.arange(top)[None, :]
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    start = np.log((1 - share) / share)
    # Thresholds as a first one and positive steps keep their order.
    params = np.concatenate((np.zeros(n_columns), start[:1], np.log(np.maximum(np.diff(start), 1e-2))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        weights, gaps = params[:n_columns], np.exp(params[n_columns + 1:])
        thresholds = params[n_columns] + np.concatenate(([0.0], np.cumsum(gaps)))
        scores = np.bincount(rows, weights[columns], len(grades))
        # Every threshold is a logistic regression of "severity above it" with the shared weights.
        error = 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -500, 500))) - above
        slope = np.bincount(columns, error.sum(axis=1)[rows], n_columns) / len(grades) + penalty * weights
        down = -error.mean(axis=0)
        gradient = np.concatenate((slope, [down.sum()], gaps * down[::-1].cumsum()[::-1][1:]))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        params -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    gaps = np.exp(params[n_columns + 1:])
    return params[:n_columns], params[n_columns] + np.concatenate(([0.0], np.cumsum(gaps)))


def _telling(sample: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Features whose share of texts differs between the kinds, and whether they speak for toxicity."""
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("n_toxic")).filter(F.col("n") >= _LEAST_TEXTS)
    pooled = F.col("n") / (n_toxic + n_clean)
    spread = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-9)) * (1 / n_toxic + 1 / max(1, n_clean)))
    score = (F.col("n_toxic") / n_toxic - (F.col("n") - F.col("n_toxic")) / max(1, n_clean)) / spread
    return counts.filter(F.abs(score) >= _LEAST_SCORE).select("feature", (score > 0).alias("hostile"))


def fit_severity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on up to ``sample_rows`` toxic and as many clean labelled texts, chosen by a hash of their id.

    Labels say only whether a text is toxic. Its grade follows from how many
    different features typical of toxic texts it has: toxic texts above the
    median count as severe (2), the others as mild (1), clean ones as 0.
    Where the bound makes the sample's share of toxic texts differ from that
    of all labels, the thresholds are moved back by the difference in log odds.
    Without labelled toxic texts the model finds nothing toxic.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).dropna()
    picked = [known.filter(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
              for kind in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(0))
            for i, j in text_blocks(offsets):
                features, text = text_features(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                own = [np.unique(features[text == k]).view(np.int64) for k in range(j - i)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.list_(pa.int64())), batch.column(1).slice(i, j - i)], ["features", "toxic"])

    # Written, as the features are first counted and then picked from: only telling ones come to the driver.
    sample = saved(docs.join(F.broadcast(picked[0].unionByName(picked[1])), F.col(id_col) == F.col("_id")).select(
        F.col(text_col).alias("text"), F.col("_toxic").alias("toxic")).mapInArrow(
        run, "features array<bigint>, toxic int"), "labelled-features")
    sizes = dict(sample.groupBy("toxic").count().collect())
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 500.0))
    if not sizes.get(1):
        return nothing
    telling = _telling(sample, sizes[1], sizes.get(0, 0)).toPandas()
    if not len(telling):
        return nothing
    names = np.sort(telling["feature"].to_numpy(np.int64).view(np.uint64))
    hostile = telling.loc[telling["hostile"], "feature"].to_numpy(np.int64).view(np.uint64)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x.values.to_numpy().view(np.uint64) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[np.isin(x, names)].tobytes() for x in lists], pa.binary()), batch.column(1)], ["features", "toxic"])

    used = sample.mapInArrow(pick, "features binary, toxic int").toPandas()
    toxic = used["toxic"].to_numpy(dtype=int) == 1
    own = [np.frombuffer(x, np.uint64) for x in used["features"]]
    features, rows = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
    held = np.bincount(rows, np.isin(features, hostile), len(own))
    grades = toxic.astype(int) + (toxic & (held > np.median(held[toxic])))
    weights, thresholds = fit_ordinal(rows, np.searchsorted(names, features), grades, len(names))
    labelled = dict(known.groupBy("_toxic").count().collect())
    taken = {kind: n / min(n, sample_rows) for kind, n in labelled.items()}
    return SeverityModel(names, weights, thresholds + np.log(taken.get(0, 1.0) / taken[1]))


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade, from 0) and ``toxic`` (more likely toxic than not).

    Null and empty texts score as texts without telling words. All columns are
    kept; existing ones of these names are replaced.
    """
    rest = docs.drop("severity", "toxic")
    schema = extended(rest, "severity double, toxic boolean")
    place = rest.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << _SLOT_BITS, bool)
        slots[model.features >> np.uint64(64 - _SLOT_BITS)] = True
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(place))
            scores = np.zeros(batch.num_rows)
            for i, j in text_blocks(offsets):
                features, text = text_features(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                likely = np.flatnonzero(slots[features >> np.uint64(64 - _SLOT_BITS)])
                features, text = features[likely], text[likely]
                at = np.minimum(np.searchsorted(model.features, features), max(0, len(model.features) - 1))
                hit = np.flatnonzero(model.features[at] == features) if len(at) else at
                once = np.unique(text[hit] * len(model.features) + at[hit])
                scores[i:j] = np.bincount(once // max(1, len(model.features)),
                                          model.weights[once % max(1, len(model.features))], j - i)
            above = model.exceeds(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5)], names=schema.names)

    return rest.mapInArrow(run, schema)
