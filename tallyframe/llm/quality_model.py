"""A text quality classifier: an additive model of lookup tables with some pairwise ones.

Boosting goes round the features; each turn grows a shallow tree on one feature's
bins and adds it to that feature's table. Pairs of features that explain most of
what is left get tables of their own. A score is the sum of one entry per table.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tokens import NOT_ALNUM, SPACES, chunks, hashed_words, mix, word_bounds

#: Bytes counted for each text; shares of them are features.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*|<>@^~=_+/\\{}[]",
    "stops": b".,;:", "marks": b"!?", "lines": b"\n",
}
FEATURES = [*CLASSES, "words", "word_length", "distinct", "other_letters"]
BINS, PAIR_BINS, PAIRS = 32, 8, 4
ROUNDS, RATE = 120, 0.15
#: Labelled texts used for training at most, chosen by a hash of their ids.
SAMPLE = 20_000


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    size = np.maximum(np.diff(offsets), 1)
    _, _, words = word_bounds(data, offsets, SPACES)
    hashes, counts = hashed_words(data, offsets, NOT_ALNUM)
    owners = np.repeat(np.arange(len(counts)), counts)
    _, firsts = np.unique(mix(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(owners[firsts], minlength=len(counts))
    shares = [per_text(np.isin(np.arange(256), list(some))[data]) / size for some in CLASSES.values()]
    return np.stack([*shares, words, size / np.maximum(words, 1), distinct / np.maximum(counts, 1) * np.log1p(counts),
                     per_text(data >= 0x80) / size], 1)


def text_features(documents: DataFrame) -> DataFrame:
    """doc_id and features (array<double>) of every whole text; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_features(data, offsets) for _, _, data, offsets in chunks(batch["text"])]
            flat = pa.array(np.concatenate([np.zeros(0), *[r.reshape(-1) for r in rows]]))
            starts = pa.array(np.arange(0, len(flat) + 1, len(FEATURES)), pa.int32())
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(starts, flat)], ["doc_id", "features"])

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, features array<double>")


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Value of each bin in a tree with so many leaves."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        gain, cut, part = max((*_split(g[a:b], h[a:b]), (a, b)) for a, b in parts)
        if gain <= 1e-9:
            break
        parts.remove(part)
        parts += [(part[0], part[0] + cut), (part[0] + cut, part[1])]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Value of each cell in a tree that cuts along one feature, then each side along the other."""
    def cut(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
        _, at = _split(g.sum(1), h.sum(1))
        value = np.concatenate([np.tile(_tree(g[a].sum(0), h[a].sum(0), 2), (a.stop - a.start, 1))
                                for a in (slice(0, at), slice(at, len(g)))])
        return float((value * g).sum()), value

    along, across = cut(g, h), cut(g.T, h.T)
    return along[1] if along[0] >= across[0] else across[1].T


@dataclass
class QualityModel:
    """Edges of each feature's bins, and tables by feature or pair of features."""

    edges: list[np.ndarray]
    prior: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T, strict=True)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins = self.bins(features)
        total = self.prior + self.single[np.arange(bins.shape[1]), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in self.pairs.items():
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def train_quality_model(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the tables to labels of 0 and 1. Without any labels every score is a half."""
    n = features.shape[1]
    rate = (good.sum() + 1) / (len(good) + 2)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(x, quantiles) if len(x) else np.zeros(BINS - 1) for x in features.T]
    model = QualityModel(edges, float(np.log(rate / (1 - rate))), np.zeros((n, BINS)), {})
    if not len(good):
        return model
    bins = model.bins(features)
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in itertools.combinations(range(n), 2)}
    total = np.full(len(good), model.prior)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, good - p, size), np.bincount(cell, p * (1 - p), size)

    def pair_step(cell: np.ndarray) -> tuple[float, np.ndarray]:
        g, h = (x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cell, PAIR_BINS**2))
        step = _pair_tree(g, h)
        return float((step * g).sum()), step

    for _ in range(ROUNDS):
        for f in range(n):
            step = RATE * _tree(*sums(bins[:, f], BINS))
            model.single[f] += step
            total += step[bins[:, f]]
    chosen = sorted(cells, key=lambda pair: -pair_step(cells[pair])[0])[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(ROUNDS // 2):
        for pair in chosen:
            step = RATE * pair_step(cells[pair])[1]
            model.pairs[pair] += step
            total += step.reshape(-1)[cells[pair]]
    return model


def _scoring(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch["doc_id"], pa.array(model.score(rows))], ["doc_id", "score"])

    return score


def score_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Probability that a text is of good quality, learnt from labels (doc_id, quality of 0 or 1).

    documents needs doc_id and text; other columns are ignored. Returns doc_id and
    score, one row per row of documents. Labels without id or quality are left out;
    of an id with several labels the highest counts. Null and empty texts get the
    score of a text without any characters.
    """
    features = text_features(documents).checkpoint()
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas()
    model = train_quality_model(np.array(rows["features"].tolist()).reshape(-1, len(FEATURES)), rows["quality"].to_numpy(float))
    return features.mapInArrow(_scoring(model), f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")
