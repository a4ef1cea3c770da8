"""Interpolated modified Kneser-Ney scores from two-word counts of a whole corpus.

Tasks count words and word pairs of their texts, and shuffle them as packed sorted
arrays by key range. Each range becomes one file of sorted keys in the shared
folder. Scoring tasks map these files into memory, so that a node holds one copy
of the pages in use however many workers read them.

    P(w|v) = (c(vw) - D(c(vw))) / c(v) + g(v) P(w)

P(w) is made the same way from the number of different words before w, and falls
back to an even share for every word and one unknown word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.storage import shared_folder
from tallyframe.llm.tokens import SPACES, chunks, hashed_words

END = np.uint64(1)
#: Bytes of text per key range; a range then holds some ten million pairs at most.
RANGE_BYTES = 64_000_000
PACKED = "part int, keys binary, counts binary"


def _unique(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[firsts], np.diff(np.append(firsts, len(keys)))
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


def _pack(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Sorted keys cut at the lower bounds of the ranges, one row for each range with keys."""
    cuts = np.append(np.searchsorted(keys, bounds), len(keys))
    parts = np.flatnonzero(np.diff(cuts))
    cut = lambda values: [values[cuts[p]:cuts[p + 1]].tobytes() for p in parts]
    return pa.record_batch([pa.array(parts, pa.int32()), pa.array(cut(keys), pa.binary()),
                            pa.array(cut(counts.astype(np.uint32)), pa.binary())], ["part", "keys", "counts"])


def _merge(rows: pa.Table | pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["keys"]])
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["counts"]]).astype(np.int64)
    return _unique(keys, counts)


def _save(path: str, values: np.ndarray) -> None:
    """Write a file at once, so that a repeated task leaves a whole file in any case."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


def _sequences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of a chunk, its token hashes with an end after each text, and tokens per text."""
    for first, last, data, offsets in chunks(texts):
        hashes, counts = hashed_words(data, offsets, SPACES)
        yield first, last, np.insert(hashes, np.cumsum(counts), END), counts + 1


@dataclass
class Model:
    """Files of the counts, opened on first use in each worker."""

    folder: str
    starts: list[int]  # number of the first word of each range; the last is the number of words
    pair_parts: int = 0
    n_tokens: int = 0
    n_texts: int = 0
    discounts: list[tuple[float, float, float]] = field(default_factory=list)  # of pairs, of words before
    rest: float = 0.0  # share of the even distribution in P(w)
    n_pairs: int = 0
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def array(self, name: str) -> np.ndarray:
        if name not in self._open:
            path = os.path.join(self.folder, f"{name}.npy")
            self._open[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self._open[name]

    @property
    def size(self) -> int:
        return self.starts[-1]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word; unknown words get size + 1 (size stands for the start of a text)."""
        codes, distinct = pd.factorize(hashes)
        order = np.argsort(distinct)
        wanted, found = distinct[order], np.full(len(distinct), self.size + 1, np.int64)
        cuts = np.append(np.searchsorted(wanted, _bounds(len(self.starts) - 1)), len(wanted))
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            at, known = _find(self.array(f"words-{part}"), wanted[a:b])
            found[a:b][known] = at[known] + self.starts[part]
        result = np.empty(len(distinct), np.int64)
        result[order] = found
        return result[codes]

    def of_words(self, name: str, numbers: np.ndarray, columns: int) -> np.ndarray:
        """Rows of a table by word number; zeros for words that are unknown."""
        out = np.zeros((len(numbers), columns), np.int64)
        parts = np.searchsorted(self.starts[:-1], numbers, "right") - 1
        for part in np.unique(parts[numbers <= self.size]):
            mine = np.flatnonzero((parts == part) & (numbers <= self.size))
            table, at = self.array(f"{name}-{part}"), numbers[mine] - (self.starts[part])
            fits = at < len(table)
            out[mine[fits]] = table[at[fits]].reshape(-1, columns)
        return out

    def pairs(self, keys: np.ndarray) -> np.ndarray:
        """How often each pair was counted."""
        order = np.argsort(keys)
        wanted, found = keys[order], np.zeros(len(keys), np.int64)
        cuts = np.append(np.searchsorted(wanted, _bounds(self.pair_parts)), len(keys))
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            at, known = _find(self.array(f"pairs-{part}"), wanted[a:b])
            again, more = _find(self.array(f"again-{part}"), at.astype(np.uint64))
            counts = known.astype(np.int64)
            both = known & more
            counts[both] = self.array(f"counts-{part}")[again[both]]
            found[a:b] = counts
        result = np.empty(len(keys), np.int64)
        result[order] = found
        return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value among sorted keys, and whether it is there."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _bounds(parts: int) -> np.ndarray:
    """Lower bounds of even ranges of 64-bit keys."""
    return np.array([(p << 64) // parts for p in range(parts)], np.uint64)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit key for two word numbers, multiplied so that pairs of a frequent word spread over all ranges."""
    return ((before.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = keys * np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _before(numbers: np.ndarray, counts: np.ndarray, start: int) -> np.ndarray:
    """The word before each word; start where a text begins."""
    before = np.concatenate([[start], numbers[:-1]])
    before[np.cumsum(counts)[:-1]] = start
    return before


def _counting(keys_of: Callable[[pa.Array], Iterator[np.ndarray]], parts: int) -> Callable:
    """Count the keys of each batch and pack them by range."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.concatenate([np.zeros(0, np.uint64), *keys_of(batch["text"])])
            yield _pack(*_unique(keys), _bounds(parts))

    return count


def _discounts(counts: np.ndarray) -> tuple[float, float, float]:
    """What is taken from counts of 1, 2 and more, by how many keys were counted 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(int(n), 1) for n in counts)
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(
        (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1))


def train_language_model(documents: DataFrame) -> Model:
    """Count words and pairs of all texts (column text; null counts as empty) into files in the shared folder.

    The files stay, as checkpoints do. Up to four billion different words fit.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    size = texts.agg(F.sum(F.octet_length("text")).alias("b"), F.count("*").alias("n")).first()
    parts = max(16, -(-(size.b or 0) // RANGE_BYTES))
    folder = shared_folder(spark, "language-model")

    def words_of(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, hashes, _ in _sequences(column):
            yield hashes

    def save_words(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merge(rows)
        part = int(rows["part"].iloc[0])
        _save(f"{folder}/words-{part}.npy", keys)
        _save(f"{folder}/totals-{part}.npy", counts)
        return pd.DataFrame({"part": [part], "n": [len(keys)], "total": [int(counts.sum())]})

    found = (texts.mapInArrow(_counting(words_of, parts), PACKED).groupBy("part")
             .applyInPandas(save_words, "part int, n long, total long").collect())  # one row for each range
    sizes = np.zeros(parts, np.int64)
    for row in found:
        sizes[row.part] = row.n
    model = Model(folder, [0, *np.cumsum(sizes).tolist()], parts, sum(r.total for r in found), size.n)

    def pairs_of(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, hashes, counts in _sequences(column):
            numbers = model.numbers(hashes)
            yield _pair_keys(_before(numbers, counts, model.size), numbers)

    def save_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Keep the pairs of a range, and tell for each word how many pairs it begins (by count) and ends."""
        keys, counts = _merge(rows)
        part = int(rows["part"].iloc[0])
        again = np.flatnonzero(counts > 1)
        for name, values in (("pairs", keys), ("again", again.astype(np.uint64)), ("counts", counts[again])):
            _save(f"{folder}/{name}-{part}.npy", values)
        before, word = _split_keys(keys)
        # role 0 to 2: pairs begun that were counted once, twice, more often; 3: pairs ended; 4: pairs by count
        marks = np.concatenate([before.astype(np.uint64) * np.uint64(4) + np.minimum(counts, 3).astype(np.uint64) - np.uint64(1),
                                word.astype(np.uint64) * np.uint64(4) + np.uint64(3)])
        packed = _pack(*_unique(marks), np.array(model.starts[:-1], np.uint64) * np.uint64(4)).to_pandas()
        kinds = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.uint32)
        return pd.concat([packed, pd.DataFrame({"part": [-1], "keys": [b""], "counts": [kinds.tobytes()]})])

    def save_ties(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        if part < 0:
            return pd.DataFrame({"part": [part], "kinds": [np.sum([np.frombuffer(x, np.uint32) for x in rows["counts"]], axis=0, dtype=np.int64)]})
        keys, counts = _merge(rows)
        ties = np.zeros((model.starts[part + 1] - model.starts[part] + 1, 4), np.uint32)  # one more for the text start
        ties.reshape(-1)[keys.astype(np.int64) - 4 * model.starts[part]] = counts
        _save(f"{folder}/ties-{part}.npy", ties)
        ended = ties[:, 3]
        return pd.DataFrame({"part": [part], "kinds": [[*np.bincount(np.minimum(ended, 5), minlength=6)[1:5].tolist(),
                                                        int((ended == 1).sum()), int((ended == 2).sum()), int((ended > 2).sum()), int(ended.sum())]]})

    ties = (texts.mapInArrow(_counting(pairs_of, parts), PACKED).groupBy("part").applyInPandas(save_pairs, PACKED)
            .groupBy("part").applyInPandas(save_ties, "part int, kinds array<long>").collect())  # one row for each range
    pairs = np.sum([r.kinds for r in ties if r.part < 0] or [[0] * 4], axis=0)
    words = np.sum([r.kinds for r in ties if r.part >= 0] or [[0] * 8], axis=0)
    model.discounts = [_discounts(pairs), _discounts(words[:4])]
    model.n_pairs = max(int(words[7]), 1)
    model.rest = float(np.dot(model.discounts[1], words[4:7])) / model.n_pairs if words[7] else 1.0
    return model


def _log_scores(model: Model, numbers: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """log10 probability of each word after the one before it."""
    before = _before(numbers, counts, model.size)
    taken = [np.array([0.0, *d]) for d in model.discounts]
    ended = model.of_words("ties", np.where(numbers < model.size, numbers, model.size + 1), 4)[:, 3]
    lower = (ended - taken[1][np.minimum(ended, 3)]) / model.n_pairs + model.rest / (model.size + 1)
    seen = np.where(before == model.size, model.n_texts, np.concatenate([[0], totals[:-1]]))
    begun = model.of_words("ties", before, 4)[:, :3]
    both = model.pairs(_pair_keys(before, numbers))
    known = seen > 0
    higher = ((both - taken[0][np.minimum(both, 3)]) + (begun @ taken[0][1:]) * lower)[known] / seen[known]
    lower[known] = higher
    return np.log10(lower)


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text; a null text counts as empty and has only its end.

    Returns the other columns of documents with n_tokens, n_known, base_score (from
    single-word counts with half a count added) and score, both log10 probabilities.
    They replace columns of the same names. An empty table gives no rows.
    """
    new = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    documents = documents.drop(*new)
    others = documents.drop("text").columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((4, batch.num_rows))
            for first, last, hashes, counts in _sequences(batch["text"]):
                numbers = model.numbers(hashes)
                totals = model.of_words("totals", np.where(numbers < model.size, numbers, model.size + 1), 1)[:, 0]
                base = np.log10((totals + 0.5) / (model.n_tokens + 0.5 * (model.size + 1)))
                begins = np.cumsum(counts) - counts
                for i, values in enumerate((np.ones(len(totals)), totals > 0, base, _log_scores(model, numbers, counts, totals))):
                    out[i, first:last] = np.add.reduceat(values.astype(float), begins)
            columns = [batch[name] for name in others]
            yield pa.record_batch([*columns, *map(pa.array, (out[0].astype(np.int64), out[1].astype(np.int64), out[2], out[3]))],
                                  [*others, *new])

    schema = T.StructType([*documents.drop("text").schema, *(T.StructField(name, kind) for name, kind in new.items())])
    return documents.mapInArrow(score, schema)
