"""Token counts under a unigram vocabulary, computed on a trie of distinct words.

The best score of a word's first bytes is the same for every word that begins with
them. The distinct words of a batch therefore go into a trie, level by level, and
each node gets its best score and number of tokens once. A document's count is the
sum over its words of what their last nodes hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.tokens import BYTE_HASHES, SPACES, chunks, mix, powers, prefix_hashes, word_bounds

#: Stands before each word, as in sentencepiece vocabularies.
WORD_START = "▁".encode()
FILTER_BITS = 20


@dataclass
class Vocabulary:
    """Pieces as sorted hashes with their scores; a byte that no piece covers is a token of its own."""

    hashes: np.ndarray
    scores: np.ndarray
    lengths: list[int]
    byte_score: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def score(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -np.inf)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        known = self.hashes[at] == hashes[some]
        out[some[known]] = self.scores[at[known]]
        return out


def vocabulary(pieces: dict[bytes, float]) -> Vocabulary:
    """A vocabulary of pieces with their log probabilities."""
    hashes = np.array([mix(prefix_hashes(np.frombuffer(p, np.uint8))[-1:])[0] for p in pieces], np.uint64)
    order = np.argsort(hashes)
    scores = np.array(list(pieces.values()))
    return Vocabulary(hashes[order], scores[order], sorted({len(p) for p in pieces} | {1}), float(scores.min()) - 10)


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a sentencepiece file.

    Files of merge rules hold ranks instead of probabilities; their pieces count
    as likely as a word of that rank is by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = all(model.get_score(i) == -k for k, i in enumerate(usual))
    return vocabulary({model.id_to_piece(i).encode(): -math.log(k + 2) if ranked else model.get_score(i)
                       for k, i in enumerate(usual)})


def count_word_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """Number of tokens of each word, given as byte ranges of data."""
    lead = len(WORD_START)
    order = np.argsort(starts - ends, kind="stable")  # longest first: the words that reach a level stand in front
    starts, lengths = starts[order], (ends - starts)[order] + lead
    result = np.zeros(len(starts), np.int64)
    longest = int(lengths[0]) if len(lengths) else 0
    power, inverse = powers(longest)
    best, tokens, sums = [np.zeros(1)], [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)]  # of the last levels
    above: list[np.ndarray] = []  # for each node its parent, that one's parent and so on
    node = np.zeros(len(starts), np.int64)
    for level in range(1, longest + 1):
        active = int(np.searchsorted(-lengths, -level, "right"))
        byte = WORD_START[level - 1] if level <= lead else data[starts[:active] + level - 1 - lead]
        node, made = pd.factorize(node[:active] * 256 + byte)
        parent = made >> 8
        above = [parent, *[a[parent] for a in above[:vocab.lengths[-1] - 1]]]
        total = sums[-1][parent] + BYTE_HASHES[made & 255] * power[level - 1]
        score, count = best[-1][parent] + vocab.byte_score, tokens[-1][parent] + 1
        for n in vocab.lengths:
            if n > level:
                break
            start = above[n - 1]
            new = best[-n][start] + vocab.score(mix((total - sums[-n][start]) * inverse[level - n]))
            better = new > score
            score[better], count[better] = new[better], tokens[-n][start][better] + 1
        keep = vocab.lengths[-1]
        best, tokens, sums = [*best[1 - keep:], score], [*tokens[1 - keep:], count], [*sums[1 - keep:], total]
        over = int(np.searchsorted(-lengths, -level, "left"))
        result[order[over:active]] = count[node[over:active]]
    return result


def _counting(vocab: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((2, batch.num_rows), np.int64)
            for first, last, data, offsets in chunks(batch["text"], 16_000_000):
                starts, ends, words = word_bounds(data, offsets, SPACES)
                sums = prefix_hashes(data)
                codes, _ = pd.factorize((sums[ends] - sums[starts]) * powers(len(data))[1][starts])
                one = np.zeros(codes.max(initial=-1) + 1, np.int64)
                one[codes] = np.arange(len(codes))
                counts = np.concatenate([[0], np.cumsum(count_word_tokens(data, starts[one], ends[one], vocab)[codes])])
                begins = np.concatenate([[0], np.cumsum(words)])
                out[:, first:last] = words, np.diff(counts[begins])
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch([*[batch[name] for name in others], *map(pa.array, out)], [*others, "n_words", "n_tokens"])

    return count


def count_tokens(documents: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Words and tokens of every whole text.

    documents needs doc_id and text; other columns are ignored. Returns doc_id,
    n_words and n_tokens, zeros for null and empty texts.
    """
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_counting(vocab), f"doc_id {kind}, n_words long, n_tokens long")
