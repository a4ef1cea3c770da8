"""Joining documents whose word 5-grams overlap, by banded minimum hashes.

Copies of one word sequence are a single node. Nodes that agree in a whole band of
minimum hashes are compared on their full n-gram sets: pair by pair in small
buckets, and block by block in large ones, where only link counts and a spanning
set of links leave a task instead of all pairs. A pair is counted in the first band
that it shares, so no pair counts twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tokens import NOT_ALNUM, chunks, hashed_words, mix, run_hashes

GRAM = 5
THRESHOLD = 0.8
RECALL = 0.9995
MAX_HASHES = 128
#: Buckets up to this size are compared as pairs, larger ones in blocks of so many nodes.
PAIR_BUCKET, BLOCK = 16, 1500
#: Up to this many ids are broadcast, about 50 MB.
BROADCAST_IDS = 1_000_000
#: Texts that make up more than one part in so many of all rows are broadcast; there are fewer of them than this.
COMMON_TEXTS = 1000


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """The most rows in a band, and so the fewest needless comparisons, that keep the recall at the threshold."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= MAX_HASHES:
            return bands, rows
    return MAX_HASHES, 1


def _grams(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams, and how many each text has; a text of fewer words is one n-gram."""
    ends = np.cumsum(counts)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.cumsum(n) - n
    starts = np.arange(n.sum()) + np.repeat(ends - counts - first, n)
    return run_hashes(hashes, starts, np.minimum(starts + size, np.repeat(ends, n))), n


def _digests(hashes: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """128 bits telling word sequences apart; None for a text without words."""
    ends = np.cumsum(counts)
    both = np.stack([run_hashes(h, ends - counts, ends) for h in (hashes, mix(hashes + np.uint64(1)))], 1)
    return [pair.tobytes() if n else None for pair, n in zip(both, counts, strict=True)]


def _signatures(bands: int, rows: int, gram: int):
    seeds = np.random.default_rng(11).integers(0, 2**32, (bands * rows, 2), np.uint32)
    seeds[:, 1] |= 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for _, _, data, offsets in chunks(batch["text"]):
                hashes, counts = hashed_words(data, offsets, NOT_ALNUM)
                full = counts > 0
                keys += _digests(hashes, counts)
                grams, n = _grams(hashes, counts, gram)
                signs = np.zeros((len(counts), bands), np.uint64)
                if full.any():
                    small, first = (grams >> np.uint64(32)).astype(np.uint32), (np.cumsum(n) - n)[full]
                    for i, (xor, factor) in enumerate(seeds):
                        low = np.minimum.reduceat((small ^ xor) * factor, first).astype(np.uint64)
                        signs[full, i // rows] = mix(signs[full, i // rows] + low + np.uint64(1))
                found.append(signs)
            flat = np.concatenate(found).reshape(-1).view(np.int64) if found else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), pa.array(flat))
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(keys, pa.binary()), lists], ["doc_id", "text_key", "node", "bands"])

    return sign


def _gram_sets(gram: int):
    """n-gram sets of the texts whose digest is the wanted node; other texts may have the same key by chance."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, out = [], []
            for _, _, data, offsets in chunks(batch["text"]):
                hashes, counts = hashed_words(data, offsets, NOT_ALNUM)
                digests += _digests(hashes, counts)
                grams, n = _grams(hashes, counts, gram)
                out += [np.unique(part).view(np.int64) for part in np.split(grams, np.cumsum(n)[:-1])]
            right = pa.array([a == b for a, b in zip(digests, batch["node"].to_pylist(), strict=True)], pa.bool_())
            yield pa.record_batch([batch["node"], pa.array(out, pa.list_(pa.int64()))], ["node", "grams"]).filter(right)

    return sets


def _linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets are similar enough to each other."""
    sizes = np.array([len(s) for s in sets])
    codes = pd.factorize(np.concatenate(sets))[0]
    owners, shared = np.repeat(np.arange(len(sets)), sizes), np.zeros((len(sets), len(sets)), np.float32)
    common = np.bincount(codes)[codes] > 1
    codes, owners = pd.factorize(codes[common])[0], owners[common]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
        a, b = np.searchsorted(codes, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owners[a:b], codes[a:b] - low] = 1
        shared += has @ has.T
    return shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6


def _block_links(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links in a block, or between two: for each node their number and one node that stands for all it leads to."""
        band, i, j = (int(rows[c].iloc[0]) for c in ("band", "i", "j"))
        signs, copies = np.array(rows["bands"].tolist()), rows["copies"].to_numpy()
        links = _linked(list(rows["grams"]), threshold)
        np.fill_diagonal(links, False)
        for earlier in range(band):
            links &= signs[:, None, earlier] != signs[None, :, earlier]
        if i != j:
            block = rows["block"].to_numpy()
            links &= block[:, None] != block[None, :]
        root = np.arange(len(rows))
        while True:  # each step takes over the lowest label among the linked nodes, and the label of that label
            lowest = np.where(links, root[None, :], len(rows)).min(1, initial=len(rows))
            new = np.minimum(root, lowest)
            new = new[new]
            if (new == root).all():
                break
            root = new
        some = links.any(1)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes[some], "other": nodes[root[some]], "n": (links @ copies)[some]})

    return compare


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component: columns node and root, for all nodes in edges (node, other).

    Links turn into stars by steps that each join every node's neighbours to the
    smallest of them; the number of steps grows with the logarithm of a component's size.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))) if larger else links
        low = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("low", "node").alias("low"))
        moved = both.join(low, "node")
        near = moved.where(F.col("other") > F.col("node")) if larger else moved
        out = near.select(F.col("other").alias("node"), F.col("low").alias("other"))
        return (out if larger else out.unionByName(low.select("node", F.col("low").alias("other")))).where("node != other").distinct()

    links = edges.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    state = None
    while True:
        links = star(star(links, True), False).checkpoint()
        new = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select("node", F.col("other").alias("root"))
        state = new


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, gram: int = GRAM) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of their word n-grams of at least threshold.

    documents needs doc_id and text; other columns are ignored. Words are runs of
    letters and digits in lower case. Returns one row per row of documents: doc_id,
    text_node (a digest of its words), class_id (the smallest doc_id that links
    lead to; null if all of them lack one), class_node (the same for all rows of a class,
    also without ids) and n_links (other rows that are similar enough, copies included).
    Texts without a word, null ones too, are linked to nothing and have no class_node.
    An empty table gives no rows.
    """
    bands, rows = choose_bands(threshold)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = texts.mapInArrow(_signatures(bands, rows, gram), f"doc_id {kind}, text_key long, node binary, bands array<long>").checkpoint()
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.coalesce(F.min_by("text_key", "doc_id"), F.min("text_key")).alias("text_key"),
        F.count("*").alias("copies"), F.first("bands").alias("bands"))
    banded = nodes.select("node", F.posexplode_outer("bands").alias("band", "hash"))
    sizes = banded.groupBy("band", "hash").agg(F.count("*").alias("size")).where("size > 1")
    members = banded.join(sizes, ["band", "hash"]).checkpoint()

    wanted = nodes.join(members.select("node").distinct(), "node").checkpoint()
    # The text of a node is read again by id and text key: either alone may stand for very many rows.
    ids = wanted.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "node")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    found = texts.join(ids, texts["doc_id"].eqNullSafe(ids["id"]) & (texts["text_key"] == ids["key"])).select("node", "text")
    sets = found.mapInArrow(_gram_sets(gram), "node binary, grams array<long>").dropDuplicates(["node"])
    sets = sets.join(wanted.drop("doc_id", "text_key"), "node").checkpoint()

    links = _pair_links(members.where(F.col("size") <= PAIR_BUCKET), sets, threshold).unionByName(
        _bucket_links(members.where(F.col("size") > PAIR_BUCKET), sets, threshold)).checkpoint()
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(links)
    told = nodes.drop("bands").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = told.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    told = told.join(classes, "root").select(
        "node", "copies", "class_id", F.col("root").alias("class_node"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).cast("long").alias("n_links")).checkpoint()
    return _classed(signed.select("doc_id", "node"), told)


def _classed(rows: DataFrame, told: DataFrame) -> DataFrame:
    """The class of every row. Texts with very many copies are looked up in place, so that no task receives all copies of one."""
    common = told.where(F.col("copies") > rows.count() / COMMON_TEXTS).drop("copies")
    met = rows.join(F.broadcast(common), "node", "left")
    done = F.col("node").isNull() | F.col("n_links").isNotNull()
    others = met.where(~done).select("doc_id", "node").join(told.drop("copies"), "node")
    return met.where(done).unionByName(others).select(
        "doc_id", F.col("node").alias("text_node"), F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(
            F.col("class_id")).alias("class_id"), "class_node", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def _pair_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links within small buckets, each from both sides."""
    a, b = (members.select("band", "hash", F.col("node").alias(name)) for name in ("a", "b"))
    pairs = a.join(b, ["band", "hash"]).where("a < b").groupBy("a", "b").agg(F.min("band").alias("band"))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("copies", "bands", "grams")]), side)
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    first = F.array_position(F.zip_with("a_bands", "b_bands", lambda x, y: x == y), True) - 1
    linked = pairs.where((first == F.col("band")) & (
        shared >= threshold * (F.size("a_grams") + F.size("b_grams") - shared) - 1e-6))
    sides = [F.struct(F.col(x).alias("node"), F.col(y).alias("other"), F.col(f"{y}_copies").alias("n")) for x, y in ("ab", "ba")]
    return linked.select(F.inline(F.array(*sides)))


def _bucket_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links within large buckets, counted block against block."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.select("node", "band", "hash", "block", F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"))
    return placed.join(sets, "node").groupBy("band", "hash", "i", "j").applyInPandas(
        _block_links(threshold), "node binary, other binary, n long")
