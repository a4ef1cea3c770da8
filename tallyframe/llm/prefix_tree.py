"""The tree of all openings that conversations share, for reusing work on common prefixes.

Most openings belong to one conversation. A count-min sketch over the digests of all openings proves this for
nearly all of them: it never counts too few, so an estimate of one is exact. The rest of such a conversation becomes nodes
where it lies, and only openings that may be shared are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each of the two rows of the sketch, one byte each, at most. A full sketch proves less, so more is shuffled.
MAX_CELLS = 1 << 24
#: The sketch is put together in blocks of this many cells.
BLOCK = 1 << 16
#: A key with more rows than this, and more than a thousandth of all rows, is joined where its rows lie.
HOT_ROWS = 1_000
#: Turns in the same place are ordered by this much of their text when dealt to tasks, and by all of it within one.
TEXT_START = 64

_BASE = 0x9E3779B97F4A7C15
_LOW = np.multiply.accumulate(np.array([1] + [_BASE] * 0xFFFF, np.uint64))
_HIGH = np.multiply.accumulate(np.array([1] + [pow(_BASE, 1 << 16, 1 << 64)] * 0xFFFF, np.uint64))


def _power(n: np.ndarray) -> np.ndarray:
    """_BASE to the power n, modulo 2 ** 64."""
    return _LOW[n & 0xFFFF] * _HIGH[n >> 16]


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Turns as prefix_tree takes them, with their place (from 1) in the conversation.

    conversations needs conv_id (long or string), turn, role and text. Turns are ordered by number, null first, then by role and text;
    a null role or text is empty. Rows without conv_id are left out. Returns conv_id, place, key_1, key_2 and n_bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(TEXT_START)).alias("start"), F.xxhash64(role, text).alias("key_1"),
        F.xxhash64(F.lit(1), text, role).alias("key_2"), F.octet_length(text).cast("long").alias("n_bytes"))
    order = ["conv_id", "turn", "role", "start", "key_1"]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn", "role", "start").checkpoint()
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.withColumn("slice", F.spark_partition_id()).mapInArrow(
        _number(_carried(ordered)), f"conv_id {kind}, place long, key_1 long, key_2 long, n_bytes long")


@dataclass
class _State:
    """What is known of a conversation up to some turn."""

    conv_id: object = None
    depth: int = 0
    n_bytes: int = 0
    digest_1: int = 0
    digest_2: int = 0


def _runs(conv: np.ndarray, before: object) -> tuple[np.ndarray, np.ndarray]:
    """First row of the conversation that each row belongs to, and whether that began in an earlier batch."""
    starts = np.r_[True, conv[1:] != conv[:-1]]
    first = np.maximum.accumulate(np.where(starts, np.arange(len(conv)), 0))
    return first, (first == 0) & (conv[0] == before)


def _follow(batch: pa.RecordBatch, state: _State) -> tuple[dict[str, np.ndarray], _State]:
    """Depth, bytes and digest of the opening that ends at each turn. Rows without key only name their conversation."""
    conv = batch["conv_id"].to_numpy(zero_copy_only=False)
    first, carried = _runs(conv, state.conv_id)
    real = batch["key_1"].is_valid().to_numpy(zero_copy_only=False)

    def running(values: np.ndarray, start: int) -> np.ndarray:
        sums = np.cumsum(values, dtype=values.dtype)
        return sums - (sums - values)[first] + np.where(carried, np.array(start, values.dtype), np.array(0, values.dtype))

    out = {"real": real, "depth": running(real.astype(np.int64), state.depth),
           "n_bytes": running(np.where(real, batch["n_bytes"].fill_null(0).to_numpy(), 0), state.n_bytes)}
    for i in (1, 2):
        key = np.where(real, batch[f"key_{i}"].fill_null(0).to_numpy(), 0).astype(np.uint64)
        out[f"digest_{i}"] = running(key * _power(out["depth"]), getattr(state, f"digest_{i}"))
    return out, _State(conv[-1], *[int(out[c][-1]) for c in ("depth", "n_bytes", "digest_1", "digest_2")])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last conversation of a slice, and the state of the last one as if it began here."""
    first, state, slice_id = None, _State(), None
    for batch in batches:
        if batch.num_rows:
            slice_id = batch["slice"][0].as_py()
            first = batch["conv_id"][0].as_py() if first is None else first
            _, state = _follow(batch, state)
    if slice_id is not None:
        last = state.conv_id.item() if isinstance(state.conv_id, np.generic) else state.conv_id
        yield pa.RecordBatch.from_pylist([{
            "slice": slice_id, "first": first, "last": last, "depth": state.depth, "n_bytes": state.n_bytes,
            "digest_1": state.digest_1.to_bytes(8), "digest_2": state.digest_2.to_bytes(8)}])


def _carried(ordered: DataFrame) -> dict[int, tuple[_State, bool]]:
    """For each slice of the ordered turns: the state before its first turn, and whether its last conversation goes on in a later slice.

    One short row a slice reaches the driver, so conversations may span any number of slices.
    """
    kind = ordered.schema["conv_id"].dataType.simpleString()
    ends = ordered.withColumn("slice", F.spark_partition_id()).mapInArrow(
        _ends, f"slice long, first {kind}, last {kind}, depth long, n_bytes long, digest_1 binary, digest_2 binary")
    rows = sorted(ends.collect())
    carried, state = {}, _State()
    for row, after in zip(rows, [*rows, None][1:], strict=True):
        carried[row["slice"]] = state, after is not None and after["first"] == row["last"]
        digests = [int.from_bytes(row[f"digest_{i}"]) for i in (1, 2)]
        if row["first"] == row["last"] == state.conv_id:  # the whole slice continues one conversation
            shift = pow(_BASE, state.depth, 1 << 64)
            digests = [(old + shift * new) % (1 << 64) for old, new in zip((state.digest_1, state.digest_2), digests, strict=True)]
            state = _State(row["last"], state.depth + row["depth"], state.n_bytes + row["n_bytes"], *digests)
        else:
            state = _State(row["last"], row["depth"], row["n_bytes"], *digests)
    return carried


def _number(carried: dict[int, tuple[_State, bool]]) -> Callable:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                state = carried[batch["slice"][0].as_py()][0] if state is None else state
                found, state = _follow(batch, state)
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], pa.array(found["depth"]), *[batch[c] for c in ("key_1", "key_2", "n_bytes")]],
                    ["conv_id", "place", "key_1", "key_2", "n_bytes"])

    return number


def _openings(batches: Iterator[pa.RecordBatch], carried: dict[int, tuple[_State, bool]]) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Conversation and opening of each row, with the opening one turn shorter and whether the conversation ends there.

    A conversation's first row is preceded by its empty opening.
    """
    state, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if state is None:
            state, goes_on = carried[batch["slice"][0].as_py()]
        conv = batch["conv_id"].to_numpy(zero_copy_only=False)
        first, began = _runs(conv, state.conv_id)
        found, after = _follow(batch, state)
        new = (first == np.arange(len(conv))) & ~began
        before = {}
        for name in ("n_bytes", "digest_1", "digest_2"):
            shifted = np.r_[np.array([getattr(state, name)], found[name].dtype), found[name][:-1]]
            before[name] = np.where(new, np.array(0, shifted.dtype), shifted)
        real = found["real"]
        rows = {"depth": found["depth"], "n_bytes": found["n_bytes"], "digest_1": found["digest_1"], "digest_2": found["digest_2"],
                "bytes_before": before["n_bytes"], "parent_1": before["digest_1"], "parent_2": before["digest_2"]}
        roots = {name: np.zeros(int(new.sum()), values.dtype) for name, values in rows.items()}
        place = np.r_[np.flatnonzero(new) - 0.5, np.flatnonzero(real)]  # the empty opening comes before the first turn
        order = np.argsort(place, kind="stable")
        conv = np.r_[conv[new], conv[real]][order]
        rows = {name: np.r_[roots[name], values[real]][order] for name, values in rows.items()}
        state = after
        if held is not None:
            conv, rows = np.r_[held[0], conv], {name: np.r_[held[1][name], values] for name, values in rows.items()}
        if not len(conv):
            continue
        rows["is_end"] = np.r_[conv[1:] != conv[:-1], False]
        yield conv[:-1], {name: values[:-1] for name, values in rows.items()}
        held = conv[-1:], {name: values[-1:] for name, values in rows.items() if name != "is_end"}
    if held is not None:
        yield held[0], {**held[1], "is_end": np.array([not goes_on])}


def _cells(rows: dict[str, np.ndarray], name: str, n_cells: int) -> list[np.ndarray]:
    """Cell of each opening in either row of the sketch."""
    return [((rows[f"{name}_{i}"] * np.uint64(_BASE)) >> np.uint64(20)) % np.uint64(n_cells) for i in (1, 2)]


def _count_cells(carried: dict, n_cells: int) -> Callable:
    """Cells that the openings of a slice fall into, and how many do (two meaning two or more), by block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _openings(batches, carried):
            if not len(rows["depth"]):
                continue
            one, two = _cells(rows, "digest", n_cells)
            cells, n = np.unique(np.r_[one, two + np.uint64(n_cells)].astype(np.int64), return_counts=True)
            blocks, starts = np.unique(cells // BLOCK, return_index=True)
            parts = list(zip(np.split((cells % BLOCK).astype(np.uint16), starts[1:]), np.split(np.minimum(n, 2).astype(np.uint8), starts[1:]), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks), pa.array([c.tobytes() for c, _ in parts], pa.binary()), pa.array([n.tobytes() for _, n in parts], pa.binary())],
                ["block", "cells", "n"])

    return count


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells, n in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            total, cells = blocks.setdefault(block, np.zeros(BLOCK, np.uint8)), np.frombuffer(cells, np.uint16)
            total[cells] = np.minimum(total[cells] + np.frombuffer(n, np.uint8), 2)
    for block, total in blocks.items():
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())], ["block", "n"])


def _sketch(ordered: DataFrame, carried: dict, n_cells: int) -> np.ndarray:
    """Both rows of the sketch, 2 * n_cells bytes."""
    counted = ordered.mapInArrow(_count_cells(carried, n_cells), "block long, cells binary, n binary")
    sketch = np.zeros(2 * n_cells, np.uint8)
    for row in counted.repartition("block").mapInArrow(_add_blocks, "block long, n binary").collect():
        sketch[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["n"], np.uint8)
    return sketch


def _screen(carried: dict, sketch: np.ndarray, schema: list[str]) -> Callable:
    """All openings; alone marks those whose parent belongs to one conversation only."""
    n_cells = len(sketch) // 2

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in _openings(batches, carried):
            one, two = _cells(rows, "parent", n_cells)
            alone = (np.minimum(sketch[one], sketch[two + np.uint64(n_cells)]) == 1) & (rows["depth"] > 0)
            columns = {"conv_id": conv, **rows, "alone": alone}
            yield pa.RecordBatch.from_arrays([pa.array(columns[c].view(np.int64) if columns[c].dtype == np.uint64 else columns[c]) for c in schema], schema)

    return screen


def _join_hot(rows: DataFrame, found: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Join with a table that has one row a key and, in n_rows, the number of rows to meet it.

    Fewer than a thousand keys can hold more than a thousandth of all rows each. They are sent to the rows; the others are shuffled.
    """
    is_hot = F.col("n_rows") > max(HOT_ROWS, total // 1000)
    hot, others = found.where(is_hot).drop("n_rows"), found.where(~is_hot).drop("n_rows")
    if hot.isEmpty():
        return rows.join(others, keys)
    hot = F.broadcast(hot)
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(others, keys))


@dataclass
class PrefixTree:
    """Nodes, known by their smallest conversation and depth, and the conversations that end where several do."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame) -> PrefixTree:
    """Every distinct opening of the conversations, from the empty one down.

    turns needs conv_id, place, key_1, key_2 and n_bytes (see turn_digests). Places order the turns of a conversation and may have gaps.
    A row without keys is no turn but makes its conversation count. Turns are the same if both keys are.

    nodes: conv_id (the smallest one that opens so), depth (turns), parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (openings below, itself included, that no conversation continues), saved_bytes (bytes of text that need no second pass:
    over the openings below, itself included, those of the last turn for each conversation but one), n_ends and first_end (conversations that end here).
    ends: conv_id and depth of the node, and member, for nodes where several conversations end. No turns give no nodes.
    """
    order = ["conv_id", "place"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    turns = turns.withColumn("place", F.when(F.col("key_1").isNotNull(), F.col("place")))  # what is no turn comes first
    ordered = turns.select(*order, "key_1", "key_2", "n_bytes").repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    carried = _carried(ordered)
    slices = ordered.withColumn("slice", F.spark_partition_id())
    n_cells = min(MAX_CELLS, max(BLOCK, 1 << (4 * ordered.count()).bit_length()))
    schema = {"conv_id": kind, **dict.fromkeys(
        ("depth", "n_bytes", "bytes_before", "digest_1", "digest_2"), "long"), "is_end": "boolean", "alone": "boolean"}
    openings = slices.mapInArrow(_screen(carried, _sketch(slices, carried, n_cells), list(schema)), ", ".join(f"{c} {t}" for c, t in schema.items())).checkpoint()

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    alone = openings.where("alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("is_end"), none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_bytes"), F.when(F.col("is_end"), one).otherwise(none).alias("n_ends"),
        F.when(F.col("is_end"), F.col("conv_id")).alias("first_end"))

    # A conversation owns the nodes at which it is the smallest. Once it does, it owns all that follow, so what
    # a node sums up over its subtree is a sum over its conversations.
    rows, node = openings.where("not alone").drop("alone"), ["depth", "digest_1", "digest_2"]
    total = rows.count()
    owners = rows.groupBy(*node).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_rows"), F.count_if("is_end").alias("n_ends"))
    owners = owners.withColumn("childless", F.col("n_ends") == F.col("n_rows"))
    owned = _join_hot(rows, owners, node, total).checkpoint()
    mine = F.col("owner") == F.col("conv_id")
    members = owned.groupBy("conv_id").agg(
        F.count("*").alias("n_rows"), F.min(F.when(mine, F.col("depth"))).alias("owns_from"),
        F.coalesce(F.max(F.when(~mine, F.col("n_bytes"))), none).alias("bytes_shared"), F.max_by("owner", F.when(~mine, F.col("depth"))).alias("branches_off"),
        F.coalesce(F.max(F.when(F.col("is_end"), mine & F.col("childless"))), F.lit(True)).alias("is_leaf"))
    met = _join_hot(owned, members, ["conv_id"], total)

    def count(condition: Column) -> Column:
        return F.count_if(F.coalesce(condition, F.lit(False)))

    above = F.when(F.col("owns_from") < F.col("depth"), F.col("conv_id")).otherwise(F.col("branches_off"))
    shared = met.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min_by(above, "conv_id").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        count(~F.col("is_end") & (F.col("owns_from") <= F.col("depth") + 1)).alias("n_children"), count(F.col("is_leaf")).alias("n_leaves"),
        F.sum(F.greatest(F.col("bytes_shared") - F.col("bytes_before"), none)).alias("saved_bytes"),
        F.count_if("is_end").alias("n_ends"), F.min(F.when(F.col("is_end"), F.col("conv_id"))).alias("first_end"))
    ends = owned.where("is_end and n_ends > 1").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return PrefixTree(alone.unionByName(shared.select(alone.columns)), ends)


def list_digests(rows: DataFrame, keys: list[str], item: str) -> DataFrame:
    """SHA-256 of the items of each key in ascending order, joined by commas.

    Rows pass through in order, so the longest list needs no more memory than the shortest.
    """
    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in keys]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**dict(zip(keys, current, strict=True)), "sha256": sha.hexdigest()}])

        for batch in batches:
            for *key, value in zip(*[batch[c].to_pylist() for c in (*keys, item)], strict=True):
                if key != current:
                    if current is not None:
                        yield done()
                    current, sha = key, hashlib.sha256(str(value).encode())
                else:
                    sha.update(f",{value}".encode())
        if current is not None:
            yield done()

    return rows.repartition(*keys).sortWithinPartitions(*keys, item).select(*keys, item).mapInArrow(digest, ", ".join([*kinds, "sha256 string"]))
