"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A conversation is the row of its turns' ids, 128-bit digests of role and text.
Conversations are dealt to shards by ranges of these rows, so each shard holds
a stretch of the trie in order.  A shard is read in blocks; a block's rows
become a padded matrix of turn ids, ordered with numpy's lexsort.  Comparing
each row with the one above and carrying changes to the right marks where nodes
start, and ``reduceat`` then sums up the nodes of every depth at once.

Only nodes on the first or last row of a block can go on in the next.  Their
parts are brought together by node, in order, and summed.  No step holds more
than a block, however many conversations are alike.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadsieve.llm.lineage import cut

#: Cells of one padded matrix; a single longer conversation is a block of its own.
BLOCK_CELLS = 1 << 18
ID_BYTES = 16

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTS = ("node binary, parent binary, block long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends binary, ends_sha256 string")
_MERGED = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """With how many equal turns two rows of turn ids begin; -1 if there is no row to compare with."""
    return -1 if a is None or b is None else len(os.path.commonprefix([a, b])) // ID_BYTES


def _padded(parts: list[bytes], lengths: np.ndarray, width: int, kind: str, per_turn: int) -> np.ndarray:
    """Rows of different lengths as a matrix (rows, width, values per turn) with zeros at the end."""
    matrix = np.zeros((len(parts), width, per_turn), kind)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(parts), kind).reshape(-1, per_turn)
    return matrix


def _node_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes on a path from the root down to ``depth``."""
    running, keys = hashlib.blake2b(digest_size=ID_BYTES), []
    for d in range(depth + 1):
        if d:
            running.update(path[(d - 1) * ID_BYTES:d * ID_BYTES])
        keys.append(running.copy().digest())
    return keys


def block_nodes(conv_ids: np.ndarray, paths: list[bytes], sizes: list[np.ndarray], before: int, after: int, number: int) -> pa.RecordBatch:
    """The nodes of one block; ``before`` and ``after`` say how many turns its ends share with the rows around it."""
    lengths = np.array([len(p) // ID_BYTES for p in paths])
    width = int(lengths.max())
    ids = _padded(paths, lengths, width, ">u8", 2).astype(np.uint64)
    order = np.lexsort((conv_ids, *(ids[:, c, half] for c in reversed(range(width)) for half in (1, 0))))
    ids, lengths, conv_ids = ids[order], lengths[order], conv_ids[order]
    tokens = _padded([s.tobytes() for s in sizes], np.array([len(s) for s in sizes]), width, "i8", 1)[order, :, 0]

    changed = np.ones((len(ids), width), bool)
    changed[1:] = np.logical_or.accumulate((ids[1:] != ids[:-1]).any(axis=2), axis=1)
    shared = np.minimum((~changed).sum(axis=1), lengths)
    shared[0] = before
    next_shared = np.append(shared[1:], after)

    depths = np.arange(width + 1)[:, None]
    active = lengths >= depths
    starts = np.vstack((np.zeros((1, len(ids)), bool), changed.T))
    starts[:, 0] = True
    depth_of, row_of = np.nonzero(active)
    begin = np.flatnonzero(starts[active])
    node_of = np.zeros(active.shape, np.int64)
    node_of[active] = np.cumsum(starts[active]) - 1

    repeated = np.where(np.arange(width) < shared[:, None], tokens, 0)
    saved = np.cumsum(repeated[:, ::-1], axis=1)[:, ::-1]
    saved = np.hstack((saved[:, :1] if width else np.zeros((len(ids), 1), np.int64), saved))
    depth, first_row = depth_of[begin], row_of[begin]
    ends = np.add.reduceat((lengths[row_of] == depth_of).astype(np.int64), begin)
    sums = {
        "n_convs": np.diff(np.append(begin, len(row_of))),
        "n_children": np.add.reduceat(((shared[row_of] <= depth_of) & (lengths[row_of] > depth_of)).astype(np.int64), begin),
        "n_leaves": np.add.reduceat((next_shared < lengths)[row_of].astype(np.int64), begin),
        "saved_tokens": np.add.reduceat(saved[row_of, depth_of], begin),
    }
    conv_id = np.minimum.reduceat(conv_ids[row_of], begin)
    above = np.where(depth > 0, node_of[depth - 1, first_row], -1)

    key: list[bytes | None] = [None] * len(begin)
    for row, last in ((0, before), (len(ids) - 1, after)):
        if last >= 0:
            path = paths[order[row]]
            for d, k in enumerate(_node_keys(path, min(last, len(path) // ID_BYTES))):
                key[node_of[d, row]] = k
    texts: list[bytes | None] = [b""] * len(begin)
    digests: list[str | None] = [_NO_ENDS] * len(begin)
    for k in np.flatnonzero(ends):
        texts[k] = ",".join(map(str, conv_ids[first_row[k]:first_row[k] + ends[k]].tolist())).encode()
    for k, node in enumerate(key):
        if node is not None:
            digests[k] = None
        else:
            digests[k], texts[k] = hashlib.sha256(texts[k]).hexdigest() if texts[k] else _NO_ENDS, None
    parent = [key[p] if p >= 0 else None for p in above]
    known = pa.array(conv_id[above], pa.int64(), mask=np.array([p < 0 or key[p] is not None for p in above]))
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.binary()), pa.array(parent, pa.binary()), pa.array(np.full(len(begin), number)), pa.array(depth), pa.array(conv_id), known,
         *(pa.array(sums[s]) for s in _SUMS), pa.array(texts, pa.binary()), pa.array(digests, pa.string())],
        [field.split()[0] for field in _PARTS.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[tuple[int, list[tuple]]]:
    """Consecutive rows (conv_id, path, sizes) in blocks of bounded matrices, each with its shard."""
    block, width, shard = [], 0, 0
    for batch in batches:
        for shard, conv_id, path, sizes in zip(*(c.to_pylist() if k < 3 else c for k, c in enumerate(batch.columns)), strict=True):
            wider = max(width, len(path) // ID_BYTES + 1)
            if block and wider * (len(block) + 1) > cells:
                yield shard, block
                block, wider = [], len(path) // ID_BYTES + 1
            width = wider
            block.append((conv_id, path, sizes.values.to_numpy(zero_copy_only=False).astype(np.int64)))
    if block:
        yield shard, block


def _summarise(borders: dict[int, tuple[int, int]], cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, number, before = _blocks(batches, cells), 0, None
        shard, block = next(blocks, (0, None))
        while block:
            _, following = next(blocks, (0, None))
            first, last = borders[shard]
            before = first if before is None else before
            after = last if following is None else shared_turns(block[-1][1], following[0][1])
            ids, paths, sizes = zip(*block, strict=True)
            yield block_nodes(np.array(ids, np.int64), list(paths), list(sizes), before, after, (shard << 32) + number)
            block, before, number = following, after, number + 1

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the parts of each node; they come in order, so the ids of its ends can be digested as they pass."""
    names = [field.split()[0] for field in _MERGED.split(", ")]
    whole, digest, done = None, None, []

    def finished() -> tuple:
        return (*whole.values(), digest.hexdigest())

    def batch() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n in ("node", "parent") else pa.string() if n == "ends_sha256" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    any_ends = False
    for parts in batches:
        for part in parts.to_pylist():
            if whole is None or part["node"] != whole["node"]:
                if whole is not None:
                    done.append(finished())
                whole, digest, any_ends = {n: part[n] for n in names[:-1]}, hashlib.sha256(), False
            else:
                whole["conv_id"] = min(whole["conv_id"], part["conv_id"])
                for name in _SUMS:
                    whole[name] += part[name]
            if part["ends"]:
                digest.update(b"," * any_ends + part["ends"])
                any_ends = True
        yield batch()
        done = []
    if whole is not None:
        done.append(finished())
    yield batch()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: each conversation's turn ids in one binary, and the bytes of its texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.octet_length(text).cast("long").alias("size"))
    listed = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every beginning that conversations have, from the empty one on.

    ``turns`` has columns conv_id, turn, role and text; ``conversations``, if
    given, has a column conv_id that may name conversations without turns.
    Turns are taken in order of ``turn``, null first; of equal ones the order
    is fixed but arbitrary.  A null role or text is empty.  Rows without a
    conv_id are no conversation and are left out.

    Returns, per node: ``conv_id``, the smallest conversation that begins so;
    ``depth``, its number of turns; ``parent_conv_id``, the same for the node
    above (null for the root); ``n_convs``, the conversations that begin so;
    ``n_children``; ``n_leaves``, nodes without children at or below it;
    ``saved_tokens``, the bytes that need not be read again at or below it if
    each node's last text is read once; and ``ends_sha256``, a digest of the
    ids of the conversations that end there, ascending and joined by commas.
    Without any conversation there are no rows.
    """
    placed = cut(conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                 .select(F.spark_partition_id().cast("long").alias("shard"), "conv_id", "path", "sizes"))

    @F.pandas_udf("long")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([shared_turns(*pair) for pair in zip(a, b, strict=True)], dtype="int64")

    # One row per shard; only numbers reach the driver.
    in_order = Window.orderBy("shard")
    ranges = placed.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    around = ranges.select("shard", "first", "last", F.lag("last").over(in_order).alias("above"), F.lead("first").over(in_order).alias("below"))
    borders = {r[0]: (r[1], r[2]) for r in around.select("shard", shared("above", "first"), shared("last", "below")).collect()}

    parts = cut(placed.mapInArrow(_summarise(borders, BLOCK_CELLS), _PARTS))
    split = parts.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "block")
    merged = cut(split.select(*parts.columns).mapInArrow(_merge, _MERGED))
    nodes = (parts.where("node IS NULL").drop("node", "block", "ends")
             .unionByName(merged.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long"))))
    found = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    below = nodes.where("parent IS NOT NULL").join(found, "parent").withColumn("parent_conv_id", F.col("found"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    return nodes.where("parent IS NULL").select(columns).unionByName(below.select(columns))
