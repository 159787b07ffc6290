"""Finding benchmark test items inside documents: size-partitioned MinHash containment search.

A test item is short, a document may be very long, so the item's share of the
document says nothing.  Items are therefore partitioned by size (powers of two
of their shingles), and for each partition every document is seen through
overlapping windows 1.5 times as long as the partition's largest item.  Any
passage as long as an item lies inside one window, where it makes up at least
a quarter of the shingles, so one of a few dozen MinHash values agrees all but
surely.  An agreeing window only proposes its item; the exact share of the
item's distinct shingles found in the document decides.

Words are compared without case and ASCII punctuation, since copied passages
often differ in both.  However many items there are, the documents are read
once: tasks look their windows' values up in a bitmap of all items' values,
whose size is fixed, and pass on only documents with a hit.  Those meet the
items in a join.  A fuller bitmap lets more documents pass and loses none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadsieve.llm.lineage import cut
from threadsieve.llm.shingles import (
    IS_SPACE_OR_PUNCTUATION,
    mix,
    row_blocks,
    shingle_hashes,
    shingle_sets,
    utf8_buffer,
    word_hashes,
)

HASHES = 48
#: The bitmap has a small part, which is looked up first, and a large one; together 8 MB.
SMALL_BITS = 1 << 20
LARGE_BITS = 1 << 26
#: Item shingles, in bytes, that one document is compared with at a time.
ITEM_BLOCK_BYTES = 8_000_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)

_ITEMS = "item_id long, set_key binary, half long, shingles binary, keys array<long>, bits array<long>"
_CANDIDATES = "row long, doc_id long, text string, keys array<long>"
_CONFIRMED = "doc_id long, set_key binary, item_shingles long, shared_shingles long"
_FOUND = "doc_id long, item_id long, item_shingles long, shared_shingles long"


def _small_bits(k: int, half: int, values: np.ndarray) -> np.ndarray:
    return (values + np.uint32((k * 0x9E3779B1 + half * 0x85EBCA77) & 0xFFFFFFFF)) & np.uint32(SMALL_BITS - 1)


def _value_keys(k: int, half: int, values: np.ndarray) -> np.ndarray:
    """One number for hash function, size partition and MinHash value."""
    return mix(values.astype(np.uint64) | np.uint64(k << 32 | half.bit_length() << 40))


def _large_bits(keys: np.ndarray) -> list[np.ndarray]:
    return [((keys >> np.uint64(shift)) & np.uint64(LARGE_BITS - 1)) + np.uint64(SMALL_BITS) for shift in (0, 19, 38)]


def _item_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle set, size partition and MinHash values of every item that has words."""
    types = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    for batch in batches:
        rows = []
        for item_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), IS_SPACE_OR_PUNCTUATION), strict=True):
            if not len(shingles):
                continue
            half = 1 << max(0, (len(shingles) - 1).bit_length() - 1)
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            samples = [(values * _FACTORS[k] + _TERMS[k]).min(keepdims=True) for k in range(HASHES)]
            keys = np.concatenate([_value_keys(k, half, s) for k, s in enumerate(samples)])
            bits = np.concatenate([*(_small_bits(k, half, s).astype(np.uint64) for k, s in enumerate(samples)), *_large_bits(keys)])
            rows.append((item_id, hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), half, shingles.tobytes(),
                         keys.view(np.int64), bits.view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["item_id", "set_key", "half", "shingles", "keys", "bits"])


def _bitmap(items: DataFrame) -> np.ndarray:
    """All items' bits as bytes; tasks combine them, so at most one row per 64 bits arrives here."""
    words = (items.select(F.explode("bits").alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("bits")).toPandas())
    bitmap = np.zeros((SMALL_BITS + LARGE_BITS) // 64, np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def _is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _hits(hashes: np.ndarray, rows: np.ndarray, halves: list[int], small: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, key) of all windows whose value is in the bitmap; a window that spans several rows counts for each."""
    found_rows, found_keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    padded = np.concatenate((hashes, np.full(-len(hashes) % halves[-1], hashes[-1], np.uint64)))
    values = (padded >> np.uint64(32)).astype(np.uint32)
    for k in range(HASHES):
        least, reached = values * _FACTORS[k] + _TERMS[k], 1
        for half in halves:
            while reached < half:
                least, reached = np.minimum(least[::2], least[1::2]), reached * 2
            windows = least.copy()
            windows[:-1] = np.minimum(windows[:-1], least[1:])
            windows[:-2] = np.minimum(windows[:-2], least[2:])
            at = np.flatnonzero(small[_small_bits(k, half, windows)])
            keys = _value_keys(k, half, windows[at])
            inside = np.logical_and.reduce([_is_set(bitmap, bits) for bits in _large_bits(keys)])
            at, keys = at[inside], keys[inside]
            if not len(at):
                continue
            first = np.searchsorted(rows, at * half, "right") - 1
            spanned = np.minimum(np.searchsorted(rows, (at + 3) * half, "left"), len(rows) - 1) - first
            begins = np.cumsum(spanned) - spanned
            found_rows.append(np.arange(spanned.sum()) + np.repeat(first - begins, spanned))
            found_keys.append(np.repeat(keys, spanned))
    pairs = np.unique(np.rec.fromarrays((np.concatenate(found_rows), np.concatenate(found_keys)), names="row,key"))
    return pairs["row"], pairs["key"]


def _candidates(halves: list[int], shared_bitmap):
    """Documents with a window that agrees with some item, with the agreeing keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared_bitmap.value
        small = np.unpackbits(bitmap[:SMALL_BITS // 8], bitorder="little").view(bool)
        next_row = TaskContext.get().partitionId() << 40
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            for i, j in row_blocks(offsets):
                hashes, at = shingle_hashes(*word_hashes(data, offsets[i:j + 1], IS_SPACE_OR_PUNCTUATION))
                if not len(hashes):
                    continue
                rows, keys = _hits(hashes, at, halves, small, bitmap)
                hit, begins = np.unique(rows, return_index=True)
                taken = batch.take(pa.array(hit + i))
                lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(keys)), pa.int32()), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(next_row, next_row + len(hit))), *taken.columns, lists],
                                                 ["row", "doc_id", "text", "keys"])
                next_row += len(hit)

    return run


def _confirm(percent: int):
    """The items of each row that are in its text, by all distinct shingles of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, items, inside in zip(batch.column(0), batch.column(2), shingle_sets(batch.column(1), IS_SPACE_OR_PUNCTUATION), strict=True):
                for item in items:
                    shingles = np.frombuffer(item["shingles"].as_buffer(), np.uint64)
                    at = np.searchsorted(inside, shingles)
                    shared = int((inside[np.minimum(at, len(inside) - 1)] == shingles).sum()) if len(inside) else 0
                    if 100 * shared >= percent * len(shingles):
                        found.append((doc_id.as_py(), item["set_key"].as_py(), len(shingles), shared))
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
                                             ["doc_id", "set_key", "item_shingles", "shared_shingles"])

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold at least ``percent`` per cent of a test item's distinct five-word shingles.

    Returns ``(doc_id, item_id, item_shingles, shared_shingles)``, one row for
    each document and item found in it; clean documents have no row.  A null or
    blank text or item matches nothing.  An item of one to four words matches
    only a document that consists of those words.  Repeated rows are reported
    each, with the ids they carry, null included.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    items = cut(benchmark.select(benchmark[item_column].cast("long"), benchmark[item_text_column]).mapInArrow(_item_profiles, _ITEMS))
    halves = sorted(r["half"] for r in items.select("half").distinct().collect())
    if not halves:
        return spark.createDataFrame([], _FOUND)
    candidates = cut(texts.mapInArrow(_candidates(halves, spark.sparkContext.broadcast(_bitmap(items))), _CANDIDATES))

    sets = items.dropDuplicates(["set_key"])
    proposed = (candidates.select("row", F.explode("keys").alias("key"))
                .join(sets.select("set_key", F.explode("keys").alias("key")), "key").select("row", "set_key").distinct())
    running = F.sum(F.length("shingles")).over(Window.partitionBy("row").orderBy("set_key"))
    wanted = (proposed.join(sets.select("set_key", "shingles"), "set_key")
              .withColumn("block", (running / ITEM_BLOCK_BYTES).cast("long"))
              .groupBy("row", "block").agg(F.collect_list(F.struct("set_key", "shingles")).alias("items")))
    confirmed = candidates.join(wanted, "row").select("doc_id", "text", "items").mapInArrow(_confirm(percent), _CONFIRMED)
    return confirmed.join(items.select("set_key", "item_id"), "set_key").select("doc_id", "item_id", "item_shingles", "shared_shingles")
