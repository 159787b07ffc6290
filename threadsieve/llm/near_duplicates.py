"""Near-duplicate classes of documents: MinHash bands, odd sketches, exact confirmation.

A document is its set of distinct five-word shingles.  Two documents are
linked if the sets' Jaccard similarity reaches a threshold; a class is all
that links connect.  The steps, each linear in the documents:

1. One pass over the texts yields, per document, the set's digest, MinHash
   samples in bands, and an odd sketch: a parity bitmap in which each sample
   flips one bit.  Documents with the same digest have the same set, so only
   the smallest id of each goes on.
2. In every band bucket the members are compared with the bucket's smallest
   id only.  The number of differing bits of two odd sketches estimates how
   many samples differ, which is most precise for very similar sets (Mitzenmacher, Pagh
   and Pham, "Efficient Estimation for High Similarities using Odd Sketches",
   2014); pairs clearly below the threshold go no further.
3. The remaining pairs are confirmed on the full shingle sets, and connected.
4. Buckets that still hold several classes may hide links between members that
   are not the bucket's smallest.  There, members outside the bucket's largest
   class are compared with all others, block by block, on the full sets.

No step lists the pairs of a bucket or class as rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsieve.llm.components import connected_components
from threadsieve.llm.lineage import cut
from threadsieve.llm.shingles import mix, row_blocks, shingle_hashes, shingle_sets, utf8_buffer, word_hashes

BAND_ROWS = 6
#: Bands are added until a pair at the threshold shares none with at most this chance.
MISSED_PAIRS = 1e-6
SKETCH_WORDS = 8
#: Odd sketches only drop pairs estimated this far below the threshold, over five standard errors.
SKETCH_MARGIN = 0.15
#: Members of one bucket that are compared with each other in one task, about, and their shingles in all.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1_000_000

_PROFILE = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"
_SAMPLE_BLOCK = 2048


def band_count(similarity: float) -> int:
    return math.ceil(math.log(MISSED_PAIRS) / math.log(1 - similarity ** BAND_ROWS))


def most_differing_bits(similarity: float, samples: int) -> int:
    """Bits in which the odd sketches of two sets differ, on average, at the lowest similarity worth confirming."""
    bits = 64 * SKETCH_WORDS
    flips = 2 * samples * (1 - max(0.0, similarity - SKETCH_MARGIN))
    return math.ceil(bits / 2 * (1 - (1 - 2 / bits) ** flips))


def minhash_samples(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set of shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), _SAMPLE_BLOCK):
        hashed = values[i:i + _SAMPLE_BLOCK, None] * factors
        hashed += terms
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap of 64-bit words in which every sample has flipped one bit."""
    at = mix(samples.astype(np.uint64) + (np.arange(1, len(samples) + 1, dtype=np.uint64) << np.uint64(32)))
    flips = np.bincount((at % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _profiles(bands: int):
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 32, bands * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
    terms = random.integers(0, 1 << 32, bands * BAND_ROWS, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        names = mix(np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            for i, j in row_blocks(offsets):
                hashes, at = shingle_hashes(*word_hashes(data, offsets[i:j + 1]))
                sizes, keys, banded, sketches = [], [], [], []
                for r in range(j - i):
                    distinct = np.unique(hashes[at[r]:at[r + 1]])
                    sizes.append(len(distinct))
                    keys.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
                    if len(distinct):
                        samples = minhash_samples(distinct, factors, terms)
                        rows = (samples.astype(np.uint64).reshape(bands, BAND_ROWS) * weights).sum(axis=1, dtype=np.uint64)
                        banded.append(mix(rows ^ names).view(np.int64))
                        sketches.append(odd_sketch(samples))
                    else:
                        banded.append([])
                        sketches.append([])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(banded, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return run


def _differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCH_WORDS)), F.lit(0))


def _alike(pairs: DataFrame, sketches: DataFrame, most_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` whose odd sketches do not rule a link out."""
    first = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
    second = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
    return (pairs.join(second, "b").join(first, "a")
            .where(_differing_bits("sketch_a", "sketch_b") <= most_bits).select("a", "b"))


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            linked = []
            for k, (a, other) in enumerate(zip(batch.column(0).to_pylist(), shingle_sets(batch.column(3)), strict=True)):
                if a != last:
                    last, one = a, next(shingle_sets(batch.column(2).slice(k, 1)))
                both = np.concatenate((one, other))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = cut(texts.join(needed.hint("shuffle_hash"), "doc_id", "left_semi"))
    return cut(
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent), "a long, b long"))


def _compare_blocks(percent: int):
    """Links between two blocks of documents, at most one from each document to each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                few, others = (batch.column(c).slice(k, 1).flatten() for c in (0, 1))
                sets = list(shingle_sets(others.field("text")))
                sizes = np.array([len(s) for s in sets])
                shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                ids, classes = others.field("doc_id").to_numpy(), others.field("component").to_numpy()
                found = []
                for b, own, one in zip(few.field("doc_id").to_pylist(), few.field("component").to_pylist(), shingle_sets(few.field("text")), strict=True):
                    same = one[np.minimum(np.searchsorted(one, shingles), len(one) - 1)] == shingles
                    shared = np.bincount(owner[same], minlength=len(sets))
                    linked = np.flatnonzero((100 * shared >= percent * (sizes + len(one) - shared)) & (classes != own))
                    found += [(int(ids[linked[i]]), b) for i in np.unique(classes[linked], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in (0, 1)], ["a", "b"])

    return run


def _hidden_links(texts: DataFrame, members: DataFrame, leaders: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between different classes of one bucket, neither end being the bucket's smallest id.

    A bucket's members are dealt to blocks of bounded number and length.  Blocks of members
    outside the largest class meet all blocks, and only links leave a task.
    """
    classed = (members.join(leaders.where("n > 2"), "bucket").where("doc_id <> leader")
               .join(components, F.col("doc_id") == F.col("node"), "left")
               .select("bucket", "n", "total", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    largest = (classed.groupBy("bucket", "component").count()
               .groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                      F.count("*").alias("classes")).where("classes > 1").drop("classes"))
    mixed = cut(classed.join(largest, "bucket").select(
        "bucket", "doc_id", "component", (F.col("component") != F.col("largest")).alias("few"),
        F.expr(f"pmod(xxhash64(doc_id), greatest(n div {BLOCK_DOCUMENTS}, total div {BLOCK_SHINGLES}) + 1)").alias("block")))
    needed = texts.join(mixed.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    blocks = cut(mixed.join(needed, "doc_id").groupBy("bucket", "block", "few")
                 .agg(F.collect_list(F.struct("doc_id", "component", "text")).alias("docs")))
    outside = blocks.where("few").select("bucket", F.col("block").alias("first"), F.col("docs").alias("outside"))
    return cut(outside.join(blocks, "bucket").where("NOT few OR block >= first").select("outside", "docs")
               .mapInArrow(_compare_blocks(percent), "a long, b long"))


def near_duplicate_classes(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of every document under links of at least ``percent`` per cent shingle similarity.

    Returns one row ``(doc_id, n_shingles, component_id, kept)`` per input
    row: the size of its shingle set, the smallest id its links reach, and
    whether that is its own.  A null or blank text has no shingles and is
    linked with nothing.  A row without an id stays by itself with a null
    class and is kept.  Rows that repeat an id are reported each.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    bands = band_count(percent / 100)
    most_bits = most_differing_bits(percent / 100, bands * BAND_ROWS)
    profiles = cut(texts.mapInArrow(_profiles(bands), _PROFILE))

    copies = (profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
              .groupBy("set_key").agg(F.min("doc_id").alias("first_id")))
    distinct = cut(profiles.join(copies, (F.col("doc_id") == F.col("first_id")) & (profiles.set_key == copies.set_key), "left_semi")
                   .select("doc_id", "n_shingles", "bands", "sketch"))
    sketches = distinct.select("doc_id", "sketch")
    members = distinct.select(F.explode("bands").alias("bucket"), "doc_id")
    leaders = cut(distinct.select(F.explode("bands").alias("bucket"), "doc_id", "n_shingles").groupBy("bucket")
                  .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1"))

    pairs = (members.join(leaders, "bucket").where("doc_id <> leader")
             .select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _links(texts, cut(_alike(pairs, sketches, most_bits)), percent)
    components = connected_components(links)
    hidden = _hidden_links(texts, members, leaders, components, percent)
    if not hidden.isEmpty():
        components = connected_components(links.unionByName(hidden))

    classes = (copies.join(components, F.col("first_id") == F.col("node"), "left")
               .select("set_key", F.coalesce("component", "first_id").alias("class_id")))
    return (profiles.join(classes, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
