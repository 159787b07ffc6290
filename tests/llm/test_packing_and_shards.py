import collections
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import ODD_TEXTS, documents, sentence
from threadsieve.llm.packing import packed_sequences
from threadsieve.llm.sharding import assign_shards, hilbert_index, write_shards


def test_pieces_restore_every_document_without_padding(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [sentence(rng, n) for n in (3, 40, 200, 900, 2500)] + ["don't  stop <|endoftext|> 世界 🙂\u2003x\r\n\r\n", "a\n \n b   c"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces = packed_sequences(documents(spark, texts).repartition(3)).collect()
    restored, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = restored.setdefault(p["doc_id"], [])
        assert p["start"] == len(ids) and p["doc_tokens"] == len(expected[p["doc_id"]])
        ids += np.frombuffer(p["ids"], "<u4").tolist()
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"], p["context"]))
    assert restored == expected
    for parts in sequences.values():
        ends = list(itertools.accumulate(n for _, n, _ in sorted(parts)))
        assert [at for at, _, _ in sorted(parts)] == [0, *ends[:-1]] and {c for *_, c in parts} == {ends[-1]}


def test_step_groups_hold_equal_numbers_of_tokens(spark):
    rng = random.Random(3)
    docs = documents(spark, [sentence(rng, rng.choice((5, 60, 300, 800))) for _ in range(90)]).repartition(7)
    pieces = packed_sequences(docs, step_tokens=4096).collect()
    tokens, groups = collections.Counter(), collections.defaultdict(set)
    for p in pieces:
        tokens[p["step_group"]] += p["length"]
        groups[p["sequence_id"]].add(p["step_group"])
    assert sorted(tokens) == list(range(len(tokens))) and len(tokens) > 5
    assert {tokens[g] for g in range(len(tokens) - 1)} == {4096} and tokens[len(tokens) - 1] <= 4096
    assert all(len(g) == 1 for g in groups.values())
    assert packed_sequences(docs.limit(0)).count() == 0


def test_lengths_that_do_not_fit_are_refused(spark):
    with pytest.raises(ValueError):
        packed_sequences(documents(spark, ["x"]), contexts=(1000,))
    with pytest.raises(ValueError):
        packed_sequences(documents(spark, ["x"]), step_tokens=1500)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(itertools.product(range(8), repeat=3))).T
    order = np.argsort(hilbert_index(points, 3))
    assert sorted(hilbert_index(points, 3)) == list(range(512))
    assert set(np.abs(np.diff(points[:, order], axis=1)).sum(axis=0)) == {1}


@pytest.mark.parametrize("n", [0, 5, 100])
def test_shards_differ_by_one_row_at_most(spark, n):
    texts = (ODD_TEXTS * 13)[:n]
    rows = assign_shards(documents(spark, texts).repartition(4), shards=7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(n))
    slots = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all((r["size"], r["text_crc32"]) == (len((texts[r["doc_id"]] or "").encode()) + 8, zlib.crc32((texts[r["doc_id"]] or "").encode())) for r in rows)


def test_sources_with_a_common_beginning_stay_together(spark):
    rows = [(i, "same size", "en", f"https://www.example.org/{i % 8}") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = assign_shards(docs, shards=8).select("doc_id", "shard").collect()
    assert len({(r["shard"], r["doc_id"] % 8) for r in placed}) == 8


def test_written_shards(spark, tmp_path):
    docs = documents(spark, ODD_TEXTS)
    write_shards(docs, assign_shards(docs, shards=3), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == 3
