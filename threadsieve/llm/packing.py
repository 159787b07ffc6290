"""Packing tokenised documents into training sequences of several lengths.

Documents are tokenised, closed with an end id, and routed by length to context
tiers (1024, 512 and 256 tokens by default).  Full windows of the longest tier
are cut off long documents first.  Then each tier is packed from the longest
down: its largest piece opens a window, and the largest pieces that still fit,
from that tier or a shorter one, fill the gap; only a gap smaller than every
waiting piece is filled by cutting one.  What is left at the end of a task is
laid out in windows of smaller powers of two, so no sequence needs padding.

Every Spark task packs the documents it reads, in one pass and with at most one
batch in memory; no text is shuffled.  The packed pieces are stored once, and
from each task's number of sequences per context length follows every
sequence's place among all.  Step groups are cut from that order, so all of
them hold the same number of tokens, whatever their context length; only the
very last may hold fewer.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadsieve.session import scratch_path

CONTEXTS = (1024, 512, 256)
STEP_TOKENS = 65_536
END_ID = 0

_END_OF_TEXT = "<|endoftext|>"
#: The split pattern that this byte-level vocabulary was made with, in a form that does not backtrack.
_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
           "offset long, context long, task long, place long")
_OUTPUT_ROWS = 2_000


def load_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


class Packer:
    """Lays pieces of documents into windows; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, contexts: tuple[int, ...], task: int):
        self.contexts = sorted(contexts, reverse=True)
        self.task = task
        self.next_id = task << 40
        self.waiting: dict[int, list] = defaultdict(list)
        self.lengths = 0  # bit n is set while a piece of n tokens waits
        self.tokens = 0
        self.emitted: dict[int, int] = defaultdict(int)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, n = self.contexts[0], len(ids)
        full = n - n % longest
        for start in range(0, full, longest):
            self._emit(longest, [(doc_id, start, ids[start:start + longest], n)])
        if full < n:
            self._wait((doc_id, full, ids[full:], n))

    def _wait(self, piece: tuple) -> None:
        n = len(piece[2])
        self.waiting[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def _take(self, n: int) -> tuple:
        piece = self.waiting[n].pop()
        if not self.waiting[n]:
            self.lengths &= ~(1 << n)
        self.tokens -= n
        return piece

    def _largest(self, most: int) -> int:
        """The length of the largest waiting piece of at most ``most`` tokens; 0 if none."""
        fits = self.lengths & ((1 << (most + 1)) - 1)
        return max(0, fits.bit_length() - 1)

    def _fill(self, context: int) -> None:
        window, gap = [], context
        while gap:
            if n := self._largest(gap):
                piece = self._take(n)
            else:
                doc_id, start, ids, total = self._take((self.lengths & -self.lengths).bit_length() - 1)
                piece = (doc_id, start, ids[:gap], total)
                self._wait((doc_id, start + gap, ids[gap:], total))
            window.append(piece)
            gap -= len(piece[2])
        self._emit(context, window)

    def _emit(self, context: int, window: list) -> None:
        at = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, at, context, self.task, self.emitted[context]))
            at += len(ids)
        self.next_id += 1
        self.emitted[context] += 1

    def pack(self) -> None:
        """Pack whole windows; less than one window of the longest tier keeps waiting."""
        for context, shorter in zip(self.contexts, [*self.contexts[1:], 0], strict=True):
            while self.tokens >= self.contexts[0] and self._largest(context) > shorter:
                self._fill(context)

    def finish(self) -> None:
        self.pack()
        while self.tokens:
            self._fill(1 << (min(self.tokens, self.contexts[0]).bit_length() - 1))


def _pack(ranks_file: str, contexts: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks_file)
        packer = Packer(contexts, TaskContext.get().partitionId())
        for batch in batches:
            seen: dict[str, np.ndarray] = {}
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py() or ""
                if (ids := seen.get(text)) is None:
                    ids = seen[text] = np.append(tokenizer.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")
                packer.add(doc_id.as_py(), ids)
                if len(packer.rows) >= _OUTPUT_ROWS:
                    yield _batch(packer)
            packer.pack()
            yield _batch(packer)
        packer.finish()
        yield _batch(packer)

    return run


def _batch(packer: Packer) -> pa.RecordBatch:
    columns = list(zip(*packer.rows, strict=True)) or [()] * 10
    packer.rows = []
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "task", "place"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)


def _with_step_groups(pieces: DataFrame, step_tokens: int) -> DataFrame:
    """Number the step groups over all tasks.

    Longer contexts come first.  Lengths are powers of two, so every sequence
    begins at a multiple of its own length and none spans two groups.
    """
    tokens = pieces.where("offset = 0").groupBy("context", "task").agg((F.count("*") * F.col("context")).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy(F.desc("context"), "task")) - F.col("tokens")
    # One row per task and length, so it stays small whatever the documents' size.
    first = F.broadcast(tokens.select("context", "task", before.alias("before")))
    group = F.floor((F.col("before") + F.col("place") * F.col("context")) / step_tokens).cast("long")
    return pieces.join(first, ["context", "task"]).withColumn("step_group", group).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group")


def packed_sequences(docs: DataFrame, ranks_file: str | None = None, contexts: tuple[int, ...] = CONTEXTS,
                     step_tokens: int = STEP_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences without padding.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` in the
    document's ids; ``ids``, the piece's ids as little-endian unsigned 32-bit
    numbers; ``doc_tokens``, the document's ids with its end id; and its place,
    ``sequence_id`` and ``offset``, with the sequence's ``context`` length and
    ``step_group``.  Contexts are powers of two, and ``step_tokens`` is a
    multiple of the longest.  ``ranks_file`` defaults to the 50k byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names.

    A null or empty text is just an end id.  Repeated rows are packed each, and
    a null id stays null.  An empty table has no sequences.
    """
    if any(c < 1 or c & (c - 1) for c in contexts):
        raise ValueError(f"context lengths must be powers of two: {contexts}")
    if step_tokens < 1 or step_tokens % max(contexts):
        raise ValueError(f"a step must hold whole sequences of {max(contexts)} tokens: {step_tokens}")
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    path = scratch_path(docs.sparkSession, "packed-pieces")
    texts.mapInArrow(_pack(ranks_file, tuple(contexts)), _PIECES).write.parquet(path)
    return _with_step_groups(docs.sparkSession.read.schema(_PIECES).parquet(path), step_tokens)
