"""Order-preserving packing of documents into training sequences.

Documents keep their order and are cut into windows of at most `WINDOW` tokens. Where to cut is a
shortest-path problem over document ends, sentence ends and, in long sentences, some places between:
a window costs its padding, and a cut inside a document costs a penalty. Since padding is linear in
the window's start, the best start is the minimum of a sliding window, which a monotone queue gives
in constant time per cut. Each partition packs its own documents as a stream; nothing is shuffled.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from propensa.llm.batches import only, slices
from propensa.llm.boundary_bpe import byte_symbols, definition

BYTE_FILE = "byte_bpe_50k.json"
WINDOW = 1024
#: Tokens after which a stretch of documents is cut into windows.
STRETCH = 256 * WINDOW
#: What a cut costs, in tokens of padding.
SENTENCE_CUT, WORD_CUT = 4, 48
#: Places to cut in a longer sentence lie so many tokens apart.
STEP = 32
#: How the vocabulary's text is split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Blanks in a row from which a stretch is encoded on its own.
LONG_BLANKS = 100_000
BLANKS = regex.compile(r"\s{%d,}+" % LONG_BLANKS)
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def token_bytes(tokenizer: dict) -> dict[bytes, int]:
    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}


def encoding(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE file of the tokenizers library as a tiktoken encoding, which gives the same ids faster."""
    tokenizer = json.loads(definition)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=token_bytes(tokenizer), special_tokens=special)


class Encoder:
    """Ids of texts. Very long blank stretches, which the library's search for pieces can't take, are encoded on their own."""

    def __init__(self, definition: str):
        self.text = encoding(definition)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=token_bytes(json.loads(definition)), special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_BLANKS or not (stretches := list(BLANKS.finditer(text))):
            return self.text.encode(text, allowed_special="all")
        ids, at = [], 0
        for stretch in stretches:
            # The last blank before a word belongs to the word's piece.
            stop = stretch.end() - (stretch.end() < len(text))
            ids += self.text.encode(text[at : stretch.start()], allowed_special="all")
            ids += self.blanks.encode_ordinary(text[stretch.start() : stop])
            at = stop
        return ids + self.text.encode(text[at:], allowed_special="all")


def sentence_ends(definition: str) -> np.ndarray:
    """For each id, whether a sentence or line may end after it. Id 0 ends a document."""
    tokens = token_bytes(json.loads(definition))
    ends = np.zeros(max(tokens.values()) + 2, bool)
    ends[[i for t, i in tokens.items() if t.endswith((b".", b"!", b"?", b"\n"))]] = True
    return ends


def places(ids: np.ndarray, ends: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a window may end, in order, and what that costs."""
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[np.flatnonzero(ends[ids]) + 1] = SENTENCE_CUT
    cost[doc_ends] = 0
    known = np.flatnonzero(cost >= 0)
    starts = np.concatenate([[0], known])
    gaps = np.diff(np.concatenate([starts, [len(ids)]]))
    extra = np.maximum(gaps - 1, 0) // STEP
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    cost[np.repeat(starts, extra) + within * STEP] = WORD_CUT
    cost[len(ids)] = 0
    at = np.flatnonzero(cost >= 0)
    at = at[at > 0]
    return at, cost[at]


def best_cuts(at: np.ndarray, cost: np.ndarray, window: int = WINDOW) -> list[int]:
    """Window ends of least padding plus penalties, the last being the end of the stretch.

    total(i) = cost(i) + window - at(i) + min(total(j) + at(j)) over the j with at(j) >= at(i) - window;
    the queue holds the j that can still be the minimum, their keys rising.
    """
    queue, back = deque([(0, 0, -1)]), []
    for i, (place, penalty) in enumerate(zip(at.tolist(), cost.tolist())):
        while queue[0][1] < place - window:
            queue.popleft()
        best, _, before = queue[0]
        back.append(before)
        key = best + penalty + window
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, i))
    cuts, i = [], len(at) - 1
    while i >= 0:
        cuts.append(int(at[i]))
        i = back[i]
    return cuts[::-1]


class Packer:
    """Takes the token ids of documents in order and gives rows of `SCHEMA`."""

    def __init__(self, ends: np.ndarray, partition: int):
        self.ends, self.sequence = ends, partition << 33
        self.held: list[tuple[int | None, np.ndarray, int]] = []  # document, its remaining ids, how many went before
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.held.append((doc_id, ids, 0))
        self.size += len(ids)

    def rows(self, last: bool = False) -> Iterator[tuple]:
        """Pieces of the finished windows; the last window stays open until more documents come or `last`."""
        if not self.held:
            return
        ids = np.concatenate([part for _, part, _ in self.held])
        doc_ends = np.cumsum([len(part) for _, part, _ in self.held])
        cuts = best_cuts(*places(ids, self.ends, doc_ends))
        if last:
            # A sequence as long as a power of two needs no padding, so the rest goes into such sequences.
            start = cuts[-2] if len(cuts) > 1 else 0
            cuts = cuts[:-1]
            while start < len(ids):
                start += 1 << (len(ids) - start).bit_length() - 1
                cuts.append(start)
        else:
            cuts = cuts[:-1]
        done = cuts[-1] if cuts else 0
        begins = np.array([0, *cuts[:-1]])
        edges = np.unique(np.concatenate([[0], doc_ends[doc_ends < done], cuts]).astype(np.int64))
        document = np.searchsorted(doc_ends, edges[:-1], "right")
        window = np.searchsorted(begins, edges[:-1], "right") - 1
        doc_begins = np.concatenate([[0], doc_ends[:-1]])
        for a, b, d, w in zip(edges[:-1].tolist(), edges[1:].tolist(), document.tolist(), window.tolist()):
            doc_id, part, before = self.held[d]
            yield doc_id, int(a - doc_begins[d]) + before, b - a, zlib.crc32(ids[a:b]), before + len(part), self.sequence + w, int(a - begins[w])
        self.sequence += len(cuts)
        first = int(np.searchsorted(doc_ends, done, "right"))
        rest = self.held[first:]
        if rest and (cut := done - int(doc_begins[first])):
            doc_id, part, before = rest[0]
            rest[0] = doc_id, part[cut:], before + cut
        self.held, self.size = rest, len(ids) - done


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Every document's token ids and a closing id 0, packed into sequences of at most 1,024 tokens.

    One row per piece of a document in a sequence: `start` and `length` within the document's ids,
    `ids_crc32` over them as little-endian 32-bit numbers, `doc_tokens` of the whole document,
    `sequence_id` and `offset` within that sequence. A null or empty text is its closing id alone;
    repeated rows are packed each; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = Encoder(definition), Packer(sentence_ends(definition), TaskContext.get().partitionId())
        names = [field.split()[0] for field in SCHEMA.split(", ")]

        def batch(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            if columns := list(zip(*rows)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for part in slices(batches):
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                packer.add(doc_id, np.array([*tokens.encode(text), 0], "<u4"))
                if packer.size >= STRETCH:
                    yield from batch(packer.rows())
        yield from batch(packer.rows(last=True))

    return only(docs).mapInArrow(run, SCHEMA)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All `documents` packed into sequences of at most 1,024 tokens of the byte-level vocabulary."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), definition(BYTE_FILE))
