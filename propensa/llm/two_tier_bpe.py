"""Byte-level BPE encoding in two tiers, and decoding.

Many pieces of ordinary text are vocabulary tokens as they stand. A minimal perfect hash finds their
ids, all distinct pieces of a batch at once: every token has a slot of its own among as many slots as
there are tokens, and one comparison tells the token from any other piece. What is no token is merged
byte by byte: a heap gives the pair of neighbours of lowest rank, over a linked list of what is left.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from propensa.llm.batches import only, slices
from propensa.llm.boundary_bpe import definition

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's text is split before merging, for given classes of letters and numbers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^\s{0}{1}]+|\s+(?!\S)|\s+"""
PLAIN, ANY = re.compile(SPLIT.format("A-Za-z", "0-9"), re.ASCII), regex.compile(SPLIT.format(r"\p{L}", r"\p{N}"))
#: A piece always ends before white space that follows something else, so a text can be cut there.
CERTAIN = regex.compile(r"(?<=\S)\s")
PART = 1_000_000
#: Merged pieces that a task remembers before it starts afresh.
REMEMBERED = 400_000


class PerfectHash:
    """A slot from 0 to n - 1 for each of n different byte strings, and none left over.

    A first hash sorts the keys into buckets. A bucket of several keys gets the first shift that
    leads all of them to free slots; fuller buckets choose first. Lone keys take what slots remain.
    """

    def __init__(self, keys: list[bytes]):
        hashes = self.hashed(keys)
        self.shifts = np.zeros(len(keys), np.int64)
        self.numbers, free = np.full(len(keys), -1), np.ones(len(keys), bool)
        buckets: dict[int, list[int]] = {}
        for number, bucket in enumerate((hashes % len(keys)).tolist()):
            buckets.setdefault(bucket, []).append(number)
        lone = [(bucket, *members) for bucket, members in buckets.items() if len(members) == 1]
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1]))[: len(buckets) - len(lone)]:
            tried = self.shifted(hashes[members], np.arange(64)[:, None])
            while not (fits := free[tried].all(1) & (np.diff(np.sort(tried), axis=1) > 0).all(1)).any():
                self.shifts[bucket] += len(tried)
                tried = self.shifted(hashes[members], self.shifts[bucket] + np.arange(64)[:, None])
            first = fits.argmax()
            self.shifts[bucket] += first
            free[tried[first]] = False
            self.numbers[tried[first]] = members
        for (bucket, number), slot in zip(lone, np.flatnonzero(free)):
            self.shifts[bucket], self.numbers[slot] = -1 - slot, number
        self.keys = [keys[number] for number in self.numbers]

    @staticmethod
    def hashed(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def shifted(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return ((hashes * (2 * shifts + 3).astype(np.uint64) >> np.uint64(20)) % len(self.shifts)).astype(np.int64)

    def find(self, words: list[bytes]) -> list[int]:
        """The number of each word among the keys, -1 for other words."""
        hashes = self.hashed(words)
        shifts = self.shifts[hashes % len(self.shifts)]
        slots = np.where(shifts < 0, -1 - shifts, self.shifted(hashes, shifts))
        return [number if self.keys[slot] == word else -1 for word, slot, number in zip(words, slots.tolist(), self.numbers[slots].tolist())]


def joined_pairs(ranks: dict[bytes, int]) -> dict[int, int]:
    """For every two tokens that together are a token, their ids in one number and the id of that token."""
    halves = ((ranks.get(token[:at]), ranks.get(token[at:]), rank) for token, rank in ranks.items() for at in range(1, len(token)))
    return {left << 32 | right: rank for left, right, rank in halves if left is not None and right is not None}


def merge(ids: list[int], waiting: list[int], pairs: dict[int, int]) -> tuple[int, ...]:
    """The ids that a piece's bytes merge into: neighbours that form the token of lowest rank first, leftmost first.

    `ids` are those of the bytes, `waiting` the token that each forms with the next byte, or -1. Both
    change on the way: `after` and `before` link what is left, and a part that its neighbour has taken
    in becomes -1. An entry of the heap counts only while its pair still waits.
    """
    size = len(ids)
    after, before = [*range(1, size + 1)], [*range(-1, size)]
    heap = [token << 32 | left for left, token in enumerate(waiting) if token >= 0]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        token, left = entry >> 32, entry & 0xFFFFFFFF
        if waiting[left] != token:
            continue
        right = after[left]
        end = after[left] = after[right]
        ids[left], ids[right], waiting[left], waiting[right] = token, -1, -1, -1
        if end < size:
            before[end] = left
            if (new := pairs.get(token << 32 | ids[end], -1)) >= 0:
                waiting[left] = new
                heappush(heap, new << 32 | left)
        if left:
            start = before[left]
            waiting[start] = new = pairs.get(ids[start] << 32 | token, -1)
            if new >= 0:
                heappush(heap, new << 32 | start)
    return tuple([i for i in ids if i >= 0])


def stand_ins() -> dict[int, str]:
    """A stand-in for each character that tiktoken, whose character tables have an age of their own, classes otherwise than `regex`."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    bytewise = {bytes([b]): b for b in range(256)}
    letters, numbers = (set(bytes(tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=bytewise, special_tokens={}).encode_ordinary(every)).decode()) for kind in (r"\p{L}", r"\p{N}"))
    other = letters.symmetric_difference(regex.findall(r"\p{L}", every)) | numbers.symmetric_difference(regex.findall(r"\p{N}", every))
    return {ord(c): "a" if c in letters else "1" if c in numbers else "#" for c in other}


class TwoTierBpe:
    """Encoder and decoder for a tiktoken rank file, given as text. Special tokens in a text are ordinary text."""

    def __init__(self, rank_file: str):
        pairs = map(str.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.whole, self.ids = PerfectHash(list(ranks)), list(ranks.values())
        self.pairs = joined_pairs(ranks)
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.byte_pairs = [[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)]
        self.stand_ins = stand_ins()
        self.disputed = set(map(chr, self.stand_ins))
        self.merged: dict[str, tuple[int, ...]] = {}

    def pieces(self, text: str) -> list[str]:
        if text.isascii():
            return PLAIN.findall(text)
        if self.disputed.isdisjoint(text):
            return ANY.findall(text)
        return [text[m.start() : m.end()] for m in ANY.finditer(text.translate(self.stand_ins))]

    def merged_bytes(self, word: bytes) -> tuple[int, ...]:
        return merge([self.bytes[b] for b in word], [self.byte_pairs[a][b] for a, b in pairwise(word)] + [-1], self.pairs)

    def look_up(self, pieces: set[str]) -> dict[str, tuple[int, ...]]:
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        ids = {piece: self.merged[piece] for piece in pieces.intersection(self.merged)}
        new = list(pieces.difference(ids))
        raw = [piece.encode() for piece in new]
        for piece, word, number in zip(new, raw, self.whole.find(raw)):
            ids[piece] = (self.ids[number],) if number >= 0 else self.merged.setdefault(piece, self.merged_bytes(word))
        return ids

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = list(map(self.pieces, texts))
        ids = self.look_up(set(chain.from_iterable(split)))
        return [list(chain.from_iterable(map(ids.__getitem__, pieces))) for pieces in split]

    def encode_long(self, text: str) -> list[int]:
        """The same for one text, a part at a time."""
        ids, start = [], 0
        while start < len(text):
            cut = CERTAIN.search(text, start + PART)
            stop = cut.start() if cut else len(text)
            ids += self.encode([text[start:stop]])[0]
            start = stop
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encoded(bpe: TwoTierBpe, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[int]]]]:
    for batch in slices(batches):
        texts = batch["text"].to_pylist()
        yield batch["doc_id"], bpe.encode(texts) if len(texts) > 1 else list(map(bpe.encode_long, texts))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Ids of every text: `doc_id`, `ids` (list of ints). Null text counts as empty and has no ids."""
    bpe = TwoTierBpe(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoded(bpe, batches):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return only(docs).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text, and keep digests of both instead of the long results.

    `n_tokens` counts the ids, `ids_sha256` is over the decimal ids joined by commas and
    `decoded_sha256` over the decoded bytes. Null and empty texts have no ids and decode to nothing;
    repeated rows each give a row; an empty table gives none.
    """
    bpe = TwoTierBpe(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = {i: str(i) for i in bpe.tokens}
        for doc_ids, found in encoded(bpe, batches):
            counts = pa.array(map(len, found), pa.int64())
            written = pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest() for ids in found], pa.string())
            decoded = pa.array([hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in found], pa.string())
            yield pa.RecordBatch.from_arrays([doc_ids, counts, written, decoded], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return only(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all `documents`, encoded and decoded with the multilingual byte-level vocabulary."""
    return round_trip_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), definition(RANKS_FILE))
