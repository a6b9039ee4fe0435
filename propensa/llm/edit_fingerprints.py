"""Document fingerprints from a randomised edit embedding.

A text is cut where its own characters say so. On each piece a random walk runs: it writes the
current character and then stays or moves on, as shared random bits for (step, character) decide.
After an insertion or deletion two walks soon meet again, so a small edit distance becomes a small
Hamming distance. Bands of a few sampled steps are hashed per piece, and the fingerprint keeps each
band's smallest hash over all pieces: two texts share as many of them as they share pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.batches import only, slices
from propensa.storage import cut_lineage

#: Characters per piece at most, and steps of the walk per character.
PIECE, SLOWDOWN = 64, 3
BANDS, STEPS_IN_BAND = 64, 6
#: A fingerprint is cut into so many keys; texts that share one are compared.
KEYS = 16
#: Likeness from which two texts count as near copies.
NEAR = 0.8

_random = np.random.default_rng(7)
MOVES = _random.integers(0, 2, (PIECE * SLOWDOWN, 256), dtype=np.int64)
#: Sampled steps of each band: the first, and others from where most pieces still have text.
SAMPLED = np.sort(np.array([[0, *_random.choice(np.arange(2, 72), STEPS_IN_BAND - 1, replace=False)] for _ in range(BANDS)]))
ODD = _random.integers(1, 1 << 62, (BANDS, STEPS_IN_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)


def cut_pieces(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Starts of all pieces, given the texts' starts: where four characters in a row hash to 0 mod 16."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rolled = mixed.copy()
    for back in (1, 2, 3):
        rolled[back:] += mixed[:-back] << np.uint64(7 * back)
    cut = (rolled >> np.uint64(59)) == 0
    # The window must not reach into the text before.
    for ahead in range(3):
        near = starts + ahead
        cut[near[near < len(cut)]] = False
    cut[starts[starts < len(cut)]] = True
    cuts = np.flatnonzero(cut)
    extra = (np.diff(np.append(cuts, len(codes))) - 1) // PIECE
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    return np.sort(np.concatenate([cuts, np.repeat(cuts, extra) + within * PIECE]))


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of BANDS 16-bit numbers per text; an empty text has zeros only."""
    coded = [np.frombuffer(t.encode("utf-32-le"), "<u4") for t in texts]
    sizes = np.array([len(c) for c in coded])
    found = np.zeros((len(texts), BANDS), np.uint16)
    if not sizes.sum():
        return found
    codes = np.concatenate(coded)
    codes = ((codes ^ (codes >> 8)) & 255).astype(np.uint8)
    ends = np.cumsum(sizes)
    pieces = cut_pieces(codes, (ends - sizes)[sizes > 0])
    lengths = np.diff(np.append(pieces, len(codes)))
    by_length = np.argsort(-lengths, kind="stable")
    at, stop = pieces[by_length].copy(), (pieces + lengths)[by_length]
    codes = np.append(codes, np.uint8(0))
    hashes = np.zeros((BANDS, len(pieces)), np.uint64)
    running, reached = len(pieces), np.zeros(len(pieces), np.int64)
    for step in range(PIECE * SLOWDOWN):
        # Pieces whose walk is over write nothing more.
        place = at[:running]
        inside = place < stop[:running]
        letter = np.where(inside, codes[place], 0)
        for band, k in zip(*np.nonzero(SAMPLED == step)):
            hashes[band, :running] += (CODES[letter] + np.uint64(k)) * ODD[band, k] * inside
        place += MOVES[step][letter] * inside
        reached[:running] += inside
        if step % 16 == 15:
            alive = np.flatnonzero(inside)
            running = int(alive[-1]) + 1 if len(alive) else 0
            if not running:
                break
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # Pieces too short for a band's last step count only where a text has no longer ones.
    hashes >>= np.uint64(1)
    hashes[SAMPLED[:, -1:] >= reached] |= np.uint64(1 << 63)
    restored = np.empty_like(hashes)
    restored[:, by_length] = hashes
    some = np.flatnonzero(sizes)
    first = np.searchsorted(pieces, (ends - sizes)[some])
    found[some] = (np.minimum.reduceat(restored, first, axis=1) & np.uint64(0xFFFF)).T
    return found


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal bands, from 0 to 1."""
    return (left == right).mean(axis=1)


def as_text(found: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in found]


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    own, new, after = fingerprints(texts), [edited(a, b) for a, b in zip(texts, following)], fingerprints(following)
    changed = fingerprints(new)
    columns = [
        pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in new], pa.string()),
        pa.array(as_text(own), pa.string()), pa.array(as_text(changed), pa.string()),
        pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
    ]
    return pa.RecordBatch.from_arrays(columns, COLUMNS)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text, and how like it the next document is.

    The next document is the one with the next smaller id; after the last comes the first. A null
    text counts as empty. Rows with one id follow each other by a hash of their text, rows without
    an id come last. An empty table gives no rows; a single row is its own next one.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    ordered = only(docs).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = TaskContext.get().partitionId(), None, None
        blank = lambda rows: [pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.string()), pa.nulls(rows, pa.string())]
        names = [*COLUMNS, "part", "first_text", "last_text"]
        for batch in slices(batches):
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            first = texts[0] if first is None else first
            if held:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids.pop(), texts[-1]
            if ids:
                found = compare(ids, texts[:-1], texts[1:])
                yield pa.RecordBatch.from_arrays([*found.columns, *blank(len(ids))], names)
        if held:
            end = [pa.array([held[0]], pa.int64()), *(pa.nulls(1, kind) for kind in found_types()[1:])]
            yield pa.RecordBatch.from_arrays([*end, pa.array([part], pa.int64()), pa.array([first]), pa.array([held[1]])], names)

    found = cut_lineage(ordered.mapInArrow(run, f"{SCHEMA}, part long, first_text string, last_text string"), "fingerprints")
    # Only each partition's last document still lacks its successor, the first one of a later partition.
    ends = found.where("part is not null").select("doc_id", "part", "first_text", "last_text")
    parts = ends.agg(F.sort_array(F.collect_list("part")).alias("parts"))
    after = parts.select(F.posexplode("parts").alias("i", "part"), "parts").selectExpr("part", "parts[(i + 1) % size(parts)] as next_part")
    firsts = ends.selectExpr("part as next_part", "first_text")
    pairs = ends.drop("first_text").join(after, "part").join(firsts, "next_part").select("doc_id", "last_text", "first_text")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "last_text"):
            yield compare(*(batch[name].to_pylist() for name in ("doc_id", "last_text", "first_text")))

    return found.where("part is null").select(COLUMNS).unionByName(pairs.mapInArrow(close, SCHEMA))


def found_types() -> list[pa.DataType]:
    return [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def near_copies(found: DataFrame) -> DataFrame:
    """Links each document to the first document with a like fingerprint: `doc_id`, `first_id`, `likeness`.

    Takes `doc_id` and `fingerprint`. Equal fingerprints are one text class, represented by its
    smallest id. Classes that share a key, a band of a few sampled numbers, are compared with the
    first class of that key, and stay linked from a likeness of NEAR on. So a group of any size costs
    one comparison per class and key. Empty texts and rows without an id are left out.
    """
    width = 4 * BANDS // KEYS
    empty = "0" * 4 * BANDS
    classes = found.where((F.col("fingerprint") != empty) & F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(KEYS - 1)), lambda i: F.concat_ws(":", i, F.col("fingerprint").substr(i * width + 1, F.lit(width))))
    keyed = classes.select("class_id", "fingerprint", F.explode(keys).alias("key"))
    firsts = keyed.groupBy("key").agg(F.min_by("fingerprint", "class_id").alias("first"), F.min("class_id").alias("first_id"), F.count("*").alias("n"))
    pairs = keyed.join(firsts.where("n > 1").drop("n"), "key").where("first_id < class_id").select("class_id", "fingerprint", "first_id", "first").distinct()
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    same = F.size(F.filter(bands, lambda i: F.col("fingerprint").substr(i * 4 + 1, F.lit(4)) == F.col("first").substr(i * 4 + 1, F.lit(4))))
    near = pairs.withColumn("likeness", same / BANDS).where(F.col("likeness") >= NEAR)
    best = near.groupBy("class_id").agg(F.min_by("first_id", F.struct(-F.col("likeness"), "first_id")).alias("first_id"), F.max("likeness").alias("likeness"))
    members = found.join(classes, "fingerprint").join(best, "class_id", "left")
    linked = members.select("doc_id", F.coalesce("first_id", "class_id").alias("first_id"), F.coalesce("likeness", F.lit(1.0)).alias("likeness"))
    return linked.where("doc_id != first_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all `documents` and how well they tell an edited text from another one."""
    return compare_with_next(spark.read.parquet(f"{source_dir}/documents.parquet"))
