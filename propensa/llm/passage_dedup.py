"""Removal of passages that repeat across documents, by content-defined chunking.

A gear hash over the last sixteen bytes decides at which blanks a text is cut, so the same passage
is cut at the same places wherever it stands, and text inserted before it shifts nothing. Single
chunks are a few words long and recur by chance, so what is compared, by digest, are windows of
neighbouring chunks as long as a passage. One occurrence of each window stays; all others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.batches import bucket_count, gather, scatter, slices
from propensa.llm.jaccard_join import BASE, BYTES, HELD, SPACE, TEXT, mix, powers

#: A text is cut at one blank in so many.
BLANKS = 5
#: Characters in a row, in whole chunks, that make a passage. Its first and last chunk may be cut differently.
PASSAGE = 120

#: Bytes that the hash looks back.
WINDOW = 16
GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
KINDS = {"digests": np.uint64, "rows": np.int64, "starts": np.int64, "lengths": np.int32}


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all windows: the text's number, start and length in characters, and digest.

    From each chunk one window runs on, and one runs back, until it is as long as a passage. So the
    windows within a run of chunks of that length cover all of it, its first and last chunk too.
    """
    parts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts], np.int64)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gear = GEAR[data]
    for back in (1, 2, 4, 8):
        gear[back:] = gear[back:] + (gear[:-back] << np.uint16(back))
    following = np.append(data[1:], np.uint8(0))
    # Scripts without blanks are cut between characters of three bytes and more.
    cut = (SPACE[data] & ~SPACE[following] | (data >= 0x80) & (following >= 0xE0)) & (gear < (1 << 16) // BLANKS)
    text_ends = np.cumsum(sizes)
    # The hash of a text's first bytes still holds some of the text before, so no cut depends on it.
    first = ((text_ends - sizes)[:, None] + np.arange(WINDOW - 1)).ravel()
    cut[first[first < len(cut)]] = False
    ends = np.union1d(np.flatnonzero(cut) + 1, text_ends[sizes > 0])
    starts = np.concatenate([[0], ends[:-1]])
    owner = np.searchsorted(text_ends, starts, "right")
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begins, stops, chunks = characters[starts], characters[ends], np.arange(len(starts))
    on = np.searchsorted(stops, begins + PASSAGE)
    back = np.searchsorted(begins, stops - PASSAGE, "right") - 1
    first, last = np.concatenate([chunks, back]), np.concatenate([on, chunks])
    inside = (first >= 0) & (last < len(chunks))
    first, last = first[inside], last[inside]
    inside = owner[first] == owner[last]
    first, last = np.divmod(np.unique(first[inside] * len(chunks) + last[inside]), len(chunks))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(BASE, len(data)))])
    digests = mix((sums[ends[last]] - sums[starts[first]]) * powers(pow(BASE, -1, 1 << 64), len(data))[starts[first]])
    owner = owner[first]
    return owner, begins[first] - characters[text_ends - sizes][owner], stops[last] - begins[first], digests


def firsts(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns in order of digest, row and start without repeats, and which are a digest's first."""
    digests, rows, starts, _ = columns
    order = np.lexsort((starts, rows, digests))
    digests, rows, starts, lengths = (c[order] for c in columns)
    other = digests[1:] != digests[:-1]
    new = np.concatenate([[True], other | (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1])])
    return [c[new] for c in (digests, rows, starts, lengths)], np.concatenate([[True], other])[new]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What stays of texts that lose a passage: `row` and `kept`, its stretches as (start, length) in characters.

    Takes `row`, a number that is equal for equal rows, and `text`.
    """
    # A chunk has BLANKS words or so and starts two windows.
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = bucket_count(docs.sparkSession, characters // 2 // BLANKS)
    by_row = lambda rows: (rows.view(np.uint64) % np.uint64(buckets)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def passed() -> pa.RecordBatch:
            # What repeats within the task is settled here; only first occurrences meet other tasks' ones.
            columns, first = firsts([np.concatenate(c) for c in zip(*held)])
            bucket = np.where(first, (columns[0] % np.uint64(buckets)).astype(np.int64), by_row(columns[1]))
            return scatter(bucket, {**dict(zip(KINDS, columns)), "first": first})

        for batch in slices(batches, most=TEXT):
            owner, starts, lengths, digests = windows(batch["text"].to_pylist())
            held.append((digests, batch["row"].to_numpy()[owner], starts, lengths.astype(np.int32)))
            if sum(len(h[0]) for h in held) > HELD:
                yield passed()
                held = []
        if sum(len(h[0]) for h in held):
            yield passed()

    def repeats(table: pa.Table) -> pa.Table:
        *columns, first = gather(table, **KINDS, first=np.bool_)
        settled = [c[~first] for c in columns]
        if first.any():
            open_ones, one = firsts([c[first] for c in columns])
            settled = [np.concatenate([a, b[~one]]) for a, b in zip(settled, open_ones)]
        packed = dict(list(zip(KINDS, settled))[1:])
        return pa.Table.from_batches([scatter(by_row(settled[1]), packed)])

    def passages(table: pa.Table) -> pa.Table:
        rows, starts, lengths = gather(table, rows=np.int64, starts=np.int64, lengths=np.int32)
        order = np.lexsort((starts, rows))
        rows, starts, ends = rows[order], starts[order], (starts + lengths)[order]
        # Windows overlap and one can end after the next one, so a stretch ends with the furthest so far in its row.
        row = np.cumsum(np.diff(rows, prepend=rows[:1]) != 0) << 32
        ends = np.maximum.accumulate(row + ends) - row
        new = np.diff(row, prepend=-1) != 0
        new[1:] |= starts[1:] > ends[:-1]
        rows, starts, ends = rows[new], starts[new], ends[np.append(new[1:], True)[: len(ends)]]
        found: dict[int, list[dict]] = {}
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            kept = found.setdefault(row, [{"start": 0, "length": None}])
            kept[-1]["length"] = start - kept[-1]["start"]
            kept.append({"start": end, "length": None})
        for kept in found.values():
            kept[-1]["length"] = (1 << 31) - 1 - kept[-1]["start"]
        stretch = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.table({"row": pa.array(list(found), pa.int64()), "kept": pa.array(list(found.values()), stretch)})

    binary = ", ".join(f"{name} binary" for name in KINDS)
    packed = docs.select("row", "text").mapInArrow(run, f"bucket long, {binary}, first binary")
    repeated = packed.groupBy("bucket").applyInArrow(repeats, "bucket long, rows binary, starts binary, lengths binary")
    return repeated.groupBy("bucket").applyInArrow(passages, "row long, kept array<struct<start: long, length: long>>")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with repeated passages cut out of `text`.

    One occurrence of a passage stays, always in the same document. A document that is a whole copy
    of others ends up empty. Null and empty texts stay as they are. Rows equal in id and text count
    as one document, so they keep or lose the same passages.
    """
    columns = docs.columns
    row = F.xxhash64("doc_id", "text")
    kept = repeated_passages(docs.select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text")))
    kept = kept.select(F.col("row").alias("__row"), F.col("kept").alias("__kept"))
    joined = docs.withColumn("__key", row).join(kept, F.col("__key") == F.col("__row"), "left")
    pieces = F.transform("__kept", lambda s: F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    text = F.when(F.col("__kept").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return joined.withColumn("text", text).select(*columns)


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All `documents` with the passages that repeat elsewhere removed: `doc_id`, `text`, `n_removed` characters."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text").withColumn("n_before", F.length("text"))
    return without_repeated_passages(docs).select("doc_id", "text", (F.col("n_before") - F.length("text")).cast("long").alias("n_removed"))
