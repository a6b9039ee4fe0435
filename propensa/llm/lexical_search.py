"""Ranked search over a pipeline of term owners.

The terms of all items are shared among a few owners, rare terms first. Items travel in bundles, one
copy of a bundle for each block of documents, and a bundle carries the documents that have scored so
far with their integer scores. At each owner it meets the block's postings of that owner's terms and
adds what they contribute. After the last owner, every block has its best documents for each item, and
the best of those are the result.

A document is dropped on the way only if it can't reach the best ones of its block any more, whatever
the owners ahead would add. With rare terms first this soon leaves few documents to carry.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.llm.batches import only, slices
from propensa.storage import cut_lineage

BEST = 10
#: Shares of all documents that part the terms of one owner from those of the next.
OWNERS = (0.01, 0.05, 0.2)
#: Items in a bundle, and documents in a block.
BUNDLE, BLOCK = 256, 1 << 13
#: A term's frequency in one document counts for less than this, before its weight.
MOST = 1_000_000
#: Bits of the fixed-size table of terms worth counting.
MARKS = 1 << 20
#: Letters, digits and everything beyond ASCII make terms. Only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORDS = 1 << 20
SCORED = "array<struct<item: long, row: long, doc_id: long, score: long>>"
RESULT = "item_id long, rank int, doc_id long, score long"


class Marked(dict):
    """Whether a term may be asked for, by a bit of its checksum. Remembers the terms it has seen."""

    def __init__(self, marks: np.ndarray | None):
        self.marks = marks

    def __missing__(self, term: bytes) -> bool:
        if len(self) > WORDS:
            self.clear()
        self[term] = found = self.marks is None or bool(self.marks[crc32(term) % MARKS])
        return found


def counted_terms(docs: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
    """`doc_id`, `size` (all terms) and, for each different term that is marked, itself and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = Marked(marks)
        for batch in slices(batches):
            sizes, counts = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                size, count, rest = 0, Counter(), text.translate(TERM_BYTES)
                while rest:
                    terms = rest.split(None, WORDS)
                    rest = terms.pop() if len(terms) > WORDS else b""
                    size += len(terms)
                    count.update([term for term in terms if marked[term]])
                sizes.append(size)
                counts.append(count)
            ends = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
            terms = pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(counts), pa.binary()))
            times = pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(c.values() for c in counts), pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), terms, times], ["doc_id", "size", "terms", "times"])

    return only(docs).mapInArrow(run, "doc_id long, size long, terms array<binary>, times array<long>")


def each_term(counted: DataFrame, *keep: str | Column) -> DataFrame:
    return counted.select(*keep, F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("times").alias("times"))))


def marks_of(terms: DataFrame) -> np.ndarray:
    """A bit for each term's checksum. However many terms there are, the table has `MARKS` of them."""
    marks = np.zeros(MARKS, bool)
    marks[[row.mark for row in terms.select((F.crc32("term") % MARKS).cast("int").alias("mark")).distinct().collect()]] = True
    return marks


def columns(rows: pa.Table, name: str, *fields: str) -> list[np.ndarray]:
    """Fields of an array of structs in a table's only row."""
    structs = rows.column(name).combine_chunks().flatten()
    return [structs.field(field).to_numpy(zero_copy_only=False) for field in fields]


def summed(rows: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per row, in order, with its scores added up."""
    order = np.argsort(rows, kind="stable")
    rows, docs, scores = rows[order], docs[order], scores[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[starts], docs[starts], np.add.reduceat(scores, starts) if len(starts) else scores


def reached(scores: np.ndarray, best: int) -> int:
    """A score that `best` documents have already, so that no lower one can count."""
    return int(np.partition(scores, len(scores) - best)[len(scores) - best]) if len(scores) >= best else 1


def visit(owner: int, last: bool, best: int):
    """What happens to a bundle at one owner: a function of the bundle's row and the owner's postings for its block."""

    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        items, numbers, owners, gains = columns(bundle, "asked", "item", "number", "owner", "gain")
        carried = columns(bundle, "scored", "item", "row", "doc_id", "score")
        number, *entries = (postings.column(c).to_numpy() for c in ("number", "row", "doc_id", "share"))
        order = np.argsort(number, kind="stable")
        number, entries = number[order], [column[order] for column in entries]
        found = []
        for item in np.unique(items):
            own, mine = carried[0] == item, items == item
            rows, docs, scores = (column[own] for column in carried[1:])
            ahead = int(gains[mine & (owners > owner)].sum()) * MOST
            here = mine & (owners == owner)
            # Documents that score here for the first time, if they can still get among the best.
            fresh = int(gains[here].sum()) * MOST + ahead >= reached(scores, best)
            parts = [(rows, docs, scores)]
            for start, stop, gain in zip(np.searchsorted(number, numbers[here]), np.searchsorted(number, numbers[here], "right"), gains[here]):
                hit = slice(start, stop) if fresh else start + np.flatnonzero(np.isin(entries[0][start:stop], rows))
                parts.append((entries[0][hit], entries[1][hit], entries[2][hit] * gain))
            rows, docs, scores = summed(*map(np.concatenate, zip(*parts)))
            kept = scores + ahead >= reached(scores, best)
            if last:
                kept = np.lexsort((rows, docs, -scores))[:best]
            found.append((np.full(len(rows), item)[kept], rows[kept], docs[kept], scores[kept]))
        flat = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*found)]
        scored = pa.StructArray.from_arrays(flat, ["item", "row", "doc_id", "score"])
        arrays = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows) for rows in (bundle.column("asked").combine_chunks().flatten(), scored)]
        return pa.table([bundle.column("bundle"), bundle.column("block"), *arrays], ["bundle", "block", "asked", "scored"])

    return run


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` highest-scoring documents of every item: `item_id`, `rank` from 1, `doc_id`, `score`.

    A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))), and a document that holds it tf times adds
    weight * (10^9 tf div (1000 tf + 8 m)), with m = 25 + 75 size N div L, for each time that the item
    has the term. Equal scores go by `doc_id`. Null and empty texts have no terms and are never found,
    nor are documents without an id. Repeated documents are found each; repeated items count once.
    Items without a match, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    asked = cut_lineage(items.select(F.col("item_id").cast("long"), "text").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    wanted = cut_lineage(each_term(counted_terms(asked.select(F.col("item").alias("doc_id"), "text")), F.col("doc_id").alias("item")), "item-terms")
    counted = cut_lineage(counted_terms(docs, marks_of(wanted)).withColumn("row", F.monotonically_increasing_id()), "postings")
    n, total = counted.where("size > 0").agg(F.count("size"), F.sum("size")).first()
    if not n:
        return spark.createDataFrame([], RESULT)
    bundles = -(-asked.count() // BUNDLE)
    blocks = -(-n // BLOCK)

    df = each_term(counted).groupBy("term").agg(F.count("term").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1)))
    owner = sum(((F.col("df") > share * n).cast("int") for share in OWNERS), F.lit(0))
    known = wanted.select("term").distinct().join(df, "term").select("term", weight.alias("weight"), owner.alias("owner")).where("weight > 0")
    terms = cut_lineage(known.withColumn("number", F.monotonically_increasing_id()), "terms")
    uses = wanted.join(terms, "term").withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles)))

    asks = F.collect_list(F.struct("item", "number", "owner", (F.col("weight") * F.col("times")).alias("gain")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    carried = uses.groupBy("bundle").agg(asks.alias("asked")).select("bundle", every, "asked", F.array().cast(SCORED).alias("scored"))

    # In decimals, as the product may not fit 64 bits.
    m = 25 + F.expr(f"(75 * cast(size as decimal(20)) * {n}) div {total}")
    block = F.pmod(F.xxhash64("row"), F.lit(blocks))
    entries = each_term(counted.where("doc_id is not null").select("*", m.alias("m"), block.alias("block")), "row", "doc_id", "m", "block")
    holders = uses.groupBy("term", "number", "owner").agg(F.collect_set("bundle").alias("bundles"))
    share = F.expr("(1000000000 * times) div (1000 * times + 8 * m)")
    shares = cut_lineage(entries.join(holders, "term").select("owner", F.explode("bundles").alias("bundle"), "block", "number", "row", "doc_id", share.alias("share")), "shares")

    schema = f"bundle long, block long, asked array<struct<item: long, number: long, owner: int, gain: long>>, scored {SCORED}"
    for owner in range(len(OWNERS) + 1):
        met = shares.where(F.col("owner") == owner).drop("owner").groupBy("bundle", "block")
        carried = carried.groupBy("bundle", "block").cogroup(met).applyInArrow(visit(owner, owner == len(OWNERS), best), schema)
    ranked = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id", "row")
    scored = carried.select(F.inline("scored")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
    return scored.join(asked, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best of all `documents` for each `benchmark` item."""
    return best_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
