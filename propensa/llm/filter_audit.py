"""How text filters interact: what each would remove in every order of applying them.

A document's failures make a mask, one bit per filter, and a part of the corpus is summed up by the
counts of its masks. Those counts form a decision diagram with one level per filter: below each node
lie the documents that pass and those that fail. Exchanging two neighbouring levels rearranges only
the nodes of those levels, and a chain of such exchanges leads through all orders of the filters. In
each order, the path of documents that pass everything so far shows what every step keeps and removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.batches import slices
from propensa.storage import cut_lineage

#: Few words, few different words, many capitals, symbols, a copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 2
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Words taken from a long text at once.
WORDS = 1 << 20
COUNTED = ("documents", "good", "toxic")
STEPS = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
    good_lost long, toxic_lost long, shapley long"""


def own_failures(text: bytes) -> int:
    """The mask of the filters that look at one text alone, the first filter being the lowest bit."""
    words, distinct, rest = 0, set(), text
    while rest:
        found = rest.split(None, WORDS)
        rest = found.pop() if len(found) > WORDS else b""
        words += len(found)
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (
        words < LEAST_WORDS,
        100 * len(distinct) < LEAST_DISTINCT_PERCENT * words,
        100 * capitals > MOST_CAPITALS_PERCENT * len(text.decode()),
        SYMBOLS.search(text) is not None,
    )
    return sum(fails << i for i, fails in enumerate(failed))


def examine(docs: DataFrame) -> DataFrame:
    """Per document its part, mask of own failures and a digest of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            masks = pa.array(map(own_failures, texts), pa.int32())
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], masks, digests], ["doc_id", "part", "mask", "digest"])

    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return whole.mapInArrow(run, "doc_id long, part string, mask int, digest binary")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and mask.

    A copy is known by its text's digest: only the smallest id of each digest isn't one.
    """
    seen = cut_lineage(examine(docs), "examined")
    firsts = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    known = seen.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    return known.groupBy("part", (F.col("mask") + F.when(copied, 1 << FILTERS.index("E")).otherwise(0)).alias("mask")).agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )


class Node(NamedTuple):
    """The documents below a node, counted, and the nodes of those that pass its filter and that fail it."""

    counts: tuple[int, ...]
    passing: Node | None = None
    failing: Node | None = None


def above(passing: Node | None, failing: Node | None) -> Node | None:
    below = [node.counts for node in (passing, failing) if node]
    return Node(tuple(map(sum, zip(*below))), passing, failing) if below else None


def diagram(masks: dict[int, tuple[int, ...]], filters: int, level: int = 0) -> Node | None:
    """The diagram of the counts of each mask, lowest bit at the top. Where no document is, there is no node."""
    if not masks or level == filters:
        return Node(masks.popitem()[1]) if masks else None
    sides = ({m: c for m, c in masks.items() if m >> level & 1 == side} for side in (0, 1))
    return above(*(diagram(side, filters, level + 1) for side in sides))


def exchanged(node: Node | None, level: int) -> Node | None:
    """The same diagram with this level, counted from its top, and the next one in each other's place."""
    if not node:
        return None
    if level:
        return Node(node.counts, exchanged(node.passing, level - 1), exchanged(node.failing, level - 1))
    both = [(side.passing, side.failing) if side else (None, None) for side in (node.passing, node.failing)]
    return above(*(above(*sides) for sides in zip(*both)))


def exchanges(size: int) -> list[int]:
    """Levels to exchange with their next, one after the other, to meet every order of `size` filters once.

    The last filter walks through all places, forth and back, and between two walks the others make
    their own next exchange.
    """
    if size < 2:
        return []
    moves, forth = [], False
    for inner in [*exchanges(size - 1), None]:
        moves += range(size - 1) if forth else reversed(range(size - 1))
        if inner is not None:
            moves.append(inner + (not forth))
        forth = not forth
    return moves


def all_pass_path(top: Node, filters: int) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """What each step keeps and removes."""
    nothing = (0,) * len(top.counts)
    steps, node = [], top
    for _ in range(filters):
        passing, failing = (node.passing, node.failing) if node else (None, None)
        steps.append((passing.counts if passing else nothing, failing.counts if failing else nothing))
        node = passing
    return steps


def audit(part: str, masks: dict[int, tuple[int, ...]], filters: str = FILTERS) -> list[tuple]:
    """Rows of `STEPS` for one part."""
    fails = {f: sum(c[0] for m, c in masks.items() if m >> i & 1) for i, f in enumerate(filters)}
    alone = {f: masks.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    top, order, found = diagram(dict(masks), len(filters)), list(filters), []
    for level in [*exchanges(len(filters)), None]:
        found += [("".join(order), step, f, *counts) for step, (f, counts) in enumerate(zip(order, all_pass_path(top, len(filters))), 1)]
        if level is not None:
            top = exchanged(top, level)
            order[level : level + 2] = order[level + 1], order[level]
    share = dict.fromkeys(filters, 0)
    for _, _, f, _, removed in found:
        share[f] += removed[0]
    return [(part, order, step, kept[0], lost[0], fails[f] - lost[0], alone[f], lost[1], lost[2], share[f]) for order, step, f, kept, lost in found]


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (`source`) and order of the filters, what every step keeps, removes and loses.

    `redundant` documents fail the step's filter but were removed before; `unique_fails` fail no other
    filter; `good_lost` and `toxic_lost` are removed ones that `labels` marks so; `shapley` sums what
    the filter removes over all orders. Null texts count as empty, null parts as an empty name, and
    documents without a label as neither good nor toxic. Repeated rows count each; one with the
    smallest id of its text, or without an id, is no copy. An empty table gives no rows.
    """
    counts = mask_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTED)).alias("masks"))
    names = [field.split()[0] for field in STEPS.split(",")]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = audit(row["part"], {m["mask"]: tuple(m[c] for c in COUNTED) for m in row["masks"]})
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    return counts.mapInArrow(run, STEPS)


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The interactions of the five filters over all `documents`, per source."""
    return filter_interactions(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
