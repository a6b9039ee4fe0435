"""Exact Jaccard similarity join of documents over five-word shingles.

Two sets with a similarity of 0.8 share a shingle among the first fifth of each, in any common order
(the prefix), and k shared ones are certain if both prefixes are k - 1 places longer. Each document's
prefix is lengthened by its estimated candidates: by one place for every frequent shingle in it, and by
one more each time that the number of sets these occur in doubles. A pair must share as many prefix
shingles as the less demanding of the two asks for. As at least one of them isn't frequent, frequent
shingles lead to no candidates at all, except for documents that hold hardly any others.

Equal sets are one node. Shingles that the same nodes share are one meeting of those nodes, however
many there are. Nodes that meet are compared by bitmaps, whose difference never exceeds the sets' own:
first for enough shared prefix shingles, then as whole sets. What is left is verified on the sets. A first round verifies each node with the nearest of its
leaders, a second with the nearest node of another component. The third compares whatever is still
apart, so no link between components is missed and groups of near copies don't unfold into all their
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.batches import bucket_count, gather, only, scatter, slices
from propensa.llm.components import connected_components
from propensa.storage import cut_lineage

#: A shingle hash has so many bits.
HASH_BITS = 48
#: Frequent: in more than one of so many sets, and in so many at least. Bounds how many there can be.
ONE_IN, LEAST = 5_000, 16
#: Fewest bits in a set's bitmap.
BITMAP = 1024
#: Hashes held by a task before it passes them on.
HELD = 1 << 20
#: Bytes of text hashed at a time; each takes a few dozen bytes of memory.
TEXT = 1 << 19

_random = np.random.default_rng(5)
BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
PLACES = _random.integers(0, 1 << 62, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the hash of each word; A-Z count as lower case."""
    parts = [text.encode().lower() for text in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    space = SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    begins, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(BASE, len(data)))])
    words = mix((sums[ends] - sums[begins]) * powers(pow(BASE, -1, 1 << 64), len(data))[begins])
    starts = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
    return np.searchsorted(starts, begins, "right") - 1, words


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: starts of each text's part, and the hashes, rising in each part."""
    owner, words = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    found = np.zeros(0, np.uint64)
    if len(words) >= 5:
        hashes = sum(words[i : len(words) - 4 + i] * PLACES[i] for i in range(5))
        whole = owner[:-4] == owner[4:]
        found = (owner[:-4][whole].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(hashes[whole]) >> np.uint64(64 - HASH_BITS))
    short = np.flatnonzero((counts > 0) & (counts < 5))
    if len(short):
        first = np.cumsum(counts) - counts
        own = [sum((int(w) * int(p) for w, p in zip(words[first[i] : first[i] + counts[i]], PLACES)), int(counts[i]) * int(PLACES[5])) % (1 << 64) for i in short]
        found = np.concatenate([found, (short.astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(np.array(own, np.uint64)) >> np.uint64(64 - HASH_BITS))])
    found.sort()
    found = found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
    starts = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return starts, found & np.uint64((1 << HASH_BITS) - 1)


def nodes_of(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).astype(np.int64)


def widths(sizes: np.ndarray) -> np.ndarray:
    """Bits in the bitmap of sets of these sizes: a power of two, no less than the size."""
    return 1 << np.ceil(np.log2(np.maximum(sizes, BITMAP))).astype(np.int64)


def bitmaps(starts: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    """Per set, a bitmap that each of its hashes flips at one place."""
    sizes = np.diff(starts)
    width = widths(sizes)
    ends = np.cumsum(width)
    place = np.repeat(ends - width, sizes) + (hashes.astype(np.int64) & (np.repeat(width, sizes) - 1))
    bits = np.zeros(int(width.sum()) // 8, np.uint8)
    np.bitwise_xor.at(bits, place >> 3, (1 << (place & 7)).astype(np.uint8))
    return [bits[a:b].tobytes() for a, b in zip((ends - width) // 8, ends // 8)]


def describe_sets(docs: DataFrame) -> DataFrame:
    """A row per document with its set's size, node and bitmap; and rows of shingles met repeatedly in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, seen, held, size = ["doc_id", "n", "node", "bits", "shingles", "counts"], set(), [], 0

        def repeated() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 3
            lists = [pa.array([x.astype(np.int64)], pa.list_(pa.int64())) for x in (found[often], counts[often])]
            return pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), *lists], names)

        for batch in slices(batches, most=TEXT):
            starts, hashes = shingle_sets(batch["text"].to_pylist())
            nodes, bits = nodes_of(starts, hashes), bitmaps(starts, hashes)
            none = pa.nulls(len(nodes), pa.list_(pa.int64()))
            columns = [batch["doc_id"], pa.array(np.diff(starts)), pa.array(nodes), pa.array(bits, pa.binary()), none, none]
            yield pa.RecordBatch.from_arrays(columns, names)
            for i, node in enumerate(nodes.tolist()):
                if node not in seen:
                    seen.add(node)
                    held.append(hashes[starts[i] : starts[i + 1]])
                    size += len(held[-1])
            if size > 8 * HELD:
                yield repeated()
                held, size = [], 0
        if held:
            yield repeated()

    return only(docs).mapInArrow(run, "doc_id long, n long, node long, bits binary, shingles array<long>, counts array<long>")


def frequent_shingles(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in more than one of ONE_IN sets, rising, and in how many sets each was counted.

    At most the mean size of a set times ONE_IN of them exist.
    """
    sets = described.where("node is not null").count()
    counted = described.where("shingles is not null").select(F.explode(F.arrays_zip("shingles", "counts")).alias("s"))
    totals = counted.groupBy("s.shingles").agg(F.sum("s.counts").alias("n")).where(F.col("n") >= max(LEAST, sets // ONE_IN))
    found = totals.toPandas().sort_values("shingles")
    return found["shingles"].to_numpy(np.uint64), found["n"].to_numpy(np.int64)


def prefix(hashes: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The shingles by which a set is found, the length of its prefix, and how many of that must be shared."""
    least = -(-4 * len(hashes) // 5)
    first = len(hashes) - least + 1
    if not len(frequent):
        return hashes[:first], first, 1
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    often = frequent[at] == hashes
    rare = np.flatnonzero(~often)
    if len(rare) < first:
        return np.concatenate([hashes[rare], hashes[often][: first - len(rare)]]), first, 1
    end = rare[first - 1] + 1
    candidates = int(counts[at[:end][often[:end]]].sum())
    shared = min(least, 1 + int(end) - first + candidates.bit_length())
    return hashes[rare[:first]], first + shared - 1, shared


def shared_prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], shingles: int) -> DataFrame:
    """Meetings: `meeting` and `node` for every set of two nodes or more that have a prefix shingle in common.

    Rows without a meeting describe the lengthened prefixes: the shingles that a `node` must share
    (`needed`), its prefix's `length`, and the bitmap of that (`prefix`). `shingles` is how many all
    sets have together; a fifth of them are in prefixes.
    """
    buckets = bucket_count(docs.sparkSession, shingles // 5)
    longer = ["node", "needed", "length", "prefix"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found, nodes, size = set(), [], [], 0

        def passed() -> pa.RecordBatch:
            owners = np.repeat(np.array(nodes, np.int64), [len(s) for s in found])
            joined = np.concatenate(found)
            packed = scatter((joined % np.uint64(buckets)).astype(np.int64), {"shingles": joined, "nodes": owners})
            return pa.RecordBatch.from_arrays([*packed.columns, *(pa.nulls(packed.num_rows, kind) for kind in kinds)], [*packed.schema.names, *longer])

        for batch in slices(batches, most=TEXT):
            starts, hashes = shingle_sets(batch["text"].to_pylist())
            asking = []
            for i, node in enumerate(nodes_of(starts, hashes).tolist()):
                if starts[i] < starts[i + 1] and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    own = hashes[starts[i] : starts[i + 1]]
                    posted, length, needed = prefix(own, *frequent)
                    found.append(posted)
                    size += len(posted)
                    if needed > 1:
                        asking.append((node, needed, length, own[:length]))
            if asking:
                owners, needed, lengths, prefixes = zip(*asking)
                bits = bitmaps(np.cumsum([0, *lengths]), np.concatenate(prefixes))
                blank = pa.array([b""] * len(asking), pa.binary())
                columns = [pa.array([node % buckets for node in owners], pa.int64()), blank, blank]
                columns += [pa.array(values, kind) for values, kind in zip((owners, needed, lengths, bits), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "shingles", "nodes", *longer])
            if size > HELD:
                yield passed()
                found, nodes, size = [], [], 0
        if size:
            yield passed()

    def shared(table: pa.Table) -> pa.Table:
        described = table.filter(pc.is_valid(table["node"])).select(longer)
        described = described.add_column(0, "meeting", pa.nulls(len(described), pa.int64()))
        shingles, nodes = gather(table, shingles=np.uint64, nodes=np.int64)
        if not len(shingles):
            return described
        order = np.lexsort((nodes, shingles))
        shingles, nodes = shingles[order], nodes[order]
        new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])])
        shingles, nodes = shingles[new], nodes[new]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        counts = np.diff([*starts, len(nodes)])
        meetings = mix(np.add.reduceat(mix(nodes.astype(np.uint64)), starts))
        first = np.zeros(len(starts), bool)
        first[np.unique(meetings, return_index=True)[1]] = True
        kept = np.repeat(first & (counts > 1), counts)
        met = pa.table({"meeting": np.repeat(meetings, counts)[kept].astype(np.int64), "node": nodes[kept]})
        for name, kind in zip(longer[1:], kinds[1:]):
            met = met.append_column(name, pa.nulls(len(met), kind))
        return pa.concat_tables([met, described])

    described = "node long, needed long, length long, prefix binary"
    packed = only(docs).mapInArrow(run, f"bucket long, shingles binary, nodes binary, {described}")
    return packed.groupBy("bucket").applyInArrow(shared, f"meeting long, {described}").distinct()


class Bitmaps:
    """The bitmaps of a table's rows, by width."""

    def __init__(self, bits: pa.ChunkedArray, sizes: np.ndarray):
        self.sizes, self.width, self.place, self.rows = sizes, widths(sizes), np.zeros(len(sizes), np.int64), {}
        for width in np.unique(self.width):
            own = np.flatnonzero(self.width == width)
            self.place[own] = np.arange(len(own))
            self.rows[width] = np.frombuffer(b"".join(bits.take(pa.array(own)).to_pylist()), np.uint64).reshape(len(own), -1)

    def folded(self, rows: np.ndarray, width: int, to: int) -> np.ndarray:
        """These rows of one width, as they would be with fewer bits."""
        return np.bitwise_xor.reduce(self.rows[width][self.place[rows]].reshape(len(rows), -1, to // 64), axis=1)

    def different(self, i: int, others: np.ndarray) -> np.ndarray:
        """In how many places each of the others differs from set i: never more than the sets do."""
        found = np.zeros(len(others), np.int64)
        for width in np.unique(self.width[others]):
            at = np.flatnonzero(self.width[others] == width)
            to = min(width, self.width[i])
            found[at] = np.bitwise_count(self.folded(others[at], width, to) ^ self.folded(np.array([i]), self.width[i], to)).sum(axis=1, dtype=np.int64)
        return found


class Met:
    """The sets of a table's rows, with their prefixes."""

    def __init__(self, table: pa.Table):
        self.sets = Bitmaps(table["bits"], table["n"].to_numpy())
        self.needed = pc.fill_null(table["needed"], 1).to_numpy()
        self.prefixes = Bitmaps(pc.fill_null(table["prefix"], bytes(BITMAP // 8)), pc.fill_null(table["length"], 0).to_numpy())

    def near(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the others that may reach 0.8 with set i, and how far they are from it.

        At 0.8, 9 * difference <= sum of sizes. Two prefixes share half of what their lengths exceed
        their difference by.
        """
        sizes, lengths = self.sets.sizes, self.prefixes.sizes
        low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[5 * low >= 4 * high]
        needed = np.minimum(self.needed[others], self.needed[i])
        asked = np.flatnonzero(needed > 1)
        if len(asked):
            shared = (lengths[others[asked]] + lengths[i] - self.prefixes.different(i, others[asked])) // 2
            others = np.delete(others, asked[shared < needed[asked]])
        far = 9 * self.sets.different(i, others) / (sizes[others] + sizes[i])
        return others[far <= 1], far[far <= 1]


def candidates(shared: DataFrame, sets: DataFrame, choice: str) -> DataFrame:
    """Pairs (`a`, `b`) of nodes to verify, among nodes that meet.

    `sets` has node, n, bits, component and what is known of lengthened prefixes. With the choice `leader`, each node is paired with the
    nearest of the leaders it meets; with `apart`, with the nearest node of another component; `all`
    gives every near pair of different components.
    """
    buckets = bucket_count(shared.sparkSession, shared.count())

    def pair(table: pa.Table) -> pa.Table:
        meetings, nodes, groups = (table.column(c).to_numpy() for c in ("meeting", "node", "component"))
        met = Met(table)
        order = np.lexsort((nodes, meetings))
        partners, own, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]

        def add(a: np.ndarray, b: np.ndarray, far: np.ndarray) -> None:
            partners.append(nodes[a])
            own.append(nodes[b])
            distances.append(far)

        for rows in np.split(order, np.flatnonzero(np.diff(meetings[order])) + 1):
            if choice == "leader":
                while len(rows) > 1:
                    found, far = met.near(rows[0], rows[1:])
                    add(np.full(len(found), rows[0]), found, far)
                    rows = rows[1:][~np.isin(rows[1:], found)]
                continue
            # Members of the largest component needn't look at each other.
            names, counts = np.unique(groups[rows], return_counts=True)
            largest = groups[rows] == names[np.argmax(counts)]
            rest, inside = rows[~largest], rows[largest]
            for k, i in enumerate(rest):
                others = np.concatenate([inside, rest[k + 1 :]])
                found, far = met.near(i, others[groups[others] != groups[i]])
                if choice == "apart" and len(found):
                    nearest = np.argmin(far)
                    found, far = found[[nearest]], far[[nearest]]
                add(found, np.full(len(found), i), far)
        a, b, far = (np.concatenate(x) for x in (partners, own, distances))
        if choice == "all":
            a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            return pa.table({"a": a, "b": b, "far": np.zeros(len(a))})
        order = np.lexsort((a, far, b))
        order = order[np.unique(b[order], return_index=True)[1]]
        return pa.table({"a": a[order], "b": b[order], "far": far[order]})

    joined = shared.join(sets, "node").withColumn("bucket", F.pmod("meeting", F.lit(buckets)))
    pairs = joined.groupBy("bucket").applyInArrow(pair, "a long, b long, far double")
    if choice == "all":
        return pairs.select("a", "b").distinct()
    return pairs.groupBy("b").agg(F.min(F.struct("far", "a")).alias("nearest")).select("nearest.a", "b")


def shingles_of(nodes: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """`node` and its packed `hashes`, read again from one text of each of the nodes."""
    ids = described.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("id")).select("id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=TEXT):
            starts, hashes = shingle_sets(batch["text"].to_pylist())
            owned = [hashes[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(nodes_of(starts, hashes)), pa.array(owned, pa.binary())], ["node", "hashes"])

    return only(docs).join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").mapInArrow(run, "node long, hashes binary")


def verified(pairs: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """Those pairs whose sets have a similarity of 0.8 or more; a pair can come twice."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"]):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other)])
                both.sort()
                keep.append(9 * int((both[1:] == both[:-1]).sum()) >= 4 * len(both))
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(keep, pa.bool_())), batch["b"].filter(pa.array(keep, pa.bool_()))], ["a", "b"])

    leaders = shingles_of(pairs.select(F.col("a").alias("node")).distinct(), docs, described).toDF("a", "one")
    members = shingles_of(pairs.select(F.col("b").alias("node")).distinct(), docs, described).toDF("b", "other")
    return pairs.join(members, "b").join(leaders, "a").select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of a similarity of 0.8 or more connect.

    Returns `doc_id`, `n_shingles` (distinct five-word shingles; a text of fewer words is one shingle)
    and `component_id`, the smallest id in the group. Null texts and texts without words have no
    shingles and are in a group of their own. Rows with one id each give a row; a row without an id
    takes the group's smallest one, or null.
    """
    described = cut_lineage(describe_sets(docs), "sets")
    shingles = described.agg(F.sum("n")).first()[0] or 0
    found = cut_lineage(shared_prefixes(docs, frequent_shingles(described), shingles), "shared-prefixes")
    shared, longer = found.where("meeting is not null").select("meeting", "node"), found.where("meeting is null").drop("meeting")
    sets = described.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits")).join(longer, "node", "left")
    pairs = cut_lineage(candidates(shared, sets.withColumn("component", F.col("node")), "leader"), "pairs")
    links = cut_lineage(verified(pairs, docs, described), "links")
    groups = connected_components(links)
    for choice in ("apart", "all"):
        joined = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = shared.join(joined.select("node", "component"), "node").groupBy("meeting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        pairs = cut_lineage(candidates(shared.join(split.select("meeting"), "meeting"), joined, choice), "pairs")
        if pairs.isEmpty():
            break
        links = cut_lineage(links.union(verified(pairs, docs, described)), "links")
        groups = connected_components(links)

    members = described.where("node is not null").select("doc_id", "n", "node").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    smallest = members.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    found = members.where("n > 0").join(smallest, "component").select("doc_id", F.col("n").alias("n_shingles"), F.col("smallest").alias("component_id"))
    return found.union(members.where("n = 0").select("doc_id", "n", "doc_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all `documents`."""
    return near_copy_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
