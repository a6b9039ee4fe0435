"""Search, filter audit and two-tier BPE against brute force and the library. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import tiktoken
from pyspark.sql import functions as F

from propensa.llm import filter_audit, lexical_search, two_tier_bpe
from propensa.llm.boundary_bpe import definition

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def found_by_brute_force(rows: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    docs = [(row[0], Counter(TERM.findall((row[1] or "").translate(UPPER)))) for row in rows]
    sizes = [terms.total() for _, terms in docs]
    n, total, df = sum(map(bool, sizes)), sum(sizes), Counter(t for _, terms in docs for t in terms)
    found = []
    for item_id, text in set(items):
        asked = Counter(TERM.findall((text or "").translate(UPPER)))
        scored = []
        for (doc_id, terms), size in zip(docs, sizes):
            m = 25 + 75 * size * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t, times in asked.items() if t in terms)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return found


def test_search_equals_brute_force(spark, docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    monkeypatch.setattr(lexical_search, "BUNDLE", 3)
    monkeypatch.setattr(lexical_search, "OWNERS", (0.1, 0.3, 0.6))
    items = [(i, " ".join((rows[i % 12][1] or "").split()[i : i + 9])) for i in range(9)] + [(9, None), (10, ""), (11, "ΑΣ É line Line 中文"), (12, "nowhere"), (3, rows[3][1][:40])]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string").selectExpr("*", "1 as doc_id", "2 as rank")
    for best in (2, 10):
        assert Counter(map(tuple, lexical_search.best_documents(docs, table, best).collect())) == Counter(found_by_brute_force(rows, items, best))
    assert lexical_search.best_documents(nothing, table).count() == 0
    assert lexical_search.best_documents(docs, table.limit(0)).count() == 0


def failures(text: str, copied: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copied}
    return "".join(f for f, fails in failed.items() if fails)


def test_filter_audit_equals_applying_the_filters(spark, docs, rows, nothing):
    draw = random.Random(5)
    extra = [(100 + i, draw.choice(["a b c ", "Word # ", "x" * 30 + " ", "One two "]) * draw.choice([1, 80, 300]), None, None, 1) for i in range(40)]
    table = docs.union(spark.createDataFrame(extra, docs.schema)).withColumn("source", F.col("row")).withColumnRenamed("bucket", "mask")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 140, 2)] + [(None, 1, 1), (5, None, None)]
    every = [(i, text or "", row or "") for i, text, _, row, _ in [*rows, *extra]]
    smallest = {}
    for i, text, _ in every:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    marks = {i: (good == 1, toxic == 1) for i, good, toxic in labels if i is not None and good is not None}
    judged = [(part, failures(text, i is not None and i > smallest[text]), *marks.get(i, (False, False))) for i, text, part in every]
    wanted, shares = {}, Counter()
    for part in {part for part, *_ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                gone, fail = [j for j in left if f in j[1]], sum(f in j[1] for j in judged if j[0] == part)
                left = [j for j in left if f not in j[1]]
                shares[part, f] += len(gone)
                alone = sum(j[1] == f for j in judged if j[0] == part)
                wanted[part, order, step] = len(left), len(gone), fail - len(gone), alone, sum(j[2] for j in gone), sum(j[3] for j in gone)
    result = filter_audit.filter_interactions(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(result) == len(wanted) == 1200
    for part, order, step, *counts, shapley in map(tuple, result):
        assert tuple(counts) == wanted[part, order, step] and shapley == shares[part, order[step - 1]]
    assert filter_audit.filter_interactions(nothing.withColumn("source", F.col("row")), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_two_tier_bpe_equals_the_library(docs, rows, nothing):
    file = definition(two_tier_bpe.RANKS_FILE)
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, file.splitlines())}
    library = tiktoken.Encoding("library", pat_str=two_tier_bpe.SPLIT.format(r"\p{L}", r"\p{N}"), mergeable_ranks=ranks, special_tokens={})
    wanted = []
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        wanted.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(library.decode_bytes(ids)).hexdigest()))
    assert Counter(map(tuple, two_tier_bpe.round_trip_digests(docs, file).collect())) == Counter(wanted)
    assert two_tier_bpe.encode_documents(nothing, file).count() == 0
    bpe, draw = two_tier_bpe.TwoTierBpe(file), random.Random(2)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(draw.choices(characters, k=12)) for _ in range(3000)] + ["".join(draw.choices("ab1 \n's\x1c\x85é中\U0003decc", k=25)) for _ in range(3000)]
    assert bpe.encode(texts) == library.encode_ordinary_batch(texts)
    assert sorted(bpe.whole.numbers.tolist()) == list(range(len(ranks)))


def test_two_tier_bpe_takes_long_runs():
    bpe = two_tier_bpe.TwoTierBpe(definition(two_tier_bpe.RANKS_FILE))
    for text in (" " * 1_200_000 + "a", "ab " * 500_000, "9" * 200_000):
        assert bpe.decode(bpe.encode_long(text)) == text.encode()
