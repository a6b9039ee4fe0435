"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Tokens with a digit or an at sign are nodes. Neighbouring nodes are linked, and so is each with the
next node of the same form, however far away; linked nodes tend to share their label. Loopy belief
propagation over a document's nodes then labels tokens that no pattern matches but that look like,
or repeat, ones that are known. The weights are fitted by pseudo-likelihood on a sample of documents
whose labels come from the patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.batches import only, slices

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
#: No pattern tries again within a run of characters that it has seen, so time grows with the text's length.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Values that a text itself calls secret; they label the sample, as no base pattern knows them.
NAMED_SECRET = re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\s{0,3}[=:]\s{0,3}\"?([A-Za-z0-9+/_-]{16,})")
TOKEN = re.compile(r"[^\s\"'<>=:,;#*$%&|!?]++")
MARKS = re.compile(r"[0-9@]")
#: Documents that the weights are fitted on, and characters of each, from shortly before its first digit or at sign.
SAMPLE, SAMPLE_CHARACTERS = 2_000, 20_000
#: Characters of the shortest token that says something about a person on its own.
SHORTEST = 7
#: Probability from which a token counts as personal data.
SURE = 0.95
ROUNDS = 8


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found by their at signs: what may stand before one, and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    return emails(text) if kind == "email" else (m.span() for m in PATTERNS[kind].finditer(text))


def tokens(text: str) -> Iterator[re.Match]:
    """Those with a digit or an at sign."""
    return (m for m in TOKEN.finditer(text) if MARKS.search(text, *m.span()))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match that holds, by kind and then by start."""
    if not MARKS.search(text):
        return []
    kinds = [k for k, mark in enumerate(("@", ".", "", "+")) if mark in text]
    return [(k, start, end) for k in kinds for start, end in matches(KINDS[k], text) if holds(KINDS[k], text[start:end])]


class Nodes(NamedTuple):
    """Nodes of several texts: their spans, features, known labels (0: none) and links."""

    spans: list[tuple[int, int, int]]  # text, start, end
    features: np.ndarray
    labels: np.ndarray
    links: np.ndarray  # node, node, kind of link


def features(token: str, before: str) -> list[float]:
    digits, letters = sum(c.isdigit() for c in token), sum(c.isalpha() for c in token)
    long = len(token)
    return [
        1, "@" in token, "." in token, token.count(".") == 3, "-" in token or "(" in token, token[:1] == "+", digits == long,
        digits > 0 and letters > 0, letters > digits, before[-1:] in ("=", ":"), before[-1:] == '"',
        *(low <= digits < high for low, high in ((0, 4), (4, 9), (9, 13), (13, 20), (20, 1 << 30))),
        *(low <= long < high for low, high in ((0, 8), (8, 16), (16, 32), (32, 1 << 30))),
        all(c in "0123456789abcdefABCDEF" for c in token),
    ]


def form(token: str) -> str:
    """Short tokens of one pattern of digits and letters are alike, long ones only if equal."""
    return token.lower() if len(token) > 8 else re.sub("[a-z]", "a", re.sub("[0-9]", "9", token.lower()))


def nodes(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Nodes:
    found, rows, labels, links = [], [], [], []
    for number, (text, known) in enumerate(zip(texts, spans)):
        if not MARKS.search(text):
            continue
        marked = [(start, end, kind + 1) for kind, start, end in known]
        # What is named a secret once is one wherever it stands.
        secrets = {m.group(1) for m in NAMED_SECRET.finditer(text)}
        marked += [(*m.span(), len(KINDS)) for secret in secrets for m in re.finditer(re.escape(secret), text)]
        marked.sort()
        last: dict[str, int] = {}
        at = 0
        for i, match in enumerate(tokens(text)):
            start, end = match.span()
            node = len(found)
            while at < len(marked) and marked[at][1] <= start:
                at += 1
            labels.append(marked[at][2] if at < len(marked) and marked[at][0] < end else 0)
            found.append((number, start, end))
            rows.append(features(match.group(), text[max(0, start - 3) : start].rstrip(" ")))
            if i:
                links.append((node - 1, node, 0))
            same = form(match.group())
            if same in last and last[same] != node - 1:
                links.append((last[same], node, 1))
            last[same] = node
    width = len(features("1", ""))
    return Nodes(found, np.array(rows, float).reshape(-1, width), np.array(labels, int), np.array(links, int).reshape(-1, 3))


class Weights(NamedTuple):
    unary: np.ndarray  # features x labels
    agree: np.ndarray  # for neighbours and for like tokens


def fit(sample: list[str], steps: int = 400, rate: float = 0.1) -> Weights:
    """Maximise the pseudo-likelihood: each label's probability given its features and its neighbours' labels."""
    graph = nodes(sample, [base_spans(text) for text in sample])
    count, kinds = len(graph.labels), len(KINDS) + 1
    weights = np.zeros((graph.features.shape[1] + 2, kinds))
    if not count:
        return Weights(weights[:-2], np.zeros(2))
    around = np.zeros((2, count, kinds))
    for a, b in ((0, 1), (1, 0)):
        np.add.at(around, (graph.links[:, 2], graph.links[:, a], graph.labels[graph.links[:, b]]), 1)
    target = np.eye(kinds)[graph.labels]
    unary, agree = np.zeros((graph.features.shape[1], kinds)), np.zeros(2)
    moment, squares = [np.zeros_like(unary), np.zeros(2)], [np.zeros_like(unary), np.zeros(2)]
    for step in range(1, steps + 1):
        scores = graph.features @ unary + np.tensordot(agree, around, 1)
        chance = np.exp(scores - scores.max(1, keepdims=True))
        miss = target - chance / chance.sum(1, keepdims=True)
        slopes = [graph.features.T @ miss / count - 1e-4 * unary, (around * miss).sum((1, 2)) / count - 1e-3 * agree]
        for i, (value, slope) in enumerate(zip((unary, agree), slopes)):
            moment[i] = 0.9 * moment[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            value += rate * moment[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return Weights(unary, np.maximum(agree, 0))


def beliefs(graph: Nodes, weights: Weights) -> np.ndarray:
    """Label probabilities of every node after passing messages along all links, both ways."""
    scores = graph.features @ weights.unary
    known = graph.labels > 0
    scores[known] += 20 * np.eye(scores.shape[1])[graph.labels[known]]
    source = np.concatenate([graph.links[:, 0], graph.links[:, 1]])
    target = np.concatenate([graph.links[:, 1], graph.links[:, 0]])
    back = np.roll(np.arange(len(source)), len(graph.links))
    gain = np.expm1(weights.agree)[np.tile(graph.links[:, 2], 2)][:, None]
    messages = np.zeros((len(source), scores.shape[1]))
    for _ in range(ROUNDS):
        total = scores.copy()
        np.add.at(total, target, messages)
        own = total[source] - messages[back]
        own = np.exp(own - own.max(1, keepdims=True))
        own /= own.sum(1, keepdims=True)
        messages = (messages + np.log1p(gain * own)) / 2
    total = scores.copy()
    np.add.at(total, target, messages)
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True)


def all_spans(texts: list[str], weights: Weights) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text the base spans, and those together with what the field adds beside them."""
    base = [base_spans(text) for text in texts]
    graph = nodes(texts, base)
    spans = [list(known) for known in base]
    if graph.spans:
        chance = beliefs(graph, weights)
        label = chance.argmax(1)
        for i in np.flatnonzero((label > 0) & (chance.max(1) >= SURE)):
            number, start, end = graph.spans[i]
            if end - start >= SHORTEST and all(end <= a or b <= start for _, a, b in base[number]):
                spans[number].append((int(label[i]) - 1, start, end))
    return [(known, sorted(found)) for known, found in zip(base, spans)]


def training_texts(docs: DataFrame) -> list[str]:
    """Up to SAMPLE texts that hold a digit or an at sign, picked by a hash of the text; of long ones a part."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("hash"), "text")
    picked = marked.select("hash").distinct().orderBy("hash").limit(SAMPLE)
    limit = picked.agg(F.max("hash")).first()[0]
    part = F.substring("text", F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - 100, F.lit(1)), F.lit(SAMPLE_CHARACTERS)).alias("text")
    return [] if limit is None else sorted(row.text for row in marked.where(F.col("hash") <= limit).select(part).distinct().collect())


def find_private_data(docs: DataFrame, weights: Weights) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans of every text.

    Spans are written `kind:start:end` in characters, end exclusive, by kind and start. A null text
    counts as empty and has none. Repeated rows each give a row.
    """
    written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = all_spans(batch["text"].to_pylist(), weights)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(BASE_KINDS))]
            digests = pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, digests, pa.array([written(every) for _, every in found], pa.string())], names)

    counted = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return only(docs).mapInArrow(run, f"doc_id long, {counted}, base_sha256 string, spans string")


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind, as `[email]`; where spans overlap, by the first one's."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask(text: Column, weights: Weights) -> Column:
    """The text column with personal data masked; null stays null."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        marked = texts[texts.str.contains(MARKS, na=False)]
        new = texts.copy()
        for start in range(0, len(marked), 256):
            some = marked.iloc[start : start + 256]
            new.loc[some.index] = [masked(t, spans) for t, (_, spans) in zip(some, all_spans(list(some), weights))]
        return new

    return run(text)


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all `documents`."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find_private_data(docs, fit(training_texts(docs)))
