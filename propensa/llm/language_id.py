"""Language identification by cross-parsing.

A text is parsed into the longest phrases that occur anywhere in a language's sample. In the text's
own language the phrases are long and few, so the language with the fewest phrases per letter wins.
The suffix automaton of each sample finds the phrases one character at a time; many stretches of
text move through it in step, as arrays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.llm.batches import only, slices

#: Labelled characters per language that the automata are built from, taken from so many documents.
SAMPLE_CHARS, SAMPLE_DOCS = 60_000, 200
#: Text is parsed in stretches of so many letters.
STRETCH = 256
#: So many of the most frequent letters have a column in the automata's tables; all others are looked up by search.
ALPHABET = 62
UNKNOWN = "und"


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with every run of non-letters as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    codes = np.where(letter_table()[codes], codes, ord(" "))
    blank = codes == ord(" ")
    return codes[~(blank & np.concatenate([[True], blank[:-1]]))]


@lru_cache
def letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


class Automaton:
    """Transitions of a sample's suffix automaton.

    Those of letters below `width` are one array, indexed by state offset + letter; the few of other
    letters are sorted by state offset and letter. An entry is the next state's offset. Where a
    phrase can't go on, the entry leads on from the start with that letter and is negative (bitwise
    not), which marks the end of a phrase. Letter 0 fills up short stretches and changes nothing;
    letter 1 is in no sample.
    """

    def __init__(self, sample: np.ndarray, width: int):
        steps = suffix_steps(sample)
        state = np.repeat(np.arange(len(steps)) * width, [len(s) for s in steps])
        letter = np.array([c for s in steps for c in s], np.int64)
        following = np.array([t for s in steps for t in s.values()], np.int32) * np.int32(width)
        self.start = np.zeros(max(width, int(letter.max(initial=0)) + 1), np.int32)
        self.start[letter[state == 0]] = following[state == 0]
        common = letter < width
        self.table = np.tile(~self.start[:width], len(steps))
        self.table[state[common] + letter[common]] = following[common]
        self.table[::width] = np.arange(len(steps)) * width
        keys = state[~common] << 32 | letter[~common]
        order = np.argsort(keys)
        self.keys, self.following = np.append(keys[order], -1), np.append(following[~common][order], np.int32(0))

    def search(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The entries of letters from `width` on."""
        keys = state.astype(np.int64) << 32 | letter
        at = np.searchsorted(self.keys[:-1], keys)
        start = np.where(letter < len(self.start), self.start[np.minimum(letter, len(self.start) - 1)], 0)
        return np.where(self.keys[at] == keys, self.following[at], ~start)


def suffix_steps(sample: np.ndarray) -> list[dict[int, int]]:
    """For each state of the sample's suffix automaton, the next state by letter."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in sample.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


class CrossParser:
    """Counts phrases of texts against labelled samples, given as (language, text) pairs."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        coded = [letters(text) for _, text in samples]
        common = Counter()
        for codes in coded:
            common.update(dict(zip(*(x.tolist() for x in np.unique(codes, return_counts=True)))))
        self.codes = np.ones(0x110000, np.int32)
        for i, (letter, _) in enumerate(common.most_common(), 2):
            self.codes[letter] = i
        self.automata = [Automaton(self.codes[codes], ALPHABET + 2) for codes in coded]

    def rates(self, texts: list[str]) -> np.ndarray:
        """Phrases per letter, one row per text and one column per language; NaN without letters."""
        coded = [self.codes[letters(text)] for text in texts]
        sizes = np.array([len(c) for c in coded])
        stretches = -(-sizes // STRETCH)
        grid = np.zeros((stretches.sum(), STRETCH), np.int32)
        rows = np.cumsum(stretches) - stretches
        for row, codes in zip(rows, coded):
            grid.ravel()[row * STRETCH : row * STRETCH + len(codes)] = codes
        owner = np.repeat(np.arange(len(texts)), stretches)
        grid = np.ascontiguousarray(grid.T)
        others = [np.flatnonzero(column >= ALPHABET + 2) for column in grid]
        searched = [column[other] for column, other in zip(grid, others)]
        grid = np.where(grid < ALPHABET + 2, grid, 0).astype(np.uint8)
        found = np.full((len(texts), len(self.automata)), np.nan)
        some = sizes > 0
        for k, automaton in enumerate(self.automata):
            state, phrases = np.zeros(grid.shape[1], np.int32), np.zeros(grid.shape[1], np.int32)
            for column, other, letter in zip(grid, others, searched):
                before, state = state, automaton.table[state + column]
                if len(other):
                    state[other] = automaton.search(before[other], letter)
                phrases -= state >> 31
                np.maximum(state, ~state, out=state)
            found[some, k] = (np.bincount(owner, phrases, len(texts))[some] + 1) / sizes[some]
        return found

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and confidence: how much fewer phrases the best language needs than the next one."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        rates = self.rates(texts)
        order = np.sort(rates, axis=1)
        score = 1 - order[:, 0] / order[:, min(1, order.shape[1] - 1)] if order.shape[1] > 1 else np.ones(len(texts))
        best = np.argmin(np.where(np.isnan(rates), 0, rates), axis=1)
        return [(UNKNOWN, 0.0) if np.isnan(r[0]) else (self.languages[b], float(s)) for r, b, s in zip(rates, best, score)]


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser per worker process, as building the automata takes a while."""
    return CrossParser(samples)


def short_lists(texts: list[str], most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of at most `most` characters, or of one text."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def labelled_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Up to SAMPLE_CHARS characters of each language, from SAMPLE_DOCS documents picked by a hash.

    Documents are picked by id before any text is read, and only their texts reach the driver.
    """
    labelled = labelled.where("lang is not null and text is not null")
    picked = (
        labelled.select("doc_id", "lang")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
        .where(F.col("rank") <= SAMPLE_DOCS)
    )
    ids = [row.doc_id for row in picked.select("doc_id").distinct().collect()]
    each = SAMPLE_CHARS // SAMPLE_DOCS
    texts = labelled.where(F.col("doc_id").isin(ids)).select("lang", "doc_id", F.substring("text", 1, 4 * each).alias("text")).distinct()
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", F.xxhash64("doc_id"), "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    cut = {lang: max(each, SAMPLE_CHARS // len(texts)) for lang, texts in samples.items()}
    return tuple((lang, " ".join(text[: cut[lang]] for text in texts)[:SAMPLE_CHARS]) for lang, texts in samples.items())


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (0 to 1) of every text, in whole.

    Null texts, texts without letters, and all texts if there is no sample, get `und` with score 0.
    Of languages that need equally few phrases the first by name wins. Repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            predicted = parser(samples).predict(batch["text"].to_pylist())
            columns = [batch["doc_id"], pa.array([p[0] for p in predicted]), pa.array([p[1] for p in predicted], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return only(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of the documents, by a checksum of the id, never serves for learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all `documents`, learned from those that are labelled and not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify(docs, labelled_samples(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
