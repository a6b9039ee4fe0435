"""BPE encoding by forced boundaries, and decoding.

A merge can only join two neighbouring symbols if that pair occurs inside some vocabulary token.
Where it occurs in none, a word may be cut before any merging: the fragments are encoded on their
own and their ids concatenated, with the same result as encoding the whole word. Ids of words that
a task has seen are looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, normalizers

from propensa.llm.batches import only, slices

WORD_FILE = "word_bpe_49k.json"
END = "</w>"
#: Words that a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Python counts these separators as white space, the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Letters and signs that every Unicode version knows; chunks with others go through the library's own steps.
PLAIN = regex.compile(r"[\x21-ɏ‐-‧€]*")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(moved)) for b in range(256)]


def chunks_of(text: str) -> list[str]:
    """Normalised text cut at white space. No token spans white space, so chunks encode on their own."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return regex.findall(r"(?:\S|[\x1c-\x1f])+", text) if any(s in text for s in SEPARATORS) else text.split()


class BoundaryBpe:
    """Encoder and decoder for a word-level BPE file of the tokenizers library (lower case, word ends)."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        model = json.loads(definition)
        vocab, merges = model["model"]["vocab"], list(map(tuple, model["model"]["merges"]))
        self.last = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix=END))
        self.inner = Tokenizer(models.BPE(vocab, merges))
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.parts = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        symbols = byte_symbols()
        self.symbols = str.maketrans({chr(b): s for b, s in enumerate(symbols)})
        byte = {s: b for b, s in enumerate(symbols)}
        self.joined = np.zeros((256, 256), bool)
        for left, right in {pair for token in vocab for pair in pairwise(token.removesuffix(END))}:
            self.joined[byte[left], byte[right]] = True
        self.words: dict[str, tuple[int, ...]] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def merged(model: Tokenizer, fragments: list[str]) -> list[list[int]]:
        """Ids of each fragment, every one merged on its own."""
        found = model.encode(fragments, is_pretokenized=True, add_special_tokens=False)
        ids, starts = found.ids, np.searchsorted(found.word_ids, np.arange(len(fragments) + 1)).tolist()
        return [ids[a:b] for a, b in pairwise(starts)]

    def learn_words(self, words: list[str]) -> None:
        """Cut new words where no token holds the byte pair, merge the fragments, join their ids."""
        data = ("\n".join(words) + "\n").encode()
        codes, symbols = np.frombuffer(data, np.uint8), data.decode("latin-1").translate(self.symbols)
        cuts = np.flatnonzero(~self.joined[codes[:-1], codes[1:]]) + 1
        starts = np.concatenate([[0], cuts])
        stops = np.concatenate([cuts, [len(codes)]])
        real = codes[starts] != ord("\n")
        starts, stops = starts[real], stops[real]
        ends = codes[stops] == ord("\n")
        fragments = [symbols[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        last = iter(self.merged(self.last, [f for f, end in zip(fragments, ends) if end]))
        inner = iter(self.merged(self.inner, [f for f, end in zip(fragments, ends) if not end]))
        word, ids = iter(words), []
        for end in ends.tolist():
            ids += next(last) if end else next(inner)
            if end:
                self.words[next(word)], ids = tuple(ids), []

    def split(self, chunk: str) -> list[str]:
        if chunk.isascii() and chunk.isalpha():
            return [chunk]
        if PLAIN.fullmatch(chunk):
            return self.parts.findall(chunk)
        text = normalizers.Lowercase().normalize_str(chunk)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def learn(self, chunks: Iterable[str]) -> None:
        parts = {chunk: self.split(chunk) for chunk in chunks}
        if new := list(set(chain.from_iterable(parts.values())).difference(self.words)):
            self.learn_words(new)
        for chunk, words in parts.items():
            self.chunks[chunk] = self.words[words[0]] if len(words) == 1 else tuple(chain.from_iterable(map(self.words.__getitem__, words)))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text. Special tokens in a text stand for themselves."""
        pieces = [self.specials.split(t) if "<|" in t and self.special else [t] for t in texts]
        split = [[[p] if p in self.special else chunks_of(p) for p in text] for text in pieces]
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
            self.words.clear()
        self.learn(set(chain.from_iterable(chain.from_iterable(split))).difference(self.chunks))
        for text, chunks in zip(pieces, split):
            if len(text) == 1:
                yield list(chain.from_iterable(map(self.chunks.__getitem__, chunks[0])))
            else:
                yield [i for p, c in zip(text, chunks) for i in ([self.special[p]] if p in self.special else chain.from_iterable(map(self.chunks.__getitem__, c)))]

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Ids of every text: `doc_id`, `ids` (list of ints). Null text counts as empty and has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = BoundaryBpe(definition)
        for batch in slices(batches):
            ids = pa.array(bpe.encode(batch["text"].to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return only(docs).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text, and keep digests of both instead of the long results.

    `n_tokens` counts the ids, `ids_sha256` is over the decimal ids joined by a space and
    `decoded_sha256` over the decoded text. Null and empty texts have no ids and decode to an empty
    text; repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = BoundaryBpe(definition)
        numbers = {i: str(i) for i in bpe.tokens}
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in slices(batches):
            counts, encoded, decoded = [], [], []
            for ids in bpe.encode(batch["text"].to_pylist()):
                counts.append(len(ids))
                encoded.append(digest(" ".join(map(numbers.__getitem__, ids))))
                decoded.append(digest(bpe.decode(ids)))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return only(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; `folder` defaults to $TOKENIZER_DIR. Read once, where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all `documents`, encoded and decoded with the word-level vocabulary."""
    return round_trip_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), definition(WORD_FILE))
