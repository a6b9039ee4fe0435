"""Rows that the text operators' tests share. All texts in these tests are made up."""

from __future__ import annotations

import os
import random

import pytest

# Workers import the package too, whatever folder the tests start in.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, row string, bucket int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    syllables = ["an", "ber", "co", "du", "el", "fi", "go", "hu", "is", "jo", "ka", "lo"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) + draw.choice(["", "", "", ".", ","]) for _ in range(words))


@pytest.fixture(scope="session")
def write_prose():
    return prose


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Nulls, empty and blank texts, a very long one, repeated rows, a repeated id, copies, and columns with clashing names."""
    shared = prose(99, 70)
    texts = [prose(i, 40 + 9 * i) for i in range(12)]
    near = texts[3].split()
    near[5] = "changed"
    listed = [*texts, texts[2], " ".join(near), prose(50, 60) + " " + shared, prose(51, 60) + " " + shared + " " + prose(52, 30)]
    listed += [None, "", " \n\t", "a", "one two three", "ΑΣ é \x1c 中文 <|endoftext|> 😀", prose(700, 20_000), "line\nline\nline two\nline two"]
    return [(i, text, "xx" if i % 3 else None, "r", 1) for i, text in enumerate(listed)] + [(4, texts[4], "xx", "r", 1), (5, "another text with that id", "yy", "r", 1), (None, "no id here", "yy", "r", 1)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
