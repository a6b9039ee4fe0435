"""The corpus pipeline from raw documents to packed sequences, and texts without any break. All texts are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from propensa.llm import packing, private_data
from propensa.llm.boundary_bpe import definition
from propensa.storage import cut_lineage


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents(spark, docs, write_prose, labelled):
    mail = spark.createDataFrame([(900, write_prose(900, 80) + " write to jane.roe@example.com today", "xx", "r", 1)], docs.schema)
    table = docs.union(mail).withColumn("first_id", F.lit(0)).withColumn("n_chars", F.length("text").cast("long"))
    if not labelled:
        table = table.withColumn("lang", F.lit(None).cast("string"))
    kept, results = table, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = cut_lineage(stage(spark, kept, ""), "stage")
        assert kept.columns == table.columns
        results[name] = {row.doc_id: row.text for row in kept.collect()}
    texts = {row.doc_id: row.text for row in table.collect()}
    spoken = results["language"]
    assert set(spoken) == {i for i, text in texts.items() if text and any(c.isalpha() for c in text)}
    assert set(spoken) - set(results["near copies"]) == {12, 13}  # a copy of document 2 and a near one of document 3
    shared = write_prose(99, 70)
    assert sum(shared in text for text in results["near copies"].values()) == 2
    assert sum(shared in text for text in results["repeated passages"].values()) == 1
    masked = results["private data"]
    assert masked[900].endswith("write to [email] today") and masked[0] == texts[0]
    pieces = corpus_pipeline.packed(spark, kept, "").collect()
    library = Tokenizer.from_str(definition(packing.BYTE_FILE))
    assert sum(p.length for p in pieces) == sum(len(library.encode(row.text, add_special_tokens=False).ids) + 1 for row in kept.collect())


def test_pipeline_takes_an_empty_table(spark, nothing):
    kept = nothing
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, "")
    assert kept.count() == 0


def test_unbroken_texts_take_time_in_proportion():
    weights = private_data.fit(["Write to a.b@example.com or 10.0.0.1 before 3 May"] * 5)
    started = time.monotonic()
    for text in ("0" * 5_000 + ".1.1.1", "a" * 1_000_000 + " 1@ .", "7" * 1_000_000 + " a@.", "中" * 1_000_000 + " 1@ .", "1." * 300_000):
        (base, _), = private_data.all_spans([text], weights)
        assert all(kind == 1 for kind, *_ in base)
    assert time.monotonic() - started < 60


def test_long_blank_stretches_have_the_library_s_ids():
    tokenizer = definition(packing.BYTE_FILE)
    encoder, library = packing.Encoder(tokenizer), Tokenizer.from_str(tokenizer)
    for text in (" " * 1_000_000, "a" + " " * 1_200_000 + "b c", "x\n" + "\n" * 150_000 + "y" + " " * 120_000):
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
