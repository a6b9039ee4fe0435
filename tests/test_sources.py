"""Opening sources, SQL over them and CSV round trips."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from propensa.config import SOURCE_NAMES
from propensa.plans.base import income_estimate
from propensa.sources import SourceError, load_sources, read_csv, source_locations, write_csv
from propensa.sources.catalog import read_source
from propensa.sources.text import TIMESTAMPS


def test_all_sources_open_and_register(spark, sf0001):
    frames = load_sources(spark, source_locations(sf0001))
    assert set(frames) == set(SOURCE_NAMES)
    assert spark.sql("SELECT count(*) AS n FROM clientes").first()["n"] == frames["clientes"].count()


def test_missing_source_is_named(spark, sf0001, scratch_dir):
    locations = source_locations(sf0001)
    locations["bolsillos"] = os.path.join(scratch_dir, "nowhere.parquet")
    with pytest.raises(SourceError, match="bolsillos"):
        load_sources(spark, locations)
    del locations["bolsillos"]
    with pytest.raises(SourceError, match="bolsillos"):
        load_sources(spark, locations)


def test_jobs_take_a_location_and_format_per_source(spark, sf0001, scratch_dir):
    spark.createDataFrame([(1, 2.0), (1, 3.0)], "numero_id long, estimador_ingreso double").write.orc(f"{scratch_dir}/estimates")
    locations = source_locations(sf0001) | {"estimador_ing": ("orc", f"{scratch_dir}/estimates")}
    assert [tuple(r) for r in income_estimate(spark, locations).collect()] == [(1, 3.0)]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_sources_keep_every_value(spark, scratch_dir, fmt):
    # Rows made up for the test, with text that CSV must quote.
    landed = datetime(2024, 3, 1, 12, 0, 0, 123456)
    texts = [None, "", " padded ", 'comma, "quote"', "new\nline", "carriage\r\nreturn", "0042", "é\\", "#x", "None", "\t"]
    rows = [(9007199254740993 + i, "2024-02-29", text, 0.1 * i, landed, "extra") for i, text in enumerate(texts)] + [(None, None, None, None, landed, None)]
    table = spark.createDataFrame(rows, "numero_id long, fecha string, producto string, saldo double, cargado_en timestamp, nota string")
    table = table.select("nota", "saldo", "producto", "fecha", "cargado_en", "numero_id")
    path = f"{scratch_dir}/ledger"
    if fmt == "csv":
        write_csv(table, path)
    else:
        table.write.option("timestampFormat", TIMESTAMPS).json(path)
    found = read_source(spark, "aho_cte", (fmt, path))
    assert sorted(found.collect(), key=str) == sorted(table.select(*found.columns).collect(), key=str)
    assert found.schema == table.select(*found.columns).schema


def test_csv_source_without_a_column_is_named(spark, scratch_dir):
    write_csv(spark.createDataFrame([(1,)], "numero_id long"), f"{scratch_dir}/estimates")
    with pytest.raises(SourceError, match="estimador_ing.*estimador_ingreso"):
        read_source(spark, "estimador_ing", ("csv", f"{scratch_dir}/estimates"))


def test_wrong_type_is_named(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "estimador_ing.parquet")
    spark.createDataFrame([("1", 2.0)], "numero_id string, estimador_ingreso double").write.parquet(path)
    locations = source_locations(sf0001)
    locations["estimador_ing"] = path
    with pytest.raises(SourceError, match="estimador_ing.*numero_id"):
        load_sources(spark, locations)


def test_csv_round_trip_keeps_text_and_ids(spark, scratch_dir):
    schema = T.StructType(
        [T.StructField("numero_id", T.LongType()), T.StructField("t", T.StringType()), T.StructField("x", T.DoubleType())]
    )
    # Rows made up for the test, with text that CSV must quote.
    rows = [
        (9007199254740993, 'comma, "quote"\nnew line', 0.1),
        (-5, " padded ", None),
        (None, None, 1e-300),
        (7, "0042", 2.5),
    ]
    path = os.path.join(scratch_dir, "out")
    write_csv(spark.createDataFrame(rows, schema), path, single_file=True)
    got = sorted(read_csv(spark, path, schema, null_tokens=()).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == want
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_csv_null_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens.csv")
    with open(path, "w") as fh:
        fh.write('a,b\nNone,1\nNA,2\nN/A,3\n"",4\nkeep,5\n')
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    got = {r["b"]: r["a"] for r in read_csv(spark, path, schema).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: "keep"}


def test_missing_csv_is_an_error(spark, scratch_dir):
    schema = T.StructType([T.StructField("a", T.StringType())])
    with pytest.raises(FileNotFoundError):
        read_csv(spark, os.path.join(scratch_dir, "absent"), schema)
