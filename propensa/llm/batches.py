"""Arrow helpers shared by the text operators.

Tasks see documents as Arrow batches. `slices` keeps the text that one step works on small, and
`scatter`/`gather` move long integer columns between tasks as packed arrays, so that a shuffle of
many millions of hashes costs Spark a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES, SLICE_ROWS = 2 << 20, 1 << 15
#: Entries in a bucket of a packed exchange.
BUCKET = 1 << 22


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `most` bytes of text, or of one row if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, before + most, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def scatter(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, holding the packed values of each column that fall into it."""
    order = np.argsort(bucket, kind="stable")
    keys, starts = np.unique(bucket[order], return_index=True)
    stops = [*starts[1:], len(order)]
    packed = {name: values[order] for name, values in columns.items()}
    arrays = [pa.array(keys.astype(np.int64))]
    arrays += [pa.array([v[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()) for v in packed.values()]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *packed])


def gather(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    """The packed columns of one bucket, each as a single array of the given kind."""
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def bucket_count(spark: SparkSession, entries: int) -> int:
    """Buckets for a packed exchange of so many entries, each bucket being held by one task at a time.

    Several per shuffle partition, so that partitions even out, and more once a bucket would hold too
    many entries. So a bucket stays the same size however large the input.
    """
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-entries // BUCKET))


def only(docs: DataFrame) -> DataFrame:
    """`doc_id` as a long and `text`, null text as empty; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
