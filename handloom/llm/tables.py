"""Read input tables, and write intermediate ones where every executor can reach them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom.session import new_run_folder
from handloom.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and return the written copy.

    It is computed once however often it is read, a lost executor does not bring back the work
    before it, and joins on it are free to split a hot key.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliced(batch: pa.RecordBatch | pa.Array, rows: int = 1024) -> Iterator[pa.RecordBatch | pa.Array]:
    """The same rows in small slices, so that few texts at a time become Python objects."""
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def in_slices(work: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """``work`` on whole columns, done on small slices of them."""
    return pa.concat_arrays([work(*part) for part in zip(*map(sliced, columns))] or [work(*columns)])


def merged(parts: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Join many small record batches into batches of about ``rows`` rows."""
    waiting, held = [], 0
    for part in parts:
        waiting.append(part)
        held += part.num_rows
        if held >= rows:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, held = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def sampled(rows: DataFrame, key: str, size: int, seed: int = 1) -> DataFrame:
    """At most ``size`` rows, those with the smallest hashes of ``key``.

    Rows are counted first, so each task keeps only about its share instead of ``size`` rows of its own.
    """
    place = F.xxhash64(F.lit(seed), key)
    share = min(1.0, (1.1 * size + 1000) / max(rows.count(), 1))
    return rows.filter(place <= int(-(1 << 63) + share * ((1 << 64) - 1025))).orderBy(place, key).limit(size)
