"""Parquet footers read on executors.

A DataFrame of file paths is spread over tasks; each task opens its files with
PyArrow and reads only the footer: schema fingerprint and row count. Nothing
but file-level metadata is produced, so the cost grows with the number of
files, not their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeload.sources.stores import Stores

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("num_rows", T.LongType(), True),
        T.StructField("fingerprint", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _footer(stores: Stores, uri: str) -> tuple[int | None, str | None, str | None]:
    import pyarrow.parquet as pq

    try:
        filesystem, path = stores.filesystem(uri)
        with filesystem.open_input_file(path) as f:
            meta = pq.ParquetFile(f).metadata
            # Digest of the Parquet physical and logical types (the first
            # line of the text form names the Python object, so it is left
            # out); a digest keeps per-file metadata small on the driver.
            text = str(meta.schema).split("\n", 1)[-1]
            return int(meta.num_rows), hashlib.sha1(text.encode()).hexdigest(), None
    except Exception as exc:  # a corrupt, empty or unreadable file
        return None, None, f"{type(exc).__name__}: {exc}"


def read_footers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per path: ``path, num_rows, fingerprint, error``.

    ``error`` is set (and the others NULL) for files that are not readable
    Parquet, such as zero-byte or truncated files.
    """
    stores = Stores.of(spark)

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(p, *_footer(stores, p)) for p in batch.column(0).to_pylist()]
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=FOOTER_SCHEMA.names)

    paths_df = spark.createDataFrame([(p,) for p in paths], "path string")
    slices = max(1, min(len(paths), spark.sparkContext.defaultParallelism * 2))
    if slices > 1:
        paths_df = paths_df.repartition(slices)
    return paths_df.mapInArrow(footers, FOOTER_SCHEMA)
