"""Cut Arrow batches into pieces with a bounded amount of text, and stage intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadscope.session import new_run_folder


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batches that hold about ``most_bytes`` of ``column`` each.

    Python strings made from a slice then take bounded memory, however many
    rows Spark puts into a batch.  A single longer text is a slice of its own.
    At the end Arrow gives back the memory it kept, since Python workers stay alive.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // most_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and read it back.

    The lineage ends there: a lost executor costs a read of these files, not
    another pass over the corpus.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
