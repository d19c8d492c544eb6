"""Shared plumbing: add computed columns to a table one Arrow batch at a time.

Functions here never collect rows and keep no state but what a caller's function
holds, so a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts handed to a function at once: bounds what a task holds besides its Arrow batch.
SLICE_BYTES = 2 << 20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) row ranges of a string column, each of about ``limit`` bytes or one row."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(column).to_pylist()):
        if size and size + (n or 0) > limit:
            yield start, i
            start, size = i, 0
        size += n or 0
    if start < len(column):
        yield start, len(column)


def map_texts(docs: DataFrame, text: str, make: Callable[[], Callable[[list[str]], dict]], added: str) -> DataFrame:
    """``docs`` with the columns of the DDL string ``added``, computed from the column ``text``.

    ``make`` runs once per task and returns a function from a list of texts to a
    dict of equally long columns. A null text is handed over as ''. A column of
    ``docs`` that has the name of an added one is replaced by it.
    """
    new = T.StructType.fromDDL(added)
    clashing = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in clashing or f.name == text]
    # The text column itself may clash with an added name: it is read, then replaced.
    source = docs.select(*[docs[f"`{f.name}`"] for f in kept])
    out = T.StructType([f for f in kept if f.name.lower() not in clashing] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, schema = make(), to_arrow_schema(out)
        for batch in batches:
            texts = batch.column(text)
            for start, stop in text_slices(texts):
                part = batch.slice(start, stop - start)
                values = compute([x or "" for x in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(values[f.name], type=f.type) if f.name in values
                        else part.column(f.name).cast(f.type)
                        for f in schema
                    ],
                    schema=schema,
                )

    return source.mapInArrow(run, out)
