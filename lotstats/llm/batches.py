"""Adding columns that Python computes from whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Compute = Callable[..., list[pa.Array]]
#: Rows computed at a time, which bounds what a worker holds besides the batch.
ROWS = 1_000


def append_columns(df: DataFrame, inputs: list[str], fields: list[T.StructField], start: Callable[[], Compute]) -> DataFrame:
    """``df`` with the columns ``fields``, computed in Python from the columns ``inputs``.

    ``start`` runs once per task and returns the function that takes the input columns of a
    batch and gives the new ones. No row is moved, added or dropped. A column of ``df`` that
    has the name of a new one, in any case, is replaced.
    """
    made_names = {f.name.lower() for f in fields}
    names = [c.lower() for c in df.columns]
    take = [names.index(c.lower()) for c in inputs]
    keep = [i for i, c in enumerate(names) if c not in made_names]
    schema = T.StructType([df.schema[i] for i in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            made = compute(*[batch.column(i) for i in take])
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + made, names=schema.fieldNames())

    return df.mapInArrow(run, schema)
