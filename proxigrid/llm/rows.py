"""Add a struct computed from each row's text, keeping every other column whatever its name."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from proxigrid.llm.hashing import slices_of


def with_struct(docs: DataFrame, name: str, fields: str, measure: Callable[[], Callable[[pa.Array], dict[str, pa.Array]]]) -> DataFrame:
    """docs with a struct column `name` of `fields`; one that is there already is replaced.

    `measure` is called once in each task and returns the function from texts to the struct's fields.
    """
    docs = docs.drop(name)
    inner = StructType.fromDDL(fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = measure()
        for batch in slices_of(batches):
            row = dict(zip([f.name for f in batch["row"].type], batch["row"].flatten(), strict=True))
            found = compute(row["text"])
            yield pa.record_batch(row | {name: pa.StructArray.from_arrays(list(found.values()), list(found))})

    return docs.select(F.struct("*").alias("row")).mapInArrow(add, StructType(docs.schema.fields).add(name, inner))
