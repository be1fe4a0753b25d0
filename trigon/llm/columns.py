"""Columns made from texts in Arrow batches, which leaves all other columns exactly as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

#: Texts that a function gets at once.
TEXTS_AT_ONCE = 500


def replaced(batch: pa.RecordBatch, name: str, values: Sequence | pa.Array) -> pa.RecordBatch:
    """``batch`` with the column ``name`` holding ``values`` instead."""
    at = batch.schema.names.index(name)
    return batch.set_column(at, name, pa.array(values, batch.schema.types[at]))


def with_score(docs: DataFrame, scores: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """``docs`` with a last column ``score``, made from the texts; null texts count as empty.

    An earlier column of that name is replaced.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                made = pa.array(scores([t or "" for t in part["text"].to_pylist()]), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
