"""Running a function over the texts of each Arrow batch, with other columns carried along."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Work = Callable[[pa.Array], dict[str, pa.Array]]


def map_texts(docs: DataFrame, work: Work, result: str, carry: Iterable[str] = ()) -> DataFrame:
    """doc_id and what ``work`` makes of each text, as the columns of ``result``.

    The columns named in ``carry`` come back unchanged inside one struct column,
    ``row``, so that none can clash with a result.
    """
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    schema = StructType.fromDDL(f"doc_id long, {result}")
    if carry := list(carry):
        columns.append(F.struct(*carry).alias("row"))
        schema.add("row", docs.select(columns[-1]).schema["row"].dataType)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = {"doc_id": part["doc_id"]} | work(part["text"]) | ({"row": part["row"]} if carry else {})
            yield pa.RecordBatch.from_arrays([found[name] for name in schema.names], schema.names)

    return docs.select(*columns).mapInArrow(batches, schema)
