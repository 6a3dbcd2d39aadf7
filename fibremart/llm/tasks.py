"""Running numpy code over the texts of a DataFrame, partition by partition."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.llm.textbytes import text_slices


def map_texts(df: DataFrame, key: str, text: str, scan: Callable, schema: str) -> DataFrame:
    """Rows that ``scan(keys, data, bounds)`` returns for runs of whole texts, as arrays by column.

    ``keys`` is an Arrow array with the ``key`` column, ``data`` the UTF-8 bytes of the texts and
    ``bounds`` where each text begins and ends. Other columns of ``df`` are not read.
    """

    def run(batches):
        for batch in batches:
            for begin, end, data, bounds in text_slices(batch.column(1)):
                columns = scan(batch.column(0).slice(begin, end - begin), data, bounds)
                yield pa.RecordBatch.from_pydict(
                    {name: v if isinstance(v, pa.Array) else pa.array(v) for name, v in columns.items()}
                )

    return df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema)


def take(keys: pa.Array, index: np.ndarray) -> pa.Array:
    return keys.take(pa.array(index))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as make it differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
