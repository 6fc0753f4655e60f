"""Apply vectorised functions to a text column, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Python works on at most this much text at a time, so that a run of long
# documents needs no more memory than many short ones.
SLICE_BYTES = 4 << 20


@lru_cache(maxsize=1)
def kept(build: Callable[[Any], Any], source: Any) -> Any:
    """``build(source)``, which a Python worker keeps from task to task. It keeps
    one such object, as a worker serves one operator after another; those that
    need the room themselves free it by ``kept.cache_clear()``."""
    return build(source)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of about ``limit`` bytes of text.
    A single longer text is a slice of its own."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if size and size + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def texts(column: pa.Array) -> list[str]:
    """The column as Python strings; null is the empty text."""
    return [x or "" for x in column.to_pylist()]


def raw_texts(column: pa.Array) -> list[bytes]:
    """The column as UTF-8 bytes, which spares decoding; null is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def append_columns(df: DataFrame, column: str, added: str,
                   compute: Callable[..., list], *others: str) -> DataFrame:
    """Append the columns that ``compute`` makes from a text column and, if
    named, ``others``.

    ``added`` is their DDL schema and ``compute`` returns one list or array
    per added column. Input columns whose names clash with an added one are
    replaced by it.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    columns = [f.name for f in kept]
    schema = StructType(kept + list(new))
    # The text travels once, unless its own column is to be replaced.
    sent = column if column in columns and df.schema[column].dataType == StringType() else "__text"

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(f.dataType) for f in new]
        for batch in stream:
            for part in slices(batch, sent):
                made = compute(part.column(sent), *map(part.column, others))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in columns]
                    + [pa.array(v, t) for v, t in zip(made, types, strict=True)],
                    names=columns + [f.name for f in new])

    extra = [df[column].cast("string").alias(sent)] if sent == "__text" else []
    return df.select(*columns, *extra).mapInArrow(run, schema)


def set_apart(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """All columns but the text packed into ``__row``, beside the text and
    copies of ``keys``: added columns then clash with none of the input's."""
    rest = [F.col(c) for c in df.columns if c != text]
    return df.select(F.struct(F.lit(0).alias("__none"), *rest).alias("__row"), text, *keys)


def put_back(df: DataFrame, like: DataFrame, text: str) -> DataFrame:
    """The columns of ``like`` again, from what :func:`set_apart` made."""
    return df.select(*[F.col(text) if c == text else F.col("__row")[c].alias(c) for c in like.columns])
