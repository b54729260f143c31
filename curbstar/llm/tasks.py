"""Run Python functions over Arrow batches of text, sliced to bound memory use and improve CPU cache locality."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbstar.storage.scratch import new_scratch_folder

SLICE_BYTES = 2 << 20

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = new_scratch_folder(spark, "library")
            archive = folder / "curbstar_modules.zip"
            archive.write_bytes(_zip_modules())
            folder.file_system.deleteOnExit(folder.hadoop_path)
            spark.sparkContext.addPyFile(archive.uri)
            _shipped_contexts.add(spark.sparkContext)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    stack = [("curbstar", files("curbstar"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of up to ``limit``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def make_text_udf(
    spark: SparkSession,
    make_batch_fn: Callable[[], Callable[[pa.Array], list | pa.Array]],
    result_type: str,
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF over a sanitised text column.

    Each task calls ``make_batch_fn`` once. The function it returns maps an array of non-null texts to one result each.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield pa.array(batch_fn(texts[row_slice]), arrow_type)

    text_udf = arrow_udf(process_batches, spark_type)
    return lambda column: text_udf(sanitize_text(column))


def vectorize_text_function(
    text_fn: Callable[[str], object],
) -> Callable[[pa.Array], list]:
    """Wrap a scalar text function so it applies to each element of an Arrow array."""
    return lambda texts: [text_fn(text) for text in texts.to_pylist()]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def pad_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Fill missing schema columns with nulls, so a single pass can emit two record types."""
    names = batch.schema.names
    columns = [
        batch[field.name] if field.name in names else pa.nulls(len(batch), field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)
