"""Helpers for the few Python stages that process bytes and pixels in Arrow batches on the executors."""

import functools
import gc
import io
import itertools
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.sources.storage import create_file
from boxframe.workspace import scratch_folder

OUTPUT_BATCH_BYTES = 16 << 20
SMALL_ROW_BYTES = 1 << 10

_PRIMITIVE_TYPES = {
    pa.bool_(),
    pa.int32(),
    pa.int64(),
    pa.float32(),
    pa.float64(),
    pa.string(),
    pa.binary(),
}

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after ensuring that the executors can import this package."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_schema: StructType | str,
    keep: Sequence[str],
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` and emit one row per yielded tuple.

    The result has the ``keep`` columns followed by those in ``output_schema``. Output batches are bounded in size,
    regardless of how many rows a single input row produces.
    """
    output_struct = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    output_types = to_arrow_schema(output_struct).types
    schema = StructType([df.schema[name] for name in keep] + output_struct.fields)

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [batch[name].take(row_indices) for name in keep]
        output_arrays = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*results), output_types)
        ]
        return pa.record_batch(passthrough_arrays + output_arrays, names=schema.names)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, results, n_bytes = [], [], 0
            for row_index, values in enumerate(iter_batch_rows(batch, input_cols)):
                for result in func(*values):
                    row_indices.append(row_index)
                    results.append(result)
                    n_bytes += _estimate_bytes(result)
                    if n_bytes >= OUTPUT_BATCH_BYTES:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, n_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    return map_batches(
        df.select(*dict.fromkeys([*keep, *input_cols])), process_batches, schema
    )


def freeze_imports() -> None:
    """Exclude a Python worker's imported modules from garbage collection. Call this at the start of a task.

    Spark runs a full collection after every task, and traversing the PySpark, Arrow and pandas objects often takes
    longer than the task itself. Objects allocated after this call are collected as usual.
    """
    _freeze_once(len(sys.modules))


@functools.cache
def _freeze_once(n_modules: int) -> None:
    """Freeze tracked objects once per module count, so that frozen objects do not accumulate across tasks."""
    gc.collect()
    gc.freeze()


def merge_batches(batches: Batches, n: int) -> Batches:
    """Concatenate every ``n`` consecutive batches into one."""
    while group := list(itertools.islice(batches, n)):
        yield pa.concat_batches(group)


def iter_batch_rows(
    batch: pa.RecordBatch, column_names: Sequence[str]
) -> Iterator[tuple]:
    """Iterate over the given columns as row tuples. Values match ``to_pylist`` but are converted column-wise."""
    return zip(*(_to_python_values(batch[name]) for name in column_names))


def _to_python_values(column: pa.Array) -> list:
    arrow_type = column.type
    if not len(column):
        return []
    if column.null_count:
        non_null_values = iter(_to_python_values(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in _to_python_values(column.is_valid())
        ]
    if pa.types.is_list(arrow_type):
        items = _to_python_values(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            items[start:end]
            for start, end in itertools.pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_struct(arrow_type):
        field_names = arrow_type.names
        return [
            dict(zip(field_names, values))
            for values in zip(*map(_to_python_values, column.flatten()))
        ]
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if arrow_type in _PRIMITIVE_TYPES
        else column.to_pylist()
    )


def _estimate_bytes(row: tuple) -> int:
    return SMALL_ROW_BYTES + sum(
        memoryview(value).nbytes
        for value in row
        if isinstance(value, (bytes, np.ndarray))
    )


@functools.lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Zip this package and distribute it to the executors through the shared directory, once per context."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source.read_bytes())
    archive_path = scratch_folder(SparkSession.active(), "code") + ".zip"
    with create_file(archive_path) as stream:
        stream.write(buffer.getvalue())
    context.addPyFile(archive_path)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
