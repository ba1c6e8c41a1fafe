"""Helpers for applying Python functions to whole texts in size-bounded Arrow batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.llm.tables import temp_column_name
from boxframe.tasks import Batches, map_batches, ship_package

SLICE_BYTES = 2 << 20


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable], output_schema: str
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, which must have ``text``. It must return the columns of ``output_schema``."""
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"]):
                yield to_record_batch(func(batch[row_slice]), arrow_schema)

    return map_batches(df.withColumn("text", sanitize_text()), apply, schema)


def with_text_columns(
    df: DataFrame, func: Callable[[pa.Array], Iterable], output_schema: str
) -> DataFrame:
    """Add or overwrite the columns of ``output_schema``, computed by ``func`` from slices of ``text``.

    All other columns stay in the JVM, and nothing is shuffled.
    """
    ship_package(df.sparkSession.sparkContext)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in _iter_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on one of the new columns does not evaluate it a second time.
    text_udf = F.arrow_udf(apply, schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, text_udf(sanitize_text()))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def replace_spans(df: DataFrame, spans_col: str, replacement: str) -> DataFrame:
    """Replace each range of ``text`` covered by the struct array column ``spans_col`` with ``replacement``.

    The ``start`` and ``end`` offsets are in code points, and spans may overlap. Texts without spans stay in the JVM.
    """
    ship_package(df.sparkSession.sparkContext)

    @F.arrow_udf("string")
    def replace_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                text and replacement.join(_iter_text_outside_spans(text, spans))
                for text, spans in pairs
            ],
            pa.string(),
        )

    text_with_spans = F.when(F.size(spans_col) > 0, sanitize_text())
    return df.withColumn(
        "text", F.coalesce(replace_udf(text_with_spans, spans_col), "text")
    )


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each group in batches sorted by integer ``keys``. Group sizes must be bounded."""

    def split_by_key(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        key_values = np.column_stack([batch[name].to_numpy() for name in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch[start:end]

    keyed_chunks = (
        chunk for batch in batches if len(batch) for chunk in split_by_key(batch)
    )
    for key, group in itertools.groupby(keyed_chunks, itemgetter(0)):
        first, *rest = (chunk for _, chunk in group)
        yield key, pa.concat_batches([first, *rest]) if rest else first


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns given as lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [
            pa.array(values, dtype)
            for values, dtype in zip(columns, schema.types, strict=True)
        ],
        schema,
    )


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` at row boundaries into slices of at most ``SLICE_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


def _iter_text_outside_spans(text: str, spans: list[dict]) -> Iterator[str]:
    max_end = None
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if max_end is None or start >= max_end:
            yield text[max_end:start]
        max_end = max(max_end or 0, end)
    yield text[max_end:]
