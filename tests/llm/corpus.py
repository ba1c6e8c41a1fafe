"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.llm.tables import SCHEMAS

SYLLABLES = "ba co di fu ga he ji ko lu ma ne po qui ra se tu vi wo xa zo".split()

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """score kept component_id bucket row_key start end words key size window features probability personal_data
    lang_pred secrets removed similarity contaminated tokens id count payload digest vector _word _bits""".split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edited(text, *positions):
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"edit{hash(positions) % 9973}x{n}" if n in positions else word
        for n, word in enumerate(text.split())
    )


def make_arrow_table(name, rows):
    """Build an Arrow table with the named schema from tuples, which may omit trailing columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name]).coalesce(
        3
    )


def documents(spark, rows):
    return table(spark, "documents", rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def write_corpus(output_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def find_connected_components(ids, edges):
    roots = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
