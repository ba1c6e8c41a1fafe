from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from boxframe.llm.packing import Tokenizer
from boxframe.llm.tables import read_table
from boxframe.workspace import materialize
from tests.llm.corpus import (
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

# Fake token, used only for testing.
FAKE_TOKEN = "9f2c41d07be35a68c1f4e09d72b6a8530cde1f47"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(100, 30)
    long_text = generate_text(101, 50_000)
    clean_texts = {n: generate_text(n, 120) for n in range(20)} | {20: long_text}
    rows = [(n, text, "aa", None, len(text)) for n, text in clean_texts.items()]
    rows += [
        rows[0],
        (30, None, "aa"),
        (31, "", None),
        (32, "123 456"),
        (None, generate_text(102, 50)),
    ]
    rows += [
        (40, clean_texts[1]),
        (41, edited(clean_texts[2], 60)),
        (50, f"{generate_text(103, 80)} {benchmark_text}"),
    ]
    rows += [(60, f'{generate_text(104, 80)} token = "{FAKE_TOKEN}"', "aa", "forum", 1)]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    columns = docs.columns
    remaining_ids = {row[0] for row in rows}
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert docs.columns == columns
        dropped_ids.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_ids == [{30, 31, 32}, {None, 40, 41}, {50}, set()]
    expected = clean_texts | {60: f'{generate_text(104, 80)} token = "[SECRET]"'}
    assert {n: (row.text, row.n_chars) for n, row in rows_by_id.items()} == {
        n: (t, len(t)) for n, t in expected.items()
    }

    tokenizer = Tokenizer()
    packed_rows = sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    )
    tokens = np.concatenate([tokenizer.encode(text) for text in expected.values()])
    assert b"".join(row.tokens for row in packed_rows) == tokens.tobytes()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3]),
        *(
            (name, [1, 2, 3, 3, 4, None])
            for name in ("decontamination", "secrets", "packing")
        ),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    text = generate_text(0, 40)
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "aa") for n in range(4)],
        benchmark=[(1, generate_text(1, 20))],
    )
    docs = with_conflicting_columns(
        documents(
            spark, [(1, None), (2, ""), (3, text), (3, text), (4, text), (None, text)]
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir).collect()
    assert Counter(row.doc_id for row in result) == Counter(kept)
    assert name == "packing" or set(result) <= set(docs.collect())


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
