"""Build training batches using length buckets whose boundaries minimise padding."""

import functools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm import vocabulary
from boxframe.llm.tables import row_key
from boxframe.llm.texts import map_texts
from boxframe.operators.skew import RunningAggregate, add_running_aggregates
from boxframe.session import get_num_partitions
from boxframe.workspace import materialize

# The published pre-tokenization pattern that byte-level BPE vocabularies use to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches chunks of up to 65,536 characters, ending on a SPLIT_PATTERN boundary where possible.
_CHUNK_PATTERN = re.compile(r".{1,65536}\Z|.{0,65535}\S(?= )|.{65536}", re.DOTALL)


class Tokenizer:
    """A byte-level BPE tokenizer. Appends an end-of-text token, the first id after the vocabulary, to every text."""

    def __init__(self, vocabulary_path: str | None = None):
        self.pieces = vocabulary.read_pieces(
            vocabulary_path, vocabulary.ENGLISH_VOCABULARY_FILE
        )
        self.end_of_text = len(self.pieces)
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Encode a text of any length as token ids. Works in chunks because very long runs overflow the regex stack."""
        ids = []
        for chunk in _CHUNK_PATTERN.findall(text):
            ids += self._encoding.encode_ordinary(chunk)
        return np.array([*ids, self.end_of_text], self.dtype)

    @functools.cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        return tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class _Bucket(NamedTuple):
    padded_length: int
    batch_size: int
    first_batch: int


def pack_into_buckets(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, split it into sequences of at most ``max_length`` tokens, and assign them to batches.

    Up to ``n_buckets`` padded lengths are chosen from the length histogram to minimise padding. Within a bucket,
    sequences are shuffled using ``seed`` and grouped into batches of up to ``batch_tokens`` padded tokens; only a
    bucket's last batch can be partial. Returns one row per sequence with ``doc_id``, ``piece`` (zero-based),
    ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id``, ``slot`` and ``tokens`` (the token ids serialized as
    ``tokenizer.dtype``).

    Nothing is truncated: a long text produces multiple sequences, and a null or empty text produces only the
    end-of-text token. Duplicate rows and rows with a null id are packed like any others. Other columns are ignored.
    """
    if not 0 < max_length <= batch_tokens:
        raise ValueError("max_length must be positive and at most batch_tokens")
    sequences = materialize(
        _tokenize_into_sequences(docs, tokenizer, max_length), "sequences"
    )
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    buckets = list(_plan_buckets(histogram, n_buckets, batch_tokens)) or [
        _Bucket(max_length, 1, 0)
    ]
    padded_lengths, batch_sizes, first_batches = (
        F.lit(list(values)).cast("array<long>") for values in zip(*buckets)
    )

    bucketed = sequences.withColumns(
        {
            "bucket": F.size(
                F.filter(padded_lengths, lambda length: length < F.col("n_tokens"))
            ),
            "draw": F.xxhash64("row_key", "piece", F.lit(seed)),
        }
    )
    block = F.shiftright(
        "draw", 62 - get_num_partitions(docs.sparkSession).bit_length()
    )
    ranked = add_running_aggregates(
        bucketed,
        {"rank": RunningAggregate(F.sum, F.lit(1))},
        by=["bucket"],
        block=block,
        order=["draw", "doc_id"],
    )
    bucket = F.col("bucket")
    offset = F.col("rank") - 1
    return ranked.select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        padded_lengths[bucket].alias("padded_length"),
        (
            first_batches[bucket] + F.call_function("div", offset, batch_sizes[bucket])
        ).alias("batch_id"),
        (offset % batch_sizes[bucket]).alias("slot"),
        "tokens",
    )


def collate_batches(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Collate sequences into one row per batch, with ``doc_ids``, ``lengths`` and a padded row-major ``tokens`` matrix."""
    padding = np.array(tokenizer.end_of_text, tokenizer.dtype).tobytes()
    padded = F.rpad(
        "tokens", (F.col("padded_length") * len(padding)).cast("int"), F.lit(padding)
    )
    rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded.alias("tokens")))
    )
    batches = sequences.groupBy("batch_id", "padded_length").agg(rows.alias("rows"))
    return batches.select(
        "batch_id",
        "padded_length",
        F.col("rows.doc_id").alias("doc_ids"),
        F.col("rows.n_tokens").alias("lengths"),
        F.aggregate(
            "rows.tokens", F.lit(b""), lambda acc, row: F.concat(acc, row)
        ).alias("tokens"),
    )


def optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], n_buckets: int
) -> list[int]:
    """Choose at most ``n_buckets`` bucket boundaries from the ascending ``lengths`` to minimise total padding.

    Uses dynamic programming: ``cost[end]`` is the minimum padded size of the first ``end`` lengths with the number of
    buckets allowed so far. The optimal start of the last bucket is non-decreasing in its end, so each additional
    bucket is computed by divide and conquer.
    """
    n = len(lengths)
    prefix_sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    cost = prefix_sums * np.array([0, *lengths])
    backpointers = []
    for _ in range(min(n_buckets, n) - 1):
        starts = np.zeros(n + 1, int)
        new_cost = np.zeros_like(cost)
        stack = [(1, n, 0, n - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                totals = (
                    cost[candidates]
                    + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
                )
                starts[end], new_cost[end] = min_start + totals.argmin(), totals.min()
                stack += [
                    (min_end, end - 1, min_start, starts[end]),
                    (end + 1, max_end, starts[end], max_start),
                ]
        cost = new_cost
        backpointers.append(starts)

    ends = [n]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _plan_buckets(
    histogram: Sequence[tuple[int, int]], n_buckets: int, batch_tokens: int
) -> Iterator[_Bucket]:
    lengths = [length for length, _ in histogram]
    counts = [count for _, count in histogram]
    prev_boundary, n_batches = 0, 0
    for boundary in optimal_boundaries(lengths, counts, n_buckets):
        batch_size = batch_tokens // boundary
        yield _Bucket(boundary, batch_size, n_batches)
        n_sequences = sum(
            count for length, count in histogram if prev_boundary < length <= boundary
        )
        prev_boundary, n_batches = (
            boundary,
            n_batches + (n_sequences + batch_size - 1) // batch_size,
        )


def _tokenize_into_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> list:
        row_indices, piece_indices, sequences = [], [], []
        for row_idx, ids in enumerate(
            map(broadcast_tokenizer.value.encode, batch["text"].to_pylist())
        ):
            for piece_idx, start in enumerate(range(0, len(ids), max_length)):
                row_indices.append(row_idx)
                piece_indices.append(piece_idx)
                sequences.append(ids[start : start + max_length])
        keys = batch.select(["doc_id", "row_key"]).take(row_indices).columns
        return [
            *keys,
            piece_indices,
            [len(ids) for ids in sequences],
            [ids.tobytes() for ids in sequences],
        ]

    keyed = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    )
    return map_texts(
        keyed,
        tokenize_and_split,
        "doc_id BIGINT, row_key BIGINT, piece INT, n_tokens INT, tokens BINARY",
    )
