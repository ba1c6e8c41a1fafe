"""Find the first document containing each hashed key, when texts have hundreds of keys and most are unique to one text.

Shuffling one row per key would cost more than computing the keys. Instead, each batch of texts packs its keys into
binary rows by bucket, and only shared keys are expanded into individual rows.
"""

import itertools
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxframe.llm.words import mix64
from boxframe.session import get_num_partitions
from boxframe.tasks import Batches, map_batches, iter_batch_rows

# Entries are int64 arrays with one row per field. ``tag`` is caller-defined. ``asks`` is 1 if the document queries
# the key, and 0 otherwise.
ENTRY_FIELDS = ("key", "doc_id", "place", "tag", "asks")
PACKED_SCHEMA = "bucket BIGINT, follows BOOLEAN, entries BINARY"
ENTRIES_PER_BUCKET = 1 << 18

_BUCKETS_PER_TASK = 8
_ENTRY_BYTES = 8 * len(ENTRY_FIELDS)
_INT64_INFO = np.iinfo(np.int64)

Packer = Callable[[np.ndarray], list]


def find_shared_entries(
    build_packed_df: Callable[[Packer], DataFrame], n_entries: float
) -> DataFrame:
    """Return the entries of every key that one document queries (``asks``) and an earlier document contains.

    Each entry gets ``source_id``, the smallest document id containing its key, and ``source_place``, the key's first
    position in that document. ``build_packed_df`` receives a function that packs entries into the columns of
    ``PACKED_SCHEMA``. ``n_entries`` is an estimate used to choose the number of buckets. Non-query entries with the
    same key and tag may be deduplicated, keeping the first.

    Each bucket holds at most two entries per key and input batch in memory. The remaining entries sort after them
    and are streamed, even for hot keys.
    """
    n_buckets = max(int(n_entries // ENTRIES_PER_BUCKET), 64)
    packed_df = build_packed_df(lambda entries: _pack_entries(entries, n_buckets))
    n_partitions = max(
        get_num_partitions(packed_df.sparkSession), n_buckets // _BUCKETS_PER_TASK
    )
    partitioned_df = packed_df.repartition(n_partitions, "bucket").sortWithinPartitions(
        "bucket", "follows"
    )
    output_cols = [*ENTRY_FIELDS, "source_id", "source_place"]

    def resolve_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in iter_batch_rows(batch, batch.schema.names)
        )
        for _, bucket_rows in itertools.groupby(rows, itemgetter(0)):
            yield from (
                pa.record_batch(list(chunk), output_cols)
                for chunk in _resolve_sources(bucket_rows)
                if chunk.size
            )

    return map_batches(
        partitioned_df,
        resolve_partition,
        ", ".join(f"{name} BIGINT" for name in output_cols),
    )


def _pack_entries(entries: np.ndarray, n_buckets: int) -> list:
    entries = _prune_entries(entries)
    is_streamed = np.ones(entries.shape[1], bool)
    is_streamed[np.concatenate(_find_boundary_indices(*entries[:3], entries[-1]))] = (
        False
    )
    group_ids = ((entries[0] >> 8) % n_buckets * 2 + is_streamed).astype(
        np.min_scalar_type(2 * n_buckets)
    )
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    # Group bytes by significance so that shuffle compression eliminates the unused ones.
    planes = (
        entries.take(order, axis=1)
        .view(np.uint8)
        .reshape(len(ENTRY_FIELDS), -1, 8)
        .transpose(0, 2, 1)
    )
    payloads = [
        planes[..., start:end].tobytes()
        for start, end in itertools.pairwise([*starts.tolist(), len(order)])
    ]
    return [group_ids[starts] >> 1, group_ids[starts] % 2 == 1, payloads]


def _unpack_entries(payloads: list[bytes]) -> np.ndarray:
    planes = np.concatenate(
        [
            np.frombuffer(payload, np.uint8).reshape(len(ENTRY_FIELDS), 8, -1)
            for payload in payloads
        ],
        axis=2,
    )
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int64)[..., 0]


def _find_boundary_indices(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, is_query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in key order, the indices of each key's first entry and of its query entry with the largest document id.

    If no document queries a key, the second index refers to an arbitrary entry for that key.
    """
    order = np.argsort(keys)
    keys = keys[order]
    doc_ids = doc_ids[order]
    positions = positions[order]
    is_query = is_query[order]
    is_start = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    starts = np.flatnonzero(is_start)
    group_ids = is_start.cumsum() - 1

    def equals_group_agg(agg_func: np.ufunc, values: np.ndarray) -> np.ndarray:
        aggregates = values[starts]
        agg_func.at(aggregates, group_ids, values)
        return values == aggregates[group_ids]

    firsts, lasts = order[starts], order[starts]
    is_first = equals_group_agg(
        np.minimum,
        np.where(equals_group_agg(np.minimum, doc_ids), positions, _INT64_INFO.max),
    )
    is_last = equals_group_agg(np.maximum, np.where(is_query, doc_ids, _INT64_INFO.min))
    firsts[group_ids[is_first]], lasts[group_ids[is_last]] = (
        order[is_first],
        order[is_last],
    )
    return firsts, lasts


def _prune_entries(entries: np.ndarray) -> np.ndarray:
    keys, doc_ids, positions, tags, is_query, *_ = entries
    if is_query.all():
        return entries
    keep_mask = is_query == 1
    keep_mask[
        _find_boundary_indices(
            keys + mix64(tags.view(np.uint64)).view(np.int64) + is_query,
            doc_ids,
            positions,
            is_query,
        )[0]
    ] = True
    return entries.compress(keep_mask, axis=1)


def _resolve_sources(bucket_rows: Iterator[tuple]) -> Iterator[np.ndarray]:
    payload_groups = (
        map(itemgetter(2), rows)
        for _, rows in itertools.groupby(bucket_rows, itemgetter(1))
    )
    boundary_entries = _unpack_entries(list(next(payload_groups)))
    keys, doc_ids, positions, _, is_query = boundary_entries
    firsts, lasts = _find_boundary_indices(keys, doc_ids, positions, is_query)
    sources = boundary_entries[:3].take(
        firsts[(is_query[lasts] == 1) & (doc_ids[firsts] < doc_ids[lasts])], axis=1
    )
    if not sources.size:
        return
    for entries in itertools.chain(
        [boundary_entries], _unpack_in_chunks(next(payload_groups, ()))
    ):
        source_idx = np.searchsorted(sources[0, :-1], entries[0])
        matched = np.flatnonzero(sources[0][source_idx] == entries[0])
        yield _prune_entries(
            np.vstack(
                [
                    entries.take(matched, axis=1),
                    sources[1:].take(source_idx[matched], axis=1),
                ]
            )
        )


def _unpack_in_chunks(payloads: Iterator[bytes]) -> Iterator[np.ndarray]:
    chunk, n_bytes = [], 0
    for payload in payloads:
        chunk.append(payload)
        n_bytes += len(payload)
        if n_bytes >= ENTRIES_PER_BUCKET * _ENTRY_BYTES:
            yield _unpack_entries(chunk)
            chunk, n_bytes = [], 0
    if chunk:
        yield _unpack_entries(chunk)
