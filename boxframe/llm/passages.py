"""Find and remove passages that are exact or near duplicates of text in a document with a smaller id."""

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.llm import compact_windows as cw
from boxframe.llm.holders import PACKED_SCHEMA, Packer, find_shared_entries
from boxframe.llm.tables import join_findings, row_key
from boxframe.llm.texts import (
    to_record_batch,
    map_texts,
    replace_spans,
    iter_sorted_groups,
    sanitize_text,
)
from boxframe.llm.words import (
    hash_shingles,
    hash_words,
    mix64,
    tokenize_on_whitespace,
    make_span_hasher,
)
from boxframe.operators.bloom import narrow
from boxframe.operators.skew import skew_join
from boxframe.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    SMALL_ARROW_BATCH_SETTINGS,
    overridden,
    get_num_partitions,
)
from boxframe.tasks import Batches, flat_map, map_batches
from boxframe.workspace import materialize, materialized

# Process each document's spans in fixed-size blocks so that row size does not grow with text length.
SPANS_PER_BLOCK = 1 << 13

_BLOCKS_PER_BATCH = 500
_CELL_WORDS = 1 << 8
_RUNS_PER_SLICE = 1 << 16
_ZONES, _ZONE_BITS = 4, 14
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_PASSAGES_SCHEMA = "passages ARRAY<STRUCT<start: INT, end: INT, source_id: BIGINT>>"


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_hashes: int = 6,
    min_agreeing: int = 3,
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in an earlier document (one with a smaller id).

    Every word of a passage lies in a ``min_words``-word span whose shingles have a Jaccard similarity of at least
    ``threshold`` with a span of the source. Text is tokenized on ASCII whitespace, with A-Z lowercased.

    For each of ``n_hashes`` hash functions, a text's spans are grouped into a few compact windows. Each window is
    joined only to the first document with the same min-hash, so even a passage shared by a third of the corpus
    produces just one pair per copy. Spans for which ``min_agreeing`` hash functions point to the same source are then
    verified word by word. This would miss spans whose min-hashes first occur in partial copies, so those spans are
    also grouped by a hash of all their words, unless already matched exactly. No exact duplicate is missed.

    Spans that are still uncovered but have a previously seen min-hash are then verified against every distinct earlier
    segment that has the same first and last shingles and the same ``intact_words`` words at either end. This prevents
    partial copies from masking the source of a passage that was edited in the middle.

    Returns ``doc_id``, ``row_key``, ``source_id``, and the word offsets ``start`` and ``end``; passages may overlap.
    Null and short texts yield no passages, long texts are searched in full, and repeats within a document are ignored.
    Rows with a null id are skipped, and rows that share an id are never sources of each other. Other columns are ignored.
    """
    config = cw.SpanMatchConfig(
        min_words, shingle_words, threshold, n_hashes, min_agreeing
    )
    if not (
        0 < config.width <= SPANS_PER_BLOCK
        and 0 < min_agreeing <= n_hashes
        and 0 < threshold <= 1
    ):
        raise ValueError(f"Passages cannot be found with {config}")
    docs = _add_row_key(docs)
    with overridden(
        docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS | SMALL_ARROW_BATCH_SETTINGS
    ):
        with (
            materialized(
                _find_shared_windows(docs, config), "windows"
            ) as shared_windows,
            materialized(
                _encode_words(narrow(docs, shared_windows, ["doc_id"])).distinct(),
                "codes",
            ) as word_codes,
        ):
            candidates = materialize(
                _propose_alignments(shared_windows.where("key % 2 = 0"), config),
                "proposals",
            )
            verified_blocks = materialize(
                _verify_alignments(candidates, word_codes, config), "checked"
            )
            runs = materialize(
                _select_runs_to_compare(
                    verified_blocks, shared_windows.where("key % 2 != 0"), config
                ),
                "runs",
            )
            word_codes = materialize(narrow(word_codes, runs, ["doc_id"]), "codes")

        unmatched = verified_blocks.select(
            "doc_id", "row_key", F.inline(F.arrays_zip("starts", "fingerprints"))
        )
        sources = unmatched.groupBy("fingerprints").agg(
            F.expr("min(doc_id) source_id"), F.expr("max(doc_id) last")
        )
        matched = skew_join(
            unmatched, sources.where("source_id < last"), ["fingerprints"]
        ).where("source_id < doc_id")
        spans = matched.selectExpr(
            "doc_id",
            "row_key",
            "starts AS start",
            f"starts + {min_words} AS end",
            "source_id",
        )
        exact_matches = materialize(spans, "spans")

        segments = materialize(
            _find_shared_segments(runs, word_codes, config), "stretches"
        )
        candidates = materialize(
            _propose_alignments_by_endpoints(
                segments, exact_matches, word_codes, config
            ),
            "proposals",
        )
        reverified_blocks = _verify_alignments(candidates, word_codes, config)
        verified_passages = verified_blocks.union(reverified_blocks).select(
            "doc_id", "row_key", F.inline("passages")
        )
        return materialize(verified_passages.union(exact_matches), "passages")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from ``text``, keeping the first occurrence of each.

    Adds ``removed`` (disjoint ``start`` and ``end`` ranges, as code point offsets into the original text),
    ``n_removed_words``, the ``source_ids`` of the removed passages, and ``is_source``, which flags documents that
    others copied from. All rows are kept and null texts stay null. Existing columns with these names are overwritten.
    """

    def locate_removed_spans(text: str, matches: list[dict]) -> Iterator[tuple]:
        starts, ends = (
            np.array([passage[field] for passage in matches])
            for field in ("start", "end")
        )
        word_ranges = cw.overlaps(starts, ends - 1, 1).tolist()
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
        removed = [
            (word_offsets[first][0], word_offsets[last][1])
            for first, last in word_ranges
        ]
        yield removed, sum(last - first + 1 for first, last in word_ranges), sorted(
            {passage["source_id"] for passage in matches}
        )

    passages_by_row = passages.groupBy("row_key").agg(
        F.collect_list(F.struct("start", "end", "source_id")).alias("found")
    )
    texts = (
        narrow(_add_row_key(docs), passages, ["row_key"])
        .dropDuplicates(["row_key"])
        .withColumn("text", sanitize_text())
    )
    output_schema = "removed ARRAY<STRUCT<start: INT, end: INT>>, n_removed_words BIGINT, source_ids ARRAY<BIGINT>"
    removals = flat_map(
        texts.join(passages_by_row, "row_key"),
        locate_removed_spans,
        ["text", "found"],
        output_schema,
        keep=["row_key"],
    )
    source_ids = passages.selectExpr("source_id AS doc_id").distinct()
    sources = (
        _add_row_key(docs)
        .join(source_ids, "doc_id")
        .select("row_key", F.lit(True).alias("is_source"))
        .distinct()
    )

    annotated = join_findings(
        docs, row_key(), materialize(removals.join(sources, "row_key", "full"), "cuts")
    )
    defaults = {
        "removed": F.array(),
        "n_removed_words": F.lit(0),
        "source_ids": F.array(),
        "is_source": F.lit(False),
    }
    filled = annotated.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
    return replace_spans(filled, "removed", "")


def _add_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    ).dropna()


def _build_window_entries(
    batch: pa.RecordBatch, config: cw.SpanMatchConfig
) -> np.ndarray:
    """Build one entry per compact window of each text, with even keys for min-hashes and odd keys for anchors."""
    words = tokenize_on_whitespace(batch["text"])
    word_hashes = hash_words(words.values)
    doc_ids = batch["doc_id"].to_numpy()
    row_keys = batch["row_key"].to_numpy()

    def build_entries(
        hashes: np.ndarray, n_words: int, width: int, is_anchor: bool
    ) -> list[np.ndarray]:
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - n_words + 1
        windows = cw.compact_windows(
            (hashes >> 32).astype(np.uint32), starts, ends, width
        )
        rows = np.searchsorted(words.bounds, windows[0], "right") - 1
        keys = hashes[windows[0]].view(np.int64) & ~1 | is_anchor
        packed_windows = cw.pack(*(windows - words.bounds[rows]))
        return [
            keys,
            doc_ids[rows],
            packed_windows,
            np.zeros_like(rows) if is_anchor else row_keys[rows],
            np.ones_like(rows),
        ]

    shingles, anchor_shingles = (
        mix64(hash_shingles(word_hashes, n))
        for n in (config.shingle_words, config.anchor_words)
    )
    multipliers = mix64(np.arange(config.n_hashes, dtype=np.uint64)) | 1
    minhash_entries = [
        build_entries(shingles * multiplier, config.shingle_words, config.width, False)
        for multiplier in multipliers
    ]
    return np.hstack(
        [
            *minhash_entries,
            build_entries(
                anchor_shingles, config.anchor_words, config.anchor_width, True
            ),
        ]
    )


def _find_shared_windows(docs: DataFrame, config: cw.SpanMatchConfig) -> DataFrame:
    """Return each ``window`` whose ``key`` occurs in multiple documents, with the first ``source_id`` and ``source_window``.

    Documents that share a span also share all its min-hashes, so keys that only repeat within one text are ignored.
    The first window of each key is dropped for min-hashes but kept for anchors.
    """
    # Estimate the word count at six bytes per word of prose; an exact count would take as long as hashing the words.
    estimated_words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6
    shared_windows = find_shared_entries(
        lambda pack: map_texts(
            docs,
            lambda batch: pack(_build_window_entries(batch, config)),
            PACKED_SCHEMA,
        ),
        2
        * estimated_words
        * (config.n_hashes / config.width + 1 / config.anchor_width),
    )
    shared_windows = shared_windows.withColumnsRenamed(
        {"place": "window", "tag": "row_key", "source_place": "source_window"}
    )
    return shared_windows.where(
        "source_id != doc_id OR source_window != window OR key % 2 != 0"
    ).drop("asks")


def _propose_alignments(
    shared_windows: DataFrame, config: cw.SpanMatchConfig
) -> DataFrame:
    """Generate candidate ``alignments`` with earlier documents for each ``block`` of a text.

    ``familiar`` lists the spans with at least one previously seen min-hash. ``hidden`` lists the spans that are the
    first occurrence of too few of their min-hashes for a later copy to align with them.
    """
    schema = StructType.fromDDL(
        """doc_id BIGINT, row_key BIGINT, block BIGINT, start INT, end INT, familiar ARRAY<BIGINT>, hidden ARRAY<BIGINT>,
        alignments ARRAY<STRUCT<source_id: BIGINT, source_start: INT, source_end: INT, runs: ARRAY<INT>>>"""
    )
    arrow_schema = to_arrow_schema(schema)
    group_cols = schema.names[:3]
    min_seen_hashes = config.n_hashes - config.min_agreeing + 1

    def iter_candidate_rows(batches: Batches) -> Iterator[tuple]:
        for key, matches in iter_sorted_groups(batches, group_cols):
            centres, firsts, lasts = cw.unpack_windows(matches["window"].to_numpy())
            alignments = []
            if cw.has_overlap_depth(firsts, lasts, config.min_agreeing):
                columns = [
                    matches[name].to_numpy()
                    for name in ("source_id", "window", "source_window")
                ]
                alignments = list(
                    config.align(*(column[columns[0] != key[0]] for column in columns))
                )
            start = max(centres.min() - config.width + 1, 0)
            end = centres.max() + config.min_words
            hidden = (
                cw.overlaps(firsts, lasts, min_seen_hashes).ravel()
                if cw.has_overlap_depth(firsts, lasts, min_seen_hashes)
                else []
            )
            yield *key, start, end, cw.overlaps(
                firsts, lasts, 1
            ).ravel(), hidden, alignments

    def build_candidate_batches(batches: Batches) -> Batches:
        candidate_rows = iter_candidate_rows(batches)
        while rows := list(itertools.islice(candidate_rows, _BLOCKS_PER_BATCH)):
            yield to_record_batch(zip(*rows), arrow_schema)

    # Assign each window to the block containing its centre, and to the previous block if spans starting there can reach it.
    centre = F.shiftright("window", 32)
    first_block, last_block = (
        F.floor(F.greatest(centre - offset, F.lit(0)) / SPANS_PER_BLOCK)
        for offset in (config.width, 0)
    )
    exploded = shared_windows.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    partitioned = (
        exploded.repartition(
            get_num_partitions(shared_windows.sparkSession), *group_cols
        )
        .distinct()
        .sortWithinPartitions(*group_cols)
    )
    return map_batches(partitioned.drop("key"), build_candidate_batches, schema)


def _select_runs_to_compare(
    verified_blocks: DataFrame, anchors: DataFrame, config: cw.SpanMatchConfig
) -> DataFrame:
    """Select the ``runs`` of intact words to compare in each block, as ranges of ``first`` and ``last`` start offsets.

    A run lies at the start of a span or segment, or at its end if ``at_end`` is set. The run of an uncovered span is
    selected if its anchor occurs in an earlier document, with ``asker`` set to its row key. That anchor's runs in the
    earlier documents are selected too, with a null ``asker``.
    """
    centre = "shiftright(window, 32)"
    low, high = (
        f"{centre} - (shiftright(window, {bits}) & {cw.MAX_WIDTH})" for bits in (16, 0)
    )
    anchors = anchors.selectExpr(
        "key", "doc_id", "source_id", f"{low} AS low", f"{high} AS high"
    )
    offset = f"if(at_end, {config.min_words - config.intact_words}, 0)"
    cells = f"sequence(greatest(first - {config.anchor_width}, 0) DIV {_CELL_WORDS}, last DIV {_CELL_WORDS})"
    uncovered = (
        verified_blocks.select("doc_id", "row_key", F.inline("uncovered"))
        .withColumn("at_end", F.explode(F.lit([False, True])))
        .selectExpr(
            "doc_id",
            "row_key AS asker",
            "at_end",
            f"first + {offset} AS first",
            f"last + {offset} AS last",
        )
        .withColumn("cell", F.explode(F.expr(cells)))
    )
    repeated_anchors = anchors.where("source_id < doc_id").withColumn(
        "cell", F.expr(f"low DIV {_CELL_WORDS}")
    )
    query_runs = uncovered.join(repeated_anchors, ["doc_id", "cell"]).where(
        "low <= last AND first <= high"
    )
    query_runs = query_runs.selectExpr(
        "key",
        "doc_id",
        "at_end",
        "greatest(first, low) first",
        "least(last, high) last",
        "asker",
    )
    query_runs = materialize(query_runs, "asked")
    query_keys = query_runs.groupBy("key", "at_end").agg(
        F.max("doc_id").alias("last_id")
    )
    source_runs = skew_join(anchors, query_keys, ["key"], "inner").where(
        "doc_id < last_id"
    )
    runs = query_runs.union(
        source_runs.selectExpr("key", "doc_id", "at_end", "low", "high", "NULL")
    )
    max_length = max(config.source_lengths)
    return runs.groupBy(
        "doc_id", F.expr(f"first DIV {SPANS_PER_BLOCK}").alias("block")
    ).agg(
        F.greatest(F.min("first") - max_length, F.lit(0)).cast("int").alias("start"),
        (F.max("last") + max_length).cast("int").alias("end"),
        F.expr("sum(last - first + 1)").alias("n_runs"),
        F.collect_list(F.struct("first", "last", "at_end", "asker")).alias("runs"),
    )


def _build_segment_entries(
    blocks: pa.RecordBatch, config: cw.SpanMatchConfig
) -> np.ndarray:
    """Build one entry per segment with one of the ``runs`` at one end, keyed by that run and the shingle at the other.

    ``place`` packs the segment's start and length, and ``asks`` is 1 for query spans. ``tag`` is a content fingerprint
    whose low bits hold, for each edit zone, a short hash of all the words outside that zone.
    """
    block_codes = blocks["codes"].to_pylist()
    words = np.frombuffer(b"".join(block_codes), np.uint32).astype(np.uint64)
    bounds = np.cumsum([0, *map(len, block_codes)]) // 4
    block_starts, doc_ids, row_keys = (
        blocks[name].to_numpy() for name in ("start", "doc_id", "row_key")
    )
    firsts, lasts, at_end, query_row_keys = blocks["runs"].flatten().flatten()
    rows = np.arange(len(blocks)).repeat(blocks["runs"].value_lengths())
    intervals = (
        np.column_stack([firsts, lasts]) + (bounds[rows] - block_starts[rows])[:, None]
    )
    run_starts = cw.expand_intervals(intervals)
    sizes = intervals[:, 1] - intervals[:, 0] + 1
    is_source = np.asarray(query_row_keys.is_null())
    is_query = ~is_source & (query_row_keys.fill_null(0).to_numpy() == row_keys[rows])
    rows, at_end, is_source, is_query = (
        np.repeat(np.asarray(values), sizes)
        for values in (rows, at_end, is_source, is_query)
    )
    hash_spans, entries = make_span_hasher(words), []
    for length, selected, query_flag in [
        (config.min_words, is_query, 1),
        *((n, is_source, 0) for n in config.source_lengths),
    ]:
        starts = run_starts - at_end * (length - config.intact_words)
        selected = np.flatnonzero(
            selected & (starts >= bounds[rows]) & (starts + length <= bounds[rows + 1])
        )
        starts = starts[selected]
        segment_rows = rows[selected]
        run_at_end = at_end[selected]
        opposite_end_hashes = hash_spans(
            starts + ~run_at_end * (length - config.shingle_words), config.shingle_words
        )
        keys = (
            mix64(hash_spans(run_starts[selected], config.intact_words) + run_at_end)
            + opposite_end_hashes
        )
        tags = hash_spans(starts, length)
        prefix_length = np.where(run_at_end, config.shingle_words, config.intact_words)
        for zone_start, zone_end in config.edit_zones(_ZONES):
            n_after = config.min_words - prefix_length - zone_end
            outside_hashes = 3 * hash_spans(
                starts, prefix_length + zone_start
            ) + hash_spans(starts + length - n_after, n_after)
            tags = tags << _ZONE_BITS | outside_hashes >> 64 - _ZONE_BITS
        packed_positions = (
            starts - bounds[segment_rows] + block_starts[segment_rows]
        ) << 32 | length
        entries.append(
            [
                keys.view(np.int64),
                doc_ids[segment_rows],
                packed_positions,
                tags.view(np.int64),
                np.full(len(segment_rows), query_flag),
            ]
        )
    return np.hstack(entries)


def _find_shared_segments(
    runs: DataFrame, word_codes: DataFrame, config: cw.SpanMatchConfig
) -> DataFrame:
    """Return the ``_build_segment_entries`` entries for keys shared by a query span and an earlier document's segment."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(PACKED_SCHEMA))

    def build_packed_entries(pack: Packer) -> DataFrame:
        def pack_in_slices(batches: Batches) -> Batches:
            for batch in batches:
                sizes = np.maximum(
                    batch["n_runs"], np.subtract(batch["end"], batch["start"]) // 8
                )
                slice_starts = np.flatnonzero(
                    np.diff(sizes.cumsum() // _RUNS_PER_SLICE, prepend=-1)
                ).tolist()
                for start, end in itertools.pairwise([*slice_starts, len(batch)]):
                    yield to_record_batch(
                        pack(_build_segment_entries(batch[start:end], config)),
                        arrow_schema,
                    )

        return map_batches(
            _join_word_codes(runs, word_codes, "doc_id"), pack_in_slices, PACKED_SCHEMA
        )

    return find_shared_entries(
        build_packed_entries,
        (runs.agg(F.sum("n_runs")).first()[0] or 0) * len(config.source_lengths),
    )


def _propose_alignments_by_endpoints(
    shared_segments: DataFrame,
    exact_matches: DataFrame,
    word_codes: DataFrame,
    config: cw.SpanMatchConfig,
) -> DataFrame:
    """Like ``_propose_alignments``, but align spans and their context with distinct earlier segments of the same key.

    Only segments that match the span exactly outside a single edit zone can reach the similarity threshold.
    """
    shared_segments = shared_segments.selectExpr(
        "*", "int(shiftright(place, 32)) AS start", f"int(place % {1 << 32}) AS length"
    )
    word_counts = word_codes.selectExpr(
        "doc_id", "row_key", "length(codes) DIV 4 AS n_words"
    )
    spans = (
        shared_segments.where("asks = 1")
        .join(word_counts, "doc_id")
        .where("start + length <= n_words")
    )
    spans = spans.select("key", "tag", "doc_id", "row_key", "start").join(
        exact_matches, ["row_key", "start"], "left_anti"
    )
    first_occurrence = F.min(
        F.struct(
            F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
        )
    ).alias("first")
    segments = (
        shared_segments.where("asks = 0")
        .groupBy("key", "tag", "length")
        .agg(first_occurrence)
        .select("*", "first.*")
    )
    masks = [
        (1 << _ZONE_BITS) - 1 << _ZONE_BITS * zone
        for zone in range(len(config.edit_zones(_ZONES)))
    ]
    join_key = F.explode(
        F.array(*(F.expr(f"key ^ (tag & {mask})") for mask in masks or [0]))
    )
    spans, segments = (
        df.withColumn("outside", join_key).drop("key", "tag")
        for df in (spans, segments)
    )
    pairs = skew_join(spans, segments, ["outside"], "inner").where("source_id < doc_id")
    shifts = f"array_distinct(array(source_start - start, source_start + length - start - {config.min_words}))"
    pairs = pairs.withColumns(
        {"block": F.expr(f"start DIV {SPANS_PER_BLOCK}"), "shifts": F.expr(shifts)}
    )
    aligned = pairs.groupBy("doc_id", "row_key", "block", "source_id", "shifts").agg(
        F.greatest(F.min("start") - config.min_words, F.lit(0)).alias("start"),
        (F.max("start") + 2 * config.min_words).alias("end"),
    )
    alignment = F.expr("""struct(
            source_id, greatest(start + array_min(shifts), 0) AS source_start, end + array_max(shifts) AS source_end,
            flatten(transform(shifts, shift -> array(greatest(start, -shift), end, greatest(start + shift, 0)))) AS runs
        )""")
    blocks = aligned.groupBy("doc_id", "row_key", "block").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.collect_list(alignment).alias("alignments"),
    )
    return blocks.withColumns(
        dict.fromkeys(("familiar", "hidden"), F.array().cast("array<bigint>"))
    )


def _encode_words(docs: DataFrame) -> DataFrame:
    """Encode each text as binary ``codes``, four bytes per word, so that any word range can be sliced in SQL."""

    def encode(batch: pa.RecordBatch) -> list:
        words = tokenize_on_whitespace(batch["text"])
        word_codes = words.by_text(hash_words(words.values).astype(np.uint32))
        return [
            batch["doc_id"],
            batch["row_key"],
            [text_codes.tobytes() for text_codes in word_codes],
        ]

    return map_texts(docs, encode, "doc_id BIGINT, row_key BIGINT, codes BINARY")


def _join_word_codes(blocks: DataFrame, word_codes: DataFrame, key: str) -> DataFrame:
    """Join each block to its word ``codes``, sliced from ``start`` to ``end``."""
    joined = blocks.join(narrow(word_codes, blocks, [key]), key)
    return joined.withColumn(
        "codes", F.expr("substring(codes, 4 * start + 1, 4 * (end - start))")
    )


def _verify_alignments(
    candidates: DataFrame, word_codes: DataFrame, config: cw.SpanMatchConfig
) -> DataFrame:
    """Verify the candidate alignments word by word and return each block's ``passages``.

    ``starts`` and ``fingerprints`` identify the ``hidden`` spans with no exact match. ``uncovered`` holds the start
    offset intervals of the ``familiar`` spans that have at least one word outside the passages.
    """

    def verify_block(
        block_start: int,
        block_codes: bytes,
        familiar: list,
        hidden: list,
        excerpts: list[dict] | None,
    ) -> Iterator[tuple]:
        words = np.frombuffer(block_codes, np.uint32)
        is_unmatched = np.zeros(len(words), bool)
        for first, last in zip(hidden[::2], hidden[1::2]):
            is_unmatched[first - block_start : last - block_start + 1] = True
        passages = []
        for excerpt in excerpts or []:
            runs = np.reshape(excerpt["runs"], (-1, 3))
            first, end = runs[:, 0].min(), runs[:, 1].max()
            aligned_words = words[first - block_start : end - block_start]
            source_words = np.frombuffer(excerpt["codes"], np.uint32)
            matches, exact_starts = config.verify(
                aligned_words,
                source_words,
                runs - [first, first, excerpt["source_start"]],
            )
            passages += [
                (*passage, excerpt["source_id"])
                for passage in (matches + first).tolist()
            ]
            is_unmatched[exact_starts + first - block_start] = False
        starts = np.flatnonzero(is_unmatched)
        fingerprints = (
            make_span_hasher(words)(starts, config.min_words) if len(starts) else starts
        )
        uncovered = _find_uncovered_spans(familiar, passages, config.min_words)
        yield list(dict.fromkeys(passages)), (starts + block_start).astype(
            np.int32
        ), fingerprints.view(np.int64), uncovered

    alignments = candidates.select("row_key", "block", F.inline("alignments"))
    source_codes = narrow(
        word_codes.selectExpr("doc_id AS source_id", "codes"), alignments, ["source_id"]
    )
    joined = skew_join(alignments, source_codes, ["source_id"], "inner")
    excerpt_codes = F.expr(
        "substring(codes, 4 * source_start + 1, 4 * (source_end - source_start)) AS codes"
    )
    excerpt = F.struct("source_id", "source_start", "runs", excerpt_codes).alias(
        "excerpt"
    )
    excerpts = joined.select("row_key", "block", excerpt)
    excerpts = excerpts.groupBy("row_key", "block").agg(
        F.collect_list("excerpt").alias("excerpts")
    )
    blocks = candidates.drop("alignments").join(excerpts, ["row_key", "block"], "left")
    return flat_map(
        _join_word_codes(blocks, word_codes.drop("doc_id"), "row_key"),
        verify_block,
        ["start", "codes", "familiar", "hidden", "excerpts"],
        f"{_PASSAGES_SCHEMA}, starts ARRAY<INT>, fingerprints ARRAY<BIGINT>, uncovered ARRAY<STRUCT<first: INT, last: INT>>",
        keep=["doc_id", "row_key"],
    )


def _find_uncovered_spans(
    spans: list[int], passages: list[tuple], min_words: int
) -> list[tuple[int, int]]:
    """Subtract the spans fully covered by ``passages`` from ``spans``, a flat list of (first, last) start offsets."""
    if not (spans and passages):
        return list(zip(spans[::2], spans[1::2]))
    starts, ends, _ = np.array(passages).T
    covered = cw.overlaps(starts, ends - 1, 1)
    firsts = np.concatenate([spans[::2], [0], covered[:, 1] - min_words + 2])
    lasts = np.concatenate([spans[1::2], covered[:, 0] - 1, spans[-1:]])
    return list(map(tuple, cw.overlaps(firsts, lasts, 2).tolist()))
