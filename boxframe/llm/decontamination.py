"""Benchmark contamination detection with SimHash windows, using only built-in DataFrame functions (no Python UDFs)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxframe.llm import simhash
from boxframe.llm.tables import join_findings, row_key, temp_column_name
from boxframe.operators.bloom import narrow, semi_join
from boxframe.operators.skew import skew_join
from boxframe.workspace import materialize

# Longer shingles are looked up by prefix, which loses no matches and keeps fingerprinting cheap.
_MAX_WINDOW_WORDS = 15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    max_broadcast_rows: int = 4_000_000,
) -> DataFrame:
    """Find ``benchmark`` items (``item_id``, ``text``) that appear in ``docs``, verbatim or lightly edited.

    Text is tokenized into lowercase alphanumeric words, so matching ignores case, spacing and punctuation. For a
    document span of the same length as an item, ``similarity`` is the weighted fraction of the item's shingles that
    the span contains. Shingles are weighted by inverse item frequency.

    Documents are split into sliding windows no longer than a shingle, so an edit never affects the windows of intact
    shingles. A window matches every shingle whose SimHash is within Hamming distance ``radius`` of its own. If the
    matched shingles carry enough weight for an item, every span of the document is verified. There are no false
    negatives at ``threshold``, regardless of ``radius``.

    The index is broadcast if it has at most ``max_broadcast_rows`` rows; otherwise a shuffle join is used. A lower
    ``radius`` makes the index more selective, which helps for benchmarks with many thousands of items.

    Returns ``doc_id``, ``row_key``, ``item_id``, the highest ``similarity`` and the earliest ``start_word`` with that
    score, for matches that reach ``threshold``. Long texts are not truncated. Texts and items that are null or have
    no words never match, and an item shorter than ``shingle_words`` words is treated as a single shingle. Duplicate
    rows and items count once, null ids are preserved, and other columns are ignored.
    """
    items = benchmark.select(
        "item_id", F.xxhash64("item_id", "text").alias("item"), _words().alias("words")
    )
    items = materialize(
        items.distinct().withColumn("n_words", F.size("words")).filter("n_words > 0"),
        "items",
    )
    items = items.withColumn("width", F.least(F.lit(shingle_words), "n_words"))
    item_shingles = materialize(_compute_shingle_weights(items), "weights")
    index = materialize(_build_index(item_shingles, radius), "index")
    counts_by_width = dict(index.groupBy("width").count().collect())
    widths = sorted(counts_by_width) or [shingle_words]
    use_broadcast = sum(counts_by_width.values()) <= max_broadcast_rows
    docs = docs.select("doc_id", row_key().alias("row_key"), "text")

    def join_items(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        if use_broadcast:
            return df.join(F.broadcast(lookup_df), join_key)
        return skew_join(df, lookup_df, [join_key], "inner")

    hits = join_items(_build_probes(docs, widths, radius), index, "key")
    hits_in_radius = hits.filter(
        F.bit_count(F.expr("fingerprint ^ item_fingerprint")) <= radius
    )
    upper_bounds = hits_in_radius.groupBy("row_key", "item").agg(
        (F.sum("weight") / F.max("total")).alias("at_most")
    )
    candidates = materialize(
        upper_bounds.filter(F.col("at_most") >= threshold).drop("at_most"), "candidates"
    )

    # Verify texts without shuffling them. An exact semi-join is only worth its shuffle if the shingles are shuffled too.
    filter_docs = narrow if use_broadcast else semi_join
    candidate_docs = filter_docs(docs, candidates, ["row_key"]).select(
        "doc_id", "row_key", _words().alias("words")
    )
    doc_shingles = _explode_shingles(
        candidate_docs.withColumn("width", F.explode(F.lit(widths)))
    ).drop("width")
    shared_shingles = semi_join(
        join_items(doc_shingles, item_shingles, "shingle"),
        candidates,
        ["row_key", "item"],
    )
    scored = _score_matches(shared_shingles)
    max_similarity = F.max("similarity").alias("similarity")
    best_start = F.min_by("start", F.struct(-F.col("similarity"), "start")).alias(
        "start_word"
    )
    return (
        scored.filter(F.col("similarity") >= threshold)
        .groupBy("doc_id", "row_key", "item_id")
        .agg(max_similarity, best_start)
    )


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and the highest ``similarity`` from the output of ``find_contamination``.

    Unmatched rows get false, an empty array and 0. Existing columns with these names are replaced; others pass through.
    """
    findings = matches.groupBy("row_key").agg(
        F.lit(True).alias("contaminated"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    defaults = {
        "contaminated": F.lit(False),
        "item_ids": F.array(),
        "similarity": F.lit(0.0),
    }
    flagged = join_findings(docs, row_key(), materialize(findings, "contamination"))
    return flagged.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows matched by ``find_contamination`` and return the rest unchanged."""
    flag_col = temp_column_name()
    findings = materialize(
        matches.select("row_key", F.lit(True).alias(flag_col)).distinct(),
        "contamination",
    )
    return (
        join_findings(docs, row_key(), findings)
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )


def _words() -> Column:
    """Tokenize ``text``. The result is non-nullable, so the optimizer does not re-evaluate it for a null check."""
    tokens = F.regexp_extract_all(
        F.lower("text"), F.lit(r"[a-z0-9\p{L}\p{M}\p{N}]+"), 0
    )
    return F.coalesce(tokens, F.array())


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _window_size(width: int | Column) -> int | Column:
    """Return how many of a shingle's words are fingerprinted, rounded down to odd so the majority vote cannot tie."""
    return width - (width + 1) % 2


def _explode_keys(fingerprints: DataFrame, keys: Column) -> DataFrame:
    """Explode ``keys`` into one row per ``key``, folding in ``size`` so different window sizes never collide."""
    exploded = fingerprints.withColumn("key", F.explode(keys))
    return exploded.withColumn(
        "key", F.col("key") * (_MAX_WINDOW_WORDS + 1) + F.col("size")
    ).drop("size")


def _build_index(shingles: DataFrame, radius: int) -> DataFrame:
    """Index each item shingle by the fingerprint of its leading window."""
    with_size = shingles.withColumn(
        "size", _window_size(F.least("width", F.lit(_MAX_WINDOW_WORDS)))
    )
    window = _hash_words(F.slice(F.split("shingle", " "), 1, F.col("size"))).alias(
        "window"
    )
    windows = with_size.select("item", "width", "weight", "total", "size", window)
    keyed = _explode_keys(
        simhash.with_fingerprint(windows, _MAX_WINDOW_WORDS), simhash.index_keys(radius)
    )
    return keyed.withColumnRenamed("fingerprint", "item_fingerprint")


def _build_probes(docs: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """Compute the ``fingerprint`` of every sliding window in ``docs``, with one row per probe ``key``."""
    sizes = sorted({_window_size(min(width, _MAX_WINDOW_WORDS)) for width in widths})
    with_size = docs.select(
        "row_key", _hash_words(_words()).alias("hashes")
    ).withColumn("size", F.explode(F.lit(sizes)))
    windows = _explode_windows(with_size, "hashes", "size").drop("place")
    return _explode_keys(
        simhash.with_fingerprint(windows, max(sizes)), simhash.probe_keys(radius)
    )


def _explode_windows(df: DataFrame, array_col: str, size_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per sliding ``window`` of length ``size_col``, with offset ``place``."""
    last_start = F.size(array_col) - F.col(size_col)
    exploded = df.withColumn(
        "place", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return exploded.withColumn(
        "window", F.slice(array_col, F.col("place") + 1, F.col(size_col))
    ).drop(array_col)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words, with offset ``place``."""
    return (
        _explode_windows(df, "words", "width")
        .withColumn("shingle", F.array_join("window", " "))
        .drop("window")
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles with their ``weight`` and the item's ``total`` weight.

    Weights are inverse item frequencies (IDF) scaled by 1000 and rounded up, so their sums are order-independent.
    """
    shingles = _explode_shingles(items).drop("place").distinct()
    idf = F.ceil(1000 * F.log1p(items.count() / F.count("*")))
    weighted = skew_join(
        shingles, shingles.groupBy("shingle").agg(idf.alias("weight")), ["shingle"]
    )
    return skew_join(
        weighted, weighted.groupBy("item").agg(F.sum("weight").alias("total")), ["item"]
    )


def _score_matches(shared_shingles: DataFrame) -> DataFrame:
    """Slide an item-length span over ``shared_shingles`` and compute ``similarity`` at each ``start`` that changes it.

    A shingle occurrence contributes from the first span that contains it but no earlier occurrence, through the span
    that starts with it. Duplicate documents produce repeated positions, which count once.
    """
    pair_cols = ["doc_id", "row_key", "item_id", "item"]
    prev_position = F.lag("place", 1, -1).over(
        Window.partitionBy(*pair_cols, "shingle").orderBy("place")
    )
    occurrences = shared_shingles.withColumn("previous", prev_position).filter(
        "previous < place"
    )
    intervals = occurrences.withColumn(
        "entry", F.expr("greatest(previous + 1, place + width - n_words)")
    )
    deltas = F.expr(
        "array(struct(entry AS start, weight AS change), struct(place + 1 AS start, -weight AS change))"
    )
    running_weight = F.sum("change").over(
        Window.partitionBy(*pair_cols).orderBy("start")
    )
    return intervals.select(*pair_cols, "total", F.inline(deltas)).withColumn(
        "similarity", running_weight / F.col("total")
    )
