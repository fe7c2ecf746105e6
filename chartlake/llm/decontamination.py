"""Detect benchmark contamination in training documents using only native Spark expressions.

The hashes of the benchmark's word windows (n-grams) are broadcast, and every position of every document
probes them within a single code-generated loop. The scan emits only candidate hits, which are verified
by joining on the window text. Item IDs are then attached once per document. Words are runs of ASCII
letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import ROW_KEY, row_key, text_or_empty, with_facts
from chartlake.operators.columns import unique_column_name
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 128 << 20

# Memory footprint of one key in a broadcast hash table.
_KEY_BYTES = 64

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_DELIMITER_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Adds the columns
    `n_words`; `hit_spans`, the merged, end-exclusive word ranges that match a window; `n_hit`, the number
    of words in those spans; `item_ids`, the sorted IDs of the matching items; and `contaminated`, which is
    true if there are hits and they cover at least `min_percent` of the words.

    Texts that are null or contain no words never match, on either side, and texts are never truncated. An
    item with a null ID can match but is omitted from `item_ids`. Duplicate items count once, duplicate
    documents get the same result, and an empty benchmark flags no documents. Each scan of the documents
    handles as many windows as fit in `max_broadcast_bytes` (two million by default); larger benchmarks
    require additional scans.
    """
    windows = _build_benchmark_windows(benchmark, window)
    hits, word_counts = _hits(docs, windows, window, max_broadcast_bytes)
    item_lists = materialize(windows.select("item_list", "item_ids").distinct())
    doc_items = lookup_join(
        hits.select(ROW_KEY, "item_list").distinct(), item_lists, "item_list"
    )
    all_item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
    doc_hits = (
        _aggregate_hit_spans(hits)
        .drop("n_words")
        .join(doc_items.groupBy(ROW_KEY).agg(all_item_ids.alias("item_ids")), ROW_KEY)
    )

    n_hit = F.zeroifnull("n_hit")
    hits_col = unique_column_name("_hits", docs)
    columns = {
        "n_words": F.col("n_words").cast("long"),
        "hit_spans": F.coalesce("hit_spans", F.array().cast(_SPANS_TYPE)),
        "n_hit": n_hit,
        "item_ids": F.coalesce(
            "item_ids", F.array().cast(doc_hits.schema["item_ids"].dataType)
        ),
        "contaminated": _is_contaminated(n_hit, F.col("n_words"), min_percent),
    }
    joined = with_facts(
        docs,
        word_counts.distinct().join(doc_hits, ROW_KEY, "left").withColumns(columns),
        hits_col,
    )
    return joined.withColumns({name: F.col(hits_col)[name] for name in columns}).drop(
        hits_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag as contaminated, leaving the rest unchanged."""
    key_col = unique_column_name("_key", docs)
    hits, _ = _hits(docs, _build_benchmark_windows(benchmark, window), window)
    contaminated = _aggregate_hit_spans(hits).where(
        _is_contaminated(F.col("n_hit"), F.col("n_words"), min_percent)
    )
    keys = materialize(contaminated.select(F.col(ROW_KEY).alias(key_col)))
    return (
        docs.withColumn(key_col, row_key())
        .join(keys, key_col, "left_anti")
        .drop(key_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove each matched word and its trailing delimiters from `text`. Rows without a hit are returned unchanged."""
    hits_col = unique_column_name("_hits", docs)
    spans = F.col(hits_col)["hit_spans"]

    def drop_hit_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    words = F.regexp_extract_all(
        "text", F.lit(f"{_WORD_PATTERN}{_DELIMITER_PATTERN}*"), 0
    )
    cleaned_text = F.concat(
        F.regexp_extract("text", f"^{_DELIMITER_PATTERN}*", 0),
        F.array_join(F.transform(F.array(words), drop_hit_words)[0], ""),
    )
    hits, _ = _hits(docs, _build_benchmark_windows(benchmark, window), window)
    joined = with_facts(docs, _aggregate_hit_spans(hits), hits_col)
    return joined.withColumn(
        "text", F.when(spans.isNull(), F.col("text")).otherwise(cleaned_text)
    ).drop(hits_col)


def _is_contaminated(n_hit: Column, n_words: Column, min_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _extract_words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _hash_words(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _key(start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get("hashes", start + offset) for offset in range(length)))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows with their `item_ids` and `item_list`, a SHA-256 digest of those IDs."""
    items = benchmark.select("item_id", _extract_words().alias("words")).where(
        F.size("words") > 0
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    item_windows = items.withColumn("start", starts).withColumn(
        "window", F.slice("words", "start", window)
    )
    windows = item_windows.groupBy("window").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return materialize(
        windows.withColumn("item_list", F.unhex(F.sha2(F.to_json("item_ids"), 256)))
    )


def _hits(
    docs: DataFrame,
    windows: DataFrame,
    window: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all verified window matches and each document's `n_words`, computed in the same scan.

    Short windows are keyed by a prefix whose length is a power of two, to limit the probes per position.
    """
    size = F.size("window")
    key_length = F.when(size == window, window).otherwise(
        F.pow(2, F.length(F.bin(size)) - 1).cast("int")
    )
    n_windows, key_lengths = windows.agg(
        F.count("*"), F.sort_array(F.collect_set(key_length))
    ).first()
    key_lengths, n_scans = key_lengths or [window], max(
        1, ceil(n_windows * _KEY_BYTES / max_broadcast_bytes)
    )
    window_key = F.coalesce(
        *(
            F.when(key_length == length, _key(F.lit(0), length))
            for length in key_lengths
        )
    )
    keys = (
        windows.withColumn("hashes", _hash_words("window"))
        .select(window_key.alias("key"), size.alias("size"))
        .distinct()
    )

    key_shards = (
        keys.where(F.pmod("key", F.lit(n_scans)) == shard_id)
        for shard_id in range(n_scans)
    )
    scans = [
        materialize(_scan(docs, key_shard, key_lengths)) for key_shard in key_shards
    ]
    candidates = reduce(DataFrame.union, scans).dropna(subset="spelled")
    window_texts = windows.select(
        F.array_join("window", " ").alias("spelled"), "item_list"
    )
    verified = materialize(
        lookup_join(candidates, window_texts, "spelled", "inner").drop("spelled")
    )
    return verified, scans[0].where("start = 0").select(ROW_KEY, "n_words")


def _scan(docs: DataFrame, keys: DataFrame, key_lengths: list[int]) -> DataFrame:
    """Return each position whose hash is in `keys` with its text (`spelled`), plus every document's first position."""
    words = docs.select(
        row_key().alias(ROW_KEY), _extract_words().alias("words")
    ).withColumn("hashes", _hash_words("words"))
    positions = words.select(
        ROW_KEY, "words", "hashes", F.posexplode_outer("hashes").alias("start", "hash")
    )
    start = F.coalesce("start", F.lit(0))
    n_words = F.size("words")
    probes = positions.withColumn(
        "key", F.explode(F.array(*(_key(start, length) for length in key_lengths)))
    )
    end = start + F.col("size")
    window_text = F.when(
        end <= n_words, F.array_join(F.slice("words", start + 1, "size"), " ")
    )
    candidates = probes.join(F.broadcast(keys), "key", "left").where(
        F.col("size").isNotNull() | (start == 0)
    )
    return candidates.select(
        ROW_KEY,
        n_words.alias("n_words"),
        start.alias("start"),
        end.alias("end"),
        window_text.alias("spelled"),
    )


def _aggregate_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge hits into one row per matched document. The collected set is bounded by the document's length."""
    by_document = hits.groupBy(ROW_KEY, "n_words").agg(
        F.collect_set(F.struct("start", "end")).alias("hits")
    )
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    bounds = by_document.withColumns(
        {name: F.sort_array(F.col("hits")[name]) for name in ("start", "end")}
    )
    spans = bounds.withColumn("hit_spans", _merged(F.col("start"), F.col("end"))).drop(
        "hits", "start", "end"
    )
    return spans.withColumn("n_hit", n_hit)


def _merged(starts: Column, ends: Column) -> Column:
    """Merge intervals given their separately sorted starts and ends. A start past the previous end marks a gap."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
