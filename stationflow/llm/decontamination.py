"""Find benchmark passages in training documents, so that they can be removed before training.

Benchmark texts become windows of consecutive words, whose hashes are
broadcast as a hash table. Each document's windows probe it within the task
that reads the document. The few that are found are compared with the
benchmark's windows word by word, so a hash collision never counts as a hit.
All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything that separates words: ASCII characters other than digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Up to this many bytes each, the benchmark's hashes and windows are broadcast; beyond it, both sides are shuffled.
_MAX_BROADCAST_BYTES = 256 << 20
# A hash in a broadcast table takes its row, its key and its share of the table's free space.
_HASH_BYTES = 64


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _window(array: Column | str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(array, start, length), " ")


def _hash(word_hashes: Column | str, start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice(word_hashes, start, length))


def benchmark_windows(benchmark: DataFrame, window: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(length, hash, passage, items)``: each different window and the items that contain it.

    An item shorter than ``window`` is one window; an item without words has none.
    """
    items = (
        benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    )
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    return (
        items.withColumn("start", starts)
        .select(
            "length",
            _hash("hashes", F.col("start"), F.col("length")).alias("hash"),
            _window("words", F.col("start"), F.col("length")).alias("passage"),
            "item",
        )
        .groupBy("length", "hash", "passage")
        .agg(F.collect_set("item").alias("items"))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
) -> DataFrame:
    """Benchmark words of every document: the id, ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` lists the places, from 1, of words inside a benchmark
    window, and ``items`` the benchmark items found, as sorted text. Null texts
    have no words. Rows that repeat both id and text come back once. Other
    columns are ignored, whatever their names.
    """
    passages = benchmark_windows(benchmark, window, item_col, benchmark_text_col)
    row_bytes = F.octet_length("passage") + 32 + F.aggregate("items", F.lit(0), lambda total, item: total + F.octet_length(item) + 16)
    summary = passages.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes"),
        F.sort_array(F.collect_set("length")).alias("lengths"),
    ).first()
    # Place 0 is no window: it carries the document itself through the joins, also if nothing is found.
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - F.col("length") + 1, F.lit(0)))
    is_window = F.col("start") > 0
    windows = (
        documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), words(F.col(text_col)).alias("words"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        # Outer generators: before others Spark adds a filter that would split each text again.
        .withColumn("length", F.explode_outer(F.array(*map(F.lit, summary["lengths"] or [window]))))
        .withColumn("start", F.explode_outer(starts))
    )
    if summary["n"] * _HASH_BYTES <= _MAX_BROADCAST_BYTES:
        hashes = passages.select("hash", F.lit(True).alias("found")).distinct()
        hash_of_window = F.when(is_window, _hash("hashes", F.col("start"), F.col("length")))
        windows = windows.withColumn("hash", hash_of_window).join(F.broadcast(hashes), "hash", "left").where(~is_window | F.col("found"))
    # Documents themselves get keys of their own, or a shuffle would gather them in one task.
    passage = F.when(is_window, _window("words", F.col("start"), F.col("length"))).otherwise(F.concat(F.lit(" "), F.col("row").cast("string")))
    scanned = windows.select("id", "row", F.size("words").alias("n_words"), "start", "length", passage.alias("passage"))
    known = passages.select("passage", "items")
    if summary["bytes"] <= _MAX_BROADCAST_BYTES:
        known = F.broadcast(known)
    hit = F.when(F.col("items").isNotNull(), F.sequence("start", F.col("start") + F.col("length") - 1))
    return (
        scanned.join(known, "passage", "left")
        .groupBy("id", "row", "n_words")
        .agg(F.collect_set(hit).alias("hits"), F.collect_set("items").alias("items"))
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.array_sort(F.array_distinct(F.flatten("hits"))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``documents``, columns unchanged, without those that contain a benchmark window. Rows without an id stay."""
    found = find_contamination(documents, benchmark, id_col=id_col, **options)
    return documents.join(found.where(F.size("hit_words") > 0).select(id_col), id_col, "left_anti").select(*documents.columns)


def cut_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``documents`` with the benchmark's words taken out of their texts, each with the separators before it."""
    found = find_contamination(documents, benchmark, id_col=id_col, text_col=text_col, **options)
    hits = found.where(F.size("hit_words") > 0).groupBy(id_col).agg(F.first("hit_words").alias("_hit_words"))
    word = _SEPARATORS.replace("[", "[^").removesuffix("+") + "+"
    parts = F.regexp_extract_all(text_col, F.lit(f"(?:{_SEPARATORS})?{word}"), F.lit(0))
    rest = F.filter(parts, lambda _, place: ~F.array_contains("_hit_words", place + 1))
    tail = F.regexp_extract(text_col, f"(?:{_SEPARATORS})?$", 0)
    text = F.when(F.col("_hit_words").isNotNull(), F.concat(F.array_join(rest, ""), tail)).otherwise(F.col(text_col))
    return documents.join(hits, id_col, "left").withColumn(text_col, text).select(*documents.columns)
