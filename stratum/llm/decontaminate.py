"""Benchmark decontamination: documents that hold passages of evaluation items.

An item's *windows* are its runs of ``window`` words (an item with fewer words is one
window). A document word is hit if it lies inside any occurrence of a window. This is a
containment join between windows and documents, done as a prefix-filtered set join:

1. windows and documents are cut into word shingles; one pass over the documents keeps
   only shingles that some window has;
2. each window orders its shingles by rarity in the documents. An occurrence needs all of
   them, so the necessary prefix is the single rarest one, and only its occurrences are
   candidates; length and positional bounds drop those that would run over an edge;
3. a candidate counts if the shingles that cover the window word by word stand at
   exactly their places, which is the exact comparison.

Joins are on shingles and positions, never on pairs within a group. Documents are keyed by
a digest of their text, so copies are judged once and null or repeated ids do no harm.

Defined cases: null and wordless texts have no words and no hits; wordless items have no
windows; items with equal text are each reported; without items nothing is hit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.operators.joins import broadcast_if_small
from stratum.session import checkpoint_root

WINDOW = 10
SHINGLE = 5
#: What separates words, once A-Z are lower case: ASCII other than digits and a-z.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Window shingles and windows are broadcast up to this many rows (some tens of bytes each).
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """Lower-cases A-Z only and splits; null gives no words."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BREAKS), "")


def _shingles(size: int) -> Column:
    """Texts of all runs of ``size`` words in ``words``, in order."""
    last = F.size("words") - size + 1
    cut = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice("words", i, size), " "))
    return F.when(last >= 1, cut).otherwise(F.array().cast("array<string>"))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int, shingle: int) -> DataFrame:
    """One row for each window and place in it: window, length, offset, shingle, cover, items."""
    split = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
    split = split.where(F.size("words") > 0)
    length = F.least(F.lit(window), F.size("words"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))
    windows = split.select("item", F.explode(runs).alias("words")).groupBy("words").agg(F.collect_set("item").alias("items"))
    size = F.least(F.lit(shingle), F.size("words"))
    places = F.transform(
        F.sequence(F.lit(0), F.size("words") - size),
        lambda o: F.struct(
            o.alias("offset"),
            F.array_join(F.slice("words", o + 1, size), " ").alias("shingle"),
            ((o % size == 0) | (o == F.size("words") - size)).alias("cover"),
        ),
    )
    return windows.select(
        F.array_join("words", " ").alias("window"),
        F.size("words").alias("length"),
        size.alias("size"),
        "items",
        F.explode(places).alias("place"),
    ).select("window", "length", "size", "items", "place.*")


def overlaps(
    documents: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    shingle: int = SHINGLE,
) -> DataFrame:
    """Rows for texts with hits: text_key, n_hit, item_ids (sorted as strings)."""
    checkpoint_root(documents.sparkSession)
    places = item_windows(items, item_id, item_text, window, shingle).checkpoint()
    sizes = [row["size"] for row in places.select("size").distinct().collect()]  # at most `shingle` values

    split = documents.select(text_key(text_col), words(F.col(text_col)).alias("words"))
    wanted = broadcast_if_small(places.select("shingle").distinct(), BROADCAST_ROWS)
    empty = documents.sparkSession.createDataFrame([], "text_key binary, n_words int, start int, shingle string")
    found = empty
    for size in sizes:
        at = split.select("text_key", F.size("words").alias("n_words"), F.posexplode(_shingles(size)).alias("start", "shingle"))
        found = found.unionByName(at.join(wanted, "shingle", "left_semi"))
    found = found.distinct().checkpoint()

    rarity = found.groupBy("shingle").agg(F.count("*").alias("seen"))
    rarest = places.join(broadcast_if_small(rarity, BROADCAST_ROWS), "shingle").groupBy("window").agg(
        F.min_by(F.struct("shingle", "offset", "length"), F.struct("seen", "shingle", "offset")).alias("prefix")
    ).select("window", "prefix.*")
    candidates = found.join(broadcast_if_small(rarest, BROADCAST_ROWS), "shingle").select(
        "text_key", "window", "length", "n_words", (F.col("start") - F.col("offset")).alias("start")
    ).where("start >= 0 and start + length <= n_words")

    cover = places.where("cover").groupBy("window").agg(F.collect_set(F.struct("offset", "shingle")).alias("cover"))
    needed = candidates.join(broadcast_if_small(cover, BROADCAST_ROWS), "window").select(
        "text_key", "window", "length", F.col("start").alias("window_start"), F.size("cover").alias("needed"), F.explode("cover").alias("c")
    ).select("text_key", "window", "length", "window_start", "needed", (F.col("window_start") + F.col("c.offset")).alias("start"), "c.shingle")
    verified = (
        needed.join(found.select("text_key", "start", "shingle"), ["text_key", "start", "shingle"])
        .groupBy("text_key", "window", "length", "window_start", "needed").agg(F.count("*").alias("n"))
        .where("n = needed").checkpoint()
    )

    spans = verified.groupBy("text_key", "window_start").agg(F.max(F.col("window_start") + F.col("length")).alias("end"))
    before = Window.partitionBy("text_key").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("window_start", F.coalesce(F.max("end").over(before), F.lit(0))))
    hit = spans.withColumn("fresh", fresh).groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))
    owners = places.select("window", F.explode("items").alias("item")).distinct()
    named = verified.select("text_key", "window").distinct().join(broadcast_if_small(owners, BROADCAST_ROWS), "window")
    return hit.join(named.groupBy("text_key").agg(F.sort_array(F.collect_set("item")).alias("item_ids")), "text_key")


def text_key(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("text_key")


def contamination(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: words, hit words, items found in it (count and digest) and whether any was."""
    base = documents.select(id_col, F.size(words(F.col(text_col))).cast("long").alias("n_words"), text_key(text_col))
    out = base.join(overlaps(documents, items, text_col), "text_key", "left")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return out.select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without any window of an item, unchanged."""
    columns = [F.col(f"`{name}`") for name in documents.columns]
    keyed = documents.select(F.struct(*columns).alias("document"), text_key(text_col))
    return keyed.join(overlaps(documents, items, text_col).select("text_key"), "text_key", "left_anti").select("document.*")
