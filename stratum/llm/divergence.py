"""How the vocabulary of each source differs from those of the other sources in its language.

A source's smoothed term shares are compared with every other source's, and with those of the
whole language to find the terms that it overuses. All arithmetic is in whole numbers (shares
in billionths), so results don't depend on how the work is spread.

1. Tasks count terms by language and source as they read, so a source that holds most rows
   costs no more than its vocabulary when counts are shuffled.
2. The comparison is a cube with two axes of sources and one of terms. Each cell owns a block
   of sources, another one and a block of terms; it gets only their slices of the counts and
   sums the differences of its pairs. Partial sums are then added along the terms.
   A cell has at most ``SOURCES`` x ``SOURCES`` x about ``TERMS`` entries, however large the corpus is.

Defined cases: null text, language and source are empty strings; a text without terms still
makes its source occur; a language whose terms are all too rare has differences of 0 and no terms;
repeated rows count as documents of their own; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import checkpoint_root

#: Sources and terms of a block, the sides of a cell.
SOURCES, TERMS = 32, 4096
#: A term belongs to a language when at least this many of its documents have it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that a term missing from a small source is no proof of difference.
SMOOTHING = 5
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: Terms that a source overuses most, listed for each source.
TOP_TERMS = 50
#: A task passes its counts on when it holds this many.
MOST_COUNTS = 500_000

#: Letters in lower case (A-Z only), every other ASCII character as a space.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def terms_of(text: str | None) -> list[bytes]:
    """The runs of letters of a text as UTF-8, A-Z in lower case; all characters beyond ASCII count as letters."""
    return (text or "").encode().translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            columns = [pa.array([name] * len(n), pa.string()) for name in (lang, source)]
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            numbers = [pa.array(values, pa.int64()) for values in (n.values(), map(docs.__getitem__, n))]
            yield pa.RecordBatch.from_arrays([*columns, terms, *numbers], ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = terms_of(text)
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) > MOST_COUNTS:
            yield from passed_on()
    yield from passed_on()


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that have it), from lang, source and text."""
    return documents.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term with count ``n``: at least 1, exact for counts up to 20 digits."""
    wide = lambda column: column.cast("decimal(20,0)")
    above, below = F.lit(UNIT).cast("decimal(10,0)") * wide(F.col(n) + SMOOTHING), wide(F.col(total) + SMOOTHING * F.col(terms))
    return F.call_function("div", above, F.greatest(below, F.lit(1).cast("decimal(20,0)"))).cast("long") + 1


def _cell(group: pa.Table) -> pa.Table:
    """Partial differences between the sources of two blocks over one block of terms."""
    width, block = group["width"][0].as_py(), group["block"].to_numpy()
    shares = np.repeat(group["absent"].to_numpy()[:, None], width, 1)
    places, values = (group[name].combine_chunks() for name in ("places", "shares"))
    shares[np.repeat(np.arange(len(block)), np.diff(places.offsets)), places.flatten()] = values.flatten()
    left, right = (np.flatnonzero(block == group[side][0].as_py()) for side in ("left", "right"))
    first, second, sums = [], [], []
    for row in left:
        others = right[right > row] if left[0] == right[0] else right
        first += [row] * len(others)
        second += others.tolist()
        sums += np.abs(shares[others] - shares[row]).sum(1).tolist()
    names = lambda rows: group["source"].take(pa.array(rows, pa.int64()))
    return pa.table({"lang": group["lang"].take(pa.array([0] * len(sums), pa.int64())), "a": names(first), "b": names(second), "value": pa.array(sums, pa.int64())})


def pair_differences(shares: DataFrame, sources: DataFrame, langs: DataFrame) -> DataFrame:
    """lang, a, b and value: the summed share differences of each two sources of a language, once for each pair.

    ``shares`` has a row (lang, source, term_block, place, p) for each term of a source, ``sources`` lang, source,
    absent (the share of a term that the source lacks) and its block, ``langs`` the numbers of blocks and terms.
    """
    slices = shares.groupBy("lang", "source", "term_block").agg(F.collect_list("place").alias("places"), F.collect_list("p").alias("shares"))
    widths = langs.select("lang", F.posexplode("widths").alias("term_block", "width"), "source_blocks")
    owned = sources.join(widths, "lang").join(slices, ["lang", "source", "term_block"], "left")
    owned = owned.withColumns({"places": F.coalesce("places", F.array().cast("array<int>")), "shares": F.coalesce("shares", F.array().cast("array<long>"))})
    copies = owned.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    copies = copies.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other", "source_blocks")
    partial = copies.groupBy("lang", "left", "right", "term_block").applyInArrow(_cell, "lang string, a string, b string, value long")
    return partial.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank, from the columns lang, source and text.

    Part ``pair``: how far the source is from each other one of its language, farthest first.
    Part ``term``: by how much its share of a term exceeds the language's, for the ``top_terms`` largest.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = term_counts(texts)
    whole = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"docs": F.sum("docs").over(whole), "lang_n": F.sum("n").over(whole)})
    kept = counts.where(F.col("docs") >= least_documents).drop("docs").checkpoint()

    # Each language's terms in blocks of about TERMS, and their places in them.
    terms = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    totals = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    in_block = Window.partitionBy("lang", "term_block").orderBy("term")
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS)).cast("int")
    placed = terms.join(totals.select("lang", "terms"), "lang").withColumn("term_block", block).select("lang", "term", "term_block", (F.row_number().over(in_block) - 1).alias("place"))
    placed = placed.checkpoint()

    occurring = texts.select("lang", "source").distinct()
    order = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = occurring.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(totals, "lang", "left")
    sources = sources.withColumn("block", F.floor(order / SOURCES).cast("int")).fillna(0, ["total", "terms", "lang_total"]).withColumn("none", F.lit(0))
    sources = sources.withColumn("absent", share("none", "total", "terms")).drop("none").checkpoint()

    widths = placed.groupBy("lang", "term_block").agg(F.count("*").cast("int").alias("width")).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("term_block", "width"))).alias("found"))
    langs = sources.groupBy("lang").agg((F.max("block") + 1).alias("source_blocks"), F.max("terms").alias("terms")).join(widths, "lang", "left")
    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("terms") / TERMS).cast("int"), F.lit(1)) - 1)
    by_block = F.map_from_entries("found")
    langs = langs.withColumn("widths", F.transform(blocks, lambda i: F.coalesce(F.try_element_at(by_block, i), F.lit(0))))

    shared = kept.join(sources.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"])
    shared = shared.withColumns({"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")})
    pairs = pair_differences(shared.join(placed, ["lang", "term"]), sources.select("lang", "source", "absent", "block"), langs.select("lang", "source_blocks", "widths"))
    sides = [F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")]
    pairs = pairs.select("lang", F.explode(F.array(*sides)).alias("side"), "value").select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")
    overused = shared.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(overused.withColumn("rank", rank).where(F.col("rank") <= top_terms))
