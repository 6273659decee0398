"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, components.

1. Each text becomes its set of word shingles. Texts with equal sets are one *class*, so a
   text with thousands of copies is compared once.
2. Universal hash functions give each class its minima. Classes that agree on all rows of a
   band share a bucket.
3. In each bucket all classes are compared with its smallest one: a signature check first, then
   the full shingle sets. The links found join classes into components.
4. Where a bucket still holds several components, members outside its largest one are compared
   with a few more members of that one. In a large group of near copies this finds almost all
   links that one centre missed.
5. Members that are still outside search the rest of their bucket, in blocks of bounded size that
   pass on only links which join two components. So no component is left apart, and no bucket
   turns into all of its pairs.
6. Components come from alternating large-star and small-star steps.

At a similarity of 0.8, a link escapes all bands with a chance of 3e-6, and the signature check
with one of 1e-7. Each confirmed link is exact.

Defined cases: null and wordless texts have no shingles and link with nothing; a text shorter
than a shingle has one, its whole word sequence; rows without id stay alone, with a null
component; repeated rows are in one component; different texts may share an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.texts import mixed, row_ranges, utf8, word_hashes
from stratum.operators.joins import broadcast_if_small
from stratum.session import checkpoint_root

BANDS, ROWS = 32, 5
#: Links need this many percent of the union in common.
PERCENT = 80
SHINGLE = 5
#: Classes of a bucket that one task searches for links.
BLOCK = 500
#: More members of a component that are compared with those outside it.
CENTRES = 8

_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 2**63, BANDS * ROWS, np.uint64) | np.uint64(1)
SHIFTS = _random.integers(0, 2**63, BANDS * ROWS, np.uint64)
PLACES = _random.integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles of ``size`` words (ASCII case and white space ignored)."""
    data, offsets = utf8(column)
    for first, last in row_ranges(offsets):
        part, starts = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        part = part + np.uint8(32) * ((part >= 65) & (part <= 90))
        begin, words = word_hashes(part, starts[:-1])
        edges = np.searchsorted(begin, starts)
        with np.errstate(over="ignore"):
            many = max(len(words) - size + 1, 0)
            runs = sum((words[i : i + many] * PLACES[i] for i in range(size)), np.zeros(many, np.uint64))
            runs = mixed(runs)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a >= size:
                    yield np.unique(runs[a : b - size + 1])
                elif b > a:  # fewer words than a shingle; their number keeps them apart from longer ones
                    yield mixed((words[a:b] * PLACES[: b - a]).sum(keepdims=True) + PLACES[-1] * np.uint64(b - a))
                else:
                    yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function (multiply, add, keep the upper half) over a set."""
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    values = shingles >> np.uint64(32)
    with np.errstate(over="ignore"):
        for at in range(0, len(values), 1024):
            hashed = FACTORS[:, None] * values[at : at + 1024] + SHIFTS[:, None]
            least = np.minimum(least, (hashed >> np.uint64(32)).min(1).astype(np.uint32))
    return least


def signatures(column: pa.Array, size: int) -> pa.Array:
    """n_shingles, class (a digest of the set), sketch (the lowest byte of each minimum) and bands."""
    counts, classes, sketches, bands = [], [], [], np.zeros((len(column), BANDS), np.int64)
    known: dict[bytes, tuple[bytes, np.ndarray]] = {}
    for row, shingles in enumerate(shingle_sets(column, size)):
        counts.append(len(shingles))
        classes.append(digest := hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
        if digest not in known:
            least = minima(shingles)
            key = np.arange(BANDS, dtype=np.uint64)
            with np.errstate(over="ignore"):
                for part in least.reshape(BANDS, ROWS).T:
                    key = mixed(key * PLACES[0] + part)
            known[digest] = (least.astype(np.uint8).tobytes(), key.view(np.int64))
        sketch, bands[row] = known[digest]
        sketches.append(sketch)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(classes, pa.binary()), pa.array(sketches, pa.binary()), lists], ["n_shingles", "class", "sketch", "bands"])


def least_agreement(percent: int) -> int:
    """Equal sketch bytes that a link shows but for a chance of about 1e-7: 5.2 standard deviations under the mean."""
    p, n = percent / 100, BANDS * ROWS
    return int(n * p - 5.2 * (n * p * (1 - p)) ** 0.5)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(x) + len(y) - common)


def node_of(text_hash: Column) -> Column:
    """What names a row, and by its smallest row a class: ordered by id, and apart for different texts with one id."""
    return F.struct(F.col("id"), text_hash.alias("text_hash"))


def texts_of(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of these nodes, once each. While they are few enough to broadcast, only their documents are shuffled."""
    named = documents.select(node_of(F.xxhash64("text")).alias("node"), "text").join(broadcast_if_small(nodes.distinct()), "node", "left_semi")
    return named.dropDuplicates(["node"])


def confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of nodes (a, b) that are links: sizes and sketches first, then the full sets."""
    alike = F.arrow_udf(lambda a, b: pa.array((_sketches(a) == _sketches(b)).sum(1) >= least_agreement(percent)), "boolean")
    side = lambda name: classes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    near = near.where(alike("sketch_a", "sketch_b")).select("a", "b").checkpoint()

    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_linked(x, y, percent) for x, y in zip(shingle_sets(a, size), shingle_sets(b, size), strict=True)], pa.bool_())

    own = texts_of(documents, near.select(F.explode(F.array("a", "b")).alias("node")))
    text = lambda name: own.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return near.join(text("b"), "b").join(text("a"), "a").where(F.arrow_udf(linked, "boolean")("text_a", "text_b")).select("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for all nodes of the links (a, b), by large-star and small-star steps."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()


def joined(whole: DataFrame, links: DataFrame) -> DataFrame:
    """``whole`` (node, component of all classes) after these links between nodes joined components."""
    for side in "ab":
        links = links.join(whole.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side)
    larger = connected_components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))).select(F.col("node").alias("component"), F.col("component").alias("larger"))
    return whole.join(larger, "component", "left").select("node", F.coalesce("larger", "component").alias("component")).checkpoint()


def outsiders(shared: DataFrame, whole: DataFrame) -> DataFrame:
    """Members (band, node, n, component) of buckets with several components; ``largest`` is the one with most members."""
    members = shared.where("n > 2").select("band", "node", "n").join(whole, "node")
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band").agg(
        F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("components")
    )
    return members.join(sizes.where("components > 1").select("band", F.col("top.component").alias("largest")), "band")


def links_to_more_centres(shared: DataFrame, whole: DataFrame, classes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between members outside the largest component of a bucket and ``CENTRES`` members of that one."""
    apart = outsiders(shared, whole).where("component <> largest").select("largest", F.col("node").alias("b")).distinct()
    drawn = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("node", F.lit(5)), "node"))
    centres = whole.withColumn("_drawn", drawn).where(F.col("_drawn") <= CENTRES).select(F.col("component").alias("largest"), F.col("node").alias("a"))
    return confirmed(apart.join(centres, "largest").select("a", "b"), classes, documents, size, percent)


def _links_in_block(group: pa.Table, size: int, percent: int) -> pa.Table:
    """Links from the searching members to those of the block that join components, each confirmed on full sets.

    A pair is looked at only while its components are apart, the most alike first, so a group has fewer links than members.
    """
    count, own, searching = (group[name].to_numpy() for name in ("n_shingles", "own", "searching"))
    sketch, sets = _sketches(group["sketch"]), list(shingle_sets(group["text"].combine_chunks(), size))
    fields = np.stack([field.to_numpy() for field in group["component"].combine_chunks().flatten()], 1)
    part = np.unique(fields, axis=0, return_inverse=True)[1].ravel()  # from here on, the component that each member has come to
    found, members = [], np.flatnonzero(own)
    for row in np.flatnonzero(searching):
        to = members[(part[members] != part[row]) & (100 * np.minimum(count[members], count[row]) >= percent * np.maximum(count[members], count[row]))]
        alike = (sketch[to] == sketch[row]).sum(1)
        for other in to[np.argsort(-alike, kind="stable")][: (alike >= least_agreement(percent)).sum()]:
            if part[other] != part[row] and _linked(sets[row], sets[other], percent):
                found.append((row, other))
                part[part == part[other]] = part[row]
    return pa.table({name: group["node"].take(pa.array([x[i] for x in found], pa.int64())) for i, name in enumerate("ab")})


def links_across(shared: DataFrame, whole: DataFrame, classes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join components: each member outside the largest one of its bucket searches all blocks of the bucket."""
    members = outsiders(shared, whole).checkpoint()
    same = members.groupBy("band").agg(F.bit_xor(F.xxhash64("node")).alias("who"), F.first("n").alias("n"))
    once = same.groupBy("who", "n").agg(F.min("band").alias("band"))  # buckets with the same members are searched once
    chosen = members.join(once.select("band"), "band", "left_semi").withColumn("searching", F.col("component") != F.col("largest"))
    full = chosen.join(classes.select("node", "n_shingles", "sketch"), "node").join(texts_of(documents, chosen.select("node")), "node")
    blocks, home = F.ceil(F.col("n") / BLOCK).cast("int"), F.pmod(F.xxhash64("node", F.lit(3)), F.ceil(F.col("n") / BLOCK)).cast("int")
    visited = F.when(F.col("searching"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(home))
    placed = full.withColumn("block", F.explode(visited)).withColumn("own", F.col("block") == home).drop("largest", "n")
    pairs = placed.select(F.col("node").alias("a"), F.col("node").alias("b")).schema
    return placed.groupBy("band", "block").applyInArrow(lambda group: _links_in_block(group, size, percent), pairs).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, text_hash, n_shingles, component_id (smallest id reachable over links) and kept (it is the row with that id)."""
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = F.arrow_udf(lambda column: signatures(column, shingle), "n_shingles long, class binary, sketch binary, bands array<long>")
    signed = rows.select("id", F.xxhash64("text").alias("text_hash"), described("text").alias("s")).select("id", "text_hash", "s.*").checkpoint()
    classes = signed.where("id is not null and n_shingles > 0").groupBy("class").agg(
        F.min(node_of(F.col("text_hash"))).alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")
    ).checkpoint()

    members = classes.select("node", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = members.join(centres, "band").checkpoint()
    stars = shared.where("a <> node").select("a", F.col("node").alias("b")).distinct()
    first = connected_components(confirmed(stars, classes, rows, shingle, percent))
    whole = classes.select("node").join(first, "node", "left").select("node", F.coalesce("component", "node").alias("component")).checkpoint()
    whole = joined(whole, links_to_more_centres(shared, whole, classes, rows, shingle, percent))
    whole = joined(whole, links_across(shared, whole, classes, rows, shingle, percent))
    whole = classes.select("class", "node").join(whole, "node").select("class", "component")
    out = signed.drop("sketch", "bands").join(whole, "class", "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component.id")).otherwise(F.col("id")))
    first_row = F.when(F.col("id").isNotNull(), F.col("component") == node_of(F.col("text_hash")))
    return out.select(F.col("id").alias(id_col), "text_hash", "n_shingles", component.alias("component_id"), F.coalesce(first_row, F.lit(True)).alias("kept"))


def component_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components over shingles of four words. ``kept`` tells the rows whose id names their component; rows without id are kept."""
    kept = F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))
    return near_duplicates(documents, 4, PERCENT, id_col, text_col).select(id_col, "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, and all documents without words, unchanged; repeated rows once."""
    kept = near_duplicates(documents, id_col=id_col, text_col=text_col).where("kept")
    kept = kept.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(F.count("*").alias("_rows")).checkpoint()
    mark = "_text"
    while mark in documents.columns:
        mark += "_"
    hashed = documents.withColumn(mark, F.xxhash64(text_col))

    def chosen(rows: DataFrame) -> DataFrame:
        same = hashed[id_col].eqNullSafe(rows["_id"]) & (hashed[mark] == rows["_hash"])
        return hashed.join(broadcast_if_small(rows), same, "left_semi")

    repeated = chosen(kept.where("_rows > 1")).dropDuplicates([id_col, mark])  # the only rows that have to meet
    return chosen(kept.where("_rows = 1")).unionByName(repeated).drop(mark)
