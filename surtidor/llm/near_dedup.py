"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

1. Each document's distinct five-word shingles are hashed under random
   permutations; both the minimum and the maximum of every permutation enter
   the signature, so it takes half the hash evaluations of plain MinHash.
2. Documents with the same shingle set form one class; only the smallest id of
   a class goes on, so any number of copies costs one row.
3. Signature bands put classes into buckets. Inside a bucket the best connected
   class is compared with all others first. Then ever larger random tiers of
   members are compared with the members not yet in their component, until all
   pairs of the bucket are either compared or known to be connected.
4. A pair is a link when its full sets overlap enough; components are taken
   over all links.

Banding misses a pair of similarity 0.75 with a probability of about 1 in
10,000 with the default 24 bands of 4 rows, and more similar pairs far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surtidor.llm.tables import smallest_reachable, stored, table, whole_text
from surtidor.llm.word_hashes import hashed_words, mix, shingle_sets
from surtidor.llm.worker import lean

SHINGLE_WORDS = 5
BANDS = 24
BAND_ROWS = 4
SIMILAR_PERCENT = 75
# Expected members of a bucket compared with all others in the first tier; each next tier has 16 times as many.
FIRST_TIER = 8
# Buckets above this size are compared in tiles inside tasks, so their pairs never become rows.
PAIR_ROWS_UP_TO = 64
TILE = 512


def min_max_signatures(hashes: np.ndarray, starts: np.ndarray, permutations: int) -> np.ndarray:
    """Rows of 2 x ``permutations`` values: the least and greatest hash of each set under each permutation."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(starts), 2 * permutations), np.uint64)
    for k, factor in enumerate(factors):
        turned = hashes * factor
        turned ^= turned >> np.uint64(32)
        out[:, 2 * k] = np.minimum.reduceat(turned, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(turned, starts)
    return out


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def signatures(docs: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """Per row of ``docs`` (id, text): set size, two 64-bit digests of the whole set, one hash per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                hashes, ends = shingle_sets(words, shingle_words)
                sizes = np.diff(ends)
                full = sizes > 0
                digests = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((len(sizes), bands), np.uint64)
                if full.any():
                    starts = ends[:-1][full]
                    digests[0, full] = np.add.reduceat(hashes, starts)
                    digests[1, full] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
                    rows = min_max_signatures(hashes, starts, (bands * band_rows + 1) // 2)
                    for band in range(bands):
                        key = np.full(len(starts), band, np.uint64)
                        for value in rows[:, band * band_rows : (band + 1) * band_rows].T:
                            key = mix(key + value)
                        keys[full, band] = key
                ids = batch.column("id").slice(words.first_row, len(sizes))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands), _signed(keys.ravel()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), _signed(digests[0]), _signed(digests[1]), lists], ["id", "n", "d1", "d2", "buckets"])

    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string("n bigint, d1 bigint, d2 bigint, buckets array<bigint>").fields])
    return docs.mapInArrow(lean(run), schema)


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The sorted shingle hashes of every document as packed 64-bit integers: id, hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                hashes, ends = shingle_sets(words, shingle_words)
                ids = batch.column("id").slice(words.first_row, len(ends) - 1)
                packed = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], ["id", "hashes"])

    return docs.mapInArrow(lean(run), T.StructType([docs.schema["id"], T.StructField("hashes", T.BinaryType())]))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return both.mapInArrow(lean(run), both.select("a", "b").schema)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common hashes of every set on the left with every set on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, flat), max(len(common) - 1, 0))
        held = common[at] == flat if len(common) else np.zeros(len(flat), bool)
        return owner[held], at[held]

    (rows, x), (cols, y) = places(left), places(right)
    for low in range(0, len(common), 4096):
        wide = min(4096, len(common) - low)
        a, b = np.zeros((len(left), wide), np.float32), np.zeros((len(right), wide), np.float32)
        for grid, owner, at in ((a, rows, x), (b, cols, y)):
            now = (at >= low) & (at < low + wide)
            grid[owner[now], at[now] - low] = 1
        out += a @ b.T
    return out


def _tile_links(members: DataFrame, sets: DataFrame, step: int, percent: int) -> DataFrame:
    """Links (a, b) between the members of tier ``step`` and the rest of their large buckets.

    Members are dealt to tiles of a bounded size; a task compares one tile of
    tier members with one tile of all and returns a link per component met.
    """
    full = members.join(sets, "id")
    part = lambda parts: F.pmod(F.xxhash64("id", "bucket"), parts)
    tiles = lambda size: F.ceil(size / TILE).cast("bigint")
    theirs, ours = tiles(F.col("m")), tiles(F.least("m", F.lit(2 * FIRST_TIER * 16**step)))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    # Aliases keep the two sides apart, though both come from the same table.
    columns = [F.col(c).alias(c) for c in ("bucket", "p", "x", "id", "root", "hashes")]
    pivots = full.filter(F.col("tier") == step).withColumn("p", part(ours)).withColumn("x", every(theirs)).select(*columns)
    others = full.withColumn("x", part(theirs)).withColumn("p", every(ours)).select("bucket", "p", "x", "id", "root", "hashes")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table({"a": left.column("id").slice(0, 0), "b": left.column("id").slice(0, 0)})
        if not len(left) or not len(right):
            return empty
        sides = [[np.frombuffer(h.as_buffer(), np.uint64) for h in side.column("hashes")] for side in (left, right)]
        sizes = [np.array([len(s) for s in side]) for side in sides]
        shared = shared_counts(*sides)
        roots = [np.unique(pa.concat_arrays([*left.column("root").chunks, *right.column("root").chunks]).to_numpy(zero_copy_only=False), return_inverse=True)[1]]
        mine, other = roots[0][: len(left)], roots[0][len(left) :]
        linked = (100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)) & (mine[:, None] != other[None, :])
        i, j = np.nonzero(linked)
        _, first = np.unique(np.column_stack([mine[i], other[j]]), axis=0, return_index=True)
        return pa.table({"a": left.column("id").take(pa.array(i[first])), "b": right.column("id").take(pa.array(j[first]))}) if len(first) else empty

    keys = ["bucket", "p", "x"]
    kind = members.schema["id"].dataType
    return pivots.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Component of every node after adding ``links`` between nodes: node, root."""
    at = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
    between = links.join(at("a"), "a").join(at("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
    moved = smallest_reachable(between).select(F.col("node").alias("root"), F.col("root").alias("to"))
    return stored(roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Component of similar documents for every row: id, n_shingles, component_id.

    ``component_id`` is the smallest id reachable over links. Null, empty and
    white-space texts have no shingles and stay alone. Rows that repeat an id
    count as one document; a row without an id takes its class's component.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    rows = stored(signatures(texts, shingle_words, bands, band_rows), "signatures")
    classes = stored(rows.filter("n > 0").groupBy("d1", "d2").agg(F.min("id").alias("rep")), "classes")
    heads = rows.join(classes.filter("rep IS NOT NULL"), ["d1", "d2"]).filter("id = rep")
    placed = heads.select("id", "n", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("m")).filter("m > 1")
    members = stored(placed.join(shared, "bucket").distinct(), "members")

    ties = members.groupBy("id").agg(F.sum("m").alias("mates"))
    # Every member is compared with its whole bucket in one tier; large buckets spread over more tiers.
    share = (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) + 1) / F.lit(float(1 << 20))
    tier = F.greatest(F.lit(0), F.ceil(F.log(16.0, share * F.col("m") / FIRST_TIER))).cast("int")
    members = stored(members.join(ties, "id").withColumn("tier", tier), "members")
    sets = stored(full_sets(texts.join(ties.select("id").hint("shuffle_hash"), "id", "left_semi"), shingle_words).dropDuplicates(["id"]), "sets")

    centres = members.groupBy("bucket").agg(F.max(F.struct("mates", "id", "n")).alias("c"))
    near_size = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    first = members.join(centres, "bucket").filter((F.col("id") != F.col("c.id")) & near_size(F.col("n"), F.col("c.n")))
    links = stored(confirmed(first.select(*ordered(F.col("id"), F.col("c.id"))).distinct(), sets, percent), "links")
    roots = _merged(ties.select(F.col("id").alias("node"), F.col("id").alias("root")), links)

    for step in range((members.agg(F.max("tier")).first()[0] or 0) + 1):
        now = stored(members.filter(F.col("tier") >= step).join(roots.withColumnRenamed("node", "id"), "id"), "open")
        small = now.filter(F.col("m") <= PAIR_ROWS_UP_TO)
        p, x = small.filter(F.col("tier") == step).alias("p"), small.alias("x")
        later = (F.col("x.tier") > step) | (F.col("x.id") > F.col("p.id"))
        open_pairs = p.join(x, (F.col("p.bucket") == F.col("x.bucket")) & later & (F.col("p.root") != F.col("x.root")) & near_size(F.col("p.n"), F.col("x.n")))
        links = confirmed(open_pairs.select(*ordered(F.col("p.id"), F.col("x.id"))).distinct(), sets, percent)
        # A large bucket whose members are all connected already needs no comparison.
        split = now.filter(F.col("m") > PAIR_ROWS_UP_TO).groupBy("bucket").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).filter("r1 <> r2").select("bucket")
        links = links.unionByName(_tile_links(now.join(split, "bucket"), sets, step, percent))
        roots = _merged(roots, stored(links, "links"))

    found = classes.join(roots.withColumnRenamed("node", "rep"), "rep", "left").select("d1", "d2", F.coalesce("root", "rep").alias("root"))
    return rows.join(stored(found, "components"), ["d1", "d2"], "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, and whether the document is the one to keep."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
