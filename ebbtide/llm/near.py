"""Near-duplicate documents by MinHash.

1. Every text becomes a set of hashed word shingles and a signature of many
   universal-hash minima. Equal sets form a class, and the smallest id of each
   class stands for it from here on.
2. Signatures are cut into bands. In each bucket of equal bands the document
   whose bands are the most common is the hub, and every other member is paired
   with it: a large group of near copies is joined through its common centre
   with one pair per member and not with all pairs.
3. Pairs whose signatures agree enough are confirmed on the full shingle sets;
   confirmed links are joined into components.
4. In buckets that still hold several components, members are told apart by
   their differences from the hub. Two of them can only be similar if both are
   so close to the hub that one common partner links them, or if they share
   differences; only pairs that share one of the telling differences are
   compared. Members with edits of their own are so never paired with each other.

A link is missed only when no band of the two signatures agrees; the band size
is chosen so that this happens to fewer than one pair in 100,000 at the
threshold.

Defined results: null, empty and blank texts have no shingles and link with
nothing; rows that repeat an id count as one document; rows without an id stay
alone; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.components import components
from ebbtide.llm.shingles import mix, shingle_set
from ebbtide.llm.storage import stored
from ebbtide.session import ship_package

HASHES = 180
MISSED = 1e-5
_random = np.random.default_rng(20_240_601)
FACTORS = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def band_rows(percent: int) -> int:
    """Minima per band: the most that keep the chance of missing a pair at the
    threshold below ``MISSED``."""
    similarity = percent / 100
    fit = [r for r in range(1, HASHES + 1) if (1 - similarity ** r) ** (HASHES // r) <= MISSED]
    return max(fit, default=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over the set, in blocks so that a
    very long text needs little memory."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(x), 2048):
        np.minimum(least, (x[start:start + 2048, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return least


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets), signature
    and bands."""
    rows = band_rows(percent)
    bands = HASHES // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        salts = mix(np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(20))
        for batch in batches:
            sizes, keys, signatures, band_keys = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), signatures.append(None), band_keys.append(None)
                    continue
                least = signature(shingles)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(least.tobytes())
                cut = least[:bands * rows].reshape(bands, rows).astype(np.uint64)
                band_keys.append(mix((cut * weights).sum(axis=1, dtype=np.uint64) ^ salts).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(band_keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def _agreeing(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures estimate a similarity within five standard errors
    of the threshold or above it."""
    share = percent / 100
    least = HASHES * (share - 5 * (share * (1 - share) / HASHES) ** 0.5)

    @F.pandas_udf("boolean")
    def agree(a, b):
        import pandas as pd

        return pd.Series([np.count_nonzero(np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)) >= least
                          for x, y in zip(a, b)], dtype=bool)

    return (pairs.join(signatures.toDF("high", "high_signature"), "high")
            .join(signatures.toDF("low", "low_signature"), "low")
            .filter(agree("high_signature", "low_signature")).select("high", "low"))


def _shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles): the full sets of the documents ``ids``, packed."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shingle_set(t.as_py(), words).tobytes() for t in part.column(1)], pa.binary())],
                    ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(ids.toDF("_id"), F.col("doc_id") == F.col("_id"), "left_semi").mapInArrow(sets, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""

    @F.pandas_udf("boolean")
    def similar(a, b):
        import pandas as pd

        out = []
        for x, y in zip(a, b):
            both = np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)))
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    return (pairs.join(sets.toDF("high", "high_set"), "high").join(sets.toDF("low", "low_set"), "low")
            .filter(similar("high_set", "low_set")).select("high", "low"))


def _own_shingles(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Per document of ``ids``: how many of its shingles none of the others has."""

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, packed in zip(batch.column(0), batch.column(1)):
                found = np.frombuffer(packed.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), doc_id.as_py(), np.int64))], ["shingle", "doc_id"])

    return (sets.join(ids, "doc_id", "left_semi").select("doc_id", "shingles").mapInArrow(exploded, "shingle long, doc_id long")
            .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
            .groupBy("doc_id").agg(F.count("*").alias("own")))


def _differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per (hub, component, doc_id) of ``members``: its excess, whether it is
    far (not similar to the hub), and its differences from the hub's set, one
    per row (a row with null carries the excess alone).

    With D the shingles that only one of document and hub has, two documents a
    and b are similar exactly if excess(a) + excess(b) <= 2 * (100 + percent) *
    |D(a) & D(b)|, where excess = (100 + percent) * |D| - (100 - percent) * size.
    Of a far document all differences are given. Its partners must share more
    than a known number of theirs, so all but that many are enough: those
    marked as telling, additions before losses as they are rarer.
    """
    more, less = 100 + percent, 100 - percent

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hub, component, doc_id, hub_set, own_set in zip(*(c.to_pylist() for c in batch.columns)):
                centre, own = np.frombuffer(hub_set, np.uint64), np.frombuffer(own_set, np.uint64)
                found = np.concatenate((np.setdiff1d(own, centre, True), np.setdiff1d(centre, own, True))).view(np.int64)
                excess = more * len(found) - less * len(own)
                far = excess > less * len(centre)
                shared = max(1, (excess + less * len(centre)) // (2 * more) + 1)
                telling = max(0, len(found) - shared + 1)
                found = found if far else found[:telling]
                n = len(found) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, hub)), pa.array(np.full(n, component)), pa.array(np.full(n, doc_id)), pa.array(np.full(n, excess)),
                     pa.array(np.full(n, far)), pa.array([None, *found.tolist()], pa.int64()), pa.array(np.arange(n) <= telling)],
                    ["hub", "component", "doc_id", "excess", "far", "difference", "telling"])

    return (members.join(sets.toDF("hub", "hub_set"), "hub").join(sets.toDF("doc_id", "own_set"), "doc_id")
            .select("hub", "component", "doc_id", "hub_set", "own_set")
            .mapInArrow(compared, "hub long, component long, doc_id long, excess long, far boolean, difference long, telling boolean"))


def _open_pairs(differences: DataFrame) -> DataFrame:
    """Pairs of different components that may be similar, without those that
    another partner links anyway."""
    whole = differences.filter("difference is null")
    closest = whole.groupBy("hub").agg(F.min(F.struct("excess", "doc_id", "component")).alias("top"))
    close = (whole.join(closest, "hub").filter("component <> top.component and excess + top.excess <= 0")
             .select(F.greatest("doc_id", "top.doc_id").alias("high"), F.least("doc_id", "top.doc_id").alias("low")))
    a, b = differences.filter("telling").alias("a"), differences.filter("far").alias("b")
    sharing = a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.difference") == F.col("b.difference"))
                     & (F.col("a.component") != F.col("b.component"))
                     # Of two far documents both share a telling difference.
                     & (~F.col("a.far") | (F.col("b.telling") & (F.col("a.doc_id") < F.col("b.doc_id")))))
    return close.union(sharing.select(F.greatest("a.doc_id", "b.doc_id").alias("high"), F.least("a.doc_id", "b.doc_id").alias("low"))).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    Returns per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    id of its group) and kept (whether the row is that smallest id).
    """
    ship_package(docs.sparkSession)
    all_rows = stored(sketches(docs, words, percent), "sketches")
    usable = all_rows.filter("doc_id is not null and set_key is not null")
    classes = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "classes")
    leaders = usable.join(classes.select(F.col("class_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    signatures = leaders.select("doc_id", "signature")

    banded = leaders.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(banded.join(shared, "band"), "buckets")
    common = buckets.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    hubs = stored(buckets.join(common, "doc_id").groupBy("band")
            .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("minus_id"))).alias("top"))
            .select("band", (-F.col("top.minus_id")).alias("hub")), "hubs")
    spokes = (buckets.join(hubs, "band").filter("doc_id <> hub")
              .select(F.greatest("doc_id", "hub").alias("high"), F.least("doc_id", "hub").alias("low")).distinct())
    # One pass over the texts gives the sets that all later steps need.
    sets = stored(_shingle_sets(docs, buckets.select("doc_id").distinct(), words), "shingle-sets")
    links = stored(_confirmed(stored(_agreeing(spokes, signatures, percent), "pairs"), sets, percent), "links")
    groups = stored(components(links), "components")

    # Buckets that still hold several components.
    placed = buckets.join(groups.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.min("n_shingles").alias("fewest"))
             .filter("a < b").select("band", "fewest"))
    rest = stored(placed.join(mixed, "band"), "mixed-buckets")
    own = stored(_own_shingles(sets, rest.select("doc_id").distinct()), "own-shingles")
    # Similarity s needs s / (1 + s) of both sizes together as common shingles,
    # and no more can be common than the shingles that others have as well.
    need = percent / (100 + percent)
    rest = stored(
        rest.join(own, "doc_id", "left").withColumn("usable", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
        .filter(F.col("usable") >= F.lit(need) * (F.col("n_shingles") + F.col("fewest")) - 1e-6)
        .join(hubs, "band").filter("doc_id <> hub").select("hub", "component", "doc_id").distinct(), "open-members")
    across = _open_pairs(stored(_differences(rest, sets, percent), "differences"))
    more = _confirmed(stored(_agreeing(across, signatures, percent), "pairs"), sets, percent)
    groups = stored(components(links.union(more)), "components")

    found = classes.join(groups.toDF("class_id", "component"), "class_id", "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return all_rows.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
