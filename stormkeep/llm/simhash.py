"""Near duplicates by SimHash fingerprints, linked by meet-in-the-middle ball hashing.

Two fingerprints at most ``d`` bits apart have a 64-bit value between them that
is within ``d // 2`` bits of one and ``d - d // 2`` bits of the other. So every
fingerprint emits all its variants within half the distance, and two
fingerprints are near if and only if their variants collide. No block of bits
has to agree, and there is no candidate beyond the distance.

Variants are shuffled by their leading bits. Most variants of a fingerprint
share these bits, so it is sent once to each bucket in which it has a variant,
and the bucket's task spells the variants out and matches them by value. The
number of leading bits grows with the number of different fingerprints, which
keeps a bucket small. Equal fingerprints are linked before, by grouping, so
copies cost nothing here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormkeep import context
from stormkeep.llm.components import components
from stormkeep.llm.frames import row_key, unused

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_FINGERPRINTS = 2048  # different fingerprints whose own leading bits name one bucket
CHUNK = 1 << 16  # hashes or variants that are expanded at once


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are split at ASCII white space, A-Z are lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    ones, spans = np.zeros(64, np.int64), list(zip(starts, ends[min(shingle, len(words)) - 1:]))
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([digest(line[i:j], 42) for i, j in spans[at:at + CHUNK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(text)


def _flips(bits: int, count: int) -> np.ndarray:
    """All 64-bit masks with ``count`` of the low ``bits`` bits set."""
    masks = (sum(1 << i for i in chosen) for chosen in combinations(range(bits), count))
    return np.fromiter(masks, np.uint64)


def _variants(values: np.ndarray, used: np.ndarray, flips: list[np.ndarray],
              radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Variants within ``radius`` flips of ``values``, of which ``used`` flips are made
    already, with the position of each one's origin; about ``CHUNK`` at a time."""
    for more in range(radius + 1):
        origin = np.flatnonzero(used + more <= radius)
        step = max(1, CHUNK * 8 // max(1, len(origin)))
        for at in range(0, len(flips[more]) if len(origin) else 0, step):
            masks = flips[more][at:at + step]
            yield (values[origin, None] ^ masks).ravel(), np.repeat(origin, len(masks))


def _stars(roots: np.ndarray, members: np.ndarray) -> pd.DataFrame:
    """One link from the least member of each component, in place of all links."""
    nodes, ends = np.unique(np.concatenate([roots, members]), return_inverse=True)
    a, b = ends[:len(roots)], ends[len(roots):]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, least, new.copy())
        new = new[new]
        if (new == least).all():
            break
        least = new
    linked = least != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[least[linked]].view("int64"), "b": nodes[linked].view("int64")})


def _link_bucket(bucket: int, fingerprints: np.ndarray, prefix_bits: int, distance: int,
                 flips: list[np.ndarray]) -> pd.DataFrame:
    """Links between the fingerprints that have colliding variants in one bucket."""
    low = np.uint64(64 - prefix_bits)
    values = np.sort(fingerprints.astype("int64").view("uint64"))
    moved = (values >> low if prefix_bits else values * np.uint64(0)) ^ np.uint64(bucket)
    used = np.bitwise_count(moved).astype(np.int64)
    inside = values ^ (moved << low) if prefix_bits else values
    half = distance // 2
    near = list(_variants(inside, used, flips, half))
    if not near:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    variant, origin = np.concatenate([v for v, _ in near]), np.concatenate([o for _, o in near])
    order = np.lexsort((origin, variant))
    centres, first = np.unique(variant[order], return_index=True)
    root = origin[order][first]
    slots = np.uint64((1 << max(16, int(len(centres)).bit_length() + 4)) - 1)
    mix = np.uint64(0x9E3779B97F4A7C15)
    seen = np.zeros(int(slots) + 1, bool)
    seen[(centres * mix >> np.uint64(20)) & slots] = True
    pairs = [np.empty((0, 2), np.int64)]
    for variant, origin in _variants(inside, used, flips, distance - half):
        maybe = seen[(variant * mix >> np.uint64(20)) & slots]
        variant, origin = variant[maybe], origin[maybe]
        at = np.minimum(np.searchsorted(centres, variant), len(centres) - 1)
        hit = (centres[at] == variant) & (root[at] != origin)
        if hit.any():
            pairs.append(np.unique(np.stack([root[at[hit]], origin[hit]], axis=1), axis=0))
    a, b = values[np.concatenate(pairs).T]
    close = np.bitwise_count(a ^ b) <= distance
    return _stars(a[close], b[close])


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE,
               name: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``distance`` bits apart.

    ``fingerprints`` holds different signed 64-bit values in column ``name``. Two
    values have a chain of links between them if and only if they have a chain of
    values at most ``distance`` bits apart.
    """
    count = fingerprints.count()
    prefix_bits = min(24, max(0, math.ceil(math.log2(max(1, count / BUCKET_FINGERPRINTS)))))
    radius = distance - distance // 2
    masks = [int(m) for n in range(min(radius, prefix_bits) + 1) for m in _flips(prefix_bits, n)]
    own = F.shiftrightunsigned(F.col(name), 64 - prefix_bits) if prefix_bits else F.lit(0).cast("long")
    sent = fingerprints.select(
        F.explode(F.transform(F.lit(masks).cast("array<bigint>"), lambda m: own.bitwiseXOR(m))).alias("bucket"),
        F.col(name).alias("value"))
    flips = [_flips(64 - prefix_bits, n) for n in range(radius + 1)]

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _link_bucket(key[0], rows["value"].to_numpy(), prefix_bits, distance, flips)

    return sent.groupBy("bucket").applyInPandas(link, "a bigint, b bigint")


def _grouped(documents: DataFrame, place: Column, shingle: int, distance: int, text_column: str = "text") -> DataFrame:
    """``place``, ``fingerprint`` of every row, and the ``least`` place in its group of near duplicates."""
    marked = context.cut_lineage(documents.select(
        place.alias("place"), fingerprint_column(F.col(text_column), shingle).alias("fingerprint")))
    first = marked.groupBy("fingerprint").agg(F.min("place").alias("first"))
    first = context.cut_lineage(first)
    groups = components(near_links(first.select("fingerprint"), distance))
    labelled = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("least"))
    return (marked.join(labelled.join(smallest, "label").select("fingerprint", "least"), "fingerprint")
            .select("place", "fingerprint", "least"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near duplicates: ``doc_id``, ``fingerprint`` (signed), ``component_id``.

    One row for each row of ``documents``. ``component_id`` is the smallest id that
    a chain of fingerprints at most ``distance`` bits apart can reach. Null and
    empty texts have fingerprint 0 and link like any other. A null id is never the
    smallest unless a group has no other. No rows give no rows.
    """
    groups = _grouped(documents, F.col(id_column), shingle, distance, text_column)
    return groups.toDF("doc_id", "fingerprint", "component_id")


def keep_one_each(documents: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with the one of smallest ``doc_id`` of each group of near duplicates.

    A row without an id stays only where its group has no id. Different texts under
    one id are judged apart. Of rows that repeat both id and text, one stays.
    """
    key, name = row_key(F.col("doc_id"), F.col("text")), unused(documents, "row")
    groups = _grouped(documents, F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", key.alias("key")), shingle, distance)
    groups = groups.select(F.col("place.key").alias(name), (F.col("place.key") == F.col("least.key")).alias("stays"))
    kept = documents.withColumn(name, key).join(groups.where("not stays").select(name).distinct(), name, "left_anti")
    if not groups.where("stays").groupBy(name).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([name])
    return kept.select(documents.columns)
