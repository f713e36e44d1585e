"""Entity resolution: records of the same person or business despite misspelt names.

Two records match if they have the same birthdate and their names, in lower case
and without blanks, differ by at most two edits and by no more than one edit per
five characters.  Nothing compares names with each other.  Each name yields keys:
itself with up to two characters deleted or made a wildcard.  Names that are near
share a key, and a key also tells that its names are near, so each of them is
linked with one other only.  Work grows with the number of names, however many
share a birthdate.  Long names have too many such keys; they meet in a join on
thirds, one of which two edits must leave as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.components import components
from quarry.session import run_folder

MOST_EDITS = 2
CHARACTERS_PER_EDIT = 5
# Names up to this length are matched by keys; there are about twice as many keys as the length squared.
KEYED_LENGTH = 42
NAMES_AT_ONCE = 500

# What a name is to the others that have the same key.  An anchor has it without deletions and is within two edits
# of all others.  Peers have it by one deletion and no wildcard, so they are within two edits of each other.
# Followers are near to an anchor only.
ANCHOR, PEER, FOLLOWER = 0, 1, 2

# Fixed pseudo-random numbers: a value for each character, the wildcard's value, and the powers of an odd base.
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_WILDCARD = np.uint64(0x94D049BB133111EB)
_POWERS = np.concatenate(([1], np.cumprod(np.full(KEYED_LENGTH, 0x9E3779B97F4A7C15, np.uint64)))).astype(np.uint64)


def allowed_edits(length: int) -> int:
    return min(MOST_EDITS, length // CHARACTERS_PER_EDIT)


def name_keys(name: str) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, roles)``: hashes of a name with deletions and wildcards, as many as its length allows.

    The hash of a text is the sum of its characters' values times powers of the
    base, so a change to one character changes the sum by one term.
    """
    points = np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    points = (points ^ (points << np.uint64(29))) * _SPREAD
    values = points ^ (points >> np.uint64(32))
    n, edits = len(values), allowed_edits(len(values))
    # Terms of each character in its place and moved one or two places to the left.
    powers = [_POWERS[np.maximum(np.arange(n) - back, 0)] for back in range(MOST_EDITS + 1)]
    terms = [values * power for power in powers]
    # sums[back][i] adds up the terms of the characters before i.
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(t))) for t in terms]
    wild = [_WILDCARD * power - term for power, term in zip(powers, terms)]
    without = sums[0][:n] + sums[1][n] - sums[1][1:]
    found = [(sums[0][n:], ANCHOR)]
    if edits >= 1:
        found += [(sums[0][n] + wild[0], ANCHOR), (without, PEER if edits > 1 else FOLLOWER)]
    if edits >= 2:
        p, q = np.triu_indices(n, 1)
        found += [(sums[0][n] + wild[0][p] + wild[0][q], ANCHOR),
                  (without[q] + wild[0][p], FOLLOWER), (without[p] + wild[1][q], FOLLOWER),
                  (sums[0][p] + sums[1][q] - sums[1][p + 1] + sums[2][n] - sums[2][q + 1], FOLLOWER)]
    return (np.concatenate([k for k, _ in found]).view(np.int64),
            np.concatenate([np.full(len(k), role, np.int32) for k, role in found]))


def keyed_links(names: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between near names of up to ``KEYED_LENGTH`` characters; ``names`` has birthdate, name, node."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), NAMES_AT_ONCE):
                part = batch.slice(start, NAMES_AT_ONCE)
                made = [name_keys(name) for name in part.column("name").to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(made)), [len(k) for k, _ in made]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("birthdate").take(rows), part.column("node").take(rows),
                     pa.array(np.concatenate([k for k, _ in made])), pa.array(np.concatenate([r for _, r in made]))],
                    ["birthdate", "node", "key", "role"])

    node = names.schema["node"].dataType.simpleString()
    keyed = names.where(F.length("name") <= KEYED_LENGTH).select("birthdate", "name", "node").mapInArrow(
        keys, f"birthdate date, node {node}, key bigint, role int")
    group = Window.partitionBy("birthdate", "key")
    anchor, peer = (F.min(F.when(F.col("role") == role, F.col("node"))).over(group) for role in (ANCHOR, PEER))
    linked = keyed.select("node", F.coalesce(anchor, F.when(F.col("role") == PEER, peer)).alias("b"))
    return linked.where("node <> b").select(F.col("node").alias("a"), "b")


def long_links(names: DataFrame) -> DataFrame:
    """Edges between near names of more than ``KEYED_LENGTH`` characters, found by a shared piece and compared.

    Of two edits none is in the first piece, none in the last, or none between
    them, where the text may then have moved by one place.  Pieces have the
    greatest power of two that fits into the name three times; names about as
    long as where this changes have pieces of both sizes.
    """
    def size(length: int) -> str:
        return f"int(shiftleft(1, int(floor(log2((length(name) + {length}) div 3)))))"

    pieces = F.expr("""array(concat('first ', left(name, size)), concat('last ', right(name, size)),
                             concat('inner ', substring(name, size, size)), concat('inner ', substring(name, size + 1, size)),
                             concat('inner ', substring(name, size + 2, size)))""")
    # Two shorter than the keyed length, so that names on either side of it meet.
    cut = (names.where(F.length("name") > KEYED_LENGTH - MOST_EDITS)
           .withColumn("size", F.explode(F.array_distinct(F.array(F.expr(size(-2)), F.expr(size(0))))))
           .select("birthdate", "node", "name", "size", F.explode(F.array_distinct(pieces)).alias("piece")))
    other = cut.select("birthdate", "size", "piece", F.col("node").alias("b"), F.col("name").alias("other"))
    return cut.join(other, ["birthdate", "size", "piece"]).where(
        (F.col("b") < F.col("node")) & (F.levenshtein("name", "other", MOST_EDITS) >= 0)).select(
        F.col("node").alias("a"), "b").distinct()


def resolve(records: DataFrame) -> DataFrame:
    """record, entity and records for each row of ``records`` (record, name, birthdate).

    ``record`` is unique.  Records linked by matches, directly or through others,
    are one entity, named after its first record; ``records`` is their number.
    A record without a birthdate or name is an entity of its own.
    """
    spark = records.sparkSession
    folder = run_folder(spark, "resolution")
    plain = records.select("record", "birthdate", F.lower(F.replace("name", F.lit(" "), F.lit(""))).alias("name"))
    # Equal names are one node from here on.
    (plain.where("birthdate is not null and name is not null").groupBy("birthdate", "name")
     .agg(F.min("record").alias("node"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/names"))
    names = spark.read.parquet(f"{folder}/names")
    found = components(keyed_links(names).unionByName(long_links(names)))
    placed = names.join(found, "node", "left").withColumn("entity", F.coalesce("component", "node"))
    sizes = placed.groupBy("entity").agg(F.sum("copies").alias("records"))
    placed.join(sizes, "entity").select("birthdate", "name", "entity", "records").write.parquet(f"{folder}/entities")
    return plain.join(spark.read.parquet(f"{folder}/entities"), ["birthdate", "name"], "left").select(
        "record", F.coalesce("entity", "record").alias("entity"), F.coalesce("records", F.lit(1)).alias("records"))
