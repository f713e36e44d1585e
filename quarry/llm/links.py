"""Helpers for linking similar items within large groups.

A group whose members may all be similar to each other is never turned into
rows of pairs.  It is cut into blocks, each two blocks meet in one cell, and a
cell gives back counts and one edge per member only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(members: DataFrame, key: str, blocks: str) -> DataFrame:
    """Members of groups dealt to cells so that each two of a group meet in exactly one.

    ``blocks`` names the column with the number of blocks of a member's group.
    Adds block, and left and right, the two blocks that meet in the cell.
    """
    block = F.pmod(F.xxhash64(F.lit("block"), key), F.col(blocks)).cast("int")
    dealt = members.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    return dealt.withColumn("left", F.least("block", "other")).withColumn(
        "right", F.greatest("block", "other")).drop("other")


def roots(n: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The smallest member linked to each of ``n`` members by the pairs ``(p, q)``."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, p, label[q])
        np.minimum.at(least, q, label[p])
        least = least[least]
        if (least == label).all():
            return label
        label = least
