"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.snapshots import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint):
    the smallest node that links reach.

    Every round gives each node its smallest neighbour and replaces the
    links by those between the neighbours so chosen, until none is left.
    Stars take one round, chains a logarithmic number.  A hub's links are
    reduced before they are shuffled, and joins on it are split by adaptive
    execution.  Rounds are stored, so a lost executor costs no earlier one.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "other")
        chosen = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("to")), "chosen")
        if found is None:
            found = chosen.toDF("node", "component")
        else:
            found = found.join(chosen.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        ends = links.join(chosen.toDF("a", "to_a"), "a").join(chosen.toDF("b", "to_b"), "b")
        links = stored(ends.where("to_a <> to_b").select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b")).distinct(), "links")
    return links.toDF("node", "component") if found is None else found


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` numbered nodes the smallest one that the links
    ``a[i] - b[i]`` reach; for small graphs inside a task."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
