"""Single-linkage groups at every distance, from a minimum spanning tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _root(label: dict, x):
    while label[x] != x:
        label[x] = label[label[x]]
        x = label[x]
    return x


def spanning_tree(pairs: DataFrame, points: list) -> list[tuple]:
    """``(distance, a, b)`` of the edges of a minimum spanning tree of ``pairs`` (a, b, distance).

    Every round links each group to its nearest other one, all groups at once, so the number of
    groups at least halves.  Pairs stay distributed; per point, one label is held here.
    """
    label, tree = {p: p for p in points}, []
    kind = pairs.schema["a"].dataType.simpleString()
    while True:
        rows = [(p, _root(label, p)) for p in points]
        groups = pairs.sparkSession.createDataFrame(rows, f"point {kind}, own {kind}")
        sides = [F.broadcast(groups.select(F.col("point").alias(s), F.col("own").alias(f"group_{s}"))) for s in "ab"]
        apart = pairs.join(sides[0], "a").join(sides[1], "b").where("group_a <> group_b")
        ends = apart.select("distance", "a", "b", F.explode(F.array("group_a", "group_b")).alias("own"))
        nearest = ends.groupBy("own").agg(F.min(F.struct("distance", "a", "b")).alias("edge")).collect()
        if not nearest:
            return sorted(tree)
        for distance, a, b in sorted({tuple(r.edge) for r in nearest}):
            x, y = _root(label, a), _root(label, b)
            if x != y:
                label[x] = y
                tree.append((distance, a, b))


def groups_by_level(tree: list[tuple]) -> list[tuple[list, int]]:
    """Every group of two or more points that exists at some level, and its least level."""
    label, members, groups = {}, {}, []
    for at, (distance, a, b) in enumerate(tree):
        for x in (a, b):
            members.setdefault(label.setdefault(x, x), {x})
        x, y = _root(label, a), _root(label, b)
        label[x] = y
        members[y] |= members.pop(x)
        if at + 1 == len(tree) or tree[at + 1][0] > distance:
            level = {_root(label, p) for d, p, _ in tree[:at + 1] if d == distance}
            groups += [(sorted(members[g]), distance) for g in level]
    return groups
