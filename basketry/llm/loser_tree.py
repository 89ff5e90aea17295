"""K-way merging with a loser tree: every item costs one comparison per level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def merge_runs(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """All items of the sorted ``runs`` in order; equal items in the order of their runs.

    Each inner node of the tree keeps the run that lost there, so after the winner's next
    item only the nodes on its path are played again.
    """
    runs = [iter(r) for r in runs]
    size = len(runs)
    if not size:
        return
    heads = [next(r, None) for r in runs]

    def first(a: int, b: int) -> bool:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None and (x is not None or a < b)
        return x < y or (x == y and a < b)

    # Leaves are nodes size .. 2 * size - 1; node 1 is the root.
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + size) // 2
        while node:
            if first(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
