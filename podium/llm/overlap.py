"""T-occurrence search: which sets share at least T elements with a given one.

An inverted list names the sets that hold an element. To find sets on at least
T of a query's lists, the L longest are put aside: whoever is on T lists is on
T - L of the short ones. The short lists are merged with a heap, and only sets
that occur often enough there are looked up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from itertools import groupby

import numpy as np

# Weight of merging against looking up in choosing how many lists are long.
MERGE_WEIGHT = 0.01


class SetIndex:
    """Inverted lists of sets of 64-bit numbers, searched by Jaccard similarity in whole percent."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = [len(s) for s in sets]
        elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owner, elements))
        elements, owner = elements[order], owner[order]
        cuts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]])) if len(elements) else np.empty(0, int)
        self.lists = {e: ids for e, ids in zip(elements[cuts].tolist(), np.split(owner, cuts[1:])) if len(ids) > 1}

    def needed(self, a: int, b: int) -> int:
        """Common elements that make sets of these sizes similar enough: 100 * o >= percent * (a + b - o)."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def similar(self, query: int, among: set[int]) -> list[int]:
        """The sets of ``among`` that are similar to set ``query``, ``query`` left out."""
        size = self.sizes[query]
        least = self.needed(size, -(-self.percent * size // 100))  # with the smallest set that can be similar
        lists = sorted((self.lists[e] for e in self.sets[query].tolist() if e in self.lists), key=len)
        if len(lists) < least:
            return []
        n_long = min(least - 1, int(least / (MERGE_WEIGHT * math.log2(len(lists[-1])) + 1)))
        short, long = lists[:len(lists) - n_long], [ids.tolist() for ids in lists[len(lists) - n_long:]]
        found = []
        for other, hits in groupby(heapq.merge(*(ids.tolist() for ids in short))):
            if other == query or other not in among:
                continue
            count, needed, left = sum(1 for _ in hits), self.needed(size, self.sizes[other]), n_long
            for ids in long:
                if count >= needed or count + left < needed:
                    break
                at = bisect_left(ids, other)
                count += at < len(ids) and ids[at] == other
                left -= 1
            if count >= needed:
                found.append(other)
        return found

    def links(self, queries: list[int] | None = None) -> list[tuple[int, int]]:
        """Pairs that connect all sets which similarity connects.

        Every set is searched among those not yet reached, so the members of a
        dense group are found once and not by each other. With ``queries``,
        only these are searched, each among all sets.
        """
        if queries is not None:
            every = set(range(len(self.sets)))
            return [(q, other) for q in queries for other in self.similar(q, every)]
        found, rest = [], set(range(len(self.sets)))
        while rest:
            todo = [rest.pop()]
            while todo and rest:
                query = todo.pop()
                near = self.similar(query, rest)
                found += [(query, other) for other in near]
                rest.difference_update(near)
                todo += near
        return found
