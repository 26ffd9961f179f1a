"""Suffix arrays by linear grouping.

Suffixes are first grouped by their longest Lyndon prefix, then each group is
written out in order.  Nothing is renamed or sorted recursively.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order; a
    suffix that is a prefix of another comes first.

    Groups occupy consecutive slots.  They are taken from the highest to the
    lowest; each member points at the nearest earlier suffix of a lower group,
    and the suffixes pointed at move behind their own group, the more pointers
    the further.  Afterwards every group holds the suffixes with one Lyndon
    prefix, and a pass from the smallest suffix upwards follows the same
    pointers to put each group in order.
    """
    n = len(text) + 1                                   # with an end mark below every symbol
    symbols = [*text, None]
    by_symbol = defaultdict(list)
    for i in range(n - 1):
        by_symbol[text[i]].append(i)
    slots = [n - 1]
    start = [0] * n                                     # first slot of a suffix's group
    for symbol in sorted(by_symbol):
        for i in by_symbol[symbol]:
            start[i] = len(slots)
        slots += by_symbol[symbol]
    size = Counter(start)                               # by first slot
    slot = [0] * n
    for k, i in enumerate(slots):
        slot[i] = k
    del symbols, by_symbol

    smaller = [-1] * n
    top = n - 1
    while top > 0:
        low = start[slots[top]]
        pointed: Counter[int] = Counter()
        for i in sorted(slots[low : top + 1]):
            j = i - 1
            while j >= 0 and start[j] >= low:           # these are settled, so their pointers skip ahead
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] += 1
        by_count = defaultdict(list)
        for j, count in pointed.items():
            by_count[count, start[j]].append(j)
        for (_, old), moved in sorted(by_count.items(), reverse=True):
            if len(moved) == size[old]:
                continue
            last = old + size[old]
            for j in moved:
                last -= 1
                other, k = slots[last], slot[j]
                slots[k], slots[last] = other, j
                slot[other], slot[j] = k, last
            size[old] -= len(moved)
            size[last] = len(moved)
            for j in moved:
                start[j] = last
        top = low - 1

    order: list[int | None] = [None] * n
    order[0] = n - 1
    free = list(range(n))                               # next open slot by a group's first slot
    done = [False] * n
    done[n - 1] = True
    for k in range(n):
        j = order[k] - 1
        while j >= 0 and not done[j]:
            order[free[start[j]]] = j
            free[start[j]] += 1
            done[j] = True
            j = smaller[j]
    return order[1:]


def common_prefixes(text: Sequence[int], order: Sequence[int]) -> list[int]:
    """For each place in ``order`` the number of symbols that its suffix shares
    with the one before it; 0 for the first."""
    n = len(text)
    rank, shared, h = [0] * n, [0] * n, 0
    for k, i in enumerate(order):
        rank[i] = k
    for i in range(n):
        if rank[i]:
            j = order[rank[i] - 1]
            while i + h < n and j + h < n and text[i + h] == text[j + h]:
                h += 1
            shared[rank[i]] = h
            h -= h > 0
        else:
            h = 0
    return shared
