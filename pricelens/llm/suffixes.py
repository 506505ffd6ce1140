"""Suffix arrays by linear grouping.

Suffixes are first grouped by their first symbol. From the highest group down, each
suffix points to the nearest earlier suffix of a lower group; those pointed at are moved into
higher groups of their own, by how often the current group points at them. At the end
a group holds the suffixes with the same Lyndon prefix. One pass from the lowest suffix up
then puts every suffix at the front of its group, following the same pointers.
Nothing is renamed or solved recursively.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start places of all suffixes of ``text`` in lexicographic order.

    The last byte must be smaller than all others.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, end = [0] * n, [0] * n, {}
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            end[start] = at
            start = at
        place[i], group[i] = at, start
    if n:
        end[start] = n
    earlier = [-1] * n  # nearest earlier suffix of a lower group
    high = n
    while high > 0:
        low = group[order[high - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[low:high]) if high - low > 1 else order[low:high]:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = earlier[j]
            earlier[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if len(pointed) == 1:
            raised = [[*pointed]]
        else:
            by_count: dict[int, list[int]] = {}
            for j, count in pointed.items():
                by_count.setdefault(count, []).append(j)
            raised = [by_count[count] for count in sorted(by_count, reverse=True)]
        for members in raised:
            left: dict[int, int] = {}
            for j in members:
                old = group[j]
                last = left.get(old, end[old]) - 1
                other, at = order[last], place[j]
                order[at], order[last] = other, j
                place[other], place[j] = at, last
                left[old] = last
            for j in members:
                group[j] = left[group[j]]
            for old, first in left.items():
                if first != old:  # else the whole group was moved and stays as it is
                    end[first], end[old] = end[old], first
        high = low
    front = {g: g for g in set(group)}
    result, done = [-1] * n, [False] * n
    if n:
        result[0], done[n - 1] = n - 1, True
        front[group[n - 1]] += 1
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not done[j]:
            g = group[j]
            result[front[g]] = j
            front[g] += 1
            done[j] = True
            j = earlier[j]
    return result
