"""Lyndon arrays from the first phase of suffix sorting by grouping, after Baier (CPM 2016)."""

from __future__ import annotations

from collections import Counter


def lyndon_lengths(text: list[int]) -> list[int]:
    """For each position of ``text`` the length of the longest Lyndon word that
    starts there. The end of the text counts as smaller than any value.

    Suffixes start out grouped by their first value. Groups are taken from the
    greatest down. A suffix of the taken group continues the nearest suffix
    before it that lies in a lower group, so that one's Lyndon prefix grows by
    the group's, once for each such continuation, and it moves up into a group
    of its own. When all groups are taken, the length noted for a suffix's
    group is that of its longest Lyndon prefix.
    """
    rank = {value: g for g, value in enumerate(sorted(set(text)))}
    group = [rank[value] for value in text]
    members: list[list[int]] = [[] for _ in rank]
    for i, g in enumerate(group):
        members[g].append(i)
    count = [len(m) for m in members]
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    taken = [False] * len(members)
    before = [-1] * len(text)
    at = len(members) - 1
    # The group right above each one that is not taken yet, to link in new groups.
    above = [*range(1, len(members)), -1] if members else []
    while at >= 0:
        taken[at] = True
        grown: Counter[int] = Counter()
        for i in members[at]:
            if group[i] != at:
                continue  # it has moved up since
            p = i - 1
            while p >= 0 and taken[group[p]]:
                p = before[p]
            before[i] = p
            if p >= 0:
                grown[p] += 1
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in grown.items():
            moves.setdefault((-times, group[p]), []).append(p)
        for minus_times, source in sorted(moves):
            moved = moves[minus_times, source]
            reach = length[source] - minus_times * length[at]
            if len(moved) == count[source]:
                length[source] = reach
                continue
            new, over = len(members), above[source]
            members.append(moved)
            count.append(len(moved))
            count[source] -= len(moved)
            length.append(reach)
            taken.append(False)
            below.append(source)
            above.append(over)
            above[source] = below[over] = new
            for p in moved:
                group[p] = new
        at = below[at]
    return [length[g] for g in group]
