"""Suffix arrays in linear time by grouping, after Baier (CPM 2016)."""

from __future__ import annotations

from itertools import groupby


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order. ``text`` must end with
    its only smallest value.

    Suffixes are first grouped by their first value. Groups are then taken in
    descending order. Each member points to the nearest suffix before it that
    is still in a lower group; that suffix continues with what the taken group
    stands for, once for each pointer it gets, and moves to a group of its own
    right above the one it leaves. At the end a group holds the suffixes with
    the same longest Lyndon prefix. Filling the array in ascending order, each
    suffix then places those before it whose Lyndon prefix ends where it
    starts: the order within groups follows without renaming or recursion.
    """
    number = {value: g for g, value in enumerate(sorted(set(text)))}
    group = [number[value] for value in text]
    members: list[list[int]] = [[] for _ in number]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [len(m) for m in members]
    taken = [False] * len(size)
    lower = list(range(-1, len(size) - 1))
    upper = list(range(1, len(size) + 1))
    before = [-1] * len(text)
    order, at = [], len(size) - 1
    upper[at] = -1
    while at >= 0:
        taken[at] = True
        order.append(at)
        pointed = []
        for i in members[at]:
            if group[i] == at:  # else it has moved on
                p = i - 1
                while p >= 0 and taken[group[p]]:
                    p = before[p]
                before[i] = p
                if p >= 0:
                    pointed.append(p)
        moves: dict[tuple[int, int], list[int]] = {}
        for p, pointers in groupby(pointed):  # pointers to one suffix follow each other
            moves.setdefault((-len(list(pointers)), group[p]), []).append(p)
        for (_, source), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            if len(moved) == size[source]:
                continue
            new, over = len(size), upper[source]
            members.append(moved)
            size.append(len(moved))
            size[source] -= len(moved)
            taken.append(False)
            lower.append(source)
            upper.append(over)
            upper[source] = lower[over] = new
            for p in moved:
                group[p] = new
        at = lower[at]
    place, free = [0] * len(size), 0
    for g in reversed(order):
        place[g] = free
        free += size[g]
    out = [-1] * len(text)
    out[0] = len(text) - 1
    placed = [False] * len(text)
    placed[-1] = True
    for i in range(len(text)):
        p = out[i] - 1
        while p >= 0 and not placed[p]:
            placed[p] = True
            out[place[group[p]]] = p
            place[group[p]] += 1
            p = before[p]
    return out
