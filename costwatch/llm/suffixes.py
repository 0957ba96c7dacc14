"""Suffix arrays of many short strings at once, by linear grouping.

Suffixes are first grouped by their Lyndon prefix, the longest prefix that is
smaller than all of its own suffixes. Groups are handled from the greatest down:
for each suffix of a group, the nearest one before it in a lower group is found
over pointers set earlier, and moves up behind its old group, the further the
more suffixes point to it. Then the least suffix of all sorts the rest: whoever
comes next in order puts the suffixes that point past it at the front of their
groups. No group is ever sorted or renamed again.

Each string takes these steps in order; all strings take their n-th step together,
as operations on arrays.
"""

from __future__ import annotations

import numpy as np


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start[i]``, ``start[i] + 1``, ... for ``size[i]`` numbers each, one after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)]), len(values))


def suffix_arrays(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The positions of ``text`` with the suffixes of each string in ascending order.

    String i is ``text[first[i]:first[i + 1]]``; its last value must be below all of its others.
    """
    order, group, before = _lyndon_groups(text, first)
    free = np.arange(len(text))  # the next free place of the group that starts there
    placed = np.zeros(len(text), dtype=bool)
    out = np.empty_like(order)
    begin, size = first[:-1], np.diff(first)
    out[begin] = first[1:] - 1
    placed[first[1:] - 1] = True
    longest = np.argsort(-size, kind="stable")
    begin, size = begin[longest], size[longest]
    for step in range(size[0] if len(size) else 0):
        begin = begin[:np.searchsorted(-size, -step)]
        at = out[begin + step] - 1
        at = at[at >= begin]
        while len(at):
            at = at[~placed[at]]
            place = group[at]
            out[free[place]] = at
            free[place] += 1
            placed[at] = True
            at = before[at]
            at = at[at >= 0]
    return out


def _lyndon_groups(text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes ordered by group, the place where each one's group starts, and the suffix that each points to (or -1)."""
    n, string = len(text), np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((text, string))
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    edge = _runs(string[order] * 512 + text[order])
    group, end = np.empty(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    group[order] = np.repeat(edge[:-1], np.diff(edge))
    end[edge[:-1]] = edge[1:]
    before = np.full(n, -1)
    moving = np.zeros(n, dtype=bool)
    bottom, top = first[:-1], first[1:] - 1  # places of each string that no step has taken yet
    while len(top):
        start = group[order[top]]
        size = top - start + 1
        some = order[ranges(start, size)]
        # Look to the left for a suffix in a lower group, past those of this group and over pointers of higher ones.
        own, least = np.repeat(start, size), np.repeat(first[string[order[top]]], size)
        found, open_ = some - 1, np.arange(len(some))
        while len(open_):
            at = found[open_]
            open_, at = open_[at >= least[open_]], at[at >= least[open_]]
            above = group[at] - own[open_]
            open_, at, above = open_[above >= 0], at[above >= 0], above[above >= 0]
            found[open_] = np.where(above > 0, before[at], at - 1)
        found[found < least] = -1
        before[some] = found

        # Those pointed to move to the end of their groups, in the order of how many point to them.
        near = np.sort(found[found >= 0])
        edge = _runs(near)
        near, times = near[edge[:-1]], np.diff(edge)
        by = np.lexsort((times, group[near]))
        near, times = near[by], times[by]
        old = group[near]
        edge = _runs(old)
        group_start, moved = old[edge[:-1]], np.diff(edge)
        tail = end[group_start] - moved
        to = ranges(tail, moved)
        moving[near] = True
        # Suffixes that stay take the places of those that leave from further up the group.
        vacant = place[near]
        vacant = vacant[vacant < np.repeat(tail, moved)]
        staying = order[to]
        staying = staying[~moving[staying]]
        moving[near] = False
        order[vacant], place[staying] = staying, vacant
        order[to], place[near] = near, to
        end[group_start] = tail
        edge = _runs(old * (n + 1) + times)
        group[near] = np.repeat(to[edge[:-1]], np.diff(edge))
        end[to[edge[:-1]]] = to[edge[1:] - 1] + 1

        top = start - 1
        left = top >= bottom
        bottom, top = bottom[left], top[left]
    return order, group, before
