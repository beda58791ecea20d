"""A trie of ordered token sets, searched for sets that overlap a given one enough."""

from __future__ import annotations

import numpy as np

#: Sets are similar if their intersection has this percentage of their union, at least.
PERCENT = 80


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class SetTrie:
    """Sets as sorted arrays of small integers. Sets that start alike share a path, and
    each node holds the tokens up to the next branch."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        """``sizes`` may exceed the sets' lengths by tokens that no other set has."""
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        start, length, parent, owner = [0], [0], [-1], [-1]
        path, depth = [0], [0]  # nodes from the root to the last set, and their ends
        flat = np.concatenate([np.zeros(0, np.int64), *[sets[i] for i in order]])
        at = np.cumsum([0, *[len(sets[i]) for i in order]])
        previous = np.zeros(0, np.int64)
        for k, i in enumerate(order):
            tokens = sets[i]
            n = min(len(tokens), len(previous))
            differ = np.flatnonzero(tokens[:n] != previous[:n])
            shared = int(differ[0]) if len(differ) else n
            last = -1
            while depth[-1] > shared:
                last = path.pop()
                depth.pop()
            if depth[-1] < shared:  # the last node popped splits where the sets part
                head = shared - depth[-1]
                start.append(start[last])
                length.append(head)
                parent.append(path[-1])
                owner.append(-1)
                path.append(len(start) - 1)
                depth.append(shared)
                start[last], length[last], parent[last] = start[last] + head, length[last] - head, path[-1]
            start.append(int(at[k]) + shared)
            length.append(len(tokens) - shared)
            parent.append(path[-1])
            owner.append(i)
            path.append(len(start) - 1)
            depth.append(len(tokens))
            previous = tokens
        self.flat, self.sizes = flat, sizes
        self.start, self.length, self.parent, self.owner = map(np.array, (start, length, parent, owner))
        by_parent = np.argsort(self.parent, kind="stable")
        self.children = by_parent[1:]  # without the root
        self.first_child = np.searchsorted(self.parent[self.children], np.arange(len(start)))
        self.n_children = np.searchsorted(self.parent[self.children], np.arange(len(start)), "right") - self.first_child
        # For every subtree the most tokens below its top node, and its smallest set.
        self.below = np.zeros(len(start), np.int64)
        self.smallest = np.full(len(start), np.iinfo(np.int64).max)
        self.smallest[self.owner >= 0] = sizes[self.owner[self.owner >= 0]]
        for node in self._upwards():
            up = self.parent[node]
            self.below[up] = max(self.below[up], self.below[node] + self.length[node])
            self.smallest[up] = min(self.smallest[up], self.smallest[node])
        self.member = np.zeros(int(flat.max()) + 1 if len(flat) else 1, bool)

    def _upwards(self) -> list[int]:
        """All nodes but the root, children before their parents."""
        order, level = [], np.array([0])
        while len(level):
            level = self.children[_ranges(self.first_child[level], self.n_children[level])]
            order.append(level)
        return np.concatenate(order)[::-1].tolist()

    def similar(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """The sets similar to the given one, which may itself be among them."""
        known = tokens[tokens < len(self.member)]
        self.member[known] = True
        found = []
        level, overlap = np.array([0]), np.array([0])
        while len(level):
            ended = self.owner[level] >= 0
            own = self.owner[level[ended]]
            enough = (100 + PERCENT) * overlap[ended] >= PERCENT * (size + self.sizes[own])
            found.append(own[enough])
            counts = self.n_children[level]
            overlap = np.repeat(overlap, counts)
            level = self.children[_ranges(self.first_child[level], counts)]
            if not len(level):
                break
            lengths = self.length[level]
            hits = self.member[self.flat[_ranges(self.start[level], lengths)]]
            total = np.concatenate([[0], np.cumsum(hits)])
            ends = np.cumsum(lengths)
            overlap = overlap + total[ends] - total[ends - lengths]
            # What the rest of either set could still add at most.
            last = self.flat[np.maximum(self.start[level] + lengths - 1, 0)]
            rest = np.where(lengths > 0, len(tokens) - np.searchsorted(tokens, last, "right"), len(tokens))
            most = overlap + np.minimum(self.below[level], rest)
            keep = (100 + PERCENT) * most >= PERCENT * (size + self.smallest[level])
            level, overlap = level[keep], overlap[keep]
        self.member[known] = False
        return np.concatenate(found)


def linked_groups(sets: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all sets connected by similarity, as few as possible. ``labels``
    names the sets known to be connected. Tokens are 64-bit; they are ordered from the
    most frequent in these sets to the rarest, so that similar sets start alike.

    Sets found once are taken out of the search, so copies don't meet all other copies."""
    if len(sets) < 2:
        return []
    names, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(names))
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(x) for x in np.split(rank[places], ends[:-1])]
    alike: dict[int, list[int]] = {}
    for i, label in enumerate(labels.tolist()):
        alike.setdefault(label, []).append(i)
    links, open_ = [], np.ones(len(sets), bool)
    trie, inside = None, np.zeros(0, np.int64)
    while open_.any():
        queue = list(alike[int(labels[int(np.argmax(open_))])])
        open_[queue] = False
        while queue and open_.any():
            one = queue.pop()
            left = np.flatnonzero(open_)
            if trie is None or 2 * len(left) < len(inside):  # most of its sets are found
                inside, trie = left, SetTrie([ranked[i] for i in left], sizes[left])
            for other in inside[trie.similar(ranked[one], int(sizes[one]))].tolist():
                if open_[other]:
                    links.append((one, other))
                    queue += alike[int(labels[other])]
                    open_[alike[int(labels[other])]] = False
    return links
