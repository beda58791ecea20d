"""The set trie against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm.set_trie import SetTrie, linked_groups


def families(seed, n):
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        base = rng.integers(0, 400, rng.integers(1, 60))
        for _ in range(rng.integers(1, 8)):
            keep = base[rng.random(len(base)) > 0.1 * rng.random()]
            out.append(np.unique(np.concatenate([keep, rng.integers(0, 400, rng.integers(0, 4))])))
    return [s for s in out if len(s)]


def similar(a, b):
    both = len(np.intersect1d(a, b))
    return 100 * both >= 80 * (len(a) + len(b) - both)


def groups(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("seed", range(25))
def test_search_and_groups_match_all_pairs(seed):
    sets = families(seed, 12)
    sizes = np.array([len(s) for s in sets])
    trie = SetTrie(sets, sizes)
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if similar(a, b)]
    for i, s in enumerate(sets):
        assert sorted(trie.similar(s, len(s)).tolist()) == [j for a, j in pairs if a == i]
    tokens = [s.astype(np.uint64) * np.uint64(977) for s in sets]
    links = linked_groups(tokens, sizes, np.arange(len(sets)))
    assert groups(len(sets), links) == groups(len(sets), pairs) and len(links) < len(sets)
    known = np.array(groups(len(sets), links[::2]))
    labelled = linked_groups(tokens, sizes, known)
    assert groups(len(sets), labelled + list(enumerate(known.tolist()))) == groups(len(sets), pairs)
