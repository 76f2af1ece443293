"""Plain-Python implementations used to check the distributed graph jobs on small data."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import numpy as np


def simple_adjacency(edges):
    adj = defaultdict(set)
    nodes = set()
    for a, b in edges:
        nodes.update((a, b))
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return nodes, adj


def components(edges):
    nodes, adj = simple_adjacency(edges)
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        comp[n] = n
        todo = deque([n])
        while todo:
            x = todo.popleft()
            for y in adj[x]:
                if y not in comp:
                    comp[y] = n
                    todo.append(y)
    return comp


def hops(edges, source):
    _, adj = simple_adjacency(edges)
    dist = {source: 0}
    todo = deque([source])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    return dist


def k_core(edges, k):
    _, adj = simple_adjacency(edges)
    alive = {n for n in adj if adj[n]}
    changed = True
    while changed:
        changed = False
        for n in list(alive):
            if len(adj[n] & alive) < k:
                alive.discard(n)
                changed = True
    return {n: len(adj[n] & alive) for n in alive}


def label_propagation(edges, rounds=5):
    nodes, adj = simple_adjacency(edges)
    label = {n: n for n in nodes}
    for _ in range(rounds):
        new = {}
        for n in nodes:
            if not adj[n]:
                new[n] = label[n]
                continue
            c = Counter(label[m] for m in adj[n])
            new[n] = min(c, key=lambda lab: (-c[lab], lab))
        label = new
    return label


def pagerank(weighted, d=0.85, iters=1000):
    nodes = sorted({u for u, _, _ in weighted} | {v for _, v, _ in weighted})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _, w in weighted:
        out[idx[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = np.zeros(n)
        for u, v, w in weighted:
            nxt[idx[v]] += r[idx[u]] * w / out[idx[u]]
        mass = r[out == 0].sum()
        nxt = (1 - d) / n + d * (nxt + mass / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def triangles(edges):
    _, adj = simple_adjacency(edges)
    return {n: sum(1 for a in adj[n] for b in adj[n] if a < b and b in adj[a]) for n in adj if adj[n]}
