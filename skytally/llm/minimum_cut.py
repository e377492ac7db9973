"""Two-way labelling of a small graph by maximum flow."""

from __future__ import annotations

from collections import deque


def source_side(to_source: list[float], to_sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that the cut is smallest; True: on the source's side.

    A node on the sink's side costs its ``to_source`` capacity, one on the
    source's side its ``to_sink`` capacity, and an edge between unlike nodes its
    weight.
    """
    n = len(to_source)
    neighbours: list[list[int]] = [[] for _ in range(n)]
    ends: list[int] = []
    room: list[float] = []
    for a, b, weight in edges:
        neighbours[a].append(len(ends))
        neighbours[b].append(len(ends) + 1)
        ends += [b, a]
        room += [weight, weight]
    # What can flow from source to sink through one node flows at once.
    supply = [max(0.0, a - b) for a, b in zip(to_source, to_sink, strict=True)]
    demand = [max(0.0, b - a) for a, b in zip(to_source, to_sink, strict=True)]
    while True:
        level = [0 if supply[i] > 1e-9 else -1 for i in range(n)]
        queue = deque(i for i in range(n) if level[i] == 0)
        reached = False
        while queue:
            node = queue.popleft()
            reached |= demand[node] > 1e-9
            for edge in neighbours[node]:
                if room[edge] > 1e-9 and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if not reached:
            return [x >= 0 for x in level]
        _blocking_flow(level, neighbours, ends, room, supply, demand)


def _blocking_flow(level, neighbours, ends, room, supply, demand) -> None:
    """Push flow along shortest paths until none is left."""
    tried = [0] * len(level)
    for start in range(len(level)):
        path: list[int] = []
        node = start
        while supply[start] > 1e-9:
            if demand[node] > 1e-9:
                flow = min([supply[start], demand[node], *(room[e] for e in path)])
                supply[start] -= flow
                demand[node] -= flow
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                path, node = [], start
                continue
            while tried[node] < len(neighbours[node]):
                edge = neighbours[node][tried[node]]
                if room[edge] > 1e-9 and level[ends[edge]] == level[node] + 1:
                    break
                tried[node] += 1
            if tried[node] < len(neighbours[node]):
                path.append(edge)
                node = ends[edge]
            elif path:
                node = ends[path.pop() ^ 1]
                tried[node] += 1
            else:
                break
