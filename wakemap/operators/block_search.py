"""A shortest-path search within one block of cells, which runs inside a task."""

import heapq
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Sent to the tasks by value, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def relax_shortest_paths(block: pa.Table, step_cost: int) -> pa.Table:
    """Give each ``cell`` the least ``(steps, origin)`` that reaches it over ``neighbours`` in the block."""
    cells = block["cell"].to_pylist()
    neighbours = dict(zip(cells, block["neighbours"].to_pylist()))
    offers = [
        offer
        for offer in zip(block["steps"].to_pylist(), block["origin"].to_pylist(), cells)
        if offer[1]
    ]
    heapq.heapify(offers)
    best = {}
    while offers:
        steps, origin, cell = heapq.heappop(offers)
        if cell not in best:
            best[cell] = steps, origin
            for neighbour in neighbours[cell]:
                if neighbour in neighbours and neighbour not in best:
                    heapq.heappush(offers, (steps + step_cost, origin, neighbour))
    steps, origins = zip(*(best.get(cell, (None, None)) for cell in cells))
    return (
        block.drop_columns(["block", "neighbours", "steps", "origin"])
        .append_column("steps", pa.array(steps, pa.int32()))
        .append_column("origin", pa.array(origins, pa.int64()))
    )
