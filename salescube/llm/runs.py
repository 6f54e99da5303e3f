"""Rows that share a key, met one run at a time in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key's rows lie in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and cut == 0 and held[-1][key][-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        done = [*held, batch.slice(0, cut)]
        held = [batch.slice(cut)]
        if any(part.num_rows for part in done):
            yield pa.Table.from_batches(done)
    if held:
        yield pa.Table.from_batches(held)


def shared_runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of two or more equal keys."""
    if not len(keys):
        return []
    starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    ends = np.append(starts[1:], len(keys))
    several = ends - starts > 1
    return list(zip(starts[several].tolist(), ends[several].tolist()))


def linked(n: int, near) -> Iterator[tuple[int, int]]:
    """Links that connect what pairwise comparison of ``n`` rows would connect.

    ``near(i, others)`` says which of the rows ``others`` are near row ``i``. Each
    row reached leaves the search, so a dense group takes a few passes and gives at
    most n - 1 links instead of all its pairs, with the same connected groups.
    """
    left = np.arange(n)
    while left.size > 1:
        front, left = [int(left[0])], left[1:]
        while front and left.size:
            i = front.pop()
            hit = near(i, left)
            found = left[hit].tolist()
            yield from ((i, j) for j in found)
            front += found
            left = left[~hit]
