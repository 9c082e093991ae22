"""Task-local, in-memory breadth-first search over a broadcast route table."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RouteArrays:
    """An edge list of distinct directed routes, with dictionary-encoded airport codes."""

    def __init__(self, routes: pa.Table) -> None:
        endpoints = pa.concat_arrays(
            [routes[column].combine_chunks() for column in ("origin", "dest")]
        )
        encoded = endpoints.dictionary_encode()
        self._codes = encoded.dictionary
        self._origins, self._dests = np.split(
            encoded.indices.to_numpy().astype(np.intp), 2
        )

    def _search(
        self, source: str
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return the BFS distance to each airport (-1 if unreachable) and each level's edges."""
        distances = np.full(len(self._codes), -1)
        distances[self._codes.index(source).as_py()] = 0
        levels = []
        while (
            edge_mask := (distances[self._origins] == len(levels))
            & (distances[self._dests] < 0)
        ).any():
            levels.append((self._origins[edge_mask], self._dests[edge_mask]))
            distances[self._dests[edge_mask]] = len(levels)
        return distances, levels

    def legs(self, source: str) -> pa.RecordBatch:
        """Return the minimum number of legs from ``source`` to every other reachable airport."""
        distances, _ = self._search(source)
        reachable = np.flatnonzero(distances > 0)
        return pa.record_batch(
            {
                "origin": pa.repeat(source, len(reachable)),
                "dest": self._codes.take(reachable),
                "legs": distances[reachable].astype(np.int32),
            }
        )

    def shares(self, source: str) -> pa.RecordBatch:
        """Return each intermediate airport's Brandes dependency (``share``) for ``source``."""
        distances, levels = self._search(source)
        path_counts = (distances == 0).astype(float)
        shares = np.zeros(len(distances))
        for origins, dests in levels:
            np.add.at(path_counts, dests, path_counts[origins])
        for origins, dests in reversed(levels[1:]):
            np.add.at(
                shares,
                origins,
                path_counts[origins] / path_counts[dests] * (1 + shares[dests]),
            )
        intermediates = np.flatnonzero(shares)
        return pa.record_batch(
            {"airport": self._codes.take(intermediates), "share": shares[intermediates]}
        )
