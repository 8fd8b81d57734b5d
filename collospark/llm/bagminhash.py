"""BagMinHash signatures of weighted sets, vectorised over many sets at once.

After Ertl (2018, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets").
Every element owns a Poisson process over (time, weight); a set of weights sees
the points that lie below its elements' weights, each point falls on one of the
signature's registers, and a register keeps its earliest point. Two sets then
agree in a register with probability equal to their weighted Jaccard similarity.

The weight axis is discretised in doubling levels [0,1), [1,2), [2,4), ... with
one process per level, so an element only runs the levels below its weight. No
process runs past the time by which all registers of its set are filled, which
takes about ``m ln m`` points per set, however large the set is.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (splitmix64)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _points(owner: np.ndarray, key: np.ndarray, level: np.ndarray, weight: np.ndarray, limit: np.ndarray, registers: int,
            earliest: np.ndarray) -> None:
    """Run all processes up to their set's ``limit`` and lower ``earliest`` (sets x registers) to their points."""
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1.0))
    width = np.where(level == 0, 1.0, low)
    state = mix(key ^ mix(level.astype(np.uint64)))
    time = np.zeros(len(owner))
    while len(owner):
        state = mix(state)
        time = time - np.log(_unit(state)) / (width * registers)
        live = time <= limit[owner]
        owner, state, time, low, width, weight = (a[live] for a in (owner, state, time, low, width, weight))
        place = mix(state ^ _STEP)
        below = low + width * _unit(place) < weight
        at = owner[below] * registers + (place[below] & np.uint64(registers - 1)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), at, time[below])


def bag_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, registers: int) -> np.ndarray:
    """Signatures (``sets`` x ``registers``, as 64-bit integers) of ``sets`` non-empty weighted sets.

    ``owner`` is the set of each element, ``element`` its unsigned 64-bit hash and
    ``weight`` its positive weight; an element occurs once per set.
    ``registers`` is a power of two.
    """
    levels = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 1))), 0).astype(np.int64) + 1
    row = np.repeat(np.arange(len(owner)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    total = np.bincount(owner, weights=weight, minlength=sets)
    limit = (np.log(registers) + 4.0) / np.maximum(total, 1e-300)
    earliest = np.full((sets, registers), np.inf)
    open_sets = np.ones(sets, dtype=bool)
    while open_sets.any():
        own = open_sets[owner[row]]
        r = row[own]
        _points(owner[r], element[r], level[own], weight[r].astype(np.float64), limit, registers, earliest)
        open_sets = np.isinf(earliest).any(axis=1) & (total > 0)
        limit = limit * 2
    return earliest.view(np.int64)


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash per band of equally many consecutive registers."""
    rows = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    out = np.zeros(rows.shape[:2], dtype=np.uint64)
    for i in range(rows.shape[2]):
        out = mix(out ^ rows[:, :, i])
    return out.view(np.int64)
