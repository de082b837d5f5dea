"""The scan for stays over a batch of points, which runs inside a task.

A track is scanned from an anchor, at first its first point. The anchor's run lasts until a
point leaves its radius. A run that takes long enough is a stay, and the scan goes on after
it; otherwise the very next point becomes the anchor.
"""

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from wayfold.functions.geo import EARTH_RADIUS_M, chord_m
from wayfold.operators.pieces import rowwise_dot, unit_vectors

PIECE_KEYS = ["activity_id", "piece"]
ANCHOR_COLUMNS = [*PIECE_KEYS, "first_seq", "arrived", "lat", "lon"]
# A run is open if it outlasts the points that its task was given.
RUN_SCHEMA = (
    "activity_id bigint, piece int, first_seq int, arrived bigint, lat double, lon double, "
    "last_seq int, left bigint, n_points bigint, is_open boolean"
)
FORECAST_SCHEMA = (
    "activity_id bigint, piece int, if_taken array<bigint>, then_reach array<bigint>"
)

# A piece forecasts its outcome for up to this many places at which an earlier stay may end in it.
# A forecast only saves passes, so no result depends on this.
_FORECASTS_PER_PIECE = 4096


@dataclass(frozen=True)
class StayRule:
    """How near and for how long a track must remain."""

    radius_m: float = 100.0
    min_s: int = 600


class StayScan:
    """Whole pieces of tracks, with ``may_anchor`` and ``goes_on``: that more points follow them."""

    def __init__(self, points: pd.DataFrame, bounds: np.ndarray, rule: StayRule):
        self._points = points
        self._bounds = bounds
        self._min_s = rule.min_s
        self._xyz = unit_vectors(points) * EARTH_RADIUS_M
        self._reach = chord_m(rule.radius_m)
        self._seq = points["seq"].to_numpy()
        self._second = points["second"].to_numpy()
        self._goes_on = points["goes_on"].to_numpy()
        self._piece_end = np.repeat(bounds[1:], np.diff(bounds))
        is_hopeful = self._is_hopeful() & points["may_anchor"].to_numpy()
        self._hopeful = np.flatnonzero(is_hopeful).tolist()

    def runs(self) -> pd.DataFrame:
        """The stays and the open runs."""
        found = [run for run in self._anchors(0, len(self._seq)) if run[1] is not None]
        first, last = np.array(found, dtype=int).reshape(-1, 2).T
        anchors = self._points.iloc[first].rename(
            columns={"seq": "first_seq", "second": "arrived"}
        )
        return anchors[ANCHOR_COLUMNS].assign(
            last_seq=self._seq[last],
            left=self._second[last],
            n_points=last - first + 1,
            is_open=self._is_open(last),
        )

    def forecasts(self) -> pd.DataFrame:
        """Where each piece's last stay ends, if an earlier one takes it up to some ``seq``."""
        outcomes = list(map(self._outcomes, self._bounds[:-1], self._bounds[1:]))
        return self._points.iloc[self._bounds[:-1]][PIECE_KEYS].assign(
            if_taken=[list(outcome) for outcome in outcomes],
            then_reach=[list(outcome.values()) for outcome in outcomes],
        )

    def _outcomes(self, start: int, stop: int) -> dict[int, int]:
        """A stay that takes the first point remains within twice the radius of it.

        Scans from different places share their way from the first anchor that they both meet.
        """
        n_places = _run_length(
            self._xyz[start:stop][:_FORECASTS_PER_PIECE], 2 * self._reach
        )
        final_from, outcomes = {}, {}
        for taken in range(start, start + n_places):
            way, final = [], None
            for anchor, last in self._anchors(taken + 1, stop):
                if anchor in final_from:
                    final = final_from[anchor]
                    break
                way.append((anchor, last))
            for anchor, last in reversed(way):
                final_from[anchor] = final = last if final is None else final
            if final is None or not self._is_open(final):
                outcomes[int(self._seq[taken])] = int(
                    self._seq[taken if final is None else final]
                )
        return outcomes

    def _anchors(self, start: int, stop: int) -> Iterator[tuple[int, int | None]]:
        """The hopeful anchors on the way, each with its run's last point unless the run fails."""
        place = bisect.bisect_left(self._hopeful, start)
        while place < len(self._hopeful) and (anchor := self._hopeful[place]) < stop:
            ahead = self._xyz[anchor : self._piece_end[anchor]]
            last = anchor + _run_length(ahead, self._reach) - 1
            if (
                self._is_open(last)
                or self._second[last] - self._second[anchor] >= self._min_s
            ):
                yield anchor, last
                place = bisect.bisect_right(self._hopeful, last, place)
            else:
                yield anchor, None
                place += 1

    def _is_open(self, last: int | np.ndarray) -> np.ndarray:
        return self._goes_on[last] & (last + 1 == self._piece_end[last])

    def _is_hopeful(self) -> np.ndarray:
        """A stay takes in the first point by which the clock has run forward for long enough.

        Testing that one point rules out nearly all anchors without a loop.
        """
        forward = np.cumsum(
            np.maximum(np.diff(self._second, prepend=self._second[0]), 0)
        )
        long_enough = np.searchsorted(forward, forward + self._min_s)
        needed = np.maximum(long_enough, np.arange(len(forward)))
        offset = self._xyz[np.minimum(needed, self._piece_end - 1)] - self._xyz
        is_near = rowwise_dot(offset, offset) <= self._reach**2
        return is_near & (self._goes_on | (needed < self._piece_end))


def _run_length(xyz: np.ndarray, reach: float) -> int:
    """How many leading points lie within ``reach`` of the first, looking ahead in growing steps."""
    checked = 1
    while checked < len(xyz):
        offset = xyz[checked : 2 * checked + 64] - xyz[0]
        outside = np.flatnonzero(rowwise_dot(offset, offset) > reach**2)
        if len(outside):
            return checked + int(outside[0])
        checked += len(offset)
    return len(xyz)
