"""Descriptions of the entities whose state the jobs track.

A ``DimensionSpec`` names the key, the period column of the snapshots, the
tracked state columns and the column names of the type-2 dimension built from
them. Label columns (such as an actor's name) ride along unchanged from a
version's first row.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DimensionSpec:
    key: tuple[str, ...]
    period: str
    tracked: tuple[str, ...]
    labels: tuple[str, ...] = ()
    start: str = "start_period"
    end: str = "end_period"
    stamp: str = "current_period"

    @property
    def version_columns(self) -> list[str]:
        """Column order of the stored dimension."""
        return [*self.labels, *self.key, *self.tracked, self.start, self.end, self.stamp]


PLAYER_DIMENSION = DimensionSpec(
    key=("player_name",),
    period="current_season",
    tracked=("scoring_class", "is_active"),
    start="start_season",
    end="end_season",
    stamp="current_season",
)

ACTOR_DIMENSION = DimensionSpec(
    key=("actorid",),
    period="current_year",
    tracked=("quality_class", "is_active"),
    labels=("actor",),
    start="start_year",
    end="end_year",
    stamp="current_year",
)
