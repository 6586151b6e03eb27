"""Water gauge jobs: a streaming view, a changelog and a delimited file table."""

from pulseloom.jobs.water.gauges import (
    live_count_changelog,
    water_count_changelog,
    water_level_view,
    water_pipe_roundtrip,
)

__all__ = [
    "live_count_changelog",
    "water_count_changelog",
    "water_level_view",
    "water_pipe_roundtrip",
]
