"""Joins on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_join_cells(fires: DataFrame, weather: DataFrame, keys: list[str]) -> DataFrame:
    """Every fire with every reading of its cell, or once with null weather.

    No hint: the planner broadcasts a weather side whose measured size is under the broadcast
    threshold and otherwise sort-merges; adaptive execution splits a hot cell on the fire side.
    """
    return fires.join(weather, keys, "left")
