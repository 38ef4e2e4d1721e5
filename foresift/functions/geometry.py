"""Geospatial and planar distances, and bounding box overlap."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    cos,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    try_divide,
    when,
)

from foresift.functions import ColumnOrName, column

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Check that longitude and latitude, in degrees, are within their valid ranges."""
    return column(longitude).between(-180, 180) & column(latitude).between(-90, 90)


def to_cartesian(longitude: ColumnOrName, latitude: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred x, y and z in metres, which avoids edge cases at the poles and the antimeridian."""
    longitude = radians(longitude)
    latitude = radians(latitude)
    xy_radius = cos(latitude) * EARTH_RADIUS_METRES
    return [
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        sin(latitude) * EARTH_RADIUS_METRES,
    ]


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between two :func:`to_cartesian` points."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(arc_metres / (2 * EARTH_RADIUS_METRES), math.pi / 2))
    )


def box(x_min: Column, y_min: Column, x_max: Column, y_max: Column) -> Column:
    """Build an axis-aligned bounding box as the array ``[x_min, y_min, x_max, y_max]``."""
    return array(x_min, y_min, x_max, y_max).cast("array<double>")


def distance_to_box(x: ColumnOrName, y: ColumnOrName, bbox: ColumnOrName) -> Column:
    """Return the shortest planar distance from a point to a :func:`box`: 0 inside it, null if any input is null."""
    bbox = column(bbox)

    def axis_distance(value: Column, lower: Column, upper: Column) -> Column:
        return when(
            (value + lower + upper).isNotNull(),
            greatest(lower - value, value - upper, lit(0.0)),
        )

    return hypot(
        axis_distance(column(x), bbox[0], bbox[2]),
        axis_distance(column(y), bbox[1], bbox[3]),
    )


def intersection_over_union(bbox_a: ColumnOrName, bbox_b: ColumnOrName) -> Column:
    """Return the intersection over union (IoU) of two bounding boxes, or null if their union has zero area."""
    bbox_a, bbox_b = column(bbox_a), column(bbox_b)

    def axis_overlap(axis: int) -> Column:
        length = least(bbox_a[axis + 2], bbox_b[axis + 2]) - greatest(
            bbox_a[axis], bbox_b[axis]
        )
        return greatest(length, lit(0.0))

    def area(bbox: Column) -> Column:
        return (bbox[2] - bbox[0]) * (bbox[3] - bbox[1])

    intersection = axis_overlap(0) * axis_overlap(1)
    return try_divide(intersection, area(bbox_a) + area(bbox_b) - intersection)
