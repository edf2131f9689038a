"""Boundary geometry: typed coordinates, simplification and GeoJSON.

Geometry travels as ``struct<type, coordinates>`` with the coordinates as
GeoJSON text.  Parsing is native (``from_json``); simplification runs the
Douglas-Peucker algorithm per ring in an Arrow-batched pandas UDF, one
boundary per row, so the work spreads over the boundary table's partitions.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def parts_of(geometry: str | Column = "geometry") -> Column:
    """array<part<ring<point<xy>>>> for Polygon and MultiPolygon, else null."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    return (
        F.when(g["type"] == "Polygon", F.array(F.from_json(g["coordinates"], POLYGON)))
        .when(g["type"] == "MultiPolygon", F.from_json(g["coordinates"], MULTIPOLYGON))
    )


def parse_geometry(boundaries: DataFrame) -> DataFrame:
    """(feature_id, type, parts, n_parts, n_rings, n_points)."""
    p = boundaries.select("feature_id", F.col("geometry.type").alias("type"), parts_of().alias("parts"))
    n_rings = F.aggregate("parts", F.lit(0), lambda acc, part: acc + F.size(part))
    n_points = F.aggregate(
        "parts", F.lit(0), lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a2, ring: a2 + F.size(ring))
    )
    has = F.col("parts").isNotNull()
    return p.select(
        "feature_id", "type", "parts",
        F.when(has, F.size("parts")).otherwise(0).cast("int").alias("n_parts"),
        F.when(has, n_rings).otherwise(0).cast("int").alias("n_rings"),
        F.when(has, n_points).otherwise(0).cast("int").alias("n_points"),
    )


# --- Douglas-Peucker on one ring -------------------------------------------

def _seg_dist(pts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each point to the segment a-b (to a when a == b)."""
    ab = b - a
    denom = float(ab @ ab)
    if denom == 0.0:
        return np.hypot(pts[:, 0] - a[0], pts[:, 1] - a[1])
    t = np.clip(((pts - a) @ ab) / denom, 0.0, 1.0)
    proj = a + t[:, None] * ab
    return np.hypot(pts[:, 0] - proj[:, 0], pts[:, 1] - proj[:, 1])


def douglas_peucker(ring: np.ndarray, tol: float) -> np.ndarray:
    """Keep both ends; keep the farthest inner point when it is farther than
    ``tol`` from the segment joining the ends and recurse on both halves."""
    n = len(ring)
    if n < 3:
        return ring
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j - i < 2:
            continue
        d = _seg_dist(ring[i + 1 : j], ring[i], ring[j])
        k = int(np.argmax(d))
        if d[k] > tol:
            k += i + 1
            keep[k] = True
            stack.append((i, k))
            stack.append((k, j))
    return ring[keep]


def _segments_cross(r1: np.ndarray, r2: np.ndarray) -> bool:
    """True if any segment of ring r1 touches or crosses any segment of r2."""
    p, p2 = r1[:-1], r1[1:]
    q, q2 = r2[:-1], r2[1:]
    if len(p) == 0 or len(q) == 0:
        return False
    # bounding boxes first
    lo1, hi1 = r1.min(axis=0), r1.max(axis=0)
    lo2, hi2 = r2.min(axis=0), r2.max(axis=0)
    if (hi1 < lo2).any() or (hi2 < lo1).any():
        return False

    def orient(a, b, c):
        return (b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0])

    A, B = p[:, None, :], p2[:, None, :]
    C, D = q[None, :, :], q2[None, :, :]
    d1, d2 = orient(C, D, A), orient(C, D, B)
    d3, d4 = orient(A, B, C), orient(A, B, D)
    proper = (np.sign(d1) * np.sign(d2) < 0) & (np.sign(d3) * np.sign(d4) < 0)
    if proper.any():
        return True

    def on_seg(a, b, c, d):
        within = (
            (np.minimum(a[..., 0], b[..., 0]) <= c[..., 0]) & (c[..., 0] <= np.maximum(a[..., 0], b[..., 0]))
            & (np.minimum(a[..., 1], b[..., 1]) <= c[..., 1]) & (c[..., 1] <= np.maximum(a[..., 1], b[..., 1]))
        )
        return (d == 0) & within

    touch = on_seg(C, D, A, d1) | on_seg(C, D, B, d2) | on_seg(A, B, C, d3) | on_seg(A, B, D, d4)
    return bool(touch.any())


def _inside(pt: np.ndarray, ring: np.ndarray) -> bool:
    """Even-odd test of a point against a closed ring."""
    x, y = pt
    xi, yi = ring[:-1, 0], ring[:-1, 1]
    xj, yj = ring[1:, 0], ring[1:, 1]
    crosses = ((yi > y) != (yj > y)) & (x < (xj - xi) * (y - yi) / np.where(yj == yi, np.inf, yj - yi) + xi)
    return bool(np.count_nonzero(crosses) % 2)


def simplify_polygon(rings: list, tol: float) -> list:
    """Simplify each ring; keep the original rings when a reduced ring has
    fewer than 4 points, two rings cross, or a hole leaves its shell."""
    arrs = [np.asarray(r, dtype=float).reshape(-1, 2) for r in rings]
    if not arrs or any(len(r) == 0 for r in arrs):
        return rings
    out = [douglas_peucker(r, tol) for r in arrs]
    if any(len(r) < 4 for r in out):
        return rings
    for i in range(len(out)):
        for j in range(i + 1, len(out)):
            if _segments_cross(out[i], out[j]):
                return rings
    shell = out[0]
    for hole in out[1:]:
        if not _inside(hole[0], shell):
            return rings
    return [r.tolist() for r in out]


def simplify_coordinates(gtype: str | None, coords: str | None, tol: float) -> str | None:
    if coords is None or gtype not in ("Polygon", "MultiPolygon"):
        return coords
    data = json.loads(coords)
    if gtype == "Polygon":
        return json.dumps(simplify_polygon(data, tol))
    return json.dumps([simplify_polygon(p, tol) for p in data])


def simplify(boundaries: DataFrame, tol: float = 0.1) -> DataFrame:
    """Boundaries with Polygon and MultiPolygon coordinates simplified part by part."""

    @F.pandas_udf("string")
    def simplify_udf(gtype: pd.Series, coords: pd.Series) -> pd.Series:
        return pd.Series(
            [simplify_coordinates(t, c, tol) for t, c in zip(gtype, coords)], dtype=object
        )

    g = F.col("geometry")
    new = F.when(
        g.isNotNull(),
        F.struct(g["type"].alias("type"), simplify_udf(g["type"], g["coordinates"]).alias("coordinates")),
    )
    return boundaries.withColumn("geometry", new)


def geojson_feature(
    feature_id: Column, properties: Column, geometry: Column
) -> Column:
    """JSON text of a GeoJSON Feature; the coordinates text is embedded as is."""
    props = F.to_json(properties, {"ignoreNullFields": "false"})
    gtype = F.to_json(F.struct(geometry["type"].alias("type")), {"ignoreNullFields": "false"})
    geom = F.when(geometry.isNull(), F.lit("null")).otherwise(
        F.concat(
            F.regexp_replace(gtype, r"\}$", ""),
            F.lit(',"coordinates":'),
            F.coalesce(geometry["coordinates"], F.lit("null")),
            F.lit("}"),
        )
    )
    return F.concat(
        F.lit('{"type":"Feature","id":'), F.coalesce(feature_id.cast("string"), F.lit("null")),
        F.lit(',"properties":'), props, F.lit(',"geometry":'), geom, F.lit("}"),
    )
