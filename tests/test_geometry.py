"""Boundary parsing and Douglas-Peucker simplification."""

import json

from atlaspark.operators.geometry import douglas_peucker, parse_geometry, simplify, simplify_polygon

import numpy as np


def test_douglas_peucker_worked_answer():
    ring = np.array([[0, 0], [1, 0.05], [2, 0], [2, 2], [0, 2], [0, 0]], dtype=float)
    assert douglas_peucker(ring, 0.1).tolist() == [[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]


def test_small_ring_keeps_original():
    tri = [[0, 0], [1, 0.01], [2, 0], [1, 0.02], [0, 0]]
    assert simplify_polygon([tri], 0.5) == [tri]


def test_hole_crossing_shell_keeps_original():
    shell = [[0, 0], [10, 0], [10, 10], [5, 10.05], [0, 10], [0, 0]]
    hole = [[1, 9.9], [9, 9.9], [9, 9.96], [5, 10.02], [1, 9.96], [1, 9.9]]
    out = simplify_polygon([shell, hole], 0.2)
    assert out == [shell, hole]


def test_parse_and_simplify_table(spark):
    ring = [[0, 0], [1, 0.05], [2, 0], [2, 2], [0, 2], [0, 0]]
    rows = [
        (1, "Polygon", json.dumps([ring])),
        (2, "MultiPolygon", json.dumps([[ring], [ring]])),
        (3, "Point", "[1, 2]"),
        (4, None, None),
    ]
    df = spark.createDataFrame(
        [(i, None if t is None else (t, c)) for i, t, c in rows],
        "feature_id long, geometry struct<type:string,coordinates:string>",
    )
    parsed = {r.feature_id: r for r in parse_geometry(df).collect()}
    assert (parsed[1].n_parts, parsed[1].n_rings, parsed[1].n_points) == (1, 1, 6)
    assert (parsed[2].n_parts, parsed[2].n_rings, parsed[2].n_points) == (2, 2, 12)
    assert parsed[3].parts is None and parsed[3].n_points == 0
    simp = {r.feature_id: r.geometry for r in simplify(df, 0.1).collect()}
    assert json.loads(simp[1].coordinates) == [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]
    assert len(json.loads(simp[2].coordinates)) == 2
    assert simp[3].coordinates == "[1, 2]" and simp[4] is None
