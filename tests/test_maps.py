"""Tests for GeoJSON boundary parsing and the derived map datasets."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute_force, builders
from tests.builders import boundary_files, collection, feature, make_square_ring
from tests.support import (
    assert_tables_equal,
    approx_values,
    run_sql,
    collect_sorted_tuples,
)
from wardlens.catalog import sql_statements
from wardlens.plans.indicators.tables import regional_supply
from wardlens.plans.maps import collections, datasets, neighbours, outlines, queries
from wardlens.plans.maps.simplification import simplify_boundaries
from wardlens.sources.boundaries import read_features, unreadable_files
from wardlens.sources.deliveries import BOUNDARY_FILES


def load_features(spark, *features):
    return read_features(boundary_files(spark, collection(*features)))


@pytest.fixture(scope="module")
def delivered_features(data_dir) -> dict:
    """Parse each feature's publisher, name, geometry type and coordinates without Spark."""
    features_by_key = {}
    for file in pq.read_table(f"{data_dir}/boundary_files.parquet").to_pylist():
        try:
            features = json.loads(file["content"])["features"]
        except ValueError:
            continue
        for index, item in enumerate(features, start=1):
            name = (item["properties"] or {}).get("name")
            geometry = item["geometry"] or {}
            geometry_fields = geometry.get("type"), geometry.get("coordinates")
            features_by_key[file["file_id"], index] = (
                file["publisher_id"],
                name,
                *geometry_fields,
            )
    return features_by_key


def test_geojson_scan(spark, data_dir, delivered_features):
    rows = queries.geojson_scan(spark, data_dir).collect()
    assert len(rows) == len(delivered_features)
    for row in rows:
        expected = delivered_features[row[:2]]
        assert (*row[2:5], json.loads(row.coordinates or "null")) == expected
        assert row.position_count == brute_force.position_count(expected[-1])


def test_malformed_files_are_skipped_and_reported(spark, tmp_path):
    invalid_feature = {"properties": 3, "geometry": {"type": "X"}}
    valid_json = collection(
        feature("ä", [make_square_ring(0, 0)]), None, invalid_feature
    )
    # These malformed inputs are synthetic.
    malformed = [
        valid_json[:-1],
        f"{valid_json} x",
        f"{valid_json}}}",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "",
        "{}",
    ]
    malformed += [
        valid_json.replace('"', "'"),
        valid_json.replace("0", "NaN", 1),
        '{"features": {}}',
    ]
    for file_id, text in enumerate([valid_json, collection(), *malformed]):
        (tmp_path / f"file_id={file_id}.geo.json").write_text(text)
    files_df = BOUNDARY_FILES.read(spark, str(tmp_path))
    assert collect_sorted_tuples(
        read_features(files_df), "file_id", "feature_index", "name", "geometry_type"
    ) == [
        (0, 1, "ä", "Polygon"),
        (0, 2, None, None),
        (0, 3, None, "X"),
    ]
    unreadable_df = unreadable_files(files_df).union(
        BOUNDARY_FILES.skipped(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(unreadable_df, "file_id") == [
        (n + 2,) for n in range(len(malformed))
    ]


def test_exterior_vertices_skips_malformed_and_non_polygon_geometries(spark):
    features_df = load_features(
        spark,
        feature(
            "parts", [[], [[]], [[[1, 2, 99]], make_square_ring(0, 0)]], "MultiPolygon"
        ),
        feature("too flat", make_square_ring(0, 0)),
        feature("too deep", [[make_square_ring(0, 0)]]),
        feature("short position in a hole", [make_square_ring(0, 0), [[1]]]),
        feature("text position", [[["1", "NaN"]]]),
        feature("other case", [make_square_ring(0, 0)], "polygon"),
        feature("lines", [make_square_ring(0, 0)], "MultiLineString"),
    )
    assert collect_sorted_tuples(outlines.exterior_vertices(features_df)) == [
        (1, 1, 2, 1, 1.0, 2.0)
    ]


def test_label_point_uses_first_ring_with_most_vertices(spark):
    polygons = [
        [[[0, 0], [90, 0], [0, 80]]],
        [make_square_ring(0, 0, 2)],
        [make_square_ring(5, 5)],
    ]
    features_df = load_features(
        spark, feature("Isles", polygons, "MultiPolygon"), feature("Isles", [[]])
    )
    labels_df = outlines.label_points(features_df, builders.states(spark, Isles=1))
    assert collect_sorted_tuples(labels_df) == [(1, 1, "ISLES", 2, 5, 0.8, 0.8)]


def test_neighbours_require_a_shared_edge(spark, either_size):
    features_df = load_features(
        spark,
        feature("A", [make_square_ring(0, 0)]),
        feature("A", [make_square_ring(0, 0)[::-1]]),
        feature("Unclosed", [make_square_ring(1, 0)[:-1]]),
        feature("Overlap", [[[1, -0.0], [1, 1], [1, 1], [1.5, 0.5]]]),
        feature("Corner", [make_square_ring(-1, -1)]),
        feature("Unknown", [make_square_ring(0, 1)]),
    )
    states_df = builders.states(spark, A=1, Unclosed=1, Overlap=1, Corner=1)
    adjacent_regions = ["A", "Overlap", "Unclosed"]
    assert collect_sorted_tuples(
        neighbours.region_neighbours(features_df, states_df)
    ) == [(1, a, b, 1) for a in adjacent_regions for b in adjacent_regions if a != b]


def test_geojson_writer_preserves_geometry_and_properties(spark, tmp_path):
    named = feature("Bremen", [make_square_ring(0.25, 0)])
    named["properties"] |= {"state": "stale", "tags": [1, 'a "b"']}
    unnamed = {"type": "Feature", "properties": None, "geometry": None}
    supply_df = regional_supply(
        builders.observations(spark, [{"value": 5.0}]),
        builders.states(spark, Bremen=1000),
    )
    map_df = datasets.metric_map(load_features(spark, named, unnamed), supply_df)
    datasets.geojson_writer(map_df)(str(tmp_path / "map"))
    part_files = tmp_path.glob("map/metric=beds_per_100k/part-*")
    actual = [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    named["properties"] |= {"metric": 500.0, "state": "Bremen", "publisher_id": 1}
    unnamed["properties"] = {"metric": None, "state": None, "publisher_id": 1}
    assert actual in ([named, unnamed], [unnamed, named])


def test_fill_map_gaps(spark, data_dir):
    statements = sql_statements()
    borders = run_sql(statements["region_neighbours"], data_dir).to_pylist()
    known_rates = {
        (row["publisher_id"], row["region"]): row["beds_per_100k"]
        for row in run_sql(statements["capacity_by_state"], data_dir).to_pylist()
        if row["beds_per_100k"] is not None
    }
    edges = [tuple(border.values())[:3] for border in borders]
    imputed_rows = queries.fill_map_gaps(spark, data_dir).collect()
    expected = brute_force.solve_harmonic_values(edges, known_rates)
    assert {row[:2]: row.estimate for row in imputed_rows} == approx_values(expected)
    assert all(
        row.neighbours == sum(edge[:2] == row[:2] for edge in edges)
        for row in imputed_rows
    )


def extract_rings(geometry_type, coordinates) -> list[list[tuple]]:
    polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
        geometry_type, []
    )
    return [
        [tuple(point[:2]) for point in ring]
        for rings in polygons
        for ring in rings
        if ring
    ]


def test_simplification_respects_tolerance_and_shared_borders(
    spark, data_dir, delivered_features
):
    rows = queries.simplify_boundaries(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(delivered_features)
    retained_flags = defaultdict(set)
    for row in rows:
        *_, geometry_type, original = delivered_features[row[:2]]
        simplified = json.loads(row.coordinates or "null")
        assert row.positions_after == brute_force.position_count(simplified)
        assert extract_rings(geometry_type, original) or simplified == original
        for before, after in zip(
            extract_rings(geometry_type, original),
            extract_rings(geometry_type, simplified),
            strict=True,
        ):
            assert after[0] == after[-1] and set(after) <= set(before)
            assert len(set(after)) >= min(3, len(set(before)))
            for point in before:
                assert brute_force.distance_to_ring(point, after) <= 0.05 + 1e-12
                retained_flags[row.publisher_id, point].add(point in after)
    assert all(len(flags) == 1 for flags in retained_flags.values())
    assert sum(r.positions_after for r in rows) < sum(r.positions_before for r in rows)


def test_simplified_enclave_matches_enclosing_hole(spark):
    border = [[2, 2], [3, 2.01], [4, 2], [4.5, 3], [4, 4], [3, 4.01], [2, 4], [2.01, 3]]
    enclave_ring = (border[3:] + border[:3])[::-1]
    land = feature("Land", [make_square_ring(0, 0, 9), border])
    features_df = load_features(spark, land, feature("City", [enclave_ring]))
    coords_by_name = dict(
        collect_sorted_tuples(
            simplify_boundaries(features_df, tolerance=0.1), "name", "coordinates"
        )
    )
    hole = json.loads(coords_by_name["Land"])[1]
    city = json.loads(coords_by_name["City"])[0]
    assert (
        sorted(hole[1:])
        == sorted(city[1:])
        == [[2, 2], [2, 4], [4, 2], [4, 4], [4.5, 3]]
    )


def test_publish_collections_only_adds_metric_and_state_properties(spark, tmp_path):
    named = feature("Bremen", [make_square_ring(0.25, 0)]) | {"id": 7}
    unnamed = {"type": "Feature", "properties": None, "geometry": None}
    document = {
        "type": "FeatureCollection",
        "bbox": [0, 0, 2, 1],
        "features": [named, unnamed],
    }
    states_df = builders.states(spark, Bremen=1000)
    for beds in (1.0, 5.0):
        supply_df = regional_supply(
            builders.observations(spark, [{"value": beds}]), states_df
        )
        files_df = boundary_files(spark, json.dumps(document), "{")
        collections.publish_collections(files_df, supply_df, str(tmp_path))
    named["properties"] |= {"metric": 500.0, "state": "Bremen"}
    unnamed["properties"] = {"metric": None, "state": None}
    output_file = (
        tmp_path / "collections/metric=beds_per_100k/file_id=1/collection.geojson"
    )
    assert json.loads(output_file.read_text("utf-8")) == document
    assert collect_sorted_tuples(
        collections.read_collections(spark, str(tmp_path))
    ) == [
        (1, "beds_per_100k", 1, "Bremen", "Polygon", 5, "Bremen", 500.0, 3),
        (1, "beds_per_100k", 2, None, None, 0, None, None, 2),
        (1, "icu_beds_per_100k", 1, "Bremen", "Polygon", 5, "Bremen", None, 3),
        (1, "icu_beds_per_100k", 2, None, None, 0, None, None, 2),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/unreadable_files"), "file_id"
    ) == [(2,)]


def test_map_collections(spark, data_dir):
    expected = run_sql(sql_statements()["metric_map"], data_dir).drop_columns(
        "publisher_id"
    )
    assert_tables_equal(
        queries.map_collections(spark, data_dir).select(*expected.column_names),
        expected,
    )


def test_simplification_keeps_holes_inside_the_shell(spark):
    def make_polygon(x_offset, *holes):
        shell = [[0, 0], [5, -0.9], [10, 0], [10, 10], [5, 10.5], [0, 10], [0, 0]]
        return [[[x_offset + x, y] for x, y in ring] for ring in (shell, *holes)]

    def make_triangle(x, y, side):
        return [[x, y], [x + side, y], [x, y + side], [x, y]]

    intersected_hole = make_triangle(4.8, -0.2, 0.4)
    excluded_hole = make_triangle(4.9, -0.5, 0.2)
    south = [[[0, 0], [0, -9], [10, -9], [10, 0], [5, -0.9], [0, 0]]]
    polygons = {
        "cut": make_polygon(0, intersected_hole),
        "south": south,
        "stranded": make_polygon(20, excluded_hole),
        "plain": make_polygon(40),
    }
    polygons["only a hole"] = [[], make_triangle(60, 0, 1)]
    features_df = load_features(
        spark, *(feature(name, rings) for name, rings in polygons.items())
    )
    simplified = collect_sorted_tuples(
        simplify_boundaries(features_df, tolerance=1), "name", "coordinates"
    )
    for name, dropped_indices in (("cut", [4]), ("stranded", [4]), ("plain", [4, 1])):
        for vertex_index in dropped_indices:
            del polygons[name][0][vertex_index]
    assert {
        name: json.loads(coordinates) for name, coordinates in simplified
    } == polygons
