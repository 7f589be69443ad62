"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import html
import re
from collections import defaultdict
from datetime import datetime, timedelta
from io import BytesIO
from string import ascii_uppercase
from zipfile import BadZipFile, ZipFile

import numpy as np

COLUMN_LETTERS = [first + last for first in ("", "A") for last in ascii_uppercase]

_CELL_PATTERN = re.compile(r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', re.DOTALL)


def solve_harmonic_values(edges, known_values: dict) -> dict:
    """Solve a dense linear system per graph. Nodes with no path to a known value map to None."""
    estimates = {}
    for graph in {edge[0] for edge in edges}:
        out_edges = [
            (src, dst)
            for g, src, dst in edges
            if g == graph and (g, src) not in known_values
        ]
        index = {node: i for i, node in enumerate({src for src, _ in out_edges})}
        laplacian = np.zeros((len(index), len(index)))
        rhs = np.zeros((len(index), 2))
        for src, dst in out_edges:
            laplacian[index[src], index[src]] += 1
            if dst in index:
                laplacian[index[src], index[dst]] -= 1
            else:
                rhs[index[src]] += known_values[graph, dst], 1
        reachable = np.linalg.lstsq(laplacian, rhs[:, 1])[0] > 0.5
        solution = iter(
            np.linalg.solve(laplacian[reachable][:, reachable], rhs[reachable, 0])
        )
        estimates |= {
            (graph, n): next(solution) if reachable[i] else None
            for n, i in index.items()
        }
    return estimates


def rake_to_margins(
    initial_cells: dict, row_targets: dict, column_targets: dict, sweeps: int
) -> dict:
    cells = dict(initial_cells)
    for axis, targets in [(0, row_targets), (1, column_targets)] * sweeps:
        sums = defaultdict(float)
        for cell, value in cells.items():
            sums[cell[axis]] += value
        cells = {
            c: value * targets[c[axis]] / sums[c[axis]] for c, value in cells.items()
        }
    return cells


def position_count(coordinates) -> int:
    if not isinstance(coordinates, list) or not coordinates:
        return 0
    if all(type(item) in (int, float) for item in coordinates):
        return 1
    return sum(map(position_count, coordinates))


def distance_to_ring(point, ring) -> float:
    starts = np.array(ring[:-1])
    segments = np.diff(ring, axis=0)
    projections = ((point - starts) * segments).sum(1) / np.maximum(
        (segments**2).sum(1), 1e-300
    )
    return np.hypot(
        *(starts + projections.clip(0, 1)[:, None] * segments - point).T
    ).min()


def parse_workbook_cells(content: bytes):
    """Parse a test-data workbook with regular expressions.

    Yields (sheet index, row, column, sheet name, text, number) for each non-empty cell.
    """
    try:
        with ZipFile(BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
    except BadZipFile:
        return
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheets = re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts.get("xl/workbook.xml", "")
    )
    for sheet_index, (name, rel_id) in enumerate(sheets, start=1):
        target = re.search(
            f'Id="{rel_id}".*?(worksheets/.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )
        for letters, row, attributes, body in _CELL_PATTERN.findall(
            parts[f"xl/{target[1]}"]
        ):
            text, number = _parse_cell_value(attributes, body, shared_strings)
            if text:
                yield sheet_index, int(row), COLUMN_LETTERS.index(
                    letters
                ) + 1, html.unescape(name), text, number


def _parse_cell_value(attributes: str, body: str, shared_strings: list[str]):
    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<f>.*?</f>|<.*?>", "", xml, flags=re.DOTALL))

    text = extract_text(body)
    if 't="s"' in attributes:
        return extract_text(shared_strings[int(text)]), None
    if 't="b"' in attributes:
        return str(text == "1"), float(text)
    if "t=" in attributes or not text:
        return text, None
    # In the test workbooks, cell styles 1 and 2 are the date formats.
    if re.search('s="[12]"', attributes):
        return str(datetime(1899, 12, 30) + timedelta(float(text))), None
    return text, float(text)
