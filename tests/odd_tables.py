"""Build an edge-case copy of the small sample tables. All added rows and corrupted text are synthetic.

The data is skewed: a single id, station, location or request accounts for about a third of each table. It also
covers constant or null features, missing classes, overflowing ratios and every malformed-line case with defined behavior.
"""

from __future__ import annotations

import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from emberline.schema import FEATURES

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(FEATURES)
VALID_FIELDS = [
    "20.5",
    "0",
    "12",
    "19",
    "5.5",
    "11",
    "18",
    "40",
    "11",
    "17",
    "90",
    "12",
    "12",
    "300",
    "12",
]


def make_csv_line(**overrides: str) -> str:
    """Return a CSV line of the 15 valid feature values with the given overrides applied."""
    return ",".join(
        overrides.get(feature, field) for feature, field in zip(FEATURES, VALID_FIELDS)
    )


EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "\t",
        "NA",
        "NaN",
        "Inf",
        "-Infinity",
        "1d",
        "2f",
        "0x1p3",
        "1e",
        "e5",
        ".",
        "+",
        "1e400",
        "1 2",
        "٣",
    ),
    *(
        "1e-400",
        "5.",
        ".5",
        "+1.5E+1",
        " 7 ",
        "\t8\t",
        '"9.5"',
        '" 3 "',
        '""',
        '"1,5"',
        '"a ""b"" c"',
        "#1",
        "-0.0",
    ),
]
EDGE_CASE_IDS = [
    "",
    "12.0",
    "+77",
    " 78 ",
    '"79"',
    "9223372036854775807",
    "9223372036854775808",
    "-5",
    "1e3",
    "007",
]


def _make_line_rows(id_column: str, file_id: int, lines: list[str]) -> list[dict]:
    return [
        {id_column: file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _add_fire_weather_edge_cases(rows: list[dict]) -> list[dict]:
    template = rows[0]
    edge_cases = [
        template | {"objectid": 1, "prcp_sum_180": -1e-6},
        template | {"objectid": 2, "wspd_mean_0": 1e25, "wspd_mean_180": 0.0},
        template | {"objectid": 3} | dict.fromkeys(FEATURES),
        template | {"objectid": 3} | dict.fromkeys(FEATURES, NAN),
        template | {"objectid": 3} | dict.fromkeys(FEATURES, -INF),
        template | {"objectid": 4, "prcp_sum_0": 0.0},
        template | {"objectid": 4, "prcp_sum_0": -0.0},
    ]
    return [
        row | {"temp_mean_10": 0.1, "prcp_sum_30": None}
        for row in rows + edge_cases + [rows[5]] * 400
    ]


def _add_fire_splits_edge_cases(rows: list[dict]) -> list[dict]:
    filtered_rows = [row for row in rows if row["fire_severity_index"] != 3]
    hot_key_row = next(row for row in filtered_rows if row["split"] == "train")
    return [
        row | {"wspd_mean_10": 0.1, "temp_mean_30": row["temp_mean_10"]}
        for row in filtered_rows + [hot_key_row] * 450
    ]


def _add_fires_edge_cases(rows: list[dict]) -> list[dict]:
    coords = [
        (90.0, 0.0),
        (-90.0, 17.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (NAN, 3.0),
        (10.0, INF),
        (-45.0, 60.0),
        (90.5, 0.0),
    ]
    edge_coord_rows = [
        row | {"lat": lat, "lon": lon} for row, (lat, lon) in zip(rows, coords)
    ]
    skewed_rows = [
        row | {"lat": 40.0, "lon": -100.0, "fire_day": date(2024, 7, 4)}
        for row in rows[len(coords) : 270]
    ]
    pre_epoch_rows = [row | {"fire_day": date(1969, 12, 31)} for row in rows[270:275]]
    return edge_coord_rows + skewed_rows + pre_epoch_rows + rows[275:]


def _stations(rows: list[dict]) -> list[dict]:
    coords = [
        (89.9, 120.0),
        (0.0, 179.9),
        (0.5, -179.95),
        (NAN, 0.0),
        (None, 5.0),
        *[(40.5, -100.0)] * 9,
    ]
    return rows + [
        {"station_id": 100 - i, "lat": lat, "lon": lon}
        for i, (lat, lon) in enumerate(coords)
    ]


def _add_station_reports_edge_cases(rows: list[dict]) -> list[dict]:
    template = {"station_id": 95, "temp_mean": 3.0, "prcp_sum": INF, "wspd_mean": NAN}
    early = datetime(2024, 9, 30, 23, 59, 59, tzinfo=UTC)
    late = datetime(2024, 10, 1, tzinfo=UTC)
    edge_cases = [
        template
        | {"report_id": 1, "report_day": date(1969, 12, 30), "received_at": late},
        template
        | {
            "report_id": 2,
            "report_day": date(2024, 1, 6),
            "received_at": late,
            "prcp_sum": 2.5,
        },
        template
        | {
            "report_id": 3,
            "report_day": date(2024, 7, 4),
            "received_at": early,
            "temp_mean": None,
        },
        template
        | {
            "report_id": 4,
            "report_day": date(2024, 7, 5),
            "received_at": late,
            "temp_mean": 50.0,
        },
        template
        | {
            "report_id": 5,
            "report_day": date(2024, 7, 5),
            "received_at": early,
            "wspd_mean": 1e20,
        },
    ]
    return rows + edge_cases + [rows[7]] * 2500


def _add_score_requests_edge_cases(rows: list[dict]) -> list[dict]:
    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    edge_cases = [
        rows[0]
        | {
            "request_id": 1,
            "requested_at": midnight,
            "received_at": midnight.replace(hour=1),
            "temp_mean_0": INF,
        },
        rows[0]
        | {
            "request_id": 2,
            "requested_at": midnight,
            "received_at": midnight.replace(hour=1, microsecond=1),
        },
        rows[1]
        | {"request_id": 3, "site_id": None, "region": None}
        | dict.fromkeys(FEATURES),
        rows[2] | {"request_id": 4, "forecast_day": None, "temp_mean_0": 1e20},
    ]
    return rows + edge_cases + [rows[3]] * 125


def _add_weather_lines_edge_cases(rows: list[dict]) -> list[dict]:
    lines = [
        f"{make_csv_line(temp_mean_0=field)},{i}"
        for i, field in enumerate(EDGE_CASE_FIELDS)
    ]
    lines += [f"{make_csv_line()},{field}" for field in EDGE_CASE_IDS]
    lines += [
        "",
        " \t ",
        ",",
        "#note",
        HEADER + ",OBJECTID",
        make_csv_line(),
        f'{make_csv_line()},5,"{"x, " * 6000}"',
        "," * 30_000,
    ]
    lines += [f"{make_csv_line(prcp_sum_0=str(i))},1" for i in range(120)]
    blank_header_rows = _make_line_rows("file_id", 1, [" ", f"{make_csv_line()},1"])
    return (
        rows
        + _make_line_rows("file_id", 9_000_000_000, ["not a header", *lines])
        + blank_header_rows
    )


def _add_upload_lines_edge_cases(rows: list[dict]) -> list[dict]:
    files = [
        [HEADER],
        ["", make_csv_line()],
        ['""', "1"],
        [
            HEADER,
            *(make_csv_line(wspd_mean_180=field) for field in EDGE_CASE_FIELDS),
            "",
            "1,2",
            make_csv_line() + ',extra,"a,b"',
        ],
        [
            f'"a ""b"", c",{HEADER},temp_mean_0,,big',
            *(f'"é, ""{n}""",{make_csv_line()},junk,,{10**n}' for n in range(60)),
        ],
        [HEADER.replace("temp_mean_0", "temp_mean_0\t"), make_csv_line()],
    ]
    return rows + [
        row
        for upload_id, lines in enumerate(files)
        for row in _make_line_rows("upload_id", upload_id, lines)
    ]


def _add_lineitem_edge_cases(rows: list[dict]) -> list[dict]:
    edge_cases = [
        rows[0] | {"l_extendedprice": 1.7e308, "l_discount": 0.0, "l_tax": 0.5},
        rows[0] | {"l_tax": NAN, "l_discount": None},
    ]
    return rows + edge_cases + [rows[1]] * 3000


_TABLE_TRANSFORMS = {
    "fire_weather": _add_fire_weather_edge_cases,
    "fire_splits": _add_fire_splits_edge_cases,
    "fires": _add_fires_edge_cases,
    "stations": _stations,
    "station_reports": _add_station_reports_edge_cases,
    "score_requests": _add_score_requests_edge_cases,
    "weather_lines": _add_weather_lines_edge_cases,
    "upload_lines": _add_upload_lines_edge_cases,
    "lineitem": _add_lineitem_edge_cases,
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write each edge-case table as three Parquet part files with reordered rows and return the output directory."""
    for name in ("model_scaler", "model_layers", "severity_classes"):
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    for name, transform in _TABLE_TRANSFORMS.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        transformed_rows = transform(source_table.to_pylist())[::-1]
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(transformed_rows[part::3], source_table.schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)
