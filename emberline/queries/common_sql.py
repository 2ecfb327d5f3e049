"""Shared DuckDB SQL fragments. Tables are referenced by their original names.

The queries favour readability over performance, and share no logic with the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Iterable

from emberline.schema import FEATURES, WINDOW_BY_FEATURE

ALL_FEATURES = ", ".join(FEATURES)
CLASSES = "(SELECT range::INT AS class_index, chr(65 + range::INT) AS class_name FROM range(7))"
FEATURE_LIST = "(VALUES {}) AS features (feature, feature_no, window_days)".format(
    ", ".join(
        f"('{feature}', {index}, {WINDOW_BY_FEATURE[feature]})"
        for index, feature in enumerate(FEATURES)
    )
)


def each(template: str, names: Iterable[str] = FEATURES, separator: str = ", ") -> str:
    """Format the template with each {name} and its one-based position {place}, and join the results."""
    return separator.join(
        template.format(name=name, place=pos) for pos, name in enumerate(names, start=1)
    )


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def letter(index: str) -> str:
    return f"chr(65 + ({index})::INT)"


def unpivot_features(table: str, id_columns: str = "") -> str:
    """Unpivot `table` to one row per feature value, with missing and non-finite values as null."""
    cleaned = f"(SELECT * REPLACE ({each(finite_or_null('{name}') + ' AS {name}')}) FROM {table})"
    unpivoted = (
        f"{cleaned} UNPIVOT INCLUDE NULLS (value FOR feature IN ({ALL_FEATURES}))"
    )
    return f"(SELECT {id_columns} feature, value FROM {unpivoted})"


def fields(line: str) -> str:
    raw = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    unquoted = """CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return f"list_transform({raw}, lambda f: {unquoted})"


def is_blank(text: str) -> str:
    return rf"regexp_full_match({text}, '[ \t]*')"


def number(field: str) -> str:
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    return finite_or_null(
        f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field} AS DOUBLE) END"
    )


def parse_bigint(field: str) -> str:
    return rf"(CASE WHEN regexp_full_match({field}, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST({field} AS BIGINT) END)"


def data_lines(table: str) -> str:
    return f"(SELECT *, {fields('line')} AS fields FROM {table} WHERE line_no > 1 AND NOT {is_blank('line')})"


PARSED_DELIVERIES = f"""(
    SELECT *, {each(number("fields[{place}]") + " AS {name}")}, {parse_bigint("fields[16]")} AS objectid
    FROM {data_lines("weather_lines")}
)"""

UPLOAD_HEADERS = f"""(
    SELECT *, len(missing_columns) = 0 AS accepted FROM (
        SELECT *, list_filter([{each("'{name}'")}], lambda f: NOT list_contains(names, f)) AS missing_columns
        FROM (SELECT upload_id, line AS header, {fields("line")} AS names FROM upload_lines WHERE line_no = 1)
    )
)"""

PARSED_UPLOADS = f"""(
    SELECT upload_id, line_no, line, accepted, {each(number("fields[list_position(names, '{name}')]") + " AS {name}")}
    FROM {data_lines("upload_lines")} JOIN {UPLOAD_HEADERS} USING (upload_id)
)"""

REQUESTS = f"""(
    SELECT DISTINCT ON (request_id) * REPLACE ({each("coalesce(" + finite_or_null("{name}") + ", 0) AS {name}")})
    FROM score_requests
)"""


def impute_medians(
    table: str, columns: Iterable[str] = FEATURES, reference_table: str = "fire_weather"
) -> str:
    """Impute missing values in `table` with the lower medians of `reference_table`, and add `filled_count`."""
    median = f"(SELECT quantile_disc({{name}}, 0.5) FROM {reference_table} WHERE isfinite({{name}}))"
    return f"""(
        SELECT * REPLACE ({each(f"coalesce({finite_or_null('{name}')}, {median}, 0) AS {{name}}", columns)}),
               {each(f"({finite_or_null('{name}')} IS NULL)::INT", columns, " + ")} AS filled_count
        FROM {table}
    )"""


SCORE_INPUTS = (
    "temp_mean_0",
    "temp_mean_180",
    "prcp_sum_0",
    "prcp_sum_180",
    "wspd_mean_0",
    "wspd_mean_180",
)
SEVERITY_SCORE = finite_or_null(
    "(4e-1 * (temp_mean_0 - temp_mean_180) + 35e-2 * (1 - prcp_sum_0 / (prcp_sum_180 + 1e-6))"
    " + 25e-2 * (wspd_mean_0 / (wspd_mean_180 + 1e-6)))"
)


def boundaries(table: str, score: str, num_classes: int) -> str:
    """Select the minimum score, quantile cut points and maximum score of `table`, indexed by `boundary_no`."""
    return f"""(
        SELECT range::INT AS boundary_no, {score} AS boundary
        FROM range({num_classes + 1}) LEFT JOIN (
            SELECT {score}, row_number() OVER (ORDER BY {score}) AS place, count(*) OVER () AS n
            FROM {table} WHERE {score} IS NOT NULL
        ) ON place = greatest((range * n + {num_classes - 1}) // {num_classes}, 1)
    )"""


def score_to_class(score: str, num_classes: int = 7) -> str:
    """Compute the class index as the number of cut points below the score. Requires a `boundaries` table."""
    cut_point = "(SELECT boundary FROM boundaries WHERE boundary_no = {name})"
    return (
        "("
        + each(f"({score} > {cut_point})::INT", map(str, range(1, num_classes)), " + ")
        + ")"
    )


# Opens a WITH clause that defines the CTEs scored, boundaries and labelled.
WITH_LABELS = f"""
WITH scored AS MATERIALIZED (SELECT *, {SEVERITY_SCORE} AS severity_score FROM {impute_medians("fire_weather", SCORE_INPUTS)}),
boundaries AS MATERIALIZED {boundaries("scored", "severity_score", 7)},
labelled AS (SELECT *, {score_to_class("severity_score")} AS fire_severity_index FROM scored)"""


def with_predictions(table: str) -> str:
    """Score `table` with the saved model, adding `probabilities`, `predicted_index` and `confidence`."""
    standardized = each(
        "({name} - (SELECT mean FROM model_scaler WHERE feature = '{name}'))"
        " / (SELECT scale FROM model_scaler WHERE feature = '{name}')"
    )
    layers = each(
        """layer_{place} AS (
            SELECT row_key, list(CASE WHEN gamma IS NULL THEN a
                ELSE greatest(0, gamma * (a - moving_mean) / sqrt(moving_var + 1e-3) + beta) END
                ORDER BY unit) AS signal
            FROM (
                SELECT * EXCLUDE (signal, weights), bias + list_dot_product(signal, weights) AS a
                FROM layer_{name}, units WHERE layer_no = {place}
            ) GROUP BY row_key
        )""",
        "0123",
    )
    return f"""(
        WITH keyed AS MATERIALIZED (SELECT *, row_number() OVER () AS row_key FROM {table}),
        units AS MATERIALIZED (
            SELECT layer_no, unit, list_transform(range(inputs), lambda i: kernel[i * units + unit]::DOUBLE) AS weights,
                   {each("{name}[unit]::DOUBLE AS {name}", ("bias", "gamma", "beta", "moving_mean", "moving_var"))}
            FROM (SELECT *, unnest(range(1, units + 1)) AS unit FROM model_layers)
        ),
        layer_0 AS (
            SELECT row_key, [{standardized}] AS signal FROM keyed WHERE {each("isfinite({name})", FEATURES, " AND ")}
        ),
        {layers},
        powers AS (SELECT row_key, list_transform(signal, lambda a: exp(a - list_max(signal))) AS powers FROM layer_4),
        softmax AS (SELECT row_key, list_transform(powers, lambda p: p / list_sum(powers)) AS probabilities FROM powers)
        SELECT * EXCLUDE (row_key), (list_position(probabilities, list_max(probabilities)) - 1)::INT AS predicted_index,
               list_max(probabilities) AS confidence
        FROM keyed LEFT JOIN softmax USING (row_key)
    )"""


PROBABILITY_COLUMNS = each("probabilities[{place}] AS prob_{name}", "abcdefg")
JOIN_CLASS_DESCRIPTIONS = "LEFT JOIN severity_classes ON class_index = predicted_index"

LATEST_REPORTS = f"""(
    SELECT DISTINCT ON (station_id, report_day) station_id, report_day, report_id, received_at,
           {each(finite_or_null("{name}") + " AS {name}", ("temp_mean", "prcp_sum", "wspd_mean"))}
    FROM station_reports ORDER BY station_id, report_day, report_id DESC
)"""


def window_features(day: str, earlier_day: str) -> str:
    """Build each feature's trailing-window aggregate over the daily values joined to each `day`."""
    return ", ".join(
        f"{'sum' if feature.startswith('prcp') else 'avg'}(past.{feature.rsplit('_', 1)[0]})"
        f" FILTER ({day} - {earlier_day} <= {WINDOW_BY_FEATURE[feature]}) AS {feature}"
        for feature in FEATURES
    )
