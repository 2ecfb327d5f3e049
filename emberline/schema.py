"""Shared definitions of features, severity classes, splits and table schemas."""

# Model inputs in their standard order: temperature (degrees Celsius), precipitation (mm) and wind speed (km/h)
# for each look-back window. The 30-day wind column is called wspd_mean_20 in the source data.
FEATURES = (
    "temp_mean_0",
    "prcp_sum_0",
    "wspd_mean_0",
    "temp_mean_10",
    "prcp_sum_10",
    "wspd_mean_10",
    "temp_mean_30",
    "prcp_sum_30",
    "wspd_mean_20",
    "temp_mean_60",
    "prcp_sum_60",
    "wspd_mean_60",
    "temp_mean_180",
    "prcp_sum_180",
    "wspd_mean_180",
)
WINDOWS = (0, 10, 30, 60, 180)
FAMILIES = ("temp", "prcp", "wspd")

# Daily station measures, one per family. Window aggregations sum precipitation and average the rest.
MEASURES = ("temp_mean", "prcp_sum", "wspd_mean")
SUMMED_MEASURES = ("prcp_sum",)

WINDOW_BY_FEATURE = {
    feature: WINDOWS[index // len(MEASURES)] for index, feature in enumerate(FEATURES)
}
MEASURE_BY_FEATURE = {
    feature: MEASURES[index % len(MEASURES)] for index, feature in enumerate(FEATURES)
}
FAMILY_BY_FEATURE = {
    feature: FAMILIES[index % len(FAMILIES)] for index, feature in enumerate(FEATURES)
}

# Severity classes from lowest to highest; F and G count as severe.
CLASS_NAMES = ("A", "B", "C", "D", "E", "F", "G")
FIRST_SEVERE_CLASS = CLASS_NAMES.index("F")

# Default user-facing class descriptions. A severity_classes table can override them.
CLASS_DESCRIPTIONS = (
    "Least dangerous weather: a fire should stay small and yield to the first crew.",
    "Mild weather for a fire: slow spread, held by a small team.",
    "Middling danger: expect brisk spread, and have more crews on call.",
    "Clear danger: plan a joint attack early.",
    "Great danger: a fire may outrun its crews, so prepare to evacuate.",
    "Grave danger to people and homes: call for help from other districts.",
    "Most dangerous weather: mobilize everything.",
)

# Percentage of rows in each split, and the seed for all random operations.
SPLIT_PERCENT = {"train": 70, "val": 10, "test": 20}
SPLITS = tuple(SPLIT_PERCENT)
SEED = 42

# Probabilities are clipped to this minimum to keep cross-entropy finite.
PROBABILITY_FLOOR = 1e-7

FIRE_ID = "objectid"
LABEL = "fire_severity_index"
SCORE = "severity_score"
SPLIT = "split"

FEATURE_SCHEMA = ", ".join(f"{feature} double" for feature in FEATURES)
PREPARED_SCHEMA = f"{FEATURE_SCHEMA}, {LABEL} int, {FIRE_ID} bigint"

TABLE_SCHEMAS = {
    "fires": f"{FIRE_ID} bigint, fire_day date, lat double, lon double, region string",
    "fire_weather": f"{FIRE_ID} bigint, {FEATURE_SCHEMA}",
    "fire_splits": f"{FIRE_ID} bigint, {FEATURE_SCHEMA}, {LABEL} int, {SPLIT} string",
    "weather_lines": "file_id bigint, line_no bigint, line string",
    "upload_lines": "upload_id bigint, line_no bigint, line string",
    "score_requests": (
        "request_id bigint, site_id bigint, region string, forecast_day date, "
        f"requested_at timestamp, received_at timestamp, {FEATURE_SCHEMA}"
    ),
    "stations": "station_id bigint, station_name string, lat double, lon double",
    "station_reports": (
        "report_id bigint, station_id bigint, report_day date, "
        "temp_mean double, prcp_sum double, wspd_mean double, received_at timestamp"
    ),
    "model_scaler": "feature string, feature_no int, mean double, scale double",
    "model_layers": (
        "layer_name string, layer_no int, inputs int, units int, kernel array<float>, bias array<float>, "
        "gamma array<float>, beta array<float>, moving_mean array<float>, moving_var array<float>"
    ),
    "severity_classes": "class_name string, class_index int, class_description string",
}


def family_features(prefix: str) -> tuple[str, ...]:
    """Return the features whose names start with `prefix`, in standard order."""
    features = tuple(feature for feature in FEATURES if feature.startswith(prefix))
    if not features:
        raise ValueError(
            f"no feature starts with {prefix!r}; the families are {', '.join(FAMILIES)}"
        )
    return features
