"""Column names, bounds and defaults shared by the operators."""

from __future__ import annotations

# The eleven lab measurements used as model features, in schema order.
FEATURES: tuple[str, ...] = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

LABEL = "quality"

# Features plus the label: the columns profiled, fingerprinted and drift-tested.
CHECKED_COLUMNS: tuple[str, ...] = FEATURES + (LABEL,)

# Source file that holds the reference measurement set.
REFERENCE_FILE = "reference/quality_reference_v3.csv"

# Inclusive bounds a scoring record's features must respect, in this order.
FEATURE_BOUNDS: dict[str, tuple[float, float]] = {
    "fixed_acidity": (0.0, 20.0),
    "volatile_acidity": (0.0, 2.0),
    "citric_acid": (0.0, 2.0),
    "residual_sugar": (0.0, 20.0),
    "chlorides": (0.0, 1.0),
    "free_sulfur_dioxide": (0.0, 100.0),
    "total_sulfur_dioxide": (0.0, 400.0),
    "density": (0.98, 1.01),
    "ph": (2.5, 4.5),
    "sulphates": (0.0, 2.5),
    "alcohol": (8.0, 15.0),
}

# JSON field name of each feature in scoring request bodies.
REQUEST_FIELDS: dict[str, str] = {name: name for name in FEATURES} | {"ph": "pH"}

# Metrics shown for every run in run listings.
HEADLINE_METRICS: tuple[str, ...] = ("r2_score", "rmse", "mae", "mse")

# Error metrics, where a smaller value is better.
LOWER_IS_BETTER: tuple[str, ...] = ("rmse", "mse", "mae")

DEFAULT_SEED = 123
