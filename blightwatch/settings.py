"""Fixed settings of the blight job: the city box, the grid step, sampling and model defaults."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Box:
    """An inclusive latitude / longitude box in degrees."""

    lat_min: float
    lat_max: float
    lng_min: float
    lng_max: float


# The city box used on every feed, inclusive on all sides.
CITY_BOX = Box(lat_min=42.257, lat_max=42.453, lng_min=-83.308, lng_max=-82.896)

# Side of one grid cell in degrees; a cell centre stands in for one building.
GRID_STEP = Decimal("0.0001")

# Seed of every sample, split and model.
SEED = 0

# Map layers: sample fraction, point cap, marker colour.
VIOLATION_MAP = {"fraction": 0.008, "cap": 2000, "group": "blue"}
DEMOLITION_MAP = {"fraction": 1.0, "cap": 1000, "group": "black"}
CALL_MAP = {"fraction": 0.05, "cap": 1000, "group": "white"}
CRIME_MAP = {"fraction": 0.02, "cap": 1000, "group": "red"}

# Street-number judgment summary: groups need more than five amounts, top 200 are charted.
JUDGMENT_MIN_COUNT = 6
JUDGMENT_TOP_K = 200

# The twelve model features, in vector order.
FEATURE_COLUMNS = (
    "building_lat",
    "building_lng",
    "blights_count",
    "blights_sum_FineAmt",
    "blights_avg_FineAmt",
    "blights_min_FineAmt",
    "blights_max_FineAmt",
    "calls_count",
    "calls_avg_rating",
    "calls_min_rating",
    "calls_max_rating",
    "crimes_count",
)

# Model training: holdout share, cross-validation folds, iteration and tree settings.
TRAIN_FRACTION = 0.8
CV_FOLDS = 5
LOGISTIC_MAX_ITER = 10
FOREST_TREES = 10
FOREST_DEPTH = 5
