"""Domain constants of the air-quality standard used throughout the library.

Everything here is data: pollutant spellings, the column names they map to,
averaging periods, concentration bands and the five health categories.
Operators take these as defaults and accept other standards as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven pollutant channels, spelled exactly as the source pages spell them,
# and the plain column names they get once pivoted to wide form.
POLLUTANTS: tuple[str, ...] = ("PM10", "PM2.5", "CO", "OZONO", "NO", "NO2", "SO2")
WIDE_COLUMNS: dict[str, str] = {
    "PM10": "pm10",
    "PM2.5": "pm25",
    "CO": "co",
    "OZONO": "o3",
    "NO": "no",
    "NO2": "no2",
    "SO2": "so2",
}
POLLUTANT_COLUMNS: tuple[str, ...] = tuple(WIDE_COLUMNS[p] for p in POLLUTANTS)
Z_COLUMNS: tuple[str, ...] = tuple(f"{c}_z" for c in POLLUTANT_COLUMNS)
ENCODING_COLUMNS: tuple[str, ...] = ("hour_sin", "hour_cos", "month_sin", "month_cos")

# Model features in their fixed order: seven z-scores, then the four encodings.
FEATURES: tuple[str, ...] = Z_COLUMNS + ENCODING_COLUMNS


@dataclass(frozen=True)
class Period:
    """A trailing averaging period: the wide column, the output column and its length."""

    source: str
    column: str
    length: int


# Averaging periods per pollutant: 24 rows (or hours) for particles, 8 for CO and
# ozone, 1 for SO2 and NO2. NO has no sub-index.
PERIODS: tuple[Period, ...] = (
    Period("pm10", "pm10_24", 24),
    Period("pm25", "pm25_24", 24),
    Period("co", "co_8", 8),
    Period("o3", "o3_8", 8),
    Period("so2", "so2_1", 1),
    Period("no2", "no2_1", 1),
)

# Index ranges of the six bands, in order.
INDEX_RANGES: tuple[tuple[int, int], ...] = (
    (0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500),
)

# Inclusive concentration bands per period column, one pair per index range above.
CONCENTRATION_BANDS: dict[str, tuple[tuple[float, float], ...]] = {
    "pm10_24": ((0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)),
    "pm25_24": ((0, 12), (13, 37), (38, 55), (56, 150), (151, 250), (251, 500)),
    "co_8": ((0, 5094), (5095, 10819), (10820, 14254), (14255, 17688), (17689, 34862), (34863, 57703)),
    "so2_1": ((0, 93), (94, 197), (198, 486), (487, 797), (798, 1583), (1584, 2629)),
    "no2_1": ((0, 100), (101, 189), (190, 677), (678, 1221), (1222, 2349), (2350, 3853)),
    "o3_8": ((0, 106), (107, 138), (139, 167), (168, 207), (208, 393), (394, 1185)),
}

# Grams per mole of the gases, and litres per mole of air at 25 degrees and one atmosphere:
# they turn parts per billion into micrograms per cubic metre.
MOLAR_MASSES: dict[str, float] = {"CO": 28.01, "OZONO": 48.00, "NO": 30.01, "NO2": 46.01, "SO2": 64.07}
MOLAR_VOLUME = 24.45

# Sub-index column for each period column.
SUB_INDEX_COLUMNS: dict[str, str] = {
    "pm10_24": "si_pm10",
    "pm25_24": "si_pm25",
    "co_8": "si_co",
    "o3_8": "si_o3",
    "so2_1": "si_so2",
    "no2_1": "si_no2",
}

# Category upper bounds (inclusive): 0 up to 50, 1 up to 100, 2 up to 150,
# 3 up to 200, 4 above.
CATEGORY_LIMITS: tuple[float, ...] = (50.0, 100.0, 150.0, 200.0)

# Health categories: code, name and map colour.
CATEGORIES: tuple[tuple[int, str, str], ...] = (
    (0, "Buena", "#2ecc71"),
    (1, "Aceptable", "#f1c40f"),
    (2, "Dañina - Grupos Sensibles", "#e67e22"),
    (3, "Dañina", "#e74c3c"),
    (4, "Muy dañina", "#8e44ad"),
)
NUM_CLASSES = len(CATEGORIES)


def bands_for(period_column: str) -> tuple[tuple[float, float, float, float], ...]:
    """(c_lo, c_hi, i_lo, i_hi) tuples of one period column's bands."""
    return tuple(
        (float(c_lo), float(c_hi), float(i_lo), float(i_hi))
        for (c_lo, c_hi), (i_lo, i_hi) in zip(CONCENTRATION_BANDS[period_column], INDEX_RANGES)
    )
