"""Map AQI values to the five air-quality categories and their display labels and symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.parsing import whole_part

BEST, WORST = 1, 5

# Display name and symbol of categories 1 to 5.
LABELS = ("Good", "Fair", "Moderate", "Poor", "Very Poor")
SYMBOLS = ("🟢", "🟡", "🟠", "🔴", "🟣")


def category(index: Column | str) -> Column:
    """Round half to even and clamp to the category range. Returns null for null and NaN."""
    rounded = F.rint(index)
    clamped = F.greatest(F.lit(BEST), F.least(F.lit(WORST), rounded))
    return F.when(rounded.isNotNull() & ~F.isnan(rounded), clamped.cast("int"))


def label(index: Column | str) -> Column:
    return _lookup_by_category(LABELS, index)


def category_symbol(index: Column | str) -> Column:
    return _lookup_by_category(SYMBOLS, index)


def display_columns(index: Column | str) -> dict[str, Column]:
    """Return the dashboard's category, label and emoji columns for an AQI value."""
    return {
        "category": category(index),
        "label": label(index),
        "emoji": category_symbol(index),
    }


def aqi_summary_columns() -> dict[str, Column]:
    """Return display columns for `aqi` and `predicted_aqi`. The rounded forecast is not clamped, but its label is."""
    return {
        "label": label("aqi"),
        "emoji": category_symbol("aqi"),
        "forecast_aqi": whole_part(F.rint("predicted_aqi")),
        "forecast_label": label("predicted_aqi"),
        "forecast_emoji": category_symbol("predicted_aqi"),
    }


def _lookup_by_category(values: tuple[str, ...], index: Column | str) -> Column:
    # In ANSI mode, plain `element_at` on a literal array is inferred as non-nullable, even for a null category.
    return F.try_element_at(F.lit(list(values)), category(index))
