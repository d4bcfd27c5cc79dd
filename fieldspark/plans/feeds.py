"""What the seven raw farm feeds declare: required columns, clean-up and types.

A feed's fields say how each column is cleaned and which type its cleaned text
must fit.  Staging reads its rows through :func:`typed_rows`, which fails the
job on the first value that does not fit; :func:`feed_check` counts such values
instead, and :func:`rejected_rows` sets their rows aside.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.functions.text import extract_finding, fix_spellings, split_sensor_key, strip_quotes
from fieldspark.functions.time import parse_iso_leniently, parse_minute_leniently
from fieldspark.operators.cleaning import drop_null_rows, drop_sentinel_rows, unless_misfit

# Known misspellings in the feeds and their repairs (exact, case-sensitive).
CROP_TYPE_FIXES = {"Cron": "Corn", "Wheaat": "Wheat"}
GROWTH_STAGE_FIXES = {"Flowerring": "Flowering", "Vegatative": "Vegetative"}
PEST_ISSUE_FIXES = {"Aphidds": "Aphids"}
IRRIGATION_METHOD_FIXES = {"Spinkler": "Sprinkler", "Driip": "Drip"}
WATER_SOURCE_FIXES = {"Rivver": "River", "Wel": "Well"}
PEST_TYPE_FIXES = {"Aphiods": "Aphids", "Slogs": "Slugs"}
PEST_DESCRIPTION_FIXES = {"High Infestation Riskkk": "High Infestation Risk",
                          "Infestation Deteced": "Infestation Detected"}
PEST_SEVERITY_FIXES = {"Hihg": "High"}
WEATHER_CONDITION_FIXES = {"Party Cloudy": "Partly Cloudy", "Claar": "Clear"}

# Soil moisture is declared as text of eight characters but averaged as a
# number without rounding; this decimal holds any such value.
UNROUNDED_TEXT_DECIMAL = "decimal(16,8)"


@dataclass(frozen=True)
class Field:
    """A cleaned column: its text, its typed value, and a test of both that tells
    whether the text does not fit the declared type (never NULL)."""

    name: str
    declared: str
    text: Column
    value: Column
    unfit: Callable[[Column, Column], Column]

    @property
    def misfit(self) -> Column:
        return self.unfit(self.text, self.value)


def _unparsed(text: Column, value: Column) -> Column:
    return text.isNotNull() & value.isNull()


def _longer_than(width: int) -> Callable[[Column, Column], Column]:
    return lambda text, _: F.coalesce(F.length(text) > width, F.lit(False))


def _text(name: str, width: int, text: Column | None = None, fixes: dict[str, str] | None = None) -> Field:
    text = fix_spellings(F.trim(F.col(name)) if text is None else text, fixes or {})
    return Field(name, f"varchar({width})", text, text, _longer_than(width))


def _number(name: str, declared: str) -> Field:
    text = F.trim(F.col(name))
    return Field(name, declared, text, text.try_cast(declared), _unparsed)


def _moisture() -> Field:
    as_text, as_number = _text("soil_moisture", 8), _number("soil_moisture", UNROUNDED_TEXT_DECIMAL)
    return Field("soil_moisture", as_text.declared, as_text.text, as_number.value,
                 lambda text, value: as_text.unfit(text, value) | as_number.unfit(text, value))


def _time(text: Column, parse: Callable[[Column], Column]) -> Field:
    return Field("ts", "timestamp", text, parse(text), _unparsed)


def _minute() -> Field:
    return _time(F.trim(F.col("ts")), parse_minute_leniently)


def _sensor_key() -> list[Field]:
    sensor_id, location_id = split_sensor_key(F.col("sensor_id"))
    return [_text("sensor_id", 8, sensor_id), _text("location_id", 8, location_id)]


def _sensor_fields() -> list[Field]:
    return [_text("sensor_id", 8, strip_quotes(F.col("sensor_id"))),
            _time(strip_quotes(F.col("ts")), parse_iso_leniently),
            _number("temperature", "decimal(5,1)"), _number("humidity", "decimal(5,1)"), _moisture(),
            _number("light_intensity", "decimal(5,0)"), _number("battery_level", "decimal(5,1)")]


def _weather_fields() -> list[Field]:
    return [_minute(), _text("weather_condition", 16, fixes=WEATHER_CONDITION_FIXES),
            _number("wind_speed", "decimal(5,1)"), _number("precipitation", "decimal(10,2)")]


def _soil_fields() -> list[Field]:
    return [_minute(), _number("soil_comp", "decimal(10,2)"), _moisture(),
            *[_number(c, "decimal(10,2)") for c in ("soil_ph", "nitrogen_level", "phosphorus_level",
                                                    "organic_matter")]]


def _crop_fields() -> list[Field]:
    return [_minute(), _text("crop_type", 16, fixes=CROP_TYPE_FIXES), _number("crop_yield", "decimal(10,2)"),
            _text("growth_stage", 16, fixes=GROWTH_STAGE_FIXES), _text("pest_issue", 16, fixes=PEST_ISSUE_FIXES)]


def _pest_fields() -> list[Field]:
    return [_minute(), _text("pest_type", 16, fixes=PEST_TYPE_FIXES),
            _text("pest_description", 32, extract_finding(F.col("pest_description")), PEST_DESCRIPTION_FIXES),
            _text("pest_severity", 8, fixes=PEST_SEVERITY_FIXES)]


def _irrigation_fields() -> list[Field]:
    return [*_sensor_key(), _minute(), _text("irrigation_method", 16, fixes=IRRIGATION_METHOD_FIXES),
            _text("water_source", 8, fixes=WATER_SOURCE_FIXES), _number("irrigation_duration_min", "decimal(5,0)")]


def _location_fields() -> list[Field]:
    return [*_sensor_key(), _text("location_name", 16), _number("latitude", "decimal(15,9)"),
            _number("longitude", "decimal(15,9)"), _number("elevation", "decimal(8,2)"), _text("region", 16)]


@dataclass(frozen=True)
class Feed:
    """A feed's required columns and fields.  Rows with NULL or exactly 'NA' in
    a required column are dropped; ``trim_first`` also drops a padded 'NA'."""

    required: tuple[str, ...]
    fields: Callable[[], list[Field]]
    trim_first: bool = False


FEEDS: dict[str, Feed] = {
    "sensor_raw": Feed(("temperature", "humidity", "soil_moisture", "light_intensity", "battery_level"),
                       _sensor_fields),
    "weather_raw": Feed(("weather_condition", "wind_speed", "precipitation"), _weather_fields),
    "soil_raw": Feed(("soil_comp", "soil_moisture", "soil_ph", "nitrogen_level", "phosphorus_level",
                      "organic_matter"), _soil_fields),
    "crop_raw": Feed(("crop_type", "crop_yield", "growth_stage", "pest_issue"), _crop_fields, trim_first=True),
    "pest_raw": Feed(("pest_type", "pest_description", "pest_severity"), _pest_fields),
    "irrigation_raw": Feed(("irrigation_method", "water_source", "irrigation_duration_min"), _irrigation_fields),
    "location_raw": Feed(("latitude", "longitude", "elevation", "region"), _location_fields),
}


def complete_rows(raw: DataFrame, name: str) -> DataFrame:
    """The feed's rows that have all required columns, unchanged."""
    feed = FEEDS[name]
    present = drop_null_rows(raw, feed.required)
    if not feed.trim_first:
        return drop_sentinel_rows(present, feed.required)
    return present.where(reduce(lambda a, b: a & b, [F.trim(F.col(c)) != "NA" for c in feed.required]))


def typed_rows(raw: DataFrame, name: str) -> DataFrame:
    """The feed's complete rows, cleaned and typed.

    Each row is parsed once, into a struct that is checked before any of it is used:
    a bad value fails the job also where a later step needs other columns only, or
    would filter the row out.
    """
    fields = FEEDS[name].fields()
    parsed = F.struct(*[f.text.alias(f"text{i}") for i, f in enumerate(fields)],
                      *[f.value.alias(f"value{i}") for i, f in enumerate(fields) if f.value is not f.text])
    places = [(f"text{i}", f"text{i}" if f.value is f.text else f"value{i}") for i, f in enumerate(fields)]

    def checked(row: Column) -> Column:
        return unless_misfit(row, {f"{name}.{f.name} does not fit {f.declared}": (f.unfit(row[text], row[value]), row[text])
                                   for f, (text, value) in zip(fields, places)})

    rows = complete_rows(raw, name).select(F.inline(F.transform(F.array(parsed), checked)))
    return rows.select(*[F.col(value).alias(f.name) for f, (_, value) in zip(fields, places)])


def feed_check(raw: DataFrame, name: str) -> DataFrame:
    """Per declared column, the complete rows, those with NULL, and those whose
    value does not fit; one scan and one aggregate."""
    fields = FEEDS[name].fields()
    counts = complete_rows(raw, name).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[a for i, f in enumerate(fields) for a in (F.count_if(f.text.isNull()).alias(f"null{i}"),
                                                    F.count_if(f.misfit).alias(f"misfit{i}"))])
    return counts.select("checked_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.declared).alias("declared_type"),
                 F.col(f"null{i}").alias("null_rows"), F.col(f"misfit{i}").alias("rejected_rows"))
        for i, f in enumerate(fields)])).alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", "c.declared_type", "checked_rows",
            "c.null_rows", "c.rejected_rows")


def rejected_rows(raw: DataFrame, name: str) -> DataFrame:
    """The raw rows that would stop staging, unchanged, once for each column
    that does not fit (``failing_column``)."""
    failing = F.filter(F.array(*[F.when(f.misfit, F.lit(f.name)) for f in FEEDS[name].fields()]),
                       lambda c: c.isNotNull())
    return complete_rows(raw, name).select(*raw.columns, F.explode(failing).alias("failing_column"))
