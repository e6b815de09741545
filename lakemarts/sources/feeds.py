"""Record validation rules for each feed, and per-file load results.

Validation casts a record's fields and sets ``rejection``, which is null for a valid record and
otherwise holds its original text and the reason. An invalid record never aborts its file's load.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lakemarts import schemas
from lakemarts.functions.clock import to_epoch_micros
from lakemarts.functions.delimited import DelimitedLayout
from lakemarts.functions.parsing import is_integer, is_number, is_time
from lakemarts.schemas import LOAD_TIME, RAW_DROPOFF, RAW_PICKUP

# File statuses in the load history.
LOADED = "Loaded"
PARTIALLY_LOADED = "Partially loaded"
LOAD_FAILED = "Load failed"

FLAG_LENGTH = 1
BIGINT_LIMIT = 2.0**63

# Layout of the hourly station files: positions of the fields to extract, and the null tokens.
WEATHER_LAYOUT = DelimitedLayout(
    delimiter="|",
    width=200,
    positions={
        "station": 1,
        "station_name": 2,
        "date": 3,
        "temperature": 12,
        "wind_speed": 42,
        "wind_gust": 48,
        "precipitation": 54,
        "relative_humidity": 60,
        "pres_wx_mw1": 72,
        "snow_depth": 126,
        "sky_condition": 150,
    },
    null_tokens=("", "NULL", "null", "M"),
)


def with_load_timestamp(landed: DataFrame) -> DataFrame:
    """Add the load timestamp. On a stream this is the batch timestamp, stable across replays."""
    return landed.withColumn(LOAD_TIME, F.localtimestamp())


def inspect_trips(landed: DataFrame) -> DataFrame:
    """Validate the trip fields and cast them from their source types.

    Missing fields become null, and nulls are always valid. A record is rejected for the first
    non-null field that cannot be cast.
    """
    source_types = {field.name.lower(): field.dataType for field in landed.schema}
    cast_columns = {}
    original_columns = []
    failures = []
    for field in schemas.TRIP_FIELDS:
        value = (
            F.col(field.name)
            if field.name in source_types
            else F.lit(None).cast(field.dataType)
        )
        is_valid, cast_value = _validate_and_cast(
            value, source_types.get(field.name, field.dataType), field
        )
        cast_columns[field.name] = cast_value
        text = value.cast("string")
        original_columns.append(text.alias(field.name))
        failures.append(F.when(~is_valid, F.array(F.lit(field.name), text)))

    def build_rejection(failure: Column) -> Column:
        return F.struct(
            *original_columns,
            failure[0].alias("bad_field"),
            failure[1].alias("bad_value"),
        )

    # The array functions only run for invalid records. They also stop Spark's codegen from fusing
    # all twenty casts into one method, which would be too large for the JVM to optimise.
    first_rejection = F.get(
        F.transform(F.array_compact(F.array(*failures)), build_rejection), 0
    )
    has_failed = F.isnotnull(F.coalesce(*failures))
    return landed.withColumns(
        cast_columns | {"rejection": F.when(has_failed, first_rejection)}
    )


def inspect_weather(
    landed: DataFrame, layout: DelimitedLayout = WEATHER_LAYOUT
) -> DataFrame:
    """Validate each line and extract the layout's fields as strings.

    Headers and empty lines are marked ``ignored``: they are neither loaded nor rejected. A line is
    rejected if a quoted field is malformed or if its field count does not match the layout.
    """
    line = F.col("line")
    parsed_fields = F.col("__picked")
    is_ignored = (F.col("line_no") == 1) | (line == "")
    reason = (
        F.when(layout.quotes_are_closed(line), "wrong field count")
        .when(layout.has_text_after_a_quote(line), "text after closing quote")
        .otherwise("unclosed quote")
    )
    rejection = F.when(
        ~is_ignored & (F.size(parsed_fields) == 0),
        F.struct(line, reason.alias("reason")),
    )
    return (
        landed.withColumn("__picked", layout.pick(line))
        .withColumns(
            {"ignored": is_ignored, "rejection": rejection}
            | layout.values(parsed_fields)
        )
        .drop("__picked", "line")
    )


@dataclass(frozen=True)
class Feed:
    """A source feed: its validation function, raw table and quarantine table.

    The methods expect the output of ``inspect``, including the load timestamp.
    """

    raw_table: str
    quarantine: str
    inspect: Callable[[DataFrame], DataFrame]

    def accepted(self, inspected_df: DataFrame) -> DataFrame:
        """Return the valid rows for the raw table."""
        valid_df = inspected_df.filter(_is_accepted(inspected_df))
        return valid_df.select(*schemas.APPEND_ONLY_SCHEMAS[self.raw_table].names)

    def rejected(self, inspected_df: DataFrame) -> DataFrame:
        """Return the rejected rows for the quarantine table."""
        rejection_fields = inspected_df.schema["rejection"].dataType.names
        columns = schemas.APPEND_ONLY_SCHEMAS[self.quarantine].names
        rejected_df = inspected_df.filter(F.isnotnull("rejection"))
        return rejected_df.select(
            *(
                f"rejection.{name}" if name in rejection_fields else name
                for name in columns
            )
        )

    def file_outcomes(
        self, inspected_df: DataFrame | None, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one load history row per file that has records or is listed in ``files_df``.

        A listed file flagged ``is_unreadable`` fails with one error; an empty one counts as loaded.
        """
        file_columns = ("file_name", "file_last_modified", LOAD_TIME)
        outcome_dfs = []
        if inspected_df is not None:
            outcome = F.when(_is_accepted(inspected_df), "good").when(
                F.isnotnull("rejection"), "bad"
            )
            outcome_dfs.append(
                inspected_df.select(*file_columns, outcome.alias("fact"))
            )
        if files_df is not None:
            outcome = F.when(F.col("is_unreadable"), "bad")
            outcome_dfs.append(files_df.select(*file_columns, outcome.alias("fact")))
        by_file = reduce(DataFrame.union, outcome_dfs).groupBy("file_name")
        outcome = F.col("fact")
        file_stats_df = by_file.agg(
            F.max("file_last_modified").alias("file_last_modified"),
            F.max(LOAD_TIME).alias("load_time"),
            F.count_if(outcome == "good").alias("row_count"),
            F.count_if(outcome == "bad").alias("error_count"),
        )
        status = (
            F.when(F.col("error_count") == 0, LOADED)
            .when(F.col("row_count") == 0, LOAD_FAILED)
            .otherwise(PARTIALLY_LOADED)
        )
        history_df = file_stats_df.withColumns(
            {"table_name": F.lit(self.raw_table), "status": status}
        )
        return history_df.select(*schemas.LOAD_HISTORY.names)


TRIP_FEED = Feed("raw_trips", "rejected_trips", inspect_trips)
WEATHER_FEED = Feed("raw_weather", "rejected_weather", inspect_weather)


def weather_feed(field_count: int) -> Feed:
    """Return a weather feed for files with a different field count but the same field positions."""
    layout = replace(WEATHER_LAYOUT, width=field_count)
    return replace(WEATHER_FEED, inspect=partial(inspect_weather, layout=layout))


def _is_accepted(inspected_df: DataFrame) -> Column:
    is_valid = F.isnull("rejection")
    return (
        is_valid & ~F.col("ignored") if "ignored" in inspected_df.columns else is_valid
    )


def _validate_and_cast(
    value: Column, source_type: DataType, field: StructField
) -> tuple[Column, Column]:
    """Return ``(is_valid, cast_value)`` for casting a source value to a raw trip field."""
    target_type = field.dataType
    if target_type == schemas.STRING:
        return F.length(value) <= FLAG_LENGTH, value.cast(target_type)
    if isinstance(source_type, TimestampNTZType | TimestampType):
        return F.lit(True), to_epoch_micros(value.cast("timestamp_ntz"))
    if source_type == schemas.STRING and field.name in (RAW_PICKUP, RAW_DROPOFF):
        parsed_micros = to_epoch_micros(value.try_cast("timestamp_ntz"))
        micros = F.when(value.contains(":"), parsed_micros).otherwise(
            value.try_cast(target_type)
        )
        return is_integer(value) | is_time(F.trim(value), " "), micros
    if source_type == schemas.STRING:
        is_valid = is_integer if target_type == schemas.BIGINT else is_number
        return is_valid(value), value.try_cast(target_type)
    if isinstance(source_type, FractionalType) and target_type == schemas.BIGINT:
        # NaN also fails, since Spark orders it above every number. Ties round away from zero.
        in_range = (value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT)
        return in_range, F.round(value).try_cast(target_type)
    return F.lit(True), value.cast(target_type)
