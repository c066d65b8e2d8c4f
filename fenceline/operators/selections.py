"""Apply saved dashboard selections (`filter_id`, `first_day`, `last_day`, `user_names`) to summaries.

All selections are evaluated in a single equi-join, so neither side has to be small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    explode_outer,
    isnull,
    lit,
    struct,
    when,
    year,
)

_ANY_YEAR = 0


def join_date_selections(daily_summary: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each selection to the `daily_summary` rows (one per `event_date`) within its date range.

    Bounds are inclusive and a null bound is open-ended. A null date matches only selections with
    no bounds. Unmatched selections are padded with nulls, so every `filter_id` appears in the result.

    Selections are not exploded by date. A single-year selection is compared with that year's dates,
    and any other selection with all dates in the summary.
    """
    first_day = col("first_day")
    last_day = col("last_day")
    date = col("event_date")
    selected_year = (
        when(year(first_day) == year(last_day), year(first_day))
        .otherwise(_ANY_YEAR)
        .alias("selected_year")
    )
    keyed_by_year = daily_summary.withColumn(
        "year", explode(array_compact(array(year(date), lit(_ANY_YEAR))))
    )
    in_bounds = (first_day.isNull() | (date >= first_day)) & (
        last_day.isNull() | (date <= last_day)
    )
    return (
        selections.select("filter_id", first_day, last_day, selected_year)
        .join(keyed_by_year, (col("selected_year") == col("year")) & in_bounds, "left")
        .drop("first_day", "last_day", "selected_year", "year")
    )


def audience_key(is_all_users: Column, user: Column) -> Column:
    """Build the join key between user selections and summaries: either all users or one named user."""
    return struct(
        is_all_users.alias("everyone"), when(~is_all_users, user).alias("name")
    )


def explode_audiences(selections: DataFrame) -> DataFrame:
    """Return one row per `filter_id` and selected `audience`, which is null if no users are selected.

    A null `user_names` array selects all users. Null and duplicate elements are ignored.
    """
    names = array_distinct(array_compact("user_names"))
    exploded = selections.withColumn("everyone", isnull("user_names")).withColumn(
        "name", explode_outer(names)
    )
    is_all_users = col("everyone")
    name = col("name")
    return exploded.select(
        "filter_id",
        when(is_all_users | name.isNotNull(), audience_key(is_all_users, name)).alias(
            "audience"
        ),
    )
