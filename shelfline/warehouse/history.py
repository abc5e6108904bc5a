"""Product attribute history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from shelfline.operators.joins import lookup
from shelfline.operators.ranking import first_per_key
from shelfline.warehouse.marts import GRAIN, EVENT_TIME_KEYS

TRACKED_ATTRIBUTES = (
    "product_name",
    "product_brand",
    "product_category",
    "product_subcategory",
)

_URL_DAY = ("product_url", "date_id")


def attribute_versions(rows: DataFrame) -> DataFrame:
    """Return one row per version of a URL's tracked attributes, valid from its first scrape until the next version.

    The data is skewed: a catalog URL can account for a third of all rows, so no window spans all rows of a URL.
    Changes are detected per day, then a window over daily summaries numbers the versions and links them across days.
    """
    changes_df = _changes_within_days(rows)
    version_no = (
        col("versions_before") + col("change_no") - col("continues").cast("int")
    )
    valid_to = coalesce("next_change", "next_version")
    return (
        lookup(changes_df, _day_summaries(changes_df), _URL_DAY)
        .filter("change_no > 1 or not continues")
        .select(
            "product_url",
            version_no.alias("version_no"),
            "attributes.*",
            *(col(name).alias(f"from_{name}") for name in EVENT_TIME_KEYS),
            *(valid_to[name].alias(f"to_{name}") for name in EVENT_TIME_KEYS),
            valid_to.isNull().alias("is_current"),
        )
    )


def _changes_within_days(rows: DataFrame) -> DataFrame:
    """Return the first observation per URL and day, plus any whose attributes differ from the previous one."""
    observations_df = first_per_key(
        rows.select(*GRAIN, *TRACKED_ATTRIBUTES).dropna(subset=GRAIN), GRAIN
    )
    day_window = Window.partitionBy(*_URL_DAY).orderBy("time_id")
    return (
        observations_df.select(
            *GRAIN,
            struct(*EVENT_TIME_KEYS).alias("moment"),
            struct(*TRACKED_ATTRIBUTES).alias("attributes"),
        )
        .withColumn(
            "unchanged",
            lag("attributes").over(day_window).eqNullSafe(col("attributes")),
        )
        .filter("not unchanged")
        .withColumns(
            {
                "change_no": row_number().over(day_window),
                "next_change": lead("moment").over(day_window),
            }
        )
    )


def _day_summaries(changes_df: DataFrame) -> DataFrame:
    """Summarize the changes per URL and day.

    ``continues`` is true if the day starts with the attributes that the previous observed day ended with.
    ``versions_before`` counts the versions started on earlier days, and ``next_version`` is the event time of
    the first version started on a later day.
    """
    daily_df = changes_df.groupBy(*_URL_DAY).agg(
        count("*").alias("changes"),
        F.min(struct("moment", "attributes", "next_change")).alias("opening"),
        max_by("attributes", "time_id").alias("closing"),
    )
    url_window = Window.partitionBy("product_url").orderBy("date_id")
    later_days_window = url_window.orderBy(desc("date_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues = col("continues")
    new_version_count = col("changes") - continues.cast("int")
    first_version_start = when(continues, col("opening.next_change")).otherwise(
        col("opening.moment")
    )
    return daily_df.withColumn(
        "continues",
        lag("closing").over(url_window).eqNullSafe(col("opening.attributes")),
    ).select(
        *_URL_DAY,
        continues,
        (F.sum(new_version_count).over(url_window) - new_version_count).alias(
            "versions_before"
        ),
        last(first_version_start, ignorenulls=True)
        .over(later_days_window)
        .alias("next_version"),
    )
