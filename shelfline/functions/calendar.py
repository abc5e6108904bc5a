"""SQL expressions for the date and time dimension attributes, keyed by column name."""

from collections.abc import Iterable, Mapping

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The months of each season and the hours of each part of the day.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}
DAY_PART_HOURS = {
    "morning": (5, 6, 7, 8, 9, 10, 11),
    "afternoon": (12, 13, 14, 15, 16),
    "evening": (17, 18, 19, 20),
    "night": (21, 22, 23, 0, 1, 2, 3, 4),
}


def _to_sql_list(values: Iterable[int | str]) -> str:
    return ", ".join(map(repr, values))


def _label_and_flags(
    label_col: str, value_expr: str, values_by_label: Mapping[str, Iterable[int]]
) -> dict[str, str]:
    """Build a CASE expression that maps ``value_expr`` to its label, plus one ``is_<label>`` flag per label."""
    conditions = {
        label: f"{value_expr} in ({_to_sql_list(values)})"
        for label, values in values_by_label.items()
    }
    branches = " ".join(
        f"when {condition} then '{label}'" for label, condition in conditions.items()
    )
    return {label_col: f"case {branches} end"} | {
        f"is_{label.lower()}": condition for label, condition in conditions.items()
    }


def calendar_sql(date_col: str, weekend_days: Iterable[int]) -> dict[str, str]:
    """Return SQL for all date attributes of ``date_col`` except holidays. Weeks run from Monday to Sunday."""
    year = f"year({date_col})"
    month = f"month({date_col})"
    weekday = f"(weekday({date_col}) + 1)"
    is_month_start = f"day({date_col}) = 1"
    is_month_end = f"{date_col} = last_day({date_col})"
    is_weekend = f"{weekday} in ({_to_sql_list(weekend_days)})"
    return {
        "date_id": f"{year} * 10000L + {month} * 100 + day({date_col})",
        "day_of_month": f"day({date_col})",
        "year_number": year,
        "month_number": month,
        "quarter_number": f"quarter({date_col})",
        "month_name": f"elt({month}, {_to_sql_list(MONTH_NAMES)})",
        "day_name": f"elt({weekday}, {_to_sql_list(DAY_NAMES)})",
        "day_of_week": weekday,
        "day_of_year": f"dayofyear({date_col})",
        "week_of_year": f"weekofyear({date_col})",
        "is_weekend": is_weekend,
        "is_workday": f"not {is_weekend}",
        "is_leap_year": f"{year} % 400 = 0 or ({year} % 4 = 0 and {year} % 100 != 0)",
        "is_month_start": is_month_start,
        "is_month_end": is_month_end,
        "is_quarter_start": f"{is_month_start} and {month} % 3 = 1",
        "is_quarter_end": f"{is_month_end} and {month} % 3 = 0",
        "is_year_start": f"{is_month_start} and {month} = 1",
        "is_year_end": f"{is_month_end} and {month} = 12",
        "is_week_start": f"{weekday} = 1",
        "is_week_end": f"{weekday} = 7",
    } | _label_and_flags("season", month, SEASON_MONTHS)


def clock_sql(second_of_day: str) -> dict[str, str]:
    """Return SQL for all time attributes of ``second_of_day``, an integer column of seconds since midnight."""
    hour = f"int({second_of_day} div 3600)"
    minute = f"int({second_of_day} div 60 % 60)"
    second = f"({second_of_day} % 60)"
    hour_12 = f"(({hour} + 11) % 12 + 1)"

    def format_time(hour_expr: str) -> str:
        return " || ':' || ".join(
            f"lpad(string({part}), 2, '0')" for part in (hour_expr, minute, second)
        )

    return {
        "time_id": f"{hour} * 10000 + {minute} * 100 + {second}",
        "time_12": format_time(hour_12),
        "time_24": format_time(hour),
        "hour_12": hour_12,
        "hour_24": hour,
        "minute_of_hour": minute,
        "second_of_minute": second,
        "meridiem": f"if({hour} < 12, 'AM', 'PM')",
        "is_am": f"{hour} < 12",
        "is_pm": f"{hour} >= 12",
        "is_noon": f"{second_of_day} = 12 * 3600",
        "is_midnight": f"{second_of_day} = 0",
        "is_midday": f"{second_of_day} = 12 * 3600",
    } | _label_and_flags("part_of_day", hour, DAY_PART_HOURS)
