"""Cleaning pipeline shared by the batch and streaming loads."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfline.cleaning import steps, taxonomy
from shelfline.cleaning.descriptions import (
    distinct_descriptions,
    join_cleaned_descriptions,
)
from shelfline.cleaning.registry import Registry
from shelfline.errors import named_step
from shelfline.functions.text import is_missing
from shelfline.operators.ranking import Totals
from shelfline.schemas import RAW_FIELDS, STAGING_SCHEMA
from shelfline.settings import RunSettings

Step = Callable[[DataFrame], DataFrame]

# These steps depend only on a listing's description columns, so they run once per distinct description.
DESCRIPTION_STEPS = ("categories", "units", "brand", "impute")

_TEMP_COLUMNS = (
    *(name for name in RAW_FIELDS if name not in STAGING_SCHEMA),
    *(name for name in steps.PROFILE_DEFAULTS if name != "dedup_key"),
    "registered",
    "category_source",
    "subcategory_source",
    "brand_source",
    "event_time",
    "time_status",
    "local_seconds",
)


@dataclass(frozen=True)
class Cleaner:
    """Cleans listings that have a ``seller`` column and the raw fields.

    Attributes:
        impute: step that fills categories and brands the rules leave unresolved; ``None`` disables imputation.
        row_id: column that numbers rows in arrival order.
        scope: columns that define the groups within which products are deduplicated.
        lineage: extra columns to keep, such as ``copies``, ``dedup_value`` or ``brand_source``.
        totals: aggregates computed over each duplicate group and added to the retained row.
        now_column: column with a per-row timestamp to use instead of the run timestamp.
    """

    registry: Registry
    settings: RunSettings
    impute: Step | None = None
    row_id: str = "listing_id"
    scope: tuple[str, ...] = ("seller", "run_date")
    lineage: tuple[str, ...] = ()
    totals: Totals = field(default_factory=dict)
    now_column: str | None = None

    @property
    def steps(self) -> dict[str, Step]:
        """The 16 cleaning steps keyed by name, in the logical order that defines the result."""
        registry = self.registry
        settings = self.settings
        now = self.now_column
        return {
            "standardize": lambda df: steps.standardize(df, registry),
            "prices": steps.repair_prices,
            "discounts": steps.add_discounts,
            "availability": lambda df: steps.resolve_availability(df, settings),
            "categories": lambda df: taxonomy.resolve_categories(
                df, registry, settings.unicode_labels
            ),
            "units": steps.add_units,
            "brand": lambda df: taxonomy.resolve_brand(
                df, registry, settings.unicode_labels
            ),
            "impute": self.impute or (lambda df: df),
            "fill_defaults": steps.fill_defaults,
            "date": lambda df: steps.add_calendar(
                steps.add_event_time(df, settings, now), registry, settings
            ),
            "time": steps.add_clock,
            "drop_temporaries": lambda df: df.drop(
                *(name for name in _TEMP_COLUMNS if name not in self.lineage)
            ),
            "dedup": lambda df: steps.deduplicate_listings(
                df, settings, self.scope, self.row_id, self.totals
            ),
            "cast": steps.cast_to_staging,
            "tag": lambda df: steps.tag_platform(df, settings),
            "drop_unneeded": lambda df: df.selectExpr(
                self.row_id, *self.scope, *self.lineage, *STAGING_SCHEMA
            ),
        }

    @property
    def running_order(self) -> list[str]:
        """Step names in execution order.

        Dedup depends only on the first step. Running it second shuffles narrow rows and removes duplicates
        before the remaining steps process them.
        """
        first_step, *remaining_steps = (name for name in self.steps if name != "dedup")
        return [first_step, "dedup", *remaining_steps]

    def clean(self, raw_df: DataFrame, layout_step: Step | None = None) -> DataFrame:
        """Return one row per product and scope: the ID, scope and lineage columns, then the 70 staging columns.

        ``layout_step`` partitions or sorts rows for writing. It runs after the last join and before the single
        projection that adds the calendar and clock columns, so its row ordering is preserved.
        """
        step_names = self.running_order
        date_index = step_names.index("date")
        df = self.apply(raw_df, *step_names[:date_index])
        with named_step("date"):
            narrow_df = steps.add_day(
                steps.add_event_time(df, self.settings, self.now_column), self.registry
            )
        wide_df = steps.add_day_attributes(
            layout_step(narrow_df) if layout_step else narrow_df, self.settings
        )
        return self.apply(wide_df, *step_names[date_index + 1 :])

    def apply(self, raw_df: DataFrame, *step_names: str) -> DataFrame:
        """Run only the named steps. Planning errors are raised with the name of the failing step."""
        return self._run(raw_df, {name: self.steps[name] for name in step_names})

    def describe(self, raw_df: DataFrame, *step_names: str) -> DataFrame:
        """Run the named description steps and return each distinct description with its ``listing_rows`` count."""
        return self._describe(
            distinct_descriptions(raw_df),
            [(name, self.steps[name]) for name in step_names],
        )

    def step_counts(self, raw_df: DataFrame) -> DataFrame:
        """Count rows, missing categories and missing brands after each step, in a single job.

        Counters are stored as columns, which dedup sums into each retained row. Unlike accumulators,
        they stay exact when tasks are retried.
        """
        metrics = {
            "row_count": lit(1),
            "missing_category": is_missing("product_category").cast("int"),
            "missing_brand": is_missing("product_brand").cast("int"),
        }
        names = list(self.steps)

        def instrument_step(name: str) -> Step:
            counters = tuple(
                f"{metric}_{prev_step}"
                for prev_step in names[: names.index(name)]
                for metric in metrics
            )
            totals = (
                {counter: F.sum(counter) for counter in counters}
                if name == "dedup"
                else {}
            )
            step = replace(self, lineage=counters, totals=totals).steps[name]
            return lambda df: step(df).withColumns(
                {f"{metric}_{name}": value for metric, value in metrics.items()}
            )

        def build_summary_sql(step_no: int, name: str) -> str:
            sums = ", ".join(
                f"coalesce(sum({metric}_{name}), 0) as {metric}" for metric in metrics
            )
            return f"struct({step_no} as step_no, '{name}' as step_name, {sums})"

        summary_sql = ", ".join(
            build_summary_sql(step_no, name)
            for step_no, name in enumerate(names, start=1)
        )
        metrics_df = self._run(raw_df, {name: instrument_step(name) for name in names})
        return metrics_df.selectExpr(f"array({summary_sql}) as lines").selectExpr(
            "inline(lines)"
        )

    def _run(self, raw_df: DataFrame, selected_steps: Mapping[str, Step]) -> DataFrame:
        listings = raw_df
        for per_description, group in groupby(
            selected_steps.items(), key=lambda item: item[0] in DESCRIPTION_STEPS
        ):
            if per_description:
                descriptions = distinct_descriptions(raw_df)
                listings = join_cleaned_descriptions(
                    listings,
                    descriptions,
                    self._describe(descriptions, group),
                    self.row_id,
                )
            else:
                listings = _apply_steps(listings, group)
        return listings

    def _describe(
        self, descriptions: DataFrame, selected_steps: Iterable[tuple[str, Step]]
    ) -> DataFrame:
        with_profile_df = steps.with_profile(descriptions, self.registry)
        return _apply_steps(with_profile_df, selected_steps).drop(
            "registered", *steps.PROFILE_DEFAULTS
        )


def _apply_steps(
    df: DataFrame, selected_steps: Iterable[tuple[str, Step]]
) -> DataFrame:
    for name, step in selected_steps:
        with named_step(name):
            df = step(df)
    return df
