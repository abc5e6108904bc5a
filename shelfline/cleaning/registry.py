"""Small, manually maintained reference tables that configure cleaning: seller profiles, taxonomy and holidays."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    min_by,
    regexp_replace,
    replace,
    substring,
    trim,
)

from shelfline.cleaning.rules import RuleSet
from shelfline.functions.text import is_missing, unescape_html
from shelfline.operators.joins import broadcast_if_small
from shelfline.sources.inputs import read_input


class Registry:
    """Lazily loads reference tables and prepares them for lookups. ``load_table`` returns a table by name."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._load = load_table

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a registry that reads each table from ``<name>.parquet`` in ``data_dir``."""
        return cls(partial(read_input, spark, data_dir))

    @cached_property
    def profiles(self) -> DataFrame:
        """The settings for each registered seller, with a ``registered`` flag."""
        return broadcast_if_small(
            self._load("seller_profiles").withColumn("registered", lit(True))
        )

    @cached_property
    def rules(self) -> RuleSet:
        """The ordered category and subcategory rules."""
        return RuleSet(self._load("taxonomy_rules"))

    @cached_property
    def terms(self) -> DataFrame:
        """The raw table of aliases and canonical term lists."""
        return self._load("taxonomy_terms")

    @cached_property
    def noise_terms(self) -> DataFrame:
        """Normalized brand names that sellers misuse as category labels (``label``, ``is_noise``), not deduplicated."""
        padded = replace(lower(unescape_html("term")), lit("&"), lit(" & "))
        label = trim(regexp_replace(padded, r"[^\p{L}\p{N}&']+", " "))
        noise_df = self.terms.filter("term_kind = 'brand_noise'")
        return noise_df.select(
            label.alias("label"), lit(True).alias("is_noise")
        ).filter(~is_missing("label"))

    @cached_property
    def brand_noise(self) -> DataFrame:
        """The distinct :attr:`noise_terms`."""
        return broadcast_if_small(self.noise_terms.distinct())

    @cached_property
    def labels(self) -> DataFrame:
        """Lookup table with one row per known ``label``: ``is_noise``, ``category_alias`` and ``subcategory_alias``.

        Aliases that collide after lowercasing and trimming resolve to their minimum target value, so joins
        never fan out.
        """
        kinds = ("category_alias", "subcategory_alias")
        aliases_df = self.terms.filter(col("term_kind").isin(*kinds)).select(
            regexp_replace(lower("term"), r"(?U)^\s+|\s+\z", "").alias("label"),
            "term_kind",
            "target_value",
        )
        target_aggs = [
            expr(f"min(target_value) filter (where term_kind = '{kind}') as {kind}")
            for kind in kinds
        ]
        labels_df = aliases_df.unionByName(self.noise_terms, allowMissingColumns=True)
        return broadcast_if_small(
            labels_df.groupBy("label").agg(
                F.max("is_noise").alias("is_noise"), *target_aggs
            )
        )

    @cached_property
    def holidays(self) -> DataFrame:
        """The first listed ``holiday_name`` for each ``holiday_date`` (a yyyy-MM-dd string)."""
        by_date = self._load("holiday_calendar").groupBy(
            substring("date_iso", 1, 10).alias("holiday_date")
        )
        return broadcast_if_small(
            by_date.agg(min_by("holiday_name", "entry_no").alias("holiday_name"))
        )
