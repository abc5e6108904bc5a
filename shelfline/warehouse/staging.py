"""The staging table that all loads append to, and the staging model that the marts are built from."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfline.operators.distinct import distinct_rows
from shelfline.schemas import STAGING_SCHEMA
from shelfline.settings import SNAPSHOT
from shelfline.sources.folders import Folder
from shelfline.sources.inputs import read_input
from shelfline.sources.tables import BucketedTables, Table

# Lineage columns track the source of a row, its categories and its brand. Each job populates those that apply to it.
LINEAGE = {
    "listing_id": "bigint",
    "file_id": "bigint",
    "record_no": "bigint",
    "message_id": "bigint",
    "seller": "string",
    "run_date": "date",
    "slot_start": "timestamp",
    "dedup_value": "string",
    "copies": "bigint",
    "category_source": "string",
    "subcategory_source": "string",
    "brand_source": "string",
    "recovered": "boolean",
    "load_id": "string",
}

# The last three columns only serve to split a heavily skewed product name across files.
CLUSTER_COLUMNS = (
    "product_name",
    "product_seller",
    "date_id",
    "time_id",
    "product_url",
)


class Staging(Table):
    """The staging table, partitioned by ``load_id`` so that rerunning a load overwrites it.

    The stream writes hundreds of times a day, so its rows are stored separately in one table per day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, LINEAGE | STAGING_SCHEMA, partition_by="load_id")
        self._streams = f"{self.path}/stream"

    def streamed(self) -> BucketedTables:
        """Return the daily streaming tables written since the last full overwrite."""
        return BucketedTables(
            self.spark,
            f"{self._streams}/since={self.generation()}",
            self.columns,
            self.partition_by,
        )

    def parts(self) -> list[Table]:
        """Return the batch table and the daily streaming tables, for jobs that rewrite loads in place."""
        return [
            Table(self.spark, self.path, self.columns, self.partition_by),
            *self.streamed().tables(),
        ]

    def current_folders(self) -> list[str]:
        return super().current_folders() + self.streamed().current_folders()

    def obsolete_folders(self) -> list[str]:
        old_generations = set(Folder(self.spark, self._streams).names()) - {
            f"since={self.generation()}"
        }
        superseded_folders = [
            folder
            for table in self.streamed().tables()
            for folder in table.obsolete_folders()
        ]
        return [
            *super().obsolete_folders(),
            *superseded_folders,
            *(f"{self._streams}/{name}" for name in old_generations),
        ]

    def scan(self, folders: Sequence[str]) -> DataFrame:
        stream_folders = [
            folder for folder in folders if folder.startswith(self._streams)
        ]
        batch_df = super().scan(
            [folder for folder in folders if not folder.startswith(self._streams)]
        )
        return (
            batch_df.union(
                Table(self.spark, self._streams, self.columns).scan(stream_folders)
            )
            if stream_folders
            else batch_df
        )


def is_usable() -> Column:
    """Return a predicate for staging rows that have a name, a seller and a category or subcategory."""
    return expr(
        "product_name is not null and product_seller is not null"
        " and (product_category is not null or product_subcategory is not null)"
    )


def usable_rows(staging_df: DataFrame, today: date) -> DataFrame:
    """Select the 70 staging columns of the usable rows, capping future scrape dates at ``today``.

    Duplicates are retained. Queries that deduplicate by key start from here, which avoids shuffling
    all 70 columns and allows column pruning in the scan.
    """
    capped_date_expr = (
        f"if(scrape_date > date'{today}', date'{today}', scrape_date) as scrape_date"
    )
    return staging_df.filter(is_usable()).selectExpr(
        *(
            capped_date_expr if name == "scrape_date" else name
            for name in STAGING_SCHEMA
        )
    )


def read_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable rows from the staging history in ``data_dir``."""
    return usable_rows(read_input(spark, data_dir, "staged_listings"), SNAPSHOT.today)


def staging_model(df: DataFrame) -> DataFrame:
    """Deduplicate the usable rows and cluster them for lookups by product name and seller.

    Duplicates land in the same range partition, so clustering and deduplication share one shuffle.
    """
    partitioned_df = df.repartitionByRange(*CLUSTER_COLUMNS)
    return distinct_rows(
        partitioned_df, partitioned_by=CLUSTER_COLUMNS
    ).sortWithinPartitions(*CLUSTER_COLUMNS)
