"""Data lake layout for the end-to-end jobs. All tables share one root folder on any Hadoop file system."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from shelfline.imputation.cache import PredictionCache
from shelfline.imputation.remote import open_call_log
from shelfline.sources.export import get_exported_folders
from shelfline.sources.folders import Folder
from shelfline.sources.tables import Table, read_stored_table
from shelfline.streaming.star import StreamingStarSchema
from shelfline.warehouse.marts import DIMENSION_KEYS, Star
from shelfline.warehouse.staging import Staging

REJECTED_FILE_COLUMNS = {
    "file_id": "bigint",
    "seller": "string",
    "run_date": "date",
    "file_name": "string",
    "status": "string",
    "missing_needed": "string",
}


@dataclass(frozen=True)
class Lake:
    """The tables under ``root``. Each is created by the first job that writes to it."""

    spark: SparkSession
    root: str

    @cached_property
    def staging(self) -> Staging:
        """The staging table of cleaned listings from all loads."""
        return Staging(self.spark, self.folder("staging"))

    @cached_property
    def prediction_cache(self) -> PredictionCache:
        """The cache of previous predictions."""
        return PredictionCache(self.spark, self.folder("prediction_cache"))

    @cached_property
    def model_calls(self) -> Table:
        """The log of calls to the remote model."""
        return open_call_log(self.spark, self.folder("model_calls"))

    @cached_property
    def rejected_files(self) -> Table:
        """The table of rejected files and their rejection reasons."""
        return Table(self.spark, self.folder("rejected_files"), REJECTED_FILE_COLUMNS)

    def warehouse_table(self, name: str) -> DataFrame:
        """Read a table or test report from the latest warehouse build."""
        return read_stored_table(self.spark, self.folder(f"warehouse/{name}"))

    def table(self, name: str) -> Table:
        """Return the staging table or a table from the latest warehouse build."""
        if name == "staging":
            return self.staging
        return Table(
            self.spark,
            self.folder(f"warehouse/{name}"),
            dict(self.warehouse_table(name).dtypes),
        )

    def star(self) -> Star:
        """Read the five star schema marts from the latest warehouse build."""
        return {
            name: self.warehouse_table(name)
            for name in (*DIMENSION_KEYS, "fact_product")
        }

    def live_star(self) -> StreamingStarSchema:
        """Return the streaming star schema, whose five marts are updated from the topic."""
        return StreamingStarSchema(self.spark, self.folder("live_star"))

    def obsolete_folders(self) -> list[str]:
        """List the folders of all superseded table versions, which a retention job may delete.

        An exported version is listed only after the next export, which diffs it against its successor.
        """
        table_names = Folder(self.spark, self.folder("warehouse")).names()
        warehouse_tables = {
            name: Table(self.spark, self.folder(f"warehouse/{name}"), {})
            for name in table_names
        }
        folders = [
            *self.prediction_cache.table.obsolete_folders(),
            *self.live_star().obsolete_folders(),
        ]
        for name, table in {"staging": self.staging, **warehouse_tables}.items():
            exported = get_exported_folders(table, name, self.folder("exports"))
            retained = {
                parent
                for folder in exported
                for parent in accumulate(folder.split("/"), "{}/{}".format)
            }
            folders += set(table.obsolete_folders()) - retained
        return sorted(folders)

    def folder(self, name: str) -> str:
        """Return the path of a table or streaming checkpoint."""
        return f"{self.root.rstrip('/')}/{name}"
