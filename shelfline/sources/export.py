"""Export tables to an external warehouse."""

import hashlib
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from shelfline.operators.dates import clamp_dates
from shelfline.operators.joins import lookup
from shelfline.sources.folders import Folder
from shelfline.sources.tables import Table

log = logging.getLogger(__name__)

# Suffixes of the options that identify any connector's destination, as opposed to write settings or credentials.
_DESTINATION_OPTION_SUFFIXES = ("url", "path", "database", "schema", "table")

# The ledger lists exported folders relative to the table path. A null entry marks an export in progress.
_LEDGER_SCHEMA = {"folder": "string"}


@dataclass(frozen=True)
class ExternalTable:
    """A table that executors access through a Spark connector such as ``jdbc``."""

    name: str
    connector: str
    options: Mapping[str, str] = field(repr=False)

    @property
    def identity(self) -> str:
        """A stable identifier for the destination, independent of credential options."""
        options = {key.lower(): value for key, value in self.options.items()}
        destination = sorted(
            option
            for option in options.items()
            if option[0].endswith(_DESTINATION_OPTION_SUFFIXES)
        )
        return f"{self.name}-{hashlib.sha256(repr((self.connector, destination)).encode()).hexdigest()[:16]}"

    def write(self, df: DataFrame, now: datetime, replace: bool = False) -> None:
        """Append ``df``. With ``replace``, truncate the table first, which preserves its grants.

        The table is created if it does not exist. Column names are upper-cased so they need no quoting in SQL,
        and out-of-range dates are replaced with ``now``.
        """
        output_df = clamp_dates(df, now).toDF(*map(str.upper, df.columns))
        output_df.write.options(**self._settings).save(
            format=self.connector, mode="overwrite" if replace else "append"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with lower-cased column names."""
        df = spark.read.options(**self._settings).load(format=self.connector)
        return df.toDF(*map(str.lower, df.columns))

    def arrived(self, template_df: DataFrame, now: datetime) -> DataFrame:
        """Read the exported rows cast to the schema of ``template_df``. Safe to call after an interrupted export."""
        # An empty append creates the table in case the export failed before creating it.
        self.write(template_df.limit(0), now)
        return self.read(template_df.sparkSession).select(
            *(col(name).cast(dtype) for name, dtype in template_df.dtypes)
        )

    @property
    def _settings(self) -> dict[str, str]:
        return {"dbtable": self.name.upper(), "truncate": "true"} | dict(self.options)


def export_incremental(
    source: Table,
    target: ExternalTable,
    ledger_dir: str,
    now: datetime,
    replace: bool = False,
) -> None:
    """Append the rows not yet exported to ``target``, or run a full refresh if ``replace`` is set.

    A ledger table under ``ledger_dir`` records the exported ``source`` folders once the write succeeds. An append
    cannot remove rows that were later replaced in the source, so a warning signals that ``replace`` is needed.

    The target is read only when its contents cannot be determined from the ledger: after an interrupted export,
    or if previously exported folders have been deleted.
    """
    spark = source.spark
    ledger = Table(source.spark, f"{ledger_dir}/{target.identity}", _LEDGER_SCHEMA)
    exported, interrupted = (
        (set(), False) if replace else _read_export_progress(ledger, source)
    )
    current = set(source.current_folders())
    if current == exported and not (replace or interrupted):
        return
    pending_df = source.scan(sorted(current - exported))
    data_columns = [c for c in source.columns if c != source.partition_by]
    if interrupted or not all(
        Folder(spark, folder).names() for folder in exported - current
    ):
        log.warning(
            "the ledger cannot tell what was sent of %s, so all its rows are compared",
            target.name,
        )
        source_df = clamp_dates(source.scan(sorted(current)), now)
        pending_df = _find_missing_rows(
            source_df, target.arrived(source_df, now), data_columns
        )
    elif exported - current:
        replaced_df = source.scan(sorted(exported - current))
        if stale_count := lookup(
            replaced_df, pending_df, data_columns, how="left_anti"
        ).count():
            log.warning(
                "%d exported rows of %s were replaced; they stay until it is sent anew",
                stale_count,
                target.name,
            )
        pending_df = lookup(pending_df, replaced_df, data_columns, how="left_anti")
    ledger.append(_build_ledger_entries(spark, [None]))
    target.write(pending_df, now, replace)
    ledger.overwrite(
        _build_ledger_entries(
            spark, (folder.removeprefix(source.path) for folder in current)
        )
    )


def get_exported_folders(source: Table, name: str, ledger_dir: str) -> set[str]:
    """Return the ``source`` folders last exported as ``name`` to any destination. The next export may read them."""
    target_ids = [
        target_id
        for target_id in Folder(source.spark, ledger_dir).names()
        if target_id.rpartition("-")[0] == name
    ]
    return set().union(
        *(
            _read_export_progress(
                Table(source.spark, f"{ledger_dir}/{target_id}", _LEDGER_SCHEMA), source
            )[0]
            for target_id in target_ids
        )
    )


def _read_export_progress(ledger: Table, source: Table) -> tuple[set[str], bool]:
    """Return the exported folders and whether a later export started but did not finish."""
    entries = {row.folder for row in ledger.read().collect()}
    return {source.path + folder for folder in entries - {None}}, None in entries


def _build_ledger_entries(
    spark: SparkSession, folders: Iterable[str | None]
) -> DataFrame:
    return spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))


def _find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, data_columns: Sequence[str]
) -> DataFrame:
    """Return source rows missing from the target, compared on ``data_columns`` with ``EXCEPT ALL`` semantics."""
    signed_df = source_df.withColumn("_due", lit(1)).union(
        target_df.withColumn("_due", lit(-1))
    )
    passthrough_aggs = [
        max_by(name, "_due").alias(name)
        for name in source_df.columns
        if name not in data_columns
    ]
    missing_df = (
        signed_df.groupBy(*data_columns)
        .agg(F.sum("_due").alias("_copies"), *passthrough_aggs)
        .filter("_copies > 0")
    )
    return missing_df.selectExpr("*", "explode(sequence(1, _copies)) as _copy").select(
        *source_df.columns
    )
