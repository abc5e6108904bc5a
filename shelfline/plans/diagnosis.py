"""Trace a load failure to the step and seller that caused it.

All sellers and steps run as one Spark job, so its error identifies neither. If the error names a file, the query
plans show which step reads it. Other failures require an opt-in binary search that scans the input several times.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import getbit, lit, xxhash64

from shelfline.cleaning.cleaner import Cleaner
from shelfline.errors import ComputationError, JobError
from shelfline.imputation.imputer import Imputer

# Spark's error includes the unreadable file's path, and a delivery's path includes the seller.
_UNREADABLE_FILE = re.compile(r"FAILED_READ_FILE.*? file (\S+?)\.?\s")
_SELLER_FOLDER = re.compile("/seller=([^/]+)/")


@contextmanager
def tracing_failures(
    raw: DataFrame, cleaner: Cleaner, search: bool = False
) -> Iterator[None]:
    """Re-raise errors from reading, cleaning or writing ``raw`` with the failing step and seller."""
    try:
        yield
    except JobError:
        raise
    except Exception as error:
        if isinstance(cleaner.impute, Imputer):
            cleaner = replace(
                cleaner, impute=Imputer(cleaner.impute.cache, predictor=None)
            )
        if file_match := _UNREADABLE_FILE.search(str(error)):
            step, seller = _find_step_reading_file(file_match[1], raw, cleaner)
        else:
            step, seller = _locate_failure(raw, cleaner) if search else ("load", None)
        raise ComputationError(step, str(error), seller) from error


def _find_step_reading_file(
    path: str, raw: DataFrame, cleaner: Cleaner
) -> tuple[str, str | None]:
    """Return the first step whose query plan reads the file, and the seller if the path includes one."""
    if seller_match := _SELLER_FOLDER.search(path):
        return "read", unquote(unquote(seller_match[1]))
    step_order = cleaner.running_order
    step_index = bisect_left(
        range(len(step_order) + 1),
        True,
        key=lambda n: path in cleaner.apply(raw, *step_order[:n]).inputFiles(),
    )
    return ["read", *step_order, "write"][step_index], None


def _locate_failure(raw: DataFrame, cleaner: Cleaner) -> tuple[str, str | None]:
    step_order = cleaner.running_order

    def fails(df: DataFrame, steps: Sequence[str]) -> bool:
        try:
            cleaner.apply(df, *steps).write.format("noop").mode("append").save()
        except Exception:
            return True
        return False

    if not fails(raw, step_order):
        return "write", None
    failing_prefix = step_order[
        : bisect_left(
            range(len(step_order)), True, key=lambda n: fails(raw, step_order[:n])
        )
    ]
    step = failing_prefix[-1] if failing_prefix else "read"
    if fails(raw.select("seller"), []):
        return step, None

    # Bisect the sellers one hash bit at a time to avoid collecting the full seller list.
    candidates = raw
    for bit in range(64):
        min_seller, max_seller = candidates.select(
            F.min("seller"), F.max("seller")
        ).first()
        if min_seller == max_seller:
            break
        is_bit_set = getbit(xxhash64("seller"), lit(bit)) == 1
        candidates = candidates.filter(
            is_bit_set
            if fails(candidates.filter(is_bit_set), failing_prefix)
            else ~is_bit_set
        )
    return step, min_seller
