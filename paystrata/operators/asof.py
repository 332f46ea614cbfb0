"""As-of (point-in-time) join: match each row to the record in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from paystrata.operators.keyed import all_not_null, union_all
from paystrata.operators.ordered import last_non_null, scan_in_order


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id: str,
    record_id: str,
) -> DataFrame:
    """Add ``matched``: a struct of the latest ``right`` record with equal keys at or before each ``left`` row's time.

    Ties go to the highest ``record_id``; ``matched`` is null if there is no such record. Key comparison
    is null-safe. Both sides need a non-null ``time_col`` and a unique id. The sides are unioned and the
    records forward-filled in time order, so the join never fans out.
    """
    value_cols = [name for name in right.columns if name not in keys]
    packed = right.select(
        *keys,
        time_col,
        col(record_id).alias("_record_id"),
        struct(*value_cols).alias("_record")
    )
    # Right records have a null row id and nulls sort first, so they precede left rows with the same timestamp.
    unioned = union_all([left.withColumn("_row_id", col(row_id)), packed])
    filled = scan_in_order(
        unioned,
        keys,
        [time_col, "_row_id", "_record_id"],
        matched=last_non_null(col("_record")),
    )
    return filled.filter(all_not_null("_row_id")).select(*left.columns, "matched")
