"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of the input."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from paystrata.scratch import create_scratch_folder

# Intermediate arrays can take up to 100 times the memory of the input text.
SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
PACKAGE = Path(__file__).parents[1]


def _write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a uniquely named file to the shared scratch space and return its path."""
    folder = create_scratch_folder(spark)
    name = f"{uuid.uuid4().hex}{suffix}"
    folder.add_file(name, content)
    return str(folder / name)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed.

    Also limit the Arrow batch size unless the session already sets it, as several copies of a batch are held in memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if not PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(PACKAGE.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(_write_shared_file(spark, ".zip", buffer.getvalue()))


def slice_batch(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split a batch at row boundaries into slices with about ``slice_bytes`` of text. Texts are never split."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (pa.string(), pa.large_string()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    num_slices = max(round(row_sizes.sum() / slice_bytes), 1)
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(row_sizes) * num_slices // (row_sizes.sum() + 1))
        )
        + 1
    )
    for start, end in pairwise([0, *boundaries, len(row_sizes)]):
        yield [column[start:end] for column in columns]
    pa.default_memory_pool().release_unused()


def make_batch_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of an input batch."""
    prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch_slice) for batch_slice in slice_batch(columns, slice_bytes)]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
