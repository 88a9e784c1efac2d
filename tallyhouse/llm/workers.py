"""Helpers for running Python text processing on the executors in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema

import tallyhouse
from tallyhouse.llm.arrays import sizes_to_offsets, run_offsets
from tallyhouse.llm.text import or_empty
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources import folders
from tallyhouse.sources.schemas import as_struct

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Intermediate arrays take tens of times a chunk's size. A per-row overhead bounds the row count even for empty texts.
_CHUNK_BYTES, _ROW_BYTES = 1 << 19, 128

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def with_udf_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    text: Column | str,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns in `schema`, computed by `func` from a list of texts and one Arrow array per extra column.

    Only these inputs are serialized to Python. All other columns stay in the JVM.
    """
    _prepare_executors(df.sparkSession)
    return_type = as_struct(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        chunk_results = [
            func(texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays))
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(chunk_results)

    result = arrow_udf(process_batch, return_type)(sanitize_text(text), *extra_columns)
    return df.withColumns({name: result[name] for name in return_type.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield dictionaries of columns that match `schema`."""
    _prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(as_struct(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_chunk_slices(
    texts: pa.Array, group_offsets: np.ndarray | None = None
) -> Iterator[slice]:
    """Return slices of about 512 KiB each, never splitting a text or a group delimited by `group_offsets`."""
    split_points = np.arange(len(texts) + 1) if group_offsets is None else group_offsets
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        split_points[:-1]
    ]
    chunk_offsets = split_points[run_offsets(byte_offsets // _CHUNK_BYTES)].tolist()
    return map(slice, chunk_offsets, chunk_offsets[1:])


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of the `text` column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in iter_chunk_slices(batch["text"]))


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with the offsets of their complete groups. Rows must be sorted by `key` into size-bounded groups."""
    pending_group = None
    for batch in batches:
        rows = pa.concat_batches([pending_group, batch]) if pending_group else batch
        group_offsets = run_offsets(rows[key].to_numpy())[:-1]
        yield rows, group_offsets
        pending_group = rows[int(group_offsets[-1]) :]
    if pending_group:
        yield pending_group, np.array([0, len(pending_group)])


def iter_group_chunks(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Split batches like `iter_text_chunks`, but keep each group from `iter_complete_groups` in a single chunk."""
    for rows, group_offsets in iter_complete_groups(batches, key):
        yield from (
            rows[chunk] for chunk in iter_chunk_slices(rows["text"], group_offsets)
        )


def _prepare_executors(spark: SparkSession) -> None:
    """Distribute this library to the executors, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        path = f"{new_scratch_path(spark, 'library')}.zip"
        file_system, archive_path = folders.resolve_path(spark, path)
        with closing(file_system.create(archive_path, False)) as stream:
            stream.write(_build_library_archive())
        file_system.deleteOnExit(archive_path)
        spark.sparkContext.addPyFile(file_system.makeQualified(archive_path).toString())
        _prepared_contexts.add(spark.sparkContext)


def _build_library_archive() -> bytes:
    package_dir = Path(tallyhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
