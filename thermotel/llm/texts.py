"""Helpers for processing text with NumPy inside tasks, in bounded-size chunks stored as a byte buffer plus offsets."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from thermotel.sources.scratch import materialize

# A task's working memory is a small multiple of this size, or of its longest text if that is larger.
CHUNK_BYTES = 4 << 20
NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Carried:
    """Passthrough columns, temporarily aliased to avoid name collisions with an operator's own columns."""

    names: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keep: Sequence[str] | None, replaced: Iterable[str] = ()
    ) -> "Carried":
        excluded = {name.lower() for name in replaced}
        return cls(
            tuple(
                name
                for name in (df.columns if keep is None else keep)
                if name.lower() not in excluded
            )
        )

    @property
    def aliases(self) -> list[str]:
        return [f"carried_{i}" for i in range(len(self.names))]

    def hidden(self) -> list[Column]:
        return [
            named(name).alias(alias) for name, alias in zip(self.names, self.aliases)
        ]

    def restored(self) -> list[Column]:
        return [
            F.col(alias).alias(name) for name, alias in zip(self.names, self.aliases)
        ]


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, mapping null to empty bytes."""
    return F.coalesce(named(text_col).cast("binary"), F.lit(b""))


def to_valid_utf8(text_col: str) -> Column:
    """Cast a text column to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(text_col).cast("string"), F.lit("")))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row`` id, unique even for duplicate rows, and materialize the result so retries cannot change it."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()), "zstd")


def transform_text_column(
    docs: DataFrame,
    text_col: str,
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the text column, preserving the column names and order of ``docs``.

    ``transform`` receives a DataFrame with a "text" column and a list of passthrough columns that it must retain.
    """
    passthrough = Carried.of(docs, None, [text_col])
    transformed_df = transform(
        docs.select(named(text_col).alias("text"), *passthrough.hidden()),
        passthrough.aliases,
    )
    restored_cols = dict(zip(passthrough.names, passthrough.restored()))
    return transformed_df.select(
        *(restored_cols.get(name, F.col("text").alias(name)) for name in docs.columns)
    )


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each chunk of ``input_cols``, passed as Arrow arrays."""
    added_schema = StructType.fromDDL(schema)
    passthrough = Carried.of(df, keep, added_schema.names)
    num_inputs = len(input_cols)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    output_names = [*passthrough.aliases, *added_schema.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            computed = map(
                _to_arrow_array, compute(*chunk.columns[:num_inputs]), arrow_types
            )
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[num_inputs:], *computed], output_names
            )

    input_df = df.select(
        *(col.alias(f"source_{i}") for i, col in enumerate(input_cols)),
        *passthrough.hidden(),
    )
    result_df = input_df.mapInArrow(
        append_columns,
        StructType([*input_df.schema.fields[num_inputs:], *added_schema.fields]),
    )
    return result_df.select(*passthrough.restored(), *added_schema.names)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks whose first (string or list) column is about ``chunk_bytes``."""
    for batch in batches:
        first_col = batch.column(0)
        if pa.types.is_list(first_col.type):
            row_bytes = (
                pc.list_value_length(first_col).fill_null(0).to_numpy()
                * first_col.type.value_type.byte_width
            )
        else:
            row_bytes = pc.binary_length(first_col).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_bytes)[:-1] // chunk_bytes, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to ``table[byte]``."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with its character's class. ``classes`` holds one byte per code point."""
    byte_classes = translate_bytes(data, classes[:256].tobytes())
    lead_positions = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_positions].astype(np.int32)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for i in range(1, 4):
        code_points = np.where(
            widths > i,
            code_points << 6 | data.take(lead_positions + i, mode="clip") & 0x3F,
            code_points,
        )
    multibyte_classes = classes.take(code_points, mode="clip")
    for i in range(4):
        byte_classes.put(
            lead_positions[widths > i] + i, multibyte_classes[widths > i], mode="clip"
        )
    return byte_classes


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values in ``mask``, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
