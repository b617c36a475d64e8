"""Geohash cells as native expressions.

A geohash of a given length names one box of a regular grid. Scans, shuffles and joins carry the box as
an integer *cell* (its row and column), which is cheaper to compute, hash and compare than text and makes
neighbours a matter of adding one. The text is spelled out last, once rows have been aggregated.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotel.functions.columns import ColumnOrName, as_column
from thermotel.functions.earth import is_valid_position

# The standard geohash digits.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_PRECISION = 12
_MAX_AXIS_BITS = 5 * MAX_PRECISION // 2


def _build_digit_table() -> str:
    """The alphabet indexed by three bits of the leading axis followed by two bits of the other axis."""

    def interleave(lead: int, other: int) -> int:
        return (
            (lead & 4) << 2
            | (other & 2) << 2
            | (lead & 2) << 1
            | (other & 1) << 1
            | lead & 1
        )

    return "".join(
        ALPHABET[interleave(lead, other)] for lead in range(8) for other in range(4)
    )


_DIGITS = _build_digit_table()


def _axis_index(degrees: Column, span: float, bits: int) -> Column:
    """Which of ``2 ** bits`` equal slices of the axis holds the value; an edge belongs to the upper one.

    Dividing before shifting to the origin keeps this exact: ``-1e-20 + 90`` would round onto the equator.
    """
    steps = F.floor(degrees.cast("double") / (span / 2**_MAX_AXIS_BITS))
    finest = F.least(steps + 2 ** (_MAX_AXIS_BITS - 1), F.lit(2**_MAX_AXIS_BITS - 1))
    return F.shiftright(finest, _MAX_AXIS_BITS - bits)


@dataclass(frozen=True)
class Grid:
    """The boxes of all geohashes with ``precision`` characters. Rows count north, columns east."""

    precision: int

    def __post_init__(self) -> None:
        if not 1 <= self.precision <= MAX_PRECISION:
            raise ValueError(
                f"geohash precision must be from 1 to {MAX_PRECISION}, not {self.precision}"
            )

    @property
    def row_bits(self) -> int:
        return 5 * self.precision // 2

    @property
    def column_bits(self) -> int:
        return 5 * self.precision - self.row_bits

    @property
    def height(self) -> float:
        """The degrees of latitude that a cell spans."""
        return 180.0 / 2**self.row_bits

    @property
    def width(self) -> float:
        """The degrees of longitude that a cell spans."""
        return 360.0 / 2**self.column_bits

    @property
    def size(self) -> int:
        """The number of cells on the globe, and so a bound on any table with one row per cell."""
        return 32**self.precision

    def cell(
        self, lat: ColumnOrName, lng: ColumnOrName, strict: bool = False
    ) -> Column:
        """The cell of a position, or null without a valid one.

        With ``strict``, a NaN or out-of-range coordinate fails the job; a missing one still gives null.
        """
        lat, lng = as_column(lat), as_column(lng)
        row = _axis_index(lat, 180.0, self.row_bits)
        column = _axis_index(lng, 360.0, self.column_bits)
        cell = F.when(is_valid_position(lat, lng), self._pack(row, column))
        if strict:
            complaint = F.format_string("invalid position: %s, %s", lat, lng)
            cell = cell.when(
                lat.isNotNull() & lng.isNotNull(), F.raise_error(complaint)
            )
        return cell

    def row(self, cell: ColumnOrName) -> Column:
        return F.shiftright(as_column(cell), self.column_bits)

    def column(self, cell: ColumnOrName) -> Column:
        return as_column(cell).bitwiseAND(2**self.column_bits - 1)

    def geohash(self, cell: str) -> Column:
        """The geohash text of the cells in the named column.

        Each character is a few bit operations and a table lookup. Spell the longest geohash once and take
        prefixes of it: several long ones make a generated method too large for the JVM to compile.
        """
        # Each axis as (offset of its lowest bit in the cell, bits not yet spelled). They take turns leading.
        lead = (0, self.column_bits)
        other = (self.column_bits, self.row_bits)
        characters = []
        for _ in range(self.precision):
            lead = (lead[0], lead[1] - 3)
            other = (other[0], other[1] - 2)
            index = f"shiftleft(shiftright({cell}, {sum(lead)}) & 7, 2) | (shiftright({cell}, {sum(other)}) & 3)"
            characters.append(f"get(split('{_DIGITS}', ''), int({index}))")
            lead, other = other, lead
        return F.expr(f"concat({', '.join(characters)})")

    def parent(self, cell: ColumnOrName, coarser: "Grid") -> Column:
        """The cell of the coarser grid that contains this one: a prefix of the geohash."""
        row = F.shiftright(self.row(cell), self.row_bits - coarser.row_bits)
        return coarser._pack(
            row, F.shiftright(self.column(cell), self.column_bits - coarser.column_bits)
        )

    def shifted(
        self, cell: ColumnOrName, north: Column | int, east: Column | int
    ) -> Column:
        """The cell that many steps away. It wraps across the 180th meridian and is null beyond a pole."""
        row = self.row(cell) + north
        column = (self.column(cell) + east).bitwiseAND(2**self.column_bits - 1)
        return F.when(row.between(0, 2**self.row_bits - 1), self._pack(row, column))

    def around(self, cell: str) -> Column:
        """An array of the cell in the named column and the eight around it, or five at a pole."""
        row = f"shiftright({cell}, {self.column_bits})"
        last_column = 2**self.column_bits - 1
        south_to_north = ", ".join(
            f"shiftleft({row} + {north}, {self.column_bits}) | (({cell} + {east}) & {last_column})"
            for north in (-1, 0, 1)
            for east in (-1, 0, 1)
        )
        too_far_south, too_far_north = (
            f"3 * int({row} = {end})" for end in (0, 2**self.row_bits - 1)
        )
        return F.expr(
            f"slice(array({south_to_north}), 1 + {too_far_south}, 9 - {too_far_south} - {too_far_north})"
        )

    def bounds(self, cell: ColumnOrName) -> dict[str, Column]:
        """The exact edges of the cell's box, in degrees."""
        south = self.row(cell) * self.height - 90
        west = self.column(cell) * self.width - 180
        return {
            "south": south,
            "west": west,
            "north": south + self.height,
            "east": west + self.width,
        }

    def _pack(self, row: Column, column: Column) -> Column:
        return F.shiftleft(row, self.column_bits).bitwiseOR(column)


# Hotels meet weather in 4-character cells: about 39 by 20 km at the equator, 1,048,576 on the globe.
CELLS = Grid(4)
