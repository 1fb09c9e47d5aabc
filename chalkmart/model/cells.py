"""Formats for parsing staged string values as numbers."""

from dataclasses import dataclass

from chalkmart.functions.numbers import to_number
from chalkmart.sources.layouts import GRADE_COLUMNS


@dataclass(frozen=True)
class NumberFormat:
    """A target numeric type and the formatting characters to strip before casting."""

    data_type: str
    strip: str = ""

    def read(self, column: str) -> str:
        """Return a SQL expression that parses the column as a number, yielding null if invalid."""
        return to_number(column, self.data_type, self.strip)


COUNT = NumberFormat("int", ",")
PERCENT = NumberFormat("decimal(5,2)", "%")
DAYS = NumberFormat("decimal(6,2)", ",")
FTE = NumberFormat("decimal(10,1)", ",")
AMOUNT = NumberFormat("decimal(18,2)", ",")
ANY_NUMBER = NumberFormat("decimal(18,2)", ",%")

SCHOOL_YEAR = to_number("sy", "int")
GRADE_CELLS = f"array({', '.join(GRADE_COLUMNS)})"
HAS_GRADE_CELL = f"exists({GRADE_CELLS}, cell -> {COUNT.read('cell')} IS NOT NULL)"
