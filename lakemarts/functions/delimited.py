"""Extract selected fields by position from wide delimited records.

Spark's CSV reader tolerates unclosed quotes and validates only the selected columns, so it cannot
reliably detect malformed records. This module uses a single regular expression to validate the
whole line and capture the selected fields, without allocating strings for the others.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DelimitedLayout:
    """A record layout with exactly ``width`` fields and the 1-based ``positions`` to extract.

    A double-quoted field may contain the delimiter, and escapes a quote by doubling it. In a field
    that does not start with a quote, quotes are literal characters.
    """

    delimiter: str
    width: int
    positions: Mapping[str, int]
    null_tokens: tuple[str, ...] = ("",)

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter == '"'
            or self.delimiter.isalnum()
        ):
            raise ValueError(f"cannot use {self.delimiter!r} as a delimiter")
        if not all(1 <= position <= self.width for position in self.positions.values()):
            raise ValueError(f"positions must lie between 1 and {self.width}")

    def pick(self, line: Column) -> Column:
        """Return an array of selected fields in line order, quotes intact; empty if malformed."""
        boundaries = [0, *self._wanted, self.width + 1]
        skip_counts = [end - start - 1 for start, end in pairwise(boundaries)]
        line_pattern = f"({self._field})".join(
            f"(?:{self._field}){{{count}}}+" for count in skip_counts
        )
        replacement = "".join(f"${group}" for group in range(1, len(skip_counts)))
        selected_text = F.regexp_replace(
            self._terminated(line), rf"(?s)\A(?:{line_pattern}|.*+)\z", replacement
        )
        field_pattern = f"({self._content}){re.escape(self.delimiter)}"
        return F.regexp_extract_all(selected_text, F.lit(field_pattern), 1)

    def values(self, fields: Column) -> dict[str, Column]:
        """Map each field name to its unquoted value or null, given the result of :meth:`pick`."""
        return {
            name: self._value(F.get(fields, self._wanted.index(position)))
            for name, position in self.positions.items()
        }

    def quotes_are_closed(self, line: Column) -> Column:
        """Check that every field that starts with a quote also ends with one."""
        return self._terminated(line).rlike(rf"\A(?:{self._field})*+\z")

    def has_text_after_a_quote(self, line: Column) -> Column:
        """Check whether the first malformed field has trailing text after its closing quote."""
        return line.rlike(
            rf'\A(?:{self._field})*+(?:"[^"]*+")++[^"{re.escape(self.delimiter)}]'
        )

    @property
    def _wanted(self) -> list[int]:
        return sorted(set(self.positions.values()))

    @property
    def _content(self) -> str:
        """Regex for an empty, unquoted or quoted field.

        The first character determines the alternative, so matching takes linear time.
        """
        delimiter = re.escape(self.delimiter)
        return rf'(?:|[^"{delimiter}][^{delimiter}]*+|(?:"[^"]*+")++)'

    @property
    def _field(self) -> str:
        return self._content + re.escape(self.delimiter)

    def _terminated(self, line: Column) -> Column:
        return F.concat(line, F.lit(self.delimiter))

    def _value(self, field: Column) -> Column:
        null_values = [*self.null_tokens, *(f'"{token}"' for token in self.null_tokens)]
        unquoted = F.substring(field, 2, F.length(field) - 2)
        return (
            F.when(field.isin(null_values), None)
            .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
            .otherwise(field)
        )
