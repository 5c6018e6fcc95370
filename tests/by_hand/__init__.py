"""Boundary test cases for each job's rules, with manually calculated expected results.

Dates and timestamps are written as strings, and the reporting time is 2021-06-30 12:00:00.
"""

from collections.abc import Sequence


class Case:
    """A job's input `tables` and its `expected` output rows after applying the `where` filter."""

    def __init__(
        self, expected: Sequence[tuple], where: str = "true", **tables: Sequence[tuple]
    ):
        self.expected = expected
        self.where = where
        self.tables = tables
