"""CSV files held as text lines, parsed by each file's own header.

Daily drops do not always list their columns in the same order; the header line of
each file says which.  Parsing line by line against that file's header maps every
field by name, which a single schema applied to a whole folder cannot do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import csv_fields
from ledgerloom.operators.joins import join_small
from ledgerloom.sources.csv import standardize_header_name

PART_FILE = r"(^|/)part-[^/]*\.csv$"


def parse_lines_by_header(
    lines: DataFrame,
    columns: Sequence[str],
    file_pattern: str | None = PART_FILE,
    file_col: str = "source_file",
    line_number_col: str = "line_number",
    line_col: str = "line",
) -> DataFrame:
    """One row per non-empty data line of the files matching ``file_pattern``.

    Output: the file, the line number, one text column per name of ``columns``
    (in lower snake case; NULL for an empty field or a name the file's header
    lacks) and ``malformed`` (the line has more or fewer fields than its header).
    Fields are split with RFC 4180 quoting.  Headers are one row per file and are
    broadcast when there are few enough files, else joined by file name.
    """
    if file_pattern:
        lines = lines.where(F.col(file_col).rlike(file_pattern))
    headers = lines.where(F.col(line_number_col) == 1).select(
        file_col, csv_fields(F.col(line_col)).alias("__header"))
    body = lines.where((F.col(line_number_col) > 1) & (F.col(line_col) != ""))
    joined = join_small(body, headers, on=file_col, how="inner")
    fields = csv_fields(F.col(line_col))
    parsed = joined.select(file_col, line_number_col, "__header", fields.alias("__fields"))

    def field(name: str):
        pos = F.array_position(F.col("__header"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
        return F.when(value != "", value).alias(standardize_header_name(name))

    return parsed.select(
        file_col, line_number_col, *[field(c) for c in columns],
        (F.size("__fields") != F.size("__header")).alias("malformed"),
    )
