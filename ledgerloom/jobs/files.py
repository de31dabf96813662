"""Jobs over landed CSV files: header validation and per-file row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs._io import RAW_LINES
from ledgerloom.operators.constraints import check_header
from ledgerloom.sources.csv import SOURCE_HEADER, part_line_counts
from ledgerloom.sources.tables import read_table


def check_source_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files whose header does not name exactly the nine source columns."""
    lines = read_table(spark, source_dir, RAW_LINES)
    return check_header(lines, SOURCE_HEADER)


def part_file_row_counts(spark: SparkSession, landing_root: str, pattern: str = "*/part-*.csv") -> DataFrame:
    """Data rows per part file under ``landing_root`` (headers and stray files excluded).

    Every folder matching the glob is read as one table from its part files
    only; each part's header line is dropped and malformed lines are kept.
    """
    return part_line_counts(spark, landing_root, pattern)


def read_transaction_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed part files' data lines mapped to the nine source columns by each file's header."""
    from ledgerloom.sources.csv_lines import parse_lines_by_header

    return parse_lines_by_header(read_table(spark, source_dir, RAW_LINES), SOURCE_HEADER)


def read_csv_drop_malformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed part files' lines with as many fields as their own header, mapped by it; other lines are dropped."""
    rows = read_transaction_csv(spark, source_dir)
    names = [c for c in rows.columns if c not in ("source_file", "line_number", "malformed")]
    return rows.where("not malformed").select(*names, "source_file")
