"""Loading of stored weekly KPI boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.boards import board_cells, surplus_values
from ..session import new_work_path
from ..sinks.tables import read_kpi_table, write_table
from ..sources.tables import read_table


def run_weekly_boards_load(spark: SparkSession, boards: DataFrame, root: str) -> DataFrame:
    """Write the long table of cells, and the values without a week to a quarantine table."""
    cells = board_cells(boards)
    write_table(cells, f"{root}/cells")
    write_table(surplus_values(boards), f"{root}/quarantine")
    return read_kpi_table(spark, f"{root}/cells", cells.schema)


def weekly_boards_load(spark, tables_dir) -> DataFrame:
    return run_weekly_boards_load(spark, read_table(spark, tables_dir, "weekly_boards"), new_work_path(spark, "boards"))
