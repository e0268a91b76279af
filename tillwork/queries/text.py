"""Line splitting and line count queries for text files and documents."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs.line_counts import count_listed_files
from tillwork.operators.text import split_lines, with_line_counts
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.sql_parts import line_counts
from tillwork.sources.archive import restore_text_files
from tillwork.sources.tables import read_table


def line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each listed file on disk, logging missing files instead of failing."""
    file_list = restore_text_files(read_table(spark, data_dir, "text_files"))
    output_dir = new_scratch_path(spark, "line-counts")
    return count_listed_files(
        file_list, output_dir, new_scratch_path(spark, "line-errors")
    )


LINE_COUNT_JOB_SQL = f"""
SELECT file_name, file_text IS NOT NULL AS found, {line_counts("file_text")} FROM text_files
"""


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text files into one row per line, with line numbers."""
    return split_lines(read_table(spark, data_dir, "text_files"))


TEXT_FILE_LINES_SQL = """
SELECT file_name, line_no, line
FROM (SELECT file_name, len(parts) AS last_no, generate_subscripts(parts, 1) AS line_no,
             unnest(parts) AS line
      FROM (SELECT file_name, string_split(file_text, chr(10)) AS parts FROM text_files))
WHERE line_no < last_no OR line <> ''
"""


def document_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each document."""
    return with_line_counts(read_table(spark, data_dir, "documents"), "text").drop(
        "text"
    )


DOCUMENT_LINE_COUNTS_SQL = f"SELECT doc_id, {line_counts('text')} FROM documents"
