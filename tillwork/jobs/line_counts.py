"""Line counts for a list of files, with results and errors in separate outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.text import escape_line_breaks
from tillwork.plans.scratch import checkpoint
from tillwork.sources.lines import write_lines
from tillwork.sources.listed_files import count_lines


def count_listed_files(
    file_list: DataFrame, output_folder: str, error_folder: str
) -> DataFrame:
    """Count the lines in each listed file. Missing files are logged and don't fail the job.

    Writes ``counts`` under the output folder, with the newline count and name of each file found,
    and ``missing`` under the error folder, with the error for each missing or unreadable file.
    """
    counts = checkpoint(count_lines(file_list))
    is_found = F.col("found")
    file_name = escape_line_breaks(F.col("file_name"))
    count_line = F.format_string("%d %s", "newline_count", file_name)
    write_lines(counts.filter(is_found), count_line, f"{output_folder}/counts")
    error_line = F.format_string(
        "%s: %s", file_name, escape_line_breaks(F.col("error"))
    )
    write_lines(counts.filter(~is_found), error_line, f"{error_folder}/missing")
    return counts.drop("error")
