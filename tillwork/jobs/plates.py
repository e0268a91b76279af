"""Vehicle plate validation job."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.plates import validate_plates
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.tables import read_with_table_schema, write_table


def check_plates(
    spark: SparkSession, reads_folder: str, output_folder: str
) -> DataFrame:
    """Validate each plate read, add a message and split valid plates into number and region.

    Writes ``plates``.
    """
    require_no_overlap(spark, output_folder, reads_folder)
    plate_reads = read_with_table_schema(spark, reads_folder, "plate_reads")
    return write_table(validate_plates(plate_reads), f"{output_folder}/plates")
