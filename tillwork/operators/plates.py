"""Reports on license plate reads from gates. Rows with the same ``read_id`` are duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.basics import most_frequent
from tillwork.functions.plates import (
    clean_plate,
    find_plates,
    is_valid_plate,
    plate_message,
    plate_number,
    parse_plate,
    plate_region,
)


def validate_plates(df: DataFrame, plate_col: str = "car_id") -> DataFrame:
    """Validate ``plate_col``, adding ``is_valid``, ``number``, ``region`` and ``message``."""
    parts = F.col("_parts")
    return df.withColumn("_parts", parse_plate(F.col(plate_col))).select(
        *df.columns,
        parts.isNotNull().alias("is_valid"),
        "_parts.number",
        "_parts.region",
        plate_message(parts).alias("message"),
    )


def plate_registry(reads: DataFrame) -> DataFrame:
    """Return each valid plate's number, region and read statistics, for batch or streaming data."""
    plate = F.col("car_id")
    return (
        reads.filter(is_valid_plate(plate))
        .select("read_id", "car_id")
        .distinct()
        .groupBy("car_id")
        .agg(
            plate_number(plate).alias("number"),
            plate_region(plate).alias("region"),
            F.count("*").alias("read_count"),
            F.min("read_id").alias("first_read_id"),
            F.max("read_id").alias("last_read_id"),
        )
    )


def region_summary(reads: DataFrame) -> DataFrame:
    """Return the read count, distinct plate count and most frequent plate per region.

    Ties are broken by the earliest read.
    """
    top_plate = most_frequent(
        F.col("car_id"), F.col("read_count"), F.col("first_read_id")
    )
    return (
        plate_registry(reads)
        .groupBy("region")
        .agg(
            F.sum("read_count").alias("read_count"),
            F.count("*").alias("plates"),
            top_plate.alias("top_plate"),
            F.max("read_count").alias("top_plate_reads"),
        )
    )


def repair_plates(reads: DataFrame) -> DataFrame:
    """Return each invalid plate with its ``read_count`` and ``repaired`` value, if any.

    ``seen_valid`` is true if the repaired plate also has a valid read, which supports the repair.
    """
    raw_plate = F.col("car_id")
    valid_df = (
        reads.filter(is_valid_plate(raw_plate))
        .select(raw_plate.alias("cleaned"))
        .distinct()
    )
    invalid_df = (
        reads.filter(raw_plate.isNotNull() & ~is_valid_plate(raw_plate))
        .groupBy("car_id")
        .agg(F.count_distinct("read_id").alias("read_count"))
        .withColumn("cleaned", clean_plate(raw_plate))
    )
    # Join on the cleaned text so that unrepairable plates don't cause skew on a null join key.
    return invalid_df.join(
        valid_df.withColumn("seen", F.lit(True)), "cleaned", "left"
    ).select(
        "car_id",
        "read_count",
        F.when(is_valid_plate(F.col("cleaned")), F.col("cleaned")).alias("repaired"),
        F.col("seen").isNotNull().alias("seen_valid"),
    )


def index_mentions(lines: DataFrame) -> DataFrame:
    """Return the mention count, file count and first occurrence of each plate in ``lines``."""
    return (
        lines.select(
            "file_name", "line_no", F.explode(find_plates(F.col("line"))).alias("plate")
        )
        .groupBy("plate", "file_name")
        .agg(F.count("*").alias("mentions"), F.min("line_no").alias("line_no"))
        .groupBy("plate")
        .agg(
            plate_region(F.col("plate")).alias("region"),
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
            F.min_by("line_no", "file_name").alias("first_line_no"),
        )
    )
