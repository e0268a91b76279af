"""Queries that validate, summarise, repair, index and register vehicle plates."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.functions.plates import (
    INVALID_MESSAGE,
    LATIN_HOMOGLYPHS,
    PLATE_LETTERS,
    VALID_MESSAGE,
)
from tillwork.jobs.plates import check_plates
from tillwork.operators import plates
from tillwork.operators.text import split_lines
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.text import TEXT_FILE_LINES_SQL
from tillwork.sources.tables import read_table, table_path
from tillwork.streaming.plates import stream_plate_registry
from tillwork.streaming.replay import replay_table

_PLATE = rf"'[{PLATE_LETTERS}]\p{{Nd}}{{3}}[{PLATE_LETTERS}]{{2}}\p{{Nd}}{{2,3}}'"


def plate_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each plate read and return its validity flag, number, region and message."""
    return check_plates(
        spark, table_path(data_dir, "plate_reads"), new_scratch_path(spark, "plates")
    )


PLATE_CHECK_JOB_SQL = f"""
SELECT read_id, car_id, coalesce(regexp_full_match(car_id, {_PLATE}), false) AS is_valid,
       CASE WHEN is_valid THEN car_id[:6] END AS number,
       CASE WHEN is_valid THEN car_id[7:] END AS region,
       if(is_valid, printf('{VALID_MESSAGE}', number, region), '{INVALID_MESSAGE}') AS message
FROM plate_reads
"""


def plate_registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate all plate reads and return the final vehicle registry."""
    replay = replay_table(read_table(spark, data_dir, "plate_reads"))
    output_folder = new_scratch_path(spark, "plate-stream")
    return stream_plate_registry(spark, replay.folder, output_folder, **replay.sizing)


PLATE_REGISTRY_STREAM_SQL = f"""
SELECT car_id, car_id[:6] AS number, car_id[7:] AS region, count(DISTINCT read_id) AS read_count,
       min(read_id) AS first_read_id, max(read_id) AS last_read_id
FROM plate_reads WHERE regexp_full_match(car_id, {_PLATE}) GROUP BY car_id
"""


def plate_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read count, distinct vehicle count and most frequent plate for each region."""
    return plates.region_summary(read_table(spark, data_dir, "plate_reads"))


PLATE_REGION_SUMMARY_SQL = f"""
WITH registry AS ({PLATE_REGISTRY_STREAM_SQL})
SELECT region, sum(registry.read_count)::BIGINT AS read_count, count(*) AS plates,
       first(car_id ORDER BY registry.read_count DESC, first_read_id) AS top_plate,
       max(registry.read_count) AS top_plate_reads
FROM registry GROUP BY 1
"""


def plate_lookalike_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid plates, repairing those with only homoglyph, case or separator errors."""
    return plates.repair_plates(read_table(spark, data_dir, "plate_reads"))


PLATE_LOOKALIKE_REPAIR_SQL = rf"""
WITH invalid AS (
    SELECT car_id, count(DISTINCT read_id) AS read_count,
           translate(regexp_replace(car_id, '[ \t\r\n-]', '', 'g'),
                     '{LATIN_HOMOGLYPHS}' || lower('{LATIN_HOMOGLYPHS}{PLATE_LETTERS}'),
                     repeat('{PLATE_LETTERS}', 3)) AS cleaned,
           CASE WHEN regexp_full_match(cleaned, {_PLATE}) THEN cleaned END AS repaired
    FROM plate_reads WHERE NOT regexp_full_match(car_id, {_PLATE}) GROUP BY car_id
)
SELECT car_id, read_count, repaired,
       coalesce(repaired IN (SELECT car_id FROM plate_reads), false) AS seen_valid
FROM invalid
"""


def plates_in_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid plates from text files, with the location of each plate's first occurrence."""
    return plates.index_mentions(split_lines(read_table(spark, data_dir, "text_files")))


PLATES_IN_TEXT_FILES_SQL = rf"""
WITH words AS (
    SELECT file_name, line_no, unnest(regexp_extract_all(line, '[\pL\p{{Nd}}]+')) AS plate
    FROM ({TEXT_FILE_LINES_SQL})
)
SELECT plate, plate[7:] AS region, count(*) AS mentions, count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file, first(line_no ORDER BY file_name, line_no) AS first_line_no
FROM words WHERE regexp_full_match(plate, {_PLATE}) GROUP BY plate
"""
