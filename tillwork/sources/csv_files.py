"""Read and write RFC 4180 CSV: CRLF line endings, quotes escaped by doubling, no trimming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.records import csv_fields, to_csv_line, has_odd_quotes
from tillwork.plans.joins import Lookup
from tillwork.plans.ordering import Ranking
from tillwork.plans.projection import with_computed
from tillwork.plans.scratch import checkpoint
from tillwork.sources.lines import drop_header_lines, log_position, open_lines
from tillwork.sources.rejects import OK

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
CRLF = "\r\n"

# An unmatched quote merges all lines up to the next one into one record. Fail above this limit.
MAX_RECORD_LINES = 100_000

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROWS_PER_PARTITION = 1 << 33


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files with headers. Empty input yields a header-only file.

    Nulls and empty strings are both written as empty fields; all other strings are preserved.
    Uses the text writer because Spark's CSV writer would convert an embedded LF to CRLF.
    """
    header = to_csv_line([F.lit(name) for name in df.columns])
    aliases = [f"value_{index}" for index in range(len(df.columns))]
    values = [F.col(name) for name in aliases]
    csv_line = F.col("plain")
    df = df.toDF(*aliases).withColumn("plain", to_csv_line(values))
    # Quote records that could otherwise be mistaken for a blank line or the header.
    quoted_line = to_csv_line(values, quote_all=True)
    record = F.when(csv_line.isin(F.lit(""), header), quoted_line).otherwise(csv_line)
    # Spark writes a file for the first partition even if empty; a null record gives it a header.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).alias("record")
    )
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    lines = placeholder.union(df.select(record)).select(
        F.concat_ws(CRLF, F.when(is_first_row, header), "record")
    )
    lines.write.option("maxRecordsPerFile", 0).mode("overwrite").text(
        folder, lineSep=CRLF
    )


def read_written_csv(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``write_csv`` output as string ``columns``, preserving embedded line breaks.

    Only values containing CRLF span lines, so lines are merged only if such a value exists.
    """
    records = spark.read.text(folder, lineSep=CRLF, recursiveFileLookup=True).toDF(
        "line"
    )
    line = F.col("line")
    if records.filter(has_odd_quotes(line)).count():
        with open_lines(spark, folder, CRLF) as lines:
            records = checkpoint(join_quoted_lines(lines, CRLF))
    return (
        records.filter(line != to_csv_line([F.lit(name) for name in columns]))
        .select(csv_fields(line, multi_line=True).alias("fields"))
        .select(
            *(F.get("fields", index).alias(name) for index, name in enumerate(columns))
        )
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = True
) -> DataFrame:
    """Read trusted CSV files, skipping each header and mapping fields to ``schema`` by position.

    Empty string fields are read as empty strings. With ``multi_line``, values may contain line
    breaks, embedded CRLF is normalized to LF, and each file is read by a single task. For
    untrusted files use ``split_records``, which accounts for every line.
    """
    # charToEscapeQuoteEscaping defaults to NUL, which the parser would drop from quoted values.
    reader = spark.read.schema(schema).options(
        **_DIALECT, charToEscapeQuoteEscaping='"'
    )
    df = reader.csv(
        path, mode="FAILFAST", multiLine=multi_line, recursiveFileLookup=True
    )
    return df.fillna("")


def join_quoted_lines(
    lines: DataFrame, line_end: str = "\n", boundaries: DataFrame | None = None
) -> DataFrame:
    """Merge each multiline record into a single ``line``, keeping its first line number.

    Within a file, lines with an odd number of quotes alternately open and close a quoted field.
    Only these boundary lines and the lines between them are shuffled, so files stay splittable.
    An unterminated field is left unchanged. If the ``file_name`` and ``line_no`` of the boundary
    lines are already checkpointed, pass them as ``boundaries`` to avoid an extra scan.
    """
    if boundaries is None:
        odd_quote_lines = lines.filter(has_odd_quotes(F.col("line")))
        boundaries = checkpoint(odd_quote_lines.select("file_name", "line_no"))
    start, end = F.min("line_no"), F.max("line_no")
    error = F.raise_error(
        F.format_string("%s, line %d: a quote stays open", "file_name", start)
    )
    line_numbers = F.when(
        end - start < MAX_RECORD_LINES, F.sequence(start, end)
    ).otherwise(error)
    line_to_record = (
        Ranking(boundaries, ["line_no"], within=["file_name"])
        .numbered()
        .groupBy("file_name", F.ceil(F.col("row_no") / 2))
        .agg(start.alias("first_line"), line_numbers.alias("spanned"))
        .withColumn("line_no", F.explode("spanned"))
        .select(log_position().alias("place"), "first_line")
    )
    keyed_lines = lines.withColumn("place", log_position())
    tagged_lines = Lookup(line_to_record, "place").join(
        keyed_lines, "left", spread_by=["line_no"]
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    multi_line_records = (
        tagged_lines.filter(F.col("first_line").isNotNull())
        .groupBy("file_name", "first_line")
        .agg(F.array_join(sorted_lines["line"], line_end))
    )
    single_line_records = tagged_lines.filter(F.col("first_line").isNull())
    return single_line_records.select("file_name", "line_no", "line").union(
        multi_line_records
    )


def split_records(
    lines: DataFrame,
    expected_count: Column | int,
    separator: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Drop headers and parse the numbered lines, adding ``fields`` and ``status`` columns.

    ``status`` is ``ok`` for exactly ``expected_count`` fields, otherwise ``bad_quoting``, ``blank``
    or ``wrong_field_count``. Set ``multi_line`` when parsing the output of ``join_quoted_lines``.
    """
    field_count = F.array_size("fields")
    status = (
        F.when(field_count == expected_count, OK)
        .when(field_count.isNull(), "bad_quoting")
        .when(field_count == 0, "blank")
        .otherwise("wrong_field_count")
    )
    fields = csv_fields(F.col("line"), separator, multi_line)
    return with_computed(drop_header_lines(lines), "fields", fields).withColumn(
        "status", status
    )


def split_records_with_header(
    lines: DataFrame, separator: str = ",", multi_line: bool = False
) -> tuple[list[str], DataFrame]:
    """Return the header's column names and the ``split_records`` output for that field count.

    One header is collected eagerly. A file with a different header fails the job when the records
    are read, because its values would map to the wrong columns. The name list is empty if there
    are no files. With ``multi_line``, quoted fields may span multiple lines.
    """
    is_header = F.col("line_no") == 1
    header_fields = csv_fields(F.ltrim("line", F.lit(BYTE_ORDER_MARK)), separator)
    header_row = lines.filter(is_header).select(header_fields).first()
    header = (header_row[0] if header_row else None) or []
    header_matches = header_fields.eqNullSafe(F.lit(header).cast("array<string>"))
    error_msg = F.concat(F.lit(f"Expected the header {header} in "), "file_name")
    validated_lines = lines.withColumn(
        "line_no",
        F.when(~is_header | header_matches, F.col("line_no")).otherwise(
            F.raise_error(error_msg)
        ),
    )
    records = join_quoted_lines(validated_lines) if multi_line else validated_lines
    return header, split_records(records, len(header), separator, multi_line)
