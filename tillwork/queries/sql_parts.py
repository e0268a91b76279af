"""DuckDB expressions and common table expressions (CTEs) shared by the SQL queries."""


def iso_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as an ISO date, yielding null if it is invalid."""
    return f"""CASE
    WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {expr} >= '0001'
    THEN try_cast({expr} AS DATE) END"""


def sum_money(expr: str) -> str:
    """Return SQL for the exact sum of ``expr`` cast to double, or 0 if there are no values."""
    return f"coalesce(sum({expr}), 0)::DOUBLE"


def line_counts(expr: str) -> str:
    """Return SQL that derives the ``newline_count`` and ``line_count`` columns from ``expr``."""
    return f"""len(string_split({expr}, chr(10))) - 1 AS newline_count,
    newline_count + ({expr} <> '' AND NOT ends_with({expr}, chr(10)))::BIGINT AS line_count"""


LOOKUP = """lookup AS (
    SELECT user_id, arg_max_null(category, seq) AS category, min(seq) AS first_seq
    FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
)"""

BUYERS = (
    f"{LOOKUP}, buyers AS (SELECT user_id, category FROM lookup WHERE category <> '')"
)

FUNNEL_COUNTS = f"""{BUYERS}, funnel_counts AS (
    SELECT coalesce(source, '') AS source, category,
           count(*) AS visit_count, count(DISTINCT user_id) AS buyers
    FROM visits JOIN buyers USING (user_id) GROUP BY 1, 2
)"""

COMPLETED = f"""completed AS (
    SELECT *, {iso_date("purchase_date")} AS order_day,
           left(order_day::VARCHAR, 7) AS month_label,
           left(order_day::VARCHAR, 4) || 'Q' || quarter(order_day) AS quarter_label
    FROM shop_orders WHERE order_status = 'Completed'
)"""

DATED = f"{COMPLETED}, dated AS (SELECT * FROM completed WHERE order_day IS NOT NULL)"


def profiles(orders_table: str, sort_key: str) -> str:
    """Return the customer ``profiles`` CTE for ``orders_table``, breaking ties by ``sort_key``."""
    return f"""kept AS (
    SELECT * FROM {orders_table} WHERE order_status = 'Completed' AND customer_id IS NOT NULL
), preferred AS (
    SELECT customer_id, payment_method AS preferred_payment
    FROM kept WHERE payment_method IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, min({sort_key})) = 1
), profiles AS (
    SELECT customer_id, count(*) AS order_count, coalesce(sum(total_price), 0) AS exact_spend,
           {sum_money("total_price")} AS total_spend, {sum_money("addon_total")} AS addon_spend,
           preferred_payment
    FROM kept LEFT JOIN preferred USING (customer_id) GROUP BY customer_id, preferred_payment
)"""


_CSV_FIELDS = """CASE WHEN line = '' THEN [] ELSE list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
) END"""

VISIT_LINES = f"""visit_lines AS (
    SELECT file_name, line_no, len(fields)::INT AS field_count, len(fields) = 2 AS is_good,
           CASE WHEN is_good THEN fields[1] END AS user_id,
           CASE WHEN is_good THEN fields[2] END AS source
    FROM (SELECT *, {_CSV_FIELDS} AS fields FROM visit_log WHERE line_no > 1)
)"""

EXPORT_FIELDS = f"""export_fields AS (
    SELECT file_name, line_no, list_transform(
        fields,
        lambda field: CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN field END
    ) AS fields
    FROM (SELECT *, {_CSV_FIELDS} AS fields FROM order_export WHERE line_no > 1)
    WHERE len(fields) = 10
)"""

EXPORTED = f"""{EXPORT_FIELDS}, exported AS (
    SELECT file_name, line_no, fields[1]::BIGINT AS customer_id, fields[2] AS order_status,
           fields[3] AS payment_method, fields[4] AS product_type, fields[5]::BIGINT AS quantity,
           fields[6]::DECIMAL(12, 2) AS total_price, fields[7] AS extras,
           fields[8]::DECIMAL(12, 2) AS addon_total, fields[9] AS shipping_type,
           {iso_date("fields[10]")} AS purchase_date
    FROM export_fields
)"""

PURCHASE_LINES = """purchase_objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \\t]*[{]')
                   THEN line::JSON END AS object
    FROM purchase_log WHERE line_no > 1
), purchase_values AS (
    SELECT *, list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract(object, '$.*')) AS contents,
           contents[list_position(names, 'user_id')] AS raw_user,
           contents[list_position(names, 'category')] AS raw_category
    FROM purchase_objects
), purchase_lines AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
                WHEN object IS NULL THEN 'malformed'
                WHEN NOT list_has_all(names, ['user_id', 'category']) THEN 'missing_key'
                WHEN json_type(raw_user) = 'VARCHAR'
                     AND coalesce(json_type(raw_category), 'NULL') IN ('VARCHAR', 'NULL') THEN 'ok'
                ELSE 'wrong_type' END AS status,
           CASE WHEN status = 'ok' THEN raw_user ->> '$' END AS user_id,
           CASE WHEN status = 'ok' THEN raw_category ->> '$' END AS category
    FROM purchase_values
)"""

LOG_LOOKUP = f"""{PURCHASE_LINES}, log_lookup AS (
    SELECT user_id, last(category ORDER BY file_name, line_no) AS category,
           min(file_name) AS first_file, first(line_no ORDER BY file_name, line_no) AS first_line_no
    FROM purchase_lines WHERE status = 'ok' GROUP BY user_id
)"""

PARSED_RANGES = f"""parsed_ranges AS (
    SELECT range_id, {iso_date("start_date")} AS start_day, {iso_date("end_date")} AS end_day
    FROM date_ranges
)"""

RANGE_DAYS = f"""{PARSED_RANGES}, range_days AS (
    SELECT *, start_day + (day_no - 1) AS calendar_day
    FROM (SELECT *, unnest(generate_series(1, end_day - start_day + 1))::INT AS day_no
          FROM parsed_ranges)
)"""
