"""DuckDB reference SQL for the landing folder queries, run against ``landing_lines``."""

from __future__ import annotations

from cloakroom.queries.common_sql import ERASURES, normalize_sql

_PARSED_FILES_CTE = r"""
WITH texts AS (
    SELECT file_name, line_no, regexp_replace(
        if(line_no = min(line_no) OVER (PARTITION BY file_name), regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
        '\r$', '') AS text
    FROM landing_lines
), filled AS (
    SELECT *, row_number() OVER in_file = 1 AS is_header, if(contains(first(text) OVER in_file, ';'), ';', ',') AS sep
    FROM texts WHERE trim(text, ' ') <> '' WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(sep || text, sep || '(("([^"]|"")*)?[^' || sep || ']*)', 1),
        lambda raw: if(starts_with(raw, '"'),
            replace(regexp_extract(raw, '^"(([^"]|"")*)', 1), '""', '"') || regexp_replace(raw, '^"([^"]|"")*"?', ''),
            raw)) AS fields
    FROM filled
), headers AS (
    SELECT file_name, coalesce(fields, []) AS header, list_transform(header, lambda name: lower(name)) AS names
    FROM (SELECT DISTINCT file_name FROM landing_lines) LEFT JOIN (FROM split WHERE is_header) USING (file_name)
), data_rows AS (
    SELECT file_name, line_no, names, list_transform(fields, lambda field: nullif(field, '')) AS fields
    FROM split JOIN headers USING (file_name) WHERE NOT is_header
), records AS (
    SELECT file_name, line_no, len(fields) <> len(names) AS ragged,
        nullif(regexp_extract(fields[list_position(names, 'id')], '^[0-9]{1,18}$'), '')::BIGINT AS id,
        fields[list_position(names, 'name_')] AS name_,
        fields[list_position(names, 'email')] AS email,
        fields[list_position(names, 'tcnumber')] AS tcnumber,
        fields[list_position(names, 'telnr')] AS telnr,
        fields[list_position(names, 'city')] AS city,
        fields[list_position(names, 'segment')] AS segment,
        nullif(regexp_extract(fields[list_position(names, 'balance')], '^-?[0-9]{1,10}(\.[0-9]{1,2})?$'), '')
            ::DECIMAL(12, 2) AS balance
    FROM data_rows
), header_fields AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM headers
), cells AS (
    SELECT file_name, column_no, column_name, fields[column_no] AS value
    FROM header_fields LEFT JOIN data_rows USING (file_name)
)
"""

FILE_SIZES = "SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes FROM landing_lines GROUP BY ALL"

RECORDS = f"{_PARSED_FILES_CTE} SELECT * EXCLUDE (line_no, ragged) FROM records"

PSEUDONYMIZED_RECORDS = f"{_PARSED_FILES_CTE} SELECT file_name, id, name_, email, sha256(email) AS customer_pseudo_id FROM records"

OUTPUT_COUNTS = f"""{_PARSED_FILES_CTE}
SELECT 'keys' AS output_name, count(*) AS row_count, count(id) AS id_count FROM (SELECT DISTINCT id FROM records)
UNION ALL SELECT 'protected', count(id), count(DISTINCT id) FROM records
UNION ALL SELECT 'rejected', count(*), 0 FROM records WHERE id IS NULL
UNION ALL SELECT 'anonymized', count(*), count(DISTINCT id) FROM records
UNION ALL SELECT 'comparison', count(*), count(DISTINCT id) FROM records a JOIN records b USING (file_name, id)
"""

COLUMN_TYPES = rf"""{_PARSED_FILES_CTE}, tested AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS whole FROM cells
)
SELECT file_name, column_no, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(try_cast(value AS INT)) FILTER (whole) = count(value) THEN 'int'
        WHEN count(try_cast(value AS BIGINT)) FILTER (whole) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?0*[0-9]{{1,38}}')) THEN 'decimal'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN count(*) FILTER (length(value) = 10 AND try_cast(value AS DATE)::VARCHAR = value) = count(value)
            THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    inferred_type NOT IN ('string', 'date') AND bool_or(regexp_matches(value, '^(\+|0[0-9])')) AS loses_text
FROM tested GROUP BY file_name, column_no, column_name
"""

UNPROTECTED_COLUMNS = rf"""{_PARSED_FILES_CTE}, shaped AS (
    SELECT *, CASE
        WHEN regexp_full_match(trim(value, ' '), '[^@ ]+@[^@ ]+\.[^@ ]+') THEN 'email'
        WHEN regexp_full_match(trim(value, ' '), '[0-9]{{11}}') THEN 'national_id'
        WHEN regexp_full_match(translate(value, ' ()+-', ''), '[0-9]{{12}}') THEN 'phone'
    END AS shape
    FROM cells WHERE lower(column_name) NOT IN ('name_', 'email', 'tcnumber', 'telnr')
)
SELECT file_name, column_no, column_name, count(value) AS filled_values,
    count(*) FILTER (shape = 'email') AS email_values,
    count(*) FILTER (shape = 'national_id') AS national_id_values,
    count(*) FILTER (shape = 'phone') AS phone_values,
    2 * count(shape) > count(value) AS flagged
FROM shaped GROUP BY ALL
"""

VALIDATION_REPORT = f"""{_PARSED_FILES_CTE}, judged AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, ragged, id) AS same_id FROM records
)
SELECT file_name,
    coalesce(array_to_string(list_filter(['id', 'name_', 'email', 'tcnumber', 'telnr'],
        lambda name: NOT list_contains(names, name)), ','), '') AS missing_columns,
    count(line_no) AS data_rows,
    count(*) FILTER (ragged) AS ragged_rows,
    count(*) FILTER (NOT ragged AND id IS NULL) AS bad_id_rows,
    count(id) FILTER (NOT ragged) AS good_rows,
    count(DISTINCT id) FILTER (NOT ragged AND same_id > 1) AS repeated_ids
FROM headers LEFT JOIN judged USING (file_name) GROUP BY file_name, names
"""

LOAD_LEDGER = f"""{_PARSED_FILES_CTE}, contents AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content FROM landing_lines GROUP BY file_name
), entries AS (
    SELECT file_name, if(file_name < '20250201', 1, 2) AS run_no,
        nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
    FROM contents
)
SELECT entries.*, count(line_no) FILTER (copy_of IS NULL) AS rows_loaded
FROM entries LEFT JOIN records USING (file_name) GROUP BY ALL
"""

ERASED_LINE_COUNTS = f"""{_PARSED_FILES_CTE}, marked AS (
    SELECT *, id IN (SELECT id FROM {ERASURES})
        OR nullif({normalize_sql("email")}, '') IN (SELECT {normalize_sql("email")} FROM {ERASURES}) AS erased
    FROM records
)
SELECT file_name, count(line_no) AS rows_before, count(*) FILTER (erased) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM headers LEFT JOIN marked USING (file_name) GROUP BY file_name
"""
