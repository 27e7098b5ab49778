"""Parsing and loading rules in DuckDB SQL, as CTEs shared by the plans' queries."""

DATA_COLUMNS_SQL = (
    "anzsic_code, area_code, observation_year, geographic_count, economic_count"
)
CELL_KEY_SQL = "anzsic_code, area_code, observation_year"
COMPLETE_CELL_KEY_SQL = (
    "anzsic_code IS NOT NULL AND area_code IS NOT NULL AND observation_year IS NOT NULL"
)
LOAD_TIME_SQL = "TIMESTAMP '2025-01-01' AS ingestion_timestamp"
STAGING_COLUMNS_SQL = f"{DATA_COLUMNS_SQL}, ingestion_timestamp, area_year_combined"

CURRENT_CELLS_CTE = f"""
cells AS (
    SELECT *, count(*) OVER (PARTITION BY {CELL_KEY_SQL}) AS versions
    FROM raw_units WHERE {COMPLETE_CELL_KEY_SQL}
    QUALIFY row_number() OVER (PARTITION BY {CELL_KEY_SQL} ORDER BY record_id DESC) = 1
)"""

LATEST_UPDATES_CTE = f"""
latest AS (
    SELECT * FROM unit_updates WHERE {COMPLETE_CELL_KEY_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY {CELL_KEY_SQL} ORDER BY issued_at DESC NULLS LAST, update_id DESC) = 1
)"""


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INT) END"


# split_lines holds all non-blank lines; scanned parses the data lines; shaped maps them to the
# staging schema; staged keeps the rows that satisfy the table's length limits.
PERMISSIVE_SCAN_CTES = rf"""
split_lines AS (
    SELECT file_id, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [nullif(CASE WHEN regexp_full_match(f, '"[^"]*"?') THEN replace(f, '"', '')
                        ELSE f END, '')
            FOR f IN regexp_extract_all(rtrim(line_text, chr(13)) || chr(10),
                                        '("[^"\n]*"|"[^"\n]*\n|[^,\n]*)(?:[,\n]|$)', 1)
                     .list_transform(lambda f: rtrim(f, chr(10)))] AS f
    FROM csv_lines WHERE trim(rtrim(line_text, chr(13)), ' ') <> ''
), scanned AS (
    SELECT file_id, f[1] AS anzsic06, f[2] AS Area, {parse_integer_sql("f[3]")} AS year,
           {parse_integer_sql("f[4]")} AS geo_count, {parse_integer_sql("f[5]")} AS ec_count
    FROM split_lines WHERE NOT is_header
), shaped AS (
    SELECT file_id, anzsic06 AS anzsic_code, Area AS area_code, year AS observation_year,
           geo_count AS geographic_count, ec_count AS economic_count, {LOAD_TIME_SQL},
           Area || '_' || year AS area_year_combined
    FROM scanned
), staged AS (
    SELECT * REPLACE (anzsic_code[:100] AS anzsic_code, area_code[:100] AS area_code,
                      area_year_combined[:255] AS area_year_combined)
    FROM shaped
    WHERE trim(concat(anzsic_code[101:], area_code[101:], area_year_combined[256:]), ' ') = ''
)"""

# records holds all records after the header; field_faults lists the invalid fields; checked holds
# each record's parsed values or reject reason; loadable keeps records from files with no rejects.
STRICT_SCAN_CTES = rf"""
quoted_lines AS (
    SELECT file_id, line_no, rtrim(line_text, chr(13)) AS text,
           length(line_text) - length(replace(line_text, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes) & 1 = 0 AS starts
    FROM csv_lines
), record_texts AS (
    SELECT file_id, record_no, string_agg(text, chr(10) ORDER BY line_no) AS record_text,
           sum(quotes) & 1 = 1 AS is_open
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY file_id ORDER BY line_no) - 1)::BIGINT
                    AS record_no FROM quoted_lines)
    WHERE record_no > 0 GROUP BY ALL
), records AS (
    SELECT file_id, record_no, record_text,
           CASE WHEN is_open THEN 'open_quote'
                WHEN len(written) <> 5 THEN 'field_count' END AS fault,
           CASE WHEN fault IS NULL THEN [
               replace(regexp_replace(nullif(w, ''), '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
               FOR w IN written] END AS f
    FROM (SELECT *, regexp_extract_all(record_text || ',', '((?:[^",]|"[^"]*")*),', 1) AS written
          FROM record_texts)
), field_faults AS (
    SELECT file_id, record_no, place, f[place] AS field_text,
           CASE WHEN place <= 2 THEN CASE WHEN trim(field_text[101:], ' ') <> '' THEN 'too_long' END
                WHEN NOT regexp_full_match(field_text, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
                    THEN 'not_integer'
                WHEN TRY_CAST(field_text AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
                    THEN 'out_of_range' END AS field_fault
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS place FROM records) WHERE field_fault IS NOT NULL
), checked AS (
    SELECT file_id, record_no, v[1][:100] AS anzsic_code, v[2][:100] AS area_code,
           v[3]::INT AS observation_year, v[4]::INT AS geographic_count,
           v[5]::INT AS economic_count, reason,
           CASE WHEN reason IS NOT NULL THEN record_text END AS record_text
    FROM (SELECT *, coalesce(fault, leftmost) AS reason, CASE WHEN reason IS NULL THEN f END AS v
          FROM records LEFT JOIN (
              SELECT file_id, record_no, arg_min(field_fault, place) AS leftmost
              FROM field_faults GROUP BY ALL) USING (file_id, record_no))
), loadable AS (
    SELECT file_id, record_no, {DATA_COLUMNS_SQL}, {LOAD_TIME_SQL} FROM checked
    QUALIFY count(reason) OVER (PARTITION BY file_id) = 0
)"""
