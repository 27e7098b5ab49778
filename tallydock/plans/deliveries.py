"""Plans that audit archived deliveries (``csv_lines`` and ``csv_files``) without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.audits import deliveries, impact, load_modes
from tallydock.loads.staging import preview_staging, get_rejected_rows
from tallydock.plans.rules_sql import (
    CELL_KEY_SQL,
    CURRENT_CELLS_CTE,
    DATA_COLUMNS_SQL,
    PERMISSIVE_SCAN_CTES,
    STRICT_SCAN_CTES,
    COMPLETE_CELL_KEY_SQL,
    parse_integer_sql,
)
from tallydock.plans.trial import LOADED_AT
from tallydock.sources.headers import read_by_header
from tallydock.sources.tables import read_archive, read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five untruncated rows of the staging load's output, with the table's schema."""
    return preview_staging(read_archive(spark, data_dir), LOADED_AT)


def staging_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for exceeding a staging length limit, with the offending column."""
    return get_rejected_rows(read_archive(spark, data_dir).read_permissive(), LOADED_AT)


STAGING_REFUSALS_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}
SELECT *, CASE WHEN trim(anzsic_code[101:], ' ') <> '' THEN 'anzsic_code'
               WHEN trim(area_code[101:], ' ') <> '' THEN 'area_code'
               WHEN length(area_year_combined) > 255 THEN 'area_year_combined' END AS refused_column
FROM shaped WHERE refused_column IS NOT NULL
"""


def file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter, line ending, blank and comment lines, and unclosed quotes."""
    files_df = read_table(spark, data_dir, "csv_files")
    return deliveries.file_dialects(read_archive(spark, data_dir), files_df)


FILE_DIALECTS_SQL = """
WITH marks(place, name, mark) AS (
    VALUES (1, 'comma', ','), (2, 'semicolon', ';'), (3, 'tab', chr(9)), (4, 'pipe', '|')
), delimiters AS (
    SELECT file_id, name AS "delimiter" FROM csv_lines JOIN marks ON contains(line_text, mark)
    GROUP BY file_id, place, name
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, place) = 1
)
SELECT file_id, "delimiter",
       CASE WHEN bool_and(ends_with(line_text, chr(13))) THEN 'crlf'
            WHEN bool_and(NOT ends_with(line_text, chr(13))) THEN 'lf'
            WHEN count(line_text) > 0 THEN 'mixed' END AS line_ending,
       count(*) FILTER (trim(rtrim(line_text, chr(13)), ' ') = '') AS blank_lines,
       count(*) FILTER (line_text LIKE '#%') AS comment_lines,
       coalesce(sum(len(split(line_text, '"')) - 1), 0) & 1 = 1 AS ends_in_quotes
FROM csv_files LEFT JOIN delimiters USING (file_id) LEFT JOIN csv_lines USING (file_id) GROUP BY ALL
"""


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table cells that each file would add, revise or leave unchanged."""
    raw_df = read_table(spark, data_dir, "raw_units")
    return impact.compute_delivery_impact(read_archive(spark, data_dir), raw_df)


DELIVERY_IMPACT_SQL = f"""
WITH {STRICT_SCAN_CTES}, {CURRENT_CELLS_CTE}, offered AS (
    SELECT * FROM checked WHERE {COMPLETE_CELL_KEY_SQL}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, {CELL_KEY_SQL})
), outcomes AS (
    SELECT file_id, CASE WHEN c.record_id IS NULL THEN 'new'
                         WHEN o.geographic_count IS DISTINCT FROM c.geographic_count
                           OR o.economic_count IS DISTINCT FROM c.economic_count THEN 'revised'
                         ELSE 'unchanged' END AS outcome
    FROM offered o LEFT JOIN cells c USING ({CELL_KEY_SQL})
)
SELECT file_id, file_id NOT IN (SELECT file_id FROM checked WHERE reason IS NOT NULL) AS loadable,
       count(*) FILTER (outcome = 'new') AS new_cells,
       count(*) FILTER (outcome = 'revised') AS revised_cells,
       count(*) FILTER (outcome = 'unchanged') AS unchanged_cells
FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN outcomes USING (file_id) GROUP BY file_id
"""


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the expected columns."""
    files_df = read_table(spark, data_dir, "csv_files")
    return deliveries.header_check(read_archive(spark, data_dir), files_df)


HEADER_CHECK_SQL = """
WITH headers AS (
    SELECT file_id, arg_min(rtrim(line_text, chr(13)), line_no) AS header
    FROM csv_lines WHERE trim(rtrim(line_text, chr(13)), ' ') <> '' GROUP BY ALL
), named AS (
    SELECT file_id, ['anzsic06', 'Area', 'year', 'geo_count', 'ec_count'] AS expected,
           coalesce(split(replace(regexp_replace(header, '^' || chr(65279), ''), '"', ''), ','), [])
               AS names,
           [lower(trim(n, ' ')) FOR n IN names] AS loose,
           [e FOR e IN expected IF NOT list_contains(loose, lower(e))] AS missing
    FROM csv_files LEFT JOIN headers USING (file_id)
)
SELECT file_id,
       CASE WHEN len(names) = 0 THEN 'empty' WHEN names = expected THEN 'exact'
            WHEN loose = [lower(e) FOR e IN expected] THEN 'restyled'
            WHEN len(names) = 5 AND len(missing) = 0 THEN 'reordered'
            ELSE 'mismatch' END AS verdict,
       len(names)::INT AS field_count, coalesce(array_to_string(missing, ','), '') AS missing_names
FROM named
"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that duplicate the content of a file that arrived earlier."""
    files_df = read_table(spark, data_dir, "csv_files")
    return deliveries.duplicate_files(read_archive(spark, data_dir), files_df)


DUPLICATE_FILES_SQL = """
WITH contents AS (
    SELECT file_id, string_agg(line_text, chr(10) ORDER BY line_text) AS content
    FROM csv_lines GROUP BY ALL
)
SELECT file_id,
       first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id,
       count(*) OVER (PARTITION BY content) AS copies, original_file_id <> file_id AS is_duplicate
FROM csv_files LEFT JOIN contents USING (file_id)
"""


def load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line, mapping fields to columns by header name instead of position."""
    return read_by_header(read_archive(spark, data_dir))


LOAD_BY_HEADER_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}, headers AS (
    SELECT file_id, [lower(trim(trim(ltrim(n, chr(65279)), '"'), ' ')) FOR n IN f] AS names
    FROM split_lines WHERE is_header
)
SELECT file_id, f[list_position(names, 'anzsic06')] AS anzsic_code,
       f[list_position(names, 'area')] AS area_code,
       {parse_integer_sql("f[list_position(names, 'year')]")} AS observation_year,
       {parse_integer_sql("f[list_position(names, 'geo_count')]")} AS geographic_count,
       {parse_integer_sql("f[list_position(names, 'ec_count')]")} AS economic_count
FROM split_lines JOIN headers USING (file_id) WHERE NOT is_header
"""


def enforce_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all fields that violate the raw table's column types before attempting a load."""
    return deliveries.find_invalid_fields(read_archive(spark, data_dir))


REFUSED_FIELDS_SQL = f"""
WITH {STRICT_SCAN_CTES}
SELECT file_id, record_no, split('{DATA_COLUMNS_SQL}', ', ')[place] AS column_name,
       field_fault AS fault, field_text
FROM field_faults
"""


def silent_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field values that the staging load silently coerces to null."""
    return load_modes.find_silent_nulls(read_archive(spark, data_dir))


SILENT_NULLS_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}, fields AS (
    SELECT file_id, unnest(['year', 'geo_count', 'ec_count']) AS column_name,
           unnest(f[3:5]) AS field_text
    FROM split_lines WHERE NOT is_header
)
SELECT column_name, field_text, count(*) AS occurrences, count(DISTINCT file_id) AS file_count,
       min(file_id) AS first_file_id
FROM fields WHERE field_text IS NOT NULL AND {parse_integer_sql("field_text")} IS NULL GROUP BY ALL
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's row counts and control totals between the raw and staging loads."""
    return load_modes.reconcile_load_modes(read_archive(spark, data_dir))


LOAD_RECONCILIATION_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}, {STRICT_SCAN_CTES}, tagged AS (
    SELECT file_id, 'line' AS kind, 0 AS g, 0 AS e FROM csv_lines
    UNION ALL SELECT file_id, 'raw', geographic_count, economic_count FROM loadable
    UNION ALL SELECT file_id, 'staging', geographic_count, economic_count FROM staged
)
SELECT file_id, count(*) FILTER (kind = 'line') AS line_count,
       count(*) FILTER (kind = 'raw') AS raw_rows,
       count(*) FILTER (kind = 'staging') AS staging_rows,
       (sum(g) FILTER (kind <> 'staging'))::BIGINT AS raw_geographic,
       (sum(g) FILTER (kind <> 'raw'))::BIGINT AS staging_geographic,
       (sum(e) FILTER (kind <> 'staging'))::BIGINT AS raw_economic,
       (sum(e) FILTER (kind <> 'raw'))::BIGINT AS staging_economic,
       raw_rows = staging_rows AND raw_geographic = staging_geographic
           AND raw_economic = staging_economic AS balanced
FROM tagged GROUP BY file_id
"""


def load_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ between strict and permissive parsing."""
    return load_modes.diff_load_modes(read_archive(spark, data_dir))


LOAD_MODE_DIFF_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}, {STRICT_SCAN_CTES}
SELECT file_id, {DATA_COLUMNS_SQL}, count(*) FILTER (is_strict) AS strict_rows,
       count(*) FILTER (NOT is_strict) AS permissive_rows
FROM (SELECT file_id, {DATA_COLUMNS_SQL}, true AS is_strict FROM checked WHERE reason IS NULL
      UNION ALL SELECT file_id, {DATA_COLUMNS_SQL}, false FROM staged)
GROUP BY ALL HAVING strict_rows <> permissive_rows
"""
