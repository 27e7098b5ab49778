"""Plans that report on the loaded counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import cells
from tallydock.plans.rules_sql import (
    CELL_KEY_SQL,
    CURRENT_CELLS_CTE,
    COMPLETE_CELL_KEY_SQL,
)
from tallydock.plans.trial import MID_YEAR
from tallydock.reports import changes, geography, totals
from tallydock.sources.tables import read_table

_TOTALS = """
sum(geographic_count)::BIGINT AS geographic_total, sum(economic_count)::BIGINT AS economic_total
"""


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded row for each industry, area and year."""
    return cells.get_current_cells(read_table(spark, data_dir, "raw_units"))


CURRENT_CELLS_SQL = f"WITH {CURRENT_CELLS_CTE} SELECT * FROM cells"


def area_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals and top industry for each area and year."""
    return totals.aggregate_by_area_year(read_table(spark, data_dir, "raw_units"))


AREA_YEAR_TOTALS_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT area_code || '_' || observation_year AS area_year_combined, area_code, observation_year,
       count(*) AS industry_count, {_TOTALS},
       first(anzsic_code ORDER BY economic_count DESC, anzsic_code)
           FILTER (economic_count IS NOT NULL) AS top_industry
FROM cells GROUP BY ALL
"""


def region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals by region and industry, including subtotals and grand totals."""
    raw_df = read_table(spark, data_dir, "raw_units")
    return totals.aggregate_by_region_year(raw_df, read_table(spark, data_dir, "areas"))


REGION_YEAR_TOTALS_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT observation_year,
       ['region_industry', 'region', 'industry', 'all'][grouping(region_code, anzsic_code) + 1]
           AS grain,
       region_code, anzsic_code, count(*) AS cell_count, {_TOTALS}
FROM cells LEFT JOIN areas USING (area_code)
GROUP BY observation_year, CUBE (region_code, anzsic_code)
"""


def industry_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly totals to every level of the industry hierarchy."""
    raw_df = read_table(spark, data_dir, "raw_units")
    return totals.roll_up_industry_tree(
        raw_df, read_table(spark, data_dir, "industries")
    )


INDUSTRY_TREE_TOTALS_SQL = f"""
WITH RECURSIVE {CURRENT_CELLS_CTE}, lineage(code, ancestor) AS (
    SELECT anzsic_code, anzsic_code FROM industries
    UNION
    SELECT code, parent_code FROM lineage JOIN industries ON anzsic_code = ancestor
    WHERE parent_code IN (SELECT anzsic_code FROM industries)
)
SELECT ancestor AS anzsic_code, observation_year, count(*) AS cell_count, {_TOTALS}
FROM cells JOIN lineage ON code = cells.anzsic_code GROUP BY ancestor, observation_year
"""


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each cell's counts."""
    return changes.compute_yearly_change(read_table(spark, data_dir, "raw_units"))


YEARLY_CHANGE_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT {CELL_KEY_SQL}, geographic_count, economic_count,
       geographic_count::BIGINT - first(geographic_count) OVER year_before AS geographic_change,
       economic_count::BIGINT - first(economic_count) OVER year_before AS economic_change,
       economic_change / nullif(greatest(first(economic_count) OVER year_before, 0), 0)
           AS economic_growth
FROM cells
WINDOW year_before AS (PARTITION BY anzsic_code, area_code ORDER BY observation_year::BIGINT
                       RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
"""


def snapshot_diff(
    spark: SparkSession, data_dir: str, as_of: datetime = MID_YEAR
) -> DataFrame:
    """Return the cells that were added or revised after ``as_of``."""
    return changes.compute_snapshot_diff(
        read_table(spark, data_dir, "raw_units"), as_of
    )


SNAPSHOT_DIFF_SQL = f"""
WITH {CURRENT_CELLS_CTE}, old_cells AS (
    SELECT * FROM raw_units WHERE ingestion_timestamp <= '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY {CELL_KEY_SQL} ORDER BY record_id DESC) = 1
)
SELECT {CELL_KEY_SQL}, CASE WHEN o.record_id IS NULL THEN 'added' ELSE 'revised' END AS change_type,
       o.geographic_count AS old_geographic, o.economic_count AS old_economic,
       c.geographic_count AS new_geographic, c.economic_count AS new_economic
FROM cells c LEFT JOIN old_cells o USING ({CELL_KEY_SQL})
WHERE o.record_id IS NULL OR old_geographic IS DISTINCT FROM new_geographic
   OR old_economic IS DISTINCT FROM new_economic
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each cell's SCD Type 2 history, with validity intervals, from the corrections feed."""
    return changes.build_revision_history(read_table(spark, data_dir, "unit_updates"))


REVISION_HISTORY_SQL = f"""
WITH events AS (
    SELECT *, CASE WHEN withdrawn IS NOT TRUE THEN [geographic_count, economic_count] END AS state
    FROM unit_updates WHERE {COMPLETE_CELL_KEY_SQL} AND issued_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {CELL_KEY_SQL}, issued_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {CELL_KEY_SQL} ORDER BY issued_at)
)
SELECT {CELL_KEY_SQL}, geographic_count, economic_count, issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY {CELL_KEY_SQL} ORDER BY issued_at) AS valid_to, update_id
FROM changes QUALIFY state IS NOT NULL
"""


def area_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row to its current area code."""
    raw_df = read_table(spark, data_dir, "raw_units")
    return geography.recode_areas(raw_df, read_table(spark, data_dir, "area_changes"))


AREA_RECODE_SQL = """
WITH RECURSIVE successors AS (
    SELECT old_code, first(new_code ORDER BY change_year DESC NULLS LAST, new_code) AS successor
    FROM area_changes WHERE old_code IS NOT NULL AND new_code IS NOT NULL
    GROUP BY ALL HAVING successor <> old_code
), endings(code, ending, steps) AS (
    SELECT old_code, successor, 1 FROM successors
    WHERE successor NOT IN (SELECT old_code FROM successors)
    UNION ALL
    SELECT old_code, ending, steps + 1 FROM endings JOIN successors ON successor = code
)
SELECT record_id, area_code, observation_year,
       CASE WHEN old_code IS NULL THEN area_code ELSE ending END AS current_area,
       CASE WHEN old_code IS NULL AND area_code IS NOT NULL THEN 0 ELSE steps END AS hops,
       current_area || '_' || observation_year AS area_year_combined
FROM raw_units LEFT JOIN successors ON old_code = area_code LEFT JOIN endings ON code = area_code
"""


def comparable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group area codes into zones whose counts are comparable across all years."""
    areas_df = read_table(spark, data_dir, "areas")
    return geography.group_comparable_areas(
        areas_df, read_table(spark, data_dir, "area_changes")
    )


COMPARABLE_AREAS_SQL = """
WITH RECURSIVE links(one, other) AS (
    SELECT old_code, new_code FROM area_changes UNION SELECT new_code, old_code FROM area_changes
), reach(area_code, reached) AS (
    SELECT one, one FROM (SELECT one FROM links UNION SELECT area_code FROM areas)
    WHERE one IS NOT NULL
    UNION
    SELECT area_code, other FROM reach JOIN links ON one = reached WHERE other IS NOT NULL
)
SELECT area_code, min(reached) AS zone_code, count(*) AS zone_size FROM reach GROUP BY ALL
"""
