"""Plans that load archived deliveries, corrections and backfill batches into temporary tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64

from tallydock import loads
from tallydock.functions.values import timestamp_literal
from tallydock.loads import staging
from tallydock.loads.raw import FILES_PER_STEP, ledger_of
from tallydock.operators.cells import get_current_cells, is_withdrawal
from tallydock.operators.constraints import key_violations
from tallydock.operators.shaping import project, with_defaults
from tallydock.plans.rules_sql import (
    CELL_KEY_SQL,
    CURRENT_CELLS_CTE,
    DATA_COLUMNS_SQL,
    LATEST_UPDATES_CTE,
    PERMISSIVE_SCAN_CTES,
    STAGING_COLUMNS_SQL,
    LOAD_TIME_SQL,
    STRICT_SCAN_CTES,
)
from tallydock.plans.trial import (
    LOADED_AT,
    MID_YEAR,
    create_seeded_store,
    create_temp_store,
)
from tallydock.schemas import DATA_COLUMNS, LOAD_TIME, RAW, STAGING
from tallydock.scratch import materialize
from tallydock.session import run_concurrently
from tallydock.sources.deliveries import LineArchive
from tallydock.sources.tables import read_archive, read_table


def raw_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after a backlog load is stopped partway, resumed and rerun as a no-op."""
    files_df = read_table(spark, data_dir, "csv_files")
    store = create_temp_store(spark)
    load_args = (read_archive(spark, data_dir), files_df, store, "raw", LOADED_AT)
    first_step_size = min(max(files_df.count() // 2, 1), FILES_PER_STEP)
    loads.load_backlog(*load_args, files_per_step=first_step_size, max_steps=1)
    loads.load_backlog(*load_args)
    loads.load_backlog(*load_args)
    return store.read(ledger_of("raw")).drop(
        "bad_lines", "first_bad_line", "cause", LOAD_TIME
    )


BACKLOG_LEDGER_SQL = f"""
WITH {STRICT_SCAN_CTES}, files AS (
    SELECT file_id, arrived_at, min(record_no) FILTER (reason IS NOT NULL) AS first_bad_record,
           CASE WHEN first_bad_record IS NULL THEN count(record_no) ELSE 0 END AS rows_stored
    FROM csv_files LEFT JOIN checked USING (file_id) GROUP BY file_id, arrived_at
), keyed AS (
    SELECT *, CASE WHEN rows_stored > 0 THEN (sum(rows_stored) OVER turns)::BIGINT END AS last_key
    FROM files WINDOW turns AS (ORDER BY arrived_at, file_id)
)
SELECT file_id, CASE WHEN first_bad_record IS NULL THEN 'loaded' ELSE 'failed' END AS status,
       rows_stored, last_key - rows_stored + 1 AS first_record_id, last_key AS last_record_id,
       first_bad_record
FROM keyed
"""


def concurrent_raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the files between two concurrent loads and return the resulting raw table."""
    store = create_seeded_store(read_table(spark, data_dir, "raw_units"), "raw", RAW)
    lines_df = read_table(spark, data_dir, "csv_lines")
    in_first_split = xxhash64("file_id") < 0

    def load_split(predicate: Column) -> DataFrame:
        archive = LineArchive(lines_df.filter(predicate))
        return loads.load_raw(
            archive,
            store,
            "raw",
            load_time=LOADED_AT,
            shared=True,
            raise_on_failure=False,
        )

    run_concurrently(
        spark,
        [partial(load_split, in_first_split), partial(load_split, ~in_first_split)],
    )
    return store.read("raw")


def atomic_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each backfill batch atomically and return the resulting raw table."""
    store = create_seeded_store(read_table(spark, data_dir, "raw_units"), "raw", RAW)
    loads.load_batches(read_table(spark, data_dir, "backfill_rows"), store, "raw")
    return store.read("raw")


BATCH_LOAD_SQL = """
WITH RECURSIVE sound AS (
    SELECT batch_id, list(record_id) AS keys, row_number() OVER (ORDER BY batch_id) AS turn
    FROM backfill_rows GROUP BY batch_id
    HAVING count(DISTINCT record_id) = count(*)
       AND NOT bool_or(record_id IN (SELECT record_id FROM raw_units))
), offers AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS batch_id, false AS fits, []::BIGINT[] AS taken
    UNION ALL
    SELECT s.turn, s.batch_id, NOT list_has_any(taken, keys),
           CASE WHEN list_has_any(taken, keys) THEN taken ELSE taken || keys END
    FROM offers o JOIN sound s ON s.turn = o.turn + 1
)
SELECT * FROM raw_units
UNION ALL
SELECT * EXCLUDE (batch_id) FROM backfill_rows
WHERE batch_id IN (SELECT batch_id FROM offers WHERE fits)
"""


def enforce_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backfill record IDs that would violate the raw table's primary key constraint."""
    backfill_df = read_table(spark, data_dir, "backfill_rows")
    return key_violations(backfill_df, read_table(spark, data_dir, "raw_units"))


KEY_VIOLATIONS_SQL = """
SELECT record_id,
       CASE WHEN record_id IS NULL THEN 'null_key'
            WHEN count(r.record_id) > 0 THEN 'already_stored'
            WHEN count(*) > 1 THEN 'repeated' END AS fault,
       count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       min(batch_id) AS first_batch_id
FROM backfill_rows LEFT JOIN raw_units r USING (record_id)
GROUP BY record_id HAVING fault IS NOT NULL
"""


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default load time to corrections; backfill rows keep their own, even if null."""
    target_schema = RAW.pick([*DATA_COLUMNS, LOAD_TIME])

    def conform(source_table: str, df: DataFrame) -> DataFrame:
        filled_df = with_defaults(df, target_schema, LOADED_AT)
        return filled_df.select(
            lit(source_table).alias("source_table"), *target_schema.names
        )

    backfill_df = read_table(spark, data_dir, "backfill_rows")
    updates_df = read_table(spark, data_dir, "unit_updates").filter(~is_withdrawal())
    return conform("backfill_rows", backfill_df).unionByName(
        conform("unit_updates", updates_df)
    )


COLUMN_DEFAULTS_SQL = f"""
SELECT 'backfill_rows' AS source_table, {DATA_COLUMNS_SQL}, ingestion_timestamp FROM backfill_rows
UNION ALL
SELECT 'unit_updates', {DATA_COLUMNS_SQL}, {LOAD_TIME_SQL} FROM unit_updates WHERE withdrawn IS NOT TRUE
"""


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted records, plus quarantined records with their reject reason and raw text."""
    store = create_temp_store(spark)
    loads.load_with_quarantine(read_archive(spark, data_dir), store, "units")
    quarantined_df = loads.read_quarantine(store, "units")
    return store.read("units").unionByName(quarantined_df, allowMissingColumns=True)


QUARANTINE_LOAD_SQL = f"WITH {STRICT_SCAN_CTES} SELECT * FROM checked"


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records that become valid when suppression markers are parsed as null."""
    store = create_temp_store(spark)
    loads.load_with_quarantine(read_archive(spark, data_dir), store, "units")
    return loads.replay_quarantine(store, "units")


QUARANTINE_REPLAY_SQL = f"""
WITH {STRICT_SCAN_CTES}, recoverable AS (
    SELECT file_id, record_no FROM field_faults GROUP BY ALL
    HAVING bool_and(place >= 4 AND field_text IN ('..', 'S'))
)
SELECT file_id, record_no, f[1][:100] AS anzsic_code, f[2][:100] AS area_code,
       TRY_CAST(f[3] AS INT) AS observation_year, TRY_CAST(f[4] AS INT) AS geographic_count,
       TRY_CAST(f[5] AS INT) AS economic_count
FROM records JOIN recoverable USING (file_id, record_no)
"""


def reject_limit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with a 1% reject limit per file and return each file's status and stored row count."""
    store = create_temp_store(spark)
    file_status_df = loads.load_within_limit(
        read_archive(spark, data_dir), store, "units"
    )
    row_counts_df = (
        store.read("units").groupBy("file_id").agg(count("*").alias("rows_stored"))
    )
    return file_status_df.join(row_counts_df, "file_id", "left").fillna(
        0, "rows_stored"
    )


REJECT_LIMIT_SQL = f"""
WITH {STRICT_SCAN_CTES}
SELECT file_id, count(record_no) AS record_count, count(reason) AS bad_count,
       CASE WHEN bad_count = 0 THEN 'clean'
            WHEN 100 * bad_count <= record_count THEN 'tolerated' ELSE 'rejected' END AS status,
       CASE WHEN status = 'rejected' THEN 0 ELSE record_count - bad_count END AS rows_stored
FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN checked USING (file_id) GROUP BY file_id
"""


def staging_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging rows from the raw table."""
    return staging.rebuild_staging_from_raw(read_table(spark, data_dir, "raw_units"))


STAGING_FROM_RAW_SQL = f"""
SELECT {DATA_COLUMNS_SQL}, ingestion_timestamp, area_code || '_' || observation_year AS area_year_combined
FROM raw_units
"""


def staging_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys to staging rows, starting at 1, ordered by column values."""
    accepted_df = staging.get_accepted_rows(
        read_archive(spark, data_dir).read_permissive(), LOADED_AT
    )
    return staging.with_staging_keys(materialize(project(accepted_df, STAGING)))


STAGING_KEYS_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}
SELECT row_number() OVER (
           ORDER BY anzsic_code NULLS FIRST, area_code NULLS FIRST, observation_year NULLS FIRST,
                    geographic_count NULLS FIRST, economic_count NULLS FIRST,
                    area_year_combined NULLS FIRST) AS record_id, {STAGING_COLUMNS_SQL}
FROM staged
"""


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections feed into a staging table seeded with the current cells."""
    cells_df = staging.rebuild_staging_from_raw(
        get_current_cells(read_table(spark, data_dir, "raw_units"))
    )
    store = create_seeded_store(cells_df, "staging", STAGING)
    loads.merge_updates(
        read_table(spark, data_dir, "unit_updates"), store, "staging", LOADED_AT
    )
    return store.read("staging")


STAGING_UPSERT_SQL = f"""
WITH {CURRENT_CELLS_CTE}, {LATEST_UPDATES_CTE}
SELECT *, area_code || '_' || observation_year AS area_year_combined
FROM (SELECT {DATA_COLUMNS_SQL}, ingestion_timestamp FROM cells ANTI JOIN latest USING ({CELL_KEY_SQL})
      UNION ALL SELECT {DATA_COLUMNS_SQL}, {LOAD_TIME_SQL} FROM latest WHERE withdrawn IS NOT TRUE)
"""


def append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a staging table with the raw rows, then append delivered rows not already present."""
    store = create_seeded_store(staging_from_raw(spark, data_dir), "staging", STAGING)
    loads.append_new_rows(read_archive(spark, data_dir), store, "staging", LOADED_AT)
    return store.read("staging")


APPEND_NEW_ROWS_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}
{STAGING_FROM_RAW_SQL}
UNION ALL
SELECT {DATA_COLUMNS_SQL}, ingestion_timestamp, min(area_year_combined) FROM staged
WHERE to_json(struct_pack({DATA_COLUMNS_SQL})) NOT IN (SELECT to_json(struct_pack({DATA_COLUMNS_SQL})) FROM raw_units)
GROUP BY ALL
"""


def replace_area_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging in two half-year batches, overwriting each area-year from its latest file."""
    archive = read_archive(spark, data_dir)
    store = create_temp_store(spark)
    files_df = read_table(spark, data_dir, "csv_files")
    in_first_half = col("arrived_at") < timestamp_literal(MID_YEAR)
    for batch_files_df in (
        files_df.filter(in_first_half),
        files_df.filter(~in_first_half),
    ):
        loads.replace_area_years(archive, batch_files_df, store, "staging", LOADED_AT)
    return store.read("staging").drop("arrived_at")


REPLACE_AREA_YEARS_SQL = f"""
WITH {PERMISSIVE_SCAN_CTES}
SELECT {STAGING_COLUMNS_SQL}, file_id FROM staged JOIN csv_files USING (file_id)
QUALIFY rank() OVER (PARTITION BY area_year_combined ORDER BY arrived_at DESC, file_id DESC) = 1
     OR area_year_combined IS NULL
"""
