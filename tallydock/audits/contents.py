"""Data quality checks on the values in the raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)

from tallydock.functions.keys import as_text
from tallydock.functions.values import ascii_upper
from tallydock.operators.cells import has_complete_cell_key
from tallydock.schemas import (
    CELL_KEY,
    CODE_COLUMNS,
    DATA_COLUMNS,
    FIRST_YEAR,
    LAST_YEAR,
    RECORD_ID,
    UNITS,
)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return each data column's null count, exact distinct count, min, max and maximum length."""
    column_structs = [
        struct(
            lit(position).alias("position"),
            (lit(None) if column.is_integer else col(column.name))
            .cast("string")
            .alias("text"),
            (col(column.name) if column.is_integer else lit(None))
            .cast("int")
            .alias("number"),
        )
        for position, column in enumerate(UNITS.columns)
    ]
    # Pre-aggregate by value so the more expensive aggregates only process distinct values.
    value_counts_df = (
        raw_df.select(inline(array(*column_structs)))
        .groupBy("position", "text", "number")
        .count()
    )
    value = coalesce("text", as_text("number"))
    profiles_df = value_counts_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(value.isNull(), col("count"))).alias("null_count"),
        count(value).alias("distinct_count"),
        coalesce(F.min("text"), F.min("number").cast("string")).alias("min_value"),
        coalesce(F.max("text"), F.max("number").cast("string")).alias("max_value"),
        F.max(length(value)).alias("max_length"),
    )
    columns_df = raw_df.sparkSession.tvf.posexplode(lit(UNITS.names)).toDF(
        "position", "column_name"
    )
    return (
        columns_df.join(profiles_df, "position", "left")
        .drop("position")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def find_cell_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return cells loaded with conflicting counts, with the spread (max - min) of each count."""

    def compute_spread(column_name: str) -> Column:
        return F.max(column_name).cast("long") - F.min(column_name)

    variants_df = raw_df.filter(has_complete_cell_key()).groupBy(*DATA_COLUMNS).count()
    return (
        variants_df.groupBy(*CELL_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variants"),
            compute_spread("geographic_count").alias("geographic_spread"),
            compute_spread("economic_count").alias("economic_spread"),
        )
        .filter(col("variants") > 1)
    )


def find_unknown_codes(
    raw_df: DataFrame, industries_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Return codes not in the lookup tables, with a ``suggested_code`` if only case or padding differs."""
    known_codes_df = _unpivot_codes(industries_df, ["anzsic_code"]).unionByName(
        _unpivot_codes(areas_df, ["area_code"])
    )
    observed_codes_df = (
        _unpivot_codes(raw_df, list(CODE_COLUMNS), RECORD_ID)
        .filter(isnotnull("code"))
        .groupBy("column_name", "code")
        .agg(count("*").alias("row_count"), F.min(RECORD_ID).alias("first_record_id"))
    )
    suggestions_df = known_codes_df.withColumn("tidied", col("code")).withColumnRenamed(
        "code", "suggested_code"
    )
    return (
        observed_codes_df.join(known_codes_df, ["column_name", "code"], "left_anti")
        .withColumn("tidied", ascii_upper(trim("code")))
        .join(suggestions_df, ["column_name", "tidied"], "left")
        .drop("tidied")
    )


def find_missing_years(raw_df: DataFrame) -> DataFrame:
    """Return year gaps within each industry and area series, which can indicate lost deliveries."""
    year = col("observation_year")
    year_bit = call_function("shiftleft", lit(1).cast("long"), year - FIRST_YEAR)
    series_df = (
        raw_df.filter(has_complete_cell_key() & year.between(FIRST_YEAR, LAST_YEAR))
        .groupBy(*CODE_COLUMNS)
        .agg(bit_or(year_bit).alias("year_bits"))
    )
    observed_years = F.filter(
        sequence(lit(FIRST_YEAR), lit(LAST_YEAR)),
        lambda candidate_year: bit_get("year_bits", candidate_year - FIRST_YEAR) == 1,
    )
    return (
        series_df.withColumn("present", observed_years)
        .select(*CODE_COLUMNS, "present", posexplode("present").alias("index", "year"))
        .select(
            *CODE_COLUMNS,
            (col("year") + 1).alias("first_missing"),
            (get("present", col("index") + 1) - 1).alias("last_missing"),
        )
        .filter(col("first_missing") <= col("last_missing"))
    )


def sample_rows_per_year(
    raw_df: DataFrame, per_year: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly ``per_year`` rows from each year, or all rows if it has fewer.

    Rows are ranked by a hash of ``seed`` and their key, so the sample is independent of the
    table's physical layout. Each year's top rows are first selected per input partition, so only
    those candidates reach the final per-year ranking, regardless of sample size.
    """
    year = col("observation_year")
    sort_key = xxhash64(lit(seed), RECORD_ID)

    def select_top_rows(df: DataFrame, *partition_columns: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(sort_key, RECORD_ID)
        )
        return df.withColumn("place", row_number).filter(col("place") <= per_year)

    sample_df = select_top_rows(
        select_top_rows(
            raw_df.withColumn("task", spark_partition_id()), year, col("task")
        ),
        year,
    )
    year_counts_df = raw_df.groupBy(year.alias("year")).agg(
        count("*").alias("year_rows")
    )
    return sample_df.join(year_counts_df, year.eqNullSafe(col("year"))).select(
        *raw_df.columns, "year_rows"
    )


def _unpivot_codes(
    df: DataFrame, code_columns: list[str], *id_columns: str
) -> DataFrame:
    return df.unpivot(list(id_columns), code_columns, "column_name", "code")
