"""Historical fire archive: validation, a repeatable survivor per incident, and its analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pyrocell.functions.sql_text import portable_nan_checks
from pyrocell.functions.dates import julian_to_calendar_date, julian_to_reference_date
from pyrocell.functions.labels import normalize_label as tidy_label
from pyrocell.functions.grid import is_missing
from pyrocell.operators.cleaning import ARCHIVE_COLUMNS, archive_reject_reason, archive_valid, tidy_archive
from pyrocell.operators.dedup import least_row_per_key
from pyrocell.session import configure
from pyrocell.sources.tables import read_table

SURVIVOR_ORDER = ["FIRE_YEAR", "DISCOVERY_DATE", "STAT_CAUSE_DESCR", "FIRE_SIZE", "FIRE_SIZE_CLASS",
                  "LATITUDE", "LONGITUDE", "STATE"]
HISTORICAL_COLUMNS = ARCHIVE_COLUMNS + ["DISCOVERY_DATE_CONVERTED"]


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "fire_archive")


# --- transforms -------------------------------------------------------------------------------

def historical_fires_of(archive: DataFrame) -> DataFrame:
    """One valid row per FOD_ID (null ids one group) with a tidy cause and the reference date.

    The survivor of conflicting repeats is the least row by the other columns, so reruns agree.
    """
    valid = archive.select(*ARCHIVE_COLUMNS).where(archive_valid())
    survivors = least_row_per_key(valid, ["FOD_ID"], SURVIVOR_ORDER)
    return tidy_archive(survivors).select(*HISTORICAL_COLUMNS)


def archive_clean_of(archive: DataFrame) -> DataFrame:
    """``historical_fires_of`` plus CONT_DATE, with CONT_DATE last in the survivor order."""
    valid = archive.select(*ARCHIVE_COLUMNS, "CONT_DATE").where(archive_valid())
    survivors = least_row_per_key(valid, ["FOD_ID"], SURVIVOR_ORDER + ["CONT_DATE"])
    return tidy_archive(survivors).select(*HISTORICAL_COLUMNS, "CONT_DATE")


def archive_rejects_of(archive: DataFrame) -> DataFrame:
    """Every archive row a filter drops, with the first rule it breaks."""
    return (archive.select("FOD_ID", "FPA_ID", archive_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_report_of(archive: DataFrame) -> DataFrame:
    """Incident ids with several rows, counting distinct whole-row versions.

    Versions are found by grouping on every column (the shuffle spreads a hot id over tasks by
    its other values), then counted per id with partial aggregation.
    """
    cols = archive.columns
    versions = archive.where(F.col("FOD_ID").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("FOD_ID")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .select("FOD_ID", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")))


def cause_year_of(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("FIRE_YEAR", "STAT_CAUSE_DESCR")
            .agg(F.count(F.lit(1)).alias("n_fires"), F.sum("FIRE_SIZE").alias("total_acres"),
                 F.max("FIRE_SIZE").alias("max_acres")))


def state_year_of(clean: DataFrame) -> DataFrame:
    """Per state and year: fires, acreage, and the largest fire (ties to the smallest id)."""
    top = F.max(F.struct(F.col("FIRE_SIZE"), F.col("FOD_ID").isNotNull(), -F.col("FOD_ID"),
                         F.col("FOD_ID").alias("id")))
    return (clean.groupBy("STATE", "FIRE_YEAR")
            .agg(F.count(F.lit(1)).alias("n_fires"), F.sum("FIRE_SIZE").alias("total_acres"), top.alias("_top"))
            .select("STATE", "FIRE_YEAR", "n_fires", "total_acres",
                    F.col("_top.id").alias("largest_fod_id"), F.col("_top.FIRE_SIZE").alias("largest_acres")))


def lower_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact lower median (position ceil(n/2) ascending) of ``value`` per key.

    Values are first counted per (key, value), so the ordered pass per key runs over distinct
    values, not rows.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(*keys)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(totals))
    return (cum.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
            .groupBy(*keys).agg(F.min(value).alias("median")))


def size_class_profile_of(clean: DataFrame) -> DataFrame:
    stats = clean.groupBy("FIRE_SIZE_CLASS").agg(
        F.count(F.lit(1)).alias("n_fires"), F.min("FIRE_SIZE").alias("min_acres"), F.max("FIRE_SIZE").alias("max_acres"))
    med = lower_median(clean, ["FIRE_SIZE_CLASS"], "FIRE_SIZE").withColumnRenamed("median", "median_acres")
    return stats.join(med, stats["FIRE_SIZE_CLASS"].eqNullSafe(med["FIRE_SIZE_CLASS"])).select(
        stats["FIRE_SIZE_CLASS"], "n_fires", "min_acres", "max_acres", "median_acres")


TOP_FIRES = 10


def top_fires_by_state_of(clean: DataFrame, k: int = TOP_FIRES) -> DataFrame:
    """The ``k`` largest fires per state; the rank filter becomes a per-task group limit."""
    w = Window.partitionBy("STATE").orderBy(F.col("FIRE_SIZE").desc(), F.col("FOD_ID").asc_nulls_last())
    return (clean.where(F.col("STATE").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("STATE", "rank", "FOD_ID", "FIRE_YEAR", "FIRE_SIZE", "STAT_CAUSE_DESCR"))


def monthly_seasonality_of(clean: DataFrame) -> DataFrame:
    counts = (clean.where(F.col("DISCOVERY_DATE_CONVERTED").isNotNull())
              .groupBy("STAT_CAUSE_DESCR", F.month("DISCOVERY_DATE_CONVERTED").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_fires")))
    w = Window.partitionBy("STAT_CAUSE_DESCR")
    return counts.withColumn("share", F.col("n_fires") / F.sum("n_fires").over(w))


def containment_days_of(clean: DataFrame) -> DataFrame:
    days = F.col("CONT_DATE") - F.col("DISCOVERY_DATE")
    return (clean.where(~is_missing("DISCOVERY_DATE") & ~is_missing("CONT_DATE"))
            .withColumn("_days", days)
            .groupBy("STAT_CAUSE_DESCR")
            .agg(F.count(F.lit(1)).alias("n_fires"), F.avg("_days").alias("mean_days"),
                 F.max("_days").alias("max_days"),
                 F.count(F.when(F.col("_days") < 0, 1)).alias("n_negative")))


def state_cause_share_of(clean: DataFrame) -> DataFrame:
    counts = (clean.where(F.col("STATE").isNotNull())
              .groupBy("STATE", "STAT_CAUSE_DESCR").agg(F.count(F.lit(1)).alias("n_fires")))
    rank_w = Window.partitionBy("STATE").orderBy(F.col("n_fires").desc(), F.col("STAT_CAUSE_DESCR").asc_nulls_last())
    return (counts.withColumn("share", F.col("n_fires") / F.sum("n_fires").over(Window.partitionBy("STATE")))
            .withColumn("rank_in_state", F.row_number().over(rank_w)))


# --- jobs ----------------------------------------------------------------------------------------

def historical_fires(spark: SparkSession, folder: str) -> DataFrame:
    """One valid row per archived fire, tidy cause label and the reference discovery date."""
    return historical_fires_of(_archive(spark, folder))


def archive_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The archive base table: repeatable survivor per FOD_ID plus containment date."""
    return archive_clean_of(_archive(spark, folder))


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows dropped by validation with the first failing rule."""
    return archive_rejects_of(_archive(spark, folder))


def archive_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated incident ids and whether their copies conflict."""
    return duplicate_report_of(_archive(spark, folder))


def archive_cause_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fires and acreage per year and cause."""
    return cause_year_of(archive_clean_of(_archive(spark, folder)))


def archive_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fires per state and year with acreage and the largest fire."""
    return state_year_of(archive_clean_of(_archive(spark, folder)))


def archive_size_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and size range per size class, exposing classes that disagree with the size."""
    return size_class_profile_of(archive_clean_of(_archive(spark, folder)))


def archive_top_fires_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest fires in each state."""
    return top_fires_by_state_of(archive_clean_of(_archive(spark, folder)))


def archive_monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Fire counts per cause and discovery month over all years, with each month's share."""
    return monthly_seasonality_of(archive_clean_of(_archive(spark, folder)))


def archive_containment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from discovery to containment per cause."""
    return containment_days_of(archive_clean_of(_archive(spark, folder)))


def archive_state_cause_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each cause's share of fires within its state, ranked."""
    return state_cause_share_of(archive_clean_of(_archive(spark, folder)))


def normalize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw cause label with its tidy form."""
    a = _archive(spark, folder)
    return (a.select(F.col("STAT_CAUSE_DESCR").alias("raw")).where(F.col("raw").isNotNull()).distinct()
            .select("raw", tidy_label("raw").alias("label")))


def julian_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct discovery Julian day as a calendar date and as the reference's date."""
    a = _archive(spark, folder)
    return (a.select(F.col("DISCOVERY_DATE").alias("discovery_date")).where(F.col("discovery_date").isNotNull())
            .distinct()
            .select("discovery_date", julian_to_calendar_date("discovery_date").alias("calendar_date"),
                    julian_to_reference_date("discovery_date").alias("reference_date")))


def approx_archive_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct incident ids per state (HyperLogLog++, 1% relative standard error)."""
    a = _archive(spark, folder)
    return (a.where(F.col("FOD_ID").isNotNull()).groupBy("STATE")
            .agg(F.approx_count_distinct("FOD_ID", rsd=0.005).cast("double").alias("n_ids")))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------
# DuckDB has no initcap: the label is split on spaces, each word's first letter upper-cased.

_TIDY_SQL = ("CASE WHEN STAT_CAUSE_DESCR IS NULL THEN NULL ELSE array_to_string(list_transform("
             "string_split(trim(lower(STAT_CAUSE_DESCR), ' '), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END")
_REF_DATE_SQL = ("CASE WHEN DISCOVERY_DATE >= 1721425.5 AND DISCOVERY_DATE < 5373484.5 THEN "
                 "DATE '1858-11-16' + CAST(trunc(DISCOVERY_DATE - 2400000.5) AS INTEGER) END")
_ARCHIVE_VALID_SQL = ("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND FIRE_SIZE IS NOT NULL AND FIRE_YEAR IS NOT NULL "
                      "AND NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE) AND NOT isnan(FIRE_SIZE) "
                      "AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND FIRE_SIZE > 0")

ARCHIVE_CLEAN_SQL = f"""
SELECT FOD_ID, FIRE_YEAR, DISCOVERY_DATE, {_TIDY_SQL} AS STAT_CAUSE_DESCR, FIRE_SIZE, FIRE_SIZE_CLASS,
       LATITUDE, LONGITUDE, STATE, {_REF_DATE_SQL} AS DISCOVERY_DATE_CONVERTED, CONT_DATE
FROM (SELECT *, row_number() OVER (PARTITION BY FOD_ID ORDER BY FIRE_YEAR NULLS FIRST, DISCOVERY_DATE NULLS FIRST,
        STAT_CAUSE_DESCR NULLS FIRST, FIRE_SIZE NULLS FIRST, FIRE_SIZE_CLASS NULLS FIRST, LATITUDE NULLS FIRST,
        LONGITUDE NULLS FIRST, STATE NULLS FIRST, CONT_DATE NULLS FIRST) AS _rn
      FROM fire_archive WHERE {_ARCHIVE_VALID_SQL})
WHERE _rn = 1
"""

HISTORICAL_FIRES_SQL = f"""
SELECT FOD_ID, FIRE_YEAR, DISCOVERY_DATE, {_TIDY_SQL} AS STAT_CAUSE_DESCR, FIRE_SIZE, FIRE_SIZE_CLASS,
       LATITUDE, LONGITUDE, STATE, {_REF_DATE_SQL} AS DISCOVERY_DATE_CONVERTED
FROM (SELECT *, row_number() OVER (PARTITION BY FOD_ID ORDER BY FIRE_YEAR NULLS FIRST, DISCOVERY_DATE NULLS FIRST,
        STAT_CAUSE_DESCR NULLS FIRST, FIRE_SIZE NULLS FIRST, FIRE_SIZE_CLASS NULLS FIRST, LATITUDE NULLS FIRST,
        LONGITUDE NULLS FIRST, STATE NULLS FIRST) AS _rn
      FROM fire_archive WHERE {_ARCHIVE_VALID_SQL})
WHERE _rn = 1
"""

ARCHIVE_REJECTS_SQL = """
SELECT FOD_ID, FPA_ID, CASE
  WHEN LATITUDE IS NULL OR LONGITUDE IS NULL OR FIRE_SIZE IS NULL OR FIRE_YEAR IS NULL
       OR isnan(LATITUDE) OR isnan(LONGITUDE) OR isnan(FIRE_SIZE) THEN 'missing_value'
  WHEN NOT (LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180) THEN 'bad_coordinates'
  ELSE 'non_positive_size' END AS reason
FROM fire_archive
WHERE LATITUDE IS NULL OR LONGITUDE IS NULL OR FIRE_SIZE IS NULL OR FIRE_YEAR IS NULL
   OR isnan(LATITUDE) OR isnan(LONGITUDE) OR isnan(FIRE_SIZE)
   OR NOT (LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180) OR NOT (FIRE_SIZE > 0)
"""

ARCHIVE_CAUSE_YEAR_SQL = f"""
SELECT FIRE_YEAR, STAT_CAUSE_DESCR, count(*) AS n_fires, sum(FIRE_SIZE) AS total_acres, max(FIRE_SIZE) AS max_acres
FROM ({ARCHIVE_CLEAN_SQL}) GROUP BY FIRE_YEAR, STAT_CAUSE_DESCR
"""

ARCHIVE_SIZE_CLASS_PROFILE_SQL = f"""
SELECT FIRE_SIZE_CLASS, count(*) AS n_fires, min(FIRE_SIZE) AS min_acres, max(FIRE_SIZE) AS max_acres,
       quantile_disc(FIRE_SIZE, 0.5) AS median_acres
FROM ({ARCHIVE_CLEAN_SQL}) GROUP BY FIRE_SIZE_CLASS
"""

ARCHIVE_DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT FOD_ID, count(*) AS n_rows FROM fire_archive WHERE FOD_ID IS NOT NULL GROUP BY FOD_ID),
     v AS (SELECT FOD_ID, count(*) AS n_versions
           FROM (SELECT DISTINCT * FROM fire_archive WHERE FOD_ID IS NOT NULL) GROUP BY FOD_ID)
SELECT r.FOD_ID, n_rows, n_versions, n_versions > 1 AS conflicting
FROM r JOIN v ON r.FOD_ID = v.FOD_ID WHERE n_rows > 1
"""

JULIAN_TO_DATE_SQL = """
SELECT discovery_date,
       CASE WHEN discovery_date >= 1721425.5 AND discovery_date < 5373484.5
            THEN DATE '1970-01-01' + CAST(floor(discovery_date - 2440587.5) AS INTEGER) END AS calendar_date,
       CASE WHEN discovery_date >= 1721425.5 AND discovery_date < 5373484.5
            THEN DATE '1858-11-16' + CAST(trunc(discovery_date - 2400000.5) AS INTEGER) END AS reference_date
FROM (SELECT DISTINCT DISCOVERY_DATE AS discovery_date FROM fire_archive WHERE DISCOVERY_DATE IS NOT NULL)
"""

NORMALIZE_LABEL_SQL = f"""
SELECT raw, {_TIDY_SQL.replace('STAT_CAUSE_DESCR', 'raw')} AS label
FROM (SELECT DISTINCT STAT_CAUSE_DESCR AS raw FROM fire_archive WHERE STAT_CAUSE_DESCR IS NOT NULL)
"""

ARCHIVE_STATE_YEAR_SQL = f"""
SELECT STATE, FIRE_YEAR, count(*) AS n_fires, sum(FIRE_SIZE) AS total_acres,
       arg_max(FOD_ID, [FIRE_SIZE, CASE WHEN FOD_ID IS NULL THEN 0 ELSE 1 END, -coalesce(FOD_ID, 0)]) AS largest_fod_id,
       max(FIRE_SIZE) AS largest_acres
FROM ({ARCHIVE_CLEAN_SQL}) GROUP BY STATE, FIRE_YEAR
"""

ARCHIVE_TOP_FIRES_BY_STATE_SQL = f"""
SELECT STATE, CAST(rank AS INTEGER) AS rank, FOD_ID, FIRE_YEAR, FIRE_SIZE, STAT_CAUSE_DESCR
FROM (SELECT *, row_number() OVER (PARTITION BY STATE ORDER BY FIRE_SIZE DESC, FOD_ID ASC NULLS LAST) AS rank
      FROM ({ARCHIVE_CLEAN_SQL}) WHERE STATE IS NOT NULL) WHERE rank <= 10
"""

ARCHIVE_MONTHLY_SEASONALITY_SQL = f"""
SELECT STAT_CAUSE_DESCR, month, n_fires, n_fires / sum(n_fires) OVER (PARTITION BY STAT_CAUSE_DESCR) AS share
FROM (SELECT STAT_CAUSE_DESCR, CAST(month(DISCOVERY_DATE_CONVERTED) AS INTEGER) AS month, count(*) AS n_fires
      FROM ({ARCHIVE_CLEAN_SQL}) WHERE DISCOVERY_DATE_CONVERTED IS NOT NULL GROUP BY ALL)
"""

ARCHIVE_CONTAINMENT_DAYS_SQL = f"""
SELECT STAT_CAUSE_DESCR, count(*) AS n_fires, avg(CONT_DATE - DISCOVERY_DATE) AS mean_days,
       max(CONT_DATE - DISCOVERY_DATE) AS max_days, count(*) FILTER (WHERE CONT_DATE - DISCOVERY_DATE < 0) AS n_negative
FROM ({ARCHIVE_CLEAN_SQL})
WHERE DISCOVERY_DATE IS NOT NULL AND CONT_DATE IS NOT NULL AND NOT isnan(DISCOVERY_DATE) AND NOT isnan(CONT_DATE)
GROUP BY STAT_CAUSE_DESCR
"""

ARCHIVE_STATE_CAUSE_SHARE_SQL = f"""
SELECT STATE, STAT_CAUSE_DESCR, n_fires, n_fires / sum(n_fires) OVER (PARTITION BY STATE) AS share,
       CAST(row_number() OVER (PARTITION BY STATE ORDER BY n_fires DESC, STAT_CAUSE_DESCR ASC NULLS LAST) AS INTEGER)
         AS rank_in_state
FROM (SELECT STATE, STAT_CAUSE_DESCR, count(*) AS n_fires FROM ({ARCHIVE_CLEAN_SQL}) WHERE STATE IS NOT NULL GROUP BY ALL)
"""

for _name in [n for n in list(globals()) if n.endswith("_SQL") and not n.startswith("_")]:
    globals()[_name] = portable_nan_checks(globals()[_name])
