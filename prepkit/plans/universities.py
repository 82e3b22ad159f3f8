"""University enrolment: ranks, sentinel encoding, decimal scaling, cubes,
chi-square tests and the discretisation of registered students.

Counts may be NULL; a school may have several rows for one year. Ranks are
0-based positions by (registered, record_id), computed with range-partitioned
numbering rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.cleaning import null_to_sentinel, sentinel_to_null
from prepkit.operators.discretize import (
    apply_cuts as assign_intervals,
    approx_quantile_cuts as quantile_cuts,
    chimerge_cuts as chimerge,
    count_below,
    interval_chi_square as first_pass_tests,
    intuitive_cuts as rule_345,
    rank_rows,
)
from prepkit.operators.entropy_split import entropy_cuts as entropy_split
from prepkit.operators.relational import TOTAL_LABEL, data_cube
from prepkit.operators.scaling import decimal_scale as scale_by_digits
from prepkit.operators.stats import chi_square_from_counts, chi_square_test, pair_counts
from prepkit.sources.catalog import load_table, write_table
from prepkit.sources.csv import read_csv
from prepkit.sources.tables import SCHEMAS, UNIVERSITY_COUNTS, read_table

INITIAL_SIZE = 30        # rows per initial ChiMerge interval
P_THRESHOLD = 0.35       # merge adjacent intervals while p exceeds this
ENTROPY_THRESHOLD = 5.2  # stop splitting once the weighted entropy is below this

# Cuboid numbers in the order the eight groupings are queried, keyed by
# Spark's grouping id over (region, system, founder).
CUBOID_BY_GID = {0: 1, 1: 2, 4: 3, 2: 4, 3: 5, 5: 6, 6: 7, 7: 8}


def _universities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "universities")


def _ranked(spark: SparkSession, base: str) -> DataFrame:
    return rank_rows(_universities(spark, base), "registered", "record_id")


def global_rank_registered(spark: SparkSession, base: str) -> DataFrame:
    """0-based position of each record by (registered, record_id)."""
    return _ranked(spark, base).select("record_id", "registered", "rank")


GLOBAL_RANK_SQL = """
SELECT record_id, registered, CAST(row_number() OVER (ORDER BY registered, record_id) - 1 AS BIGINT) AS rank
FROM universities WHERE registered IS NOT NULL
"""


def read_decoded_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read a sentinel-encoded counts table, decoding -1 back to NULL."""
    return sentinel_to_null(spark.table(table), UNIVERSITY_COUNTS)


def sentinel_roundtrip(spark: SparkSession, base: str, table: str = "university_counts_encoded") -> DataFrame:
    """Store the counts with NULL encoded as -1 (for a store without NULL).

    Returns the encoded rows as stored, after reading them back, decoding -1 to
    NULL and comparing the result with the input. Real counts are never
    negative, so a difference means a damaged store and is an error.
    """
    counts = _universities(spark, base).select("record_id", *UNIVERSITY_COUNTS)
    stored = write_table(null_to_sentinel(counts, UNIVERSITY_COUNTS), table)
    if read_decoded_counts(spark, table).exceptAll(counts).take(1):
        raise ValueError(f"{table} does not decode to the counts that were stored")
    return stored


SENTINEL_ENCODED_SQL = """
SELECT record_id, coalesce(registered, -1) AS registered, coalesce(attending, -1) AS attending,
       coalesce(on_leave, -1) AS on_leave, coalesce(faculty, -1) AS faculty
FROM universities
"""


def decimal_scale(spark: SparkSession, base: str) -> DataFrame:
    """Each count divided by 10^d, d the digit count of its largest |value|."""
    return scale_by_digits(
        _universities(spark, base).select("record_id", *UNIVERSITY_COUNTS), UNIVERSITY_COUNTS
    )


DECIMAL_SCALED_SQL = (
    "WITH d AS (SELECT "
    + ", ".join(f"length(CAST(max(abs({c})) AS VARCHAR)) AS d_{c}" for c in UNIVERSITY_COUNTS)
    + " FROM universities) SELECT record_id, "
    + ", ".join(f"{c} / power(10, d_{c}) AS {c}" for c in UNIVERSITY_COUNTS)
    + " FROM universities CROSS JOIN d"
)


def chi_square_region_system(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of independence between region and school system."""
    return chi_square_test(_universities(spark, base), "region", "system").select(
        "statistic", "dof", "p_value", "n"
    )


def university_enrolment_cube(spark: SparkSession, base: str) -> DataFrame:
    """Load the records into a table (NULL counts kept), cube attending students
    by region, system and founder, and write the cube as a table."""
    loaded = load_table(_universities(spark, base), "university_records")
    cube = data_cube(loaded, ["region", "system", "founder"], {"attending": F.col("attending")})
    mapping = F.create_map(*[x for g, c in CUBOID_BY_GID.items() for x in (F.lit(g), F.lit(c))])
    out = cube.select(
        mapping[F.col("gid")].cast("int").alias("cuboid"),
        "region", "system", "founder", F.col("attending").cast("long"),
    )
    return write_table(out, "enrolment_cube")


ENROLMENT_CUBE_SQL = f"""
SELECT CAST(CASE GROUPING(region, system, founder)
              WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 4 THEN 3 WHEN 2 THEN 4
              WHEN 3 THEN 5 WHEN 5 THEN 6 WHEN 6 THEN 7 ELSE 8 END AS INTEGER) AS cuboid,
       CASE WHEN GROUPING(region) = 1 THEN '{TOTAL_LABEL}' ELSE region END AS region,
       CASE WHEN GROUPING(system) = 1 THEN '{TOTAL_LABEL}' ELSE system END AS system,
       CASE WHEN GROUPING(founder) = 1 THEN '{TOTAL_LABEL}' ELSE founder END AS founder,
       CAST(sum(attending) AS BIGINT) AS attending
FROM universities GROUP BY CUBE (region, system, founder)
"""


def entropy_cuts(spark: SparkSession, base: str) -> DataFrame:
    """Cut points of registered students by recursive minimum-entropy splitting."""
    return entropy_split(_universities(spark, base), "registered", "record_id", ENTROPY_THRESHOLD)


def interval_chi_square(spark: SparkSession, base: str) -> DataFrame:
    """The first ChiMerge pass: each disjoint pair of 30-row rank intervals
    tested against region."""
    return first_pass_tests(_ranked(spark, base), "region", INITIAL_SIZE, P_THRESHOLD)


def chimerge_cuts(spark: SparkSession, base: str) -> DataFrame:
    """ChiMerge cut points of registered students against region."""
    return chimerge(_ranked(spark, base), "registered", "region", INITIAL_SIZE, P_THRESHOLD)


def chimerge_region_independence(spark: SparkSession, base: str) -> DataFrame:
    """Registered students discretised by the ChiMerge cuts, then the interval
    tested against region."""
    ranked = _ranked(spark, base)
    cuts = chimerge(ranked, "registered", "region", INITIAL_SIZE, P_THRESHOLD)
    with_interval = count_below(ranked.select("record_id", "rank", "region"), "rank", "record_id",
                                cuts, "position")
    test = chi_square_from_counts(pair_counts(with_interval, "interval", "region"), "interval", "region")
    return test.select(F.col("rows").alias("intervals"), "statistic", "dof", "p_value", "n")


def intuitive_cuts(spark: SparkSession, base: str, depth: int = 2) -> DataFrame:
    """Cut points of registered students by the 3-4-5 rule, two levels deep."""
    return rule_345(_universities(spark, base), "registered", depth)


def apply_cuts(spark: SparkSession, base: str) -> DataFrame:
    """Each record's interval among the 3-4-5 rule cut points of registered students."""
    unis = _universities(spark, base)
    cuts = [r["value"] for r in rule_345(unis, "registered").collect()]
    return assign_intervals(unis, "registered", cuts).select("record_id", "registered", "interval")


def approx_quantile_cuts(spark: SparkSession, base: str, intervals: int = 20) -> DataFrame:
    """Approximate equal-frequency cut points of registered students."""
    return quantile_cuts(_universities(spark, base), "registered", intervals)


def university_discretisation(spark: SparkSession, base: str) -> DataFrame:
    """Load the records, store the ranks of registered students as a table,
    and return the entropy, ChiMerge and 3-4-5 rule cut points together."""
    loaded = load_table(_universities(spark, base), "university_records")
    ranked = write_table(
        rank_rows(loaded, "registered", "record_id").select("record_id", "region", "registered", "rank"),
        "university_ranks",
    )
    ent = entropy_split(loaded, "registered", "record_id", ENTROPY_THRESHOLD)
    chi = chimerge(ranked, "registered", "region", INITIAL_SIZE, P_THRESHOLD)
    rule = rule_345(loaded, "registered")
    return (
        ent.select(F.lit("entropy").alias("method"), "position", "value")
        .unionByName(chi.select(F.lit("chimerge").alias("method"), "position", "value"))
        .unionByName(rule.select(F.lit("intuitive").alias("method"),
                                 F.lit(None).cast("long").alias("position"), "value"))
    )


def ingest_csv(spark: SparkSession, path: str, quarantine_table: str = "university_csv_quarantine") -> DataFrame:
    """Read a header CSV export of university records in MS949 with the
    declared schema; lines that do not fit go to a quarantine table."""
    read = read_csv(spark, path, SCHEMAS["universities"], encoding="MS949")
    write_table(read.quarantine, quarantine_table)
    return read.rows
