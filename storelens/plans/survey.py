"""Survey pipeline: typed load, subgroup recoding, long-to-wide pivot, slices.

The survey file arrives with every field as text. Each row is an already
aggregated estimate for one (period, indicator, subgroup), so the pipeline
recodes subgroups into demographic dimensions, averages the values of each
recoded cell and pivots the cells into one wide row per (start date,
indicator). Dimensions cannot be crossed: every estimate belongs to exactly
one subgroup.

Scale notes: recoding is a projection; the long table is one hash aggregate
and the wide table one more, both planned as partial plus final aggregation.
The pivot is a fixed list of conditional ``max`` aggregates (no ``pivot()``
value discovery pass over the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.text import to_date_multi
from storelens.session import ensure_checkpoint_dir
from storelens.sources.tables import DECLARED, create_typed_table, insert_from

# Subgroup labels of the survey file and the dimension value each one maps to.
AGE_GROUPS = {
    "United States": "national",
    "18 - 29 years": "18 - 29",
    "30 - 39 years": "30 - 39",
    "40 - 49 years": "40 - 49",
    "50 - 59 years": "50 - 59",
    "60 - 69 years": "60 - 69",
    "70 - 79 years": "70 - 79",
    "80 years and above": "80+",
}
SEXES = {"Male": "male", "Female": "female"}
GENDER_IDENTITIES = {
    "Cis-gender male": "cisgender",
    "Cis-gender female": "cisgender",
    "Transgender": "transgender",
}
SEXUALITIES = {
    "Straight": "heterosexual",
    "Gay or lesbian": "non-heterosexual",
    "Bisexual": "non-heterosexual",
}
RACES = {
    "Hispanic or Latino": "hispanic",
    "Non-Hispanic White, single race": "white",
    "Non-Hispanic Black, single race": "black",
    "Non-Hispanic Asian, single race": "asian",
    "Non-Hispanic, other races and multiple races": "other/mixed",
}
EDUCATION_LEVELS = {
    "Less than a high school diploma": "no_college",
    "High school diploma or GED": "no_college",
    "Some college/Associate's degree": "no_college",
    "Bachelor's degree or higher": "college_grad",
}
DISABILITY_STATUSES = {"With disability": "disabled", "Without disability": "not_disabled"}

DIMENSIONS = {
    "age_group": AGE_GROUPS,
    "sex": SEXES,
    "gender_identity": GENDER_IDENTITIES,
    "sexuality": SEXUALITIES,
    "race": RACES,
    "educ_level": EDUCATION_LEVELS,
    "disability_status": DISABILITY_STATUSES,
}

# Wide columns: (output name, dimension, dimension value), in output order.
WIDE_CELLS = [
    ("national_avg", "age_group", "national"),
    ("18-29", "age_group", "18 - 29"),
    ("30-39", "age_group", "30 - 39"),
    ("40-49", "age_group", "40 - 49"),
    ("50-59", "age_group", "50 - 59"),
    ("60-69", "age_group", "60 - 69"),
    ("70-79", "age_group", "70 - 79"),
    ("80+", "age_group", "80+"),
    ("male", "sex", "male"),
    ("female", "sex", "female"),
    ("cisgender", "gender_identity", "cisgender"),
    ("transgender", "gender_identity", "transgender"),
    ("hetero", "sexuality", "heterosexual"),
    ("non_hetero", "sexuality", "non-heterosexual"),
    ("hispanic", "race", "hispanic"),
    ("white", "race", "white"),
    ("black", "race", "black"),
    ("asian", "race", "asian"),
    ("other_race", "race", "other/mixed"),
    ("non_college", "educ_level", "no_college"),
    ("college_grad", "educ_level", "college_grad"),
    ("disabled", "disability_status", "disabled"),
    ("not_disabled", "disability_status", "not_disabled"),
]

DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")
STATE_GROUP = "By State"


def recode(column: str | Column, mapping: dict[str, str]) -> Column:
    """Simple CASE: equal text maps to its value, anything else to NULL."""
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for source, target in mapping.items():
        expr = F.when(col == source, F.lit(target)) if expr is None else expr.when(col == source, F.lit(target))
    return expr if expr is not None else F.lit(None).cast("string")


NULL_MARKER = "\\N"

SURVEY_TEXT_COLUMNS = [
    "indicator", "group_name", "state", "subgroup", "phase", "time_period", "time_period_label",
    "time_period_start", "time_period_end", "value", "low_ci", "high_ci", "confidence_interval",
    "quartile_range", "quartile_number", "suppression_flag",
]


def read_survey_csv(spark, path: str) -> DataFrame:
    """Read the survey file as delivered: CSV with one header line, every field text.

    Fields may be double-quoted and contain commas or apostrophes; a doubled
    quote inside a quoted field is a literal quote. Blank cells are empty
    strings, as delivered; only the marker ``\\N`` reads as NULL, so NULLs
    written by :func:`write_survey_csv` survive a round trip. Files are split
    across tasks like any CSV input.
    """
    schema = ", ".join(f"`{c}` string" for c in SURVEY_TEXT_COLUMNS)
    return (spark.read.schema(schema)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", NULL_MARKER).option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_survey_csv(raw: DataFrame, path: str) -> None:
    """Write text survey rows as CSV in the delivered layout (header, quoted fields)."""
    (raw.select(*SURVEY_TEXT_COLUMNS).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", NULL_MARKER)
     .csv(path))


def survey_ingest(raw: DataFrame, value_scale: int = 0) -> DataFrame:
    """Typed survey rows from the all-text file.

    Measures become DECIMAL(10, ``value_scale``) rounded half up (the declared
    table rounds to whole percents); empty or non-numeric text becomes NULL.
    Both period dates are parsed from month/day/year or ISO text; impossible
    dates become NULL. ``time_period_start`` keeps the delivered text.
    """
    dec = f"decimal(10,{value_scale})"

    def measure(name: str) -> Column:
        return F.col(name).try_cast("double").try_cast(dec)

    return raw.select(
        "indicator",
        "group_name",
        "state",
        "subgroup",
        F.col("phase").try_cast("double").try_cast("decimal(10,0)").alias("phase"),
        F.col("time_period").try_cast("int").alias("time_period"),
        "time_period_label",
        "time_period_start",
        "time_period_end",
        to_date_multi("time_period_start", DATE_FORMATS).alias("start_date"),
        to_date_multi("time_period_end", DATE_FORMATS).alias("end_date"),
        measure("value").alias("value"),
        measure("low_ci").alias("low_ci"),
        measure("high_ci").alias("high_ci"),
        "confidence_interval",
        "quartile_range",
        F.col("quartile_number").try_cast("int").alias("quartile_number"),
        F.col("suppression_flag").try_cast("int").alias("suppression_flag"),
    )


def survey_subgroups(raw: DataFrame) -> DataFrame:
    """Distinct subgroup labels of the rows outside the state breakdown."""
    return raw.where(F.col("group_name") != STATE_GROUP).select("subgroup").distinct()


def survey_recode(typed: DataFrame, period: str = "time_period_start") -> DataFrame:
    """Long table: one row per (period, indicator, seven recoded dimensions).

    Rows whose subgroup maps to no dimension (state rows included) form the
    group whose dimensions are all NULL. ``percentage`` is the unweighted mean
    of the non-NULL values of the group, as DOUBLE.
    """
    dims = [recode("subgroup", mapping).alias(name) for name, mapping in DIMENSIONS.items()]
    return (
        typed.select(F.col(period).alias(period), "indicator", *dims, "value")
        .groupBy(period, "indicator", *DIMENSIONS)
        .agg(F.avg(F.col("value").cast("double")).alias("percentage"))
    )


def survey_wide(typed: DataFrame) -> DataFrame:
    """One row per (survey_start_date, indicator) with 23 cells rounded to 2 places.

    The long table is grouped by the parsed start date, so a period written in
    several text forms is one date. Each cell is the maximum percentage of its
    dimension value (one recoded cell per date and indicator).
    """
    long = survey_recode(typed, period="start_date")
    cells = [
        F.round(F.max(F.when(F.col(dim) == value, F.col("percentage"))), 2).alias(name)
        for name, dim, value in WIDE_CELLS
    ]
    return (long.groupBy(F.col("start_date").alias("survey_start_date"), "indicator")
            .agg(*cells))


def survey_slice(wide: DataFrame, start_date: str = "2022-06-01",
                 indicator_prefixes: tuple[str, ...] = ("Ever had lasting symptoms",
                                                        "Currently has lasting symptoms"),
                 columns: tuple[str, ...] = ("national_avg", "male", "female")) -> DataFrame:
    """Wide rows of one start date whose indicator begins with one of the prefixes."""
    cond = None
    for prefix in indicator_prefixes:
        c = F.col("indicator").startswith(prefix)
        cond = c if cond is None else cond | c
    return (wide.where((F.col("survey_start_date") == F.lit(start_date).cast("date")) & cond)
            .select("survey_start_date", "indicator", *columns))


def survey_publish(wide: DataFrame, target: str) -> None:
    """Write the wide table as Parquet; column names such as ``80+`` are kept as they are."""
    wide.write.mode("errorifexists").parquet(target)


def survey_group_trends(wide: DataFrame) -> DataFrame:
    """Each demographic cell of the wide table against the national one and its own previous survey.

    The previous survey is the latest earlier one in which the cell has a
    value. Rows without a start date and empty cells are left out.
    """
    keys = ["survey_start_date", "indicator"]
    groups = [name for name, _, _ in WIDE_CELLS if name != "national_avg"]
    cells = (wide.where(F.col("survey_start_date").isNotNull())
             .unpivot([*keys, "national_avg"], groups, "demographic", "percentage")
             .where(F.col("percentage").isNotNull()))
    before = F.lag("percentage").over(Window.partitionBy("indicator", "demographic").orderBy("survey_start_date"))
    return cells.select(*keys, "demographic", "percentage",
                        F.round(F.col("percentage") - F.col("national_avg"), 2).alias("gap_to_national"),
                        F.round(F.col("percentage") - before, 2).alias("change"))


MALFORMED = "malformed_record"
MAX_FILE_BYTES = 1 << 30  # a file is read by one task, in a minute or so at this size


def load_survey_file(spark: SparkSession, path: str, table: str, target: str,
                     max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Load delivered survey files into a new declared table and keep malformed records visible.

    ``path`` is a CSV file, or a folder of them, each with a header line. Quoted
    fields may hold commas and line breaks, so each file is read by one task.
    A file of more than ``max_file_bytes`` raises an error before anything is
    loaded: deliver large surveys as several files.

    A record is malformed if it has more or fewer fields than the table or a
    cell that isn't of its column's type; numbers have no thousands separators.
    Measures are rounded half up to the declared scale; empty cells become NULL.

    Well-formed records go into the catalog table ``table``, stored below
    ``target``, and the text of malformed ones to ``<target>/quarantine``;
    ``<target>/report`` counts records read, loaded and malformed. Returns a
    row for every record, with the text of malformed ones in
    ``malformed_record`` and their other columns NULL.
    """
    large = (spark.read.format("binaryFile").load(path).where(F.col("length") > max_file_bytes)
             .select("path").orderBy("path").first())
    if large:
        raise ValueError(f"{large['path']} has more than {max_file_bytes} bytes; deliver it as several files")
    create_typed_table(spark, "survey_measures", f"{target}/table", table=table)
    ensure_checkpoint_dir(spark)
    # Parsed once and whole: a query that reads few columns would check only those.
    records = (spark.read.schema(f"{DECLARED['survey_measures']}, {MALFORMED} STRING")
               .option("header", True).option("multiLine", True).option("lineSep", "\n")
               .option("quote", '"').option("escape", '"')
               .option("locale", "de-CH")  # decimal points, but no commas in numbers, as English locales allow
               .option("columnNameOfCorruptRecord", MALFORMED)
               .csv(path).checkpoint())
    insert_from(table, records.where(F.col(MALFORMED).isNull()).drop(MALFORMED))
    records.where(F.col(MALFORMED).isNotNull()).select(MALFORMED).write.parquet(f"{target}/quarantine")
    loaded, malformed = spark.table(table), spark.read.parquet(f"{target}/quarantine")
    spark.createDataFrame([(records.count(), loaded.count(), malformed.count())],
                          "read_records long, loaded_records long, malformed_records long").write.parquet(f"{target}/report")
    return loaded.withColumn(MALFORMED, F.lit(None).cast("string")).unionByName(malformed, allowMissingColumns=True)


SURVEY_SUBGROUPS_SQL = """
SELECT DISTINCT subgroup FROM survey_measures WHERE group_name <> 'By State'
"""


def _case_sql(mapping: dict[str, str]) -> str:
    whens = " ".join(
        "WHEN subgroup = '{}' THEN '{}'".format(k.replace("'", "''"), v) for k, v in mapping.items())
    return f"CASE {whens} END"


_LONG_SELECT = ",\n       ".join(f"{_case_sql(m)} AS {name}" for name, m in DIMENSIONS.items())

SURVEY_RECODE_SQL = f"""
WITH r AS (
  SELECT time_period_start, indicator,
       {_LONG_SELECT},
       TRY_CAST(TRY_CAST(value AS DOUBLE) AS DECIMAL(10,0)) AS value
  FROM survey_measures
)
SELECT time_period_start, indicator, age_group, sex, gender_identity, sexuality, race,
       educ_level, disability_status, AVG(CAST(value AS DOUBLE)) AS percentage
FROM r
GROUP BY ALL
"""

SURVEY_SLICE_SQL = f"""
WITH t AS (
  SELECT COALESCE(TRY_STRPTIME(time_period_start, '%m/%d/%Y'),
                  TRY_STRPTIME(time_period_start, '%Y-%m-%d'))::DATE AS start_date,
         indicator,
         {_LONG_SELECT},
         TRY_CAST(TRY_CAST(value AS DOUBLE) AS DECIMAL(10,0)) AS value
  FROM survey_measures
),
l AS (
  SELECT start_date, indicator, age_group, sex, gender_identity, sexuality, race, educ_level,
         disability_status, AVG(CAST(value AS DOUBLE)) AS percentage
  FROM t GROUP BY ALL
)
SELECT start_date AS survey_start_date, indicator,
       ROUND(MAX(CASE WHEN age_group = 'national' THEN percentage END), 2) AS national_avg,
       ROUND(MAX(CASE WHEN sex = 'male' THEN percentage END), 2) AS male,
       ROUND(MAX(CASE WHEN sex = 'female' THEN percentage END), 2) AS female
FROM l
WHERE start_date = DATE '2022-06-01'
  AND (starts_with(indicator, 'Ever had lasting symptoms')
       OR starts_with(indicator, 'Currently has lasting symptoms'))
GROUP BY 1, 2
"""

_WIDE_CELLS_SQL = ",\n       ".join(
    f"ROUND(MAX(CASE WHEN {dim} = '{value}' THEN percentage END), 2) AS \"{name}\""
    for name, dim, value in WIDE_CELLS)

SURVEY_WIDE_TABLE_SQL = SURVEY_SLICE_SQL[:SURVEY_SLICE_SQL.index("SELECT start_date AS survey_start_date")] + f"""
SELECT start_date AS survey_start_date, indicator,
       {_WIDE_CELLS_SQL}
FROM l
GROUP BY 1, 2
"""

_GROUP_CELLS_SQL = ", ".join(f'"{name}"' for name, _, _ in WIDE_CELLS if name != "national_avg")

SURVEY_GROUP_TRENDS_SQL = f"""
WITH w AS ({SURVEY_WIDE_TABLE_SQL}),
c AS (UNPIVOT (SELECT * FROM w WHERE survey_start_date IS NOT NULL) ON {_GROUP_CELLS_SQL}
      INTO NAME demographic VALUE percentage)
SELECT survey_start_date, indicator, demographic, percentage,
       ROUND(percentage - national_avg, 2) AS gap_to_national,
       ROUND(percentage - LAG(percentage) OVER (PARTITION BY indicator, demographic ORDER BY survey_start_date), 2)
         AS change
FROM c
"""
