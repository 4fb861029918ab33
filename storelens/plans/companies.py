"""Company benefit reports: headcount, revenue, parental leave bands and benefit screens.

Industry names match exactly, so ``Financials`` and ``Finance`` stay apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.metrics import round_half_up
from storelens.operators.ranking import row_numbers
from storelens.sources.tables import create_typed_table, insert_with_new_keys


def industry_headcount(companies: DataFrame) -> DataFrame:
    """Mean employees per industry (NULL a group), smallest first."""
    return (companies.groupBy("industry").agg(F.avg("employees").alias("avg_employees"))
            .orderBy(F.asc_nulls_first("avg_employees"), F.asc_nulls_first("industry")))


INDUSTRY_HEADCOUNT_SQL = """
SELECT industry, AVG(employees) AS avg_employees FROM companies GROUP BY industry ORDER BY avg_employees
"""


def industry_revenue(companies: DataFrame, over: float = 150) -> DataFrame:
    """Industries whose mean revenue, rounded to 2 places, exceeds ``over``; largest first."""
    return (companies.groupBy("industry").agg(round_half_up(F.avg("revenue"), 2).alias("avg_revenue"))
            .where(F.col("avg_revenue") > over)
            .orderBy(F.desc("avg_revenue"), F.asc_nulls_first("industry")))


INDUSTRY_REVENUE_SQL = """
SELECT industry, ROUND(AVG(revenue), 2) AS avg_revenue FROM companies
GROUP BY industry HAVING ROUND(AVG(revenue), 2) > 150 ORDER BY avg_revenue DESC
"""

LEAVE_INDUSTRIES = ("Technology", "Finance", "Health Care")


def leave_bands(companies: DataFrame, industries: Sequence[str] = LEAVE_INDUSTRIES) -> DataFrame:
    """Maternity leave band of each company in ``industries``; unknown leave stays NULL."""
    weeks = F.col("maternity_leave_weeks")
    band = (F.when(weeks >= 18, "Excellent").when(weeks > 14, "Above Standard")
            .when(weeks == 14, "Standard").when(weeks < 14, "Below Standard"))
    return (companies.where(F.col("industry").isin(list(industries)))
            .select("company_id", "company_name", band.alias("maternity_leave_standards")))


LEAVE_BANDS_SQL = """
SELECT company_id, company_name,
       CASE WHEN maternity_leave_weeks >= 18 THEN 'Excellent'
            WHEN maternity_leave_weeks > 14 THEN 'Above Standard'
            WHEN maternity_leave_weeks = 14 THEN 'Standard'
            WHEN maternity_leave_weeks < 14 THEN 'Below Standard' END AS maternity_leave_standards
FROM companies WHERE industry IN ('Technology', 'Finance', 'Health Care')
"""


def strong_benefit_companies(companies: DataFrame, min_days: int = 15, min_weeks: int = 14) -> DataFrame:
    """Companies with healthcare, more than ``min_days`` days off and ``min_weeks`` weeks of leave."""
    return (companies.where((F.col("healthcare_benefits") == 1) & (F.col("paid_time_off_days") > min_days)
                            & (F.col("maternity_leave_weeks") > min_weeks))
            .select("company_id", "company_name", "industry",
                    round_half_up("avg_employee_tenure", 1).alias("avg_tenure")))


STRONG_BENEFIT_COMPANIES_SQL = """
SELECT company_id, company_name, industry, ROUND(avg_employee_tenure, 1) AS avg_tenure FROM companies
WHERE healthcare_benefits = 1 AND paid_time_off_days > 15 AND maternity_leave_weeks > 14
"""


def weak_benefit_industries(companies: DataFrame, max_days: int = 15, max_weeks: int = 14) -> DataFrame:
    """Industries of companies without healthcare and below both leave thresholds."""
    return (companies.where((F.col("healthcare_benefits") == 0) & (F.col("paid_time_off_days") < max_days)
                            & (F.col("maternity_leave_weeks") < max_weeks))
            .groupBy("industry")
            .agg(F.count("*").alias("company_count"),
                 round_half_up(F.avg("avg_employee_tenure"), 1).alias("avg_tenure")))


WEAK_BENEFIT_INDUSTRIES_SQL = """
SELECT industry, COUNT(*) AS company_count, ROUND(AVG(avg_employee_tenure), 1) AS avg_tenure FROM companies
WHERE healthcare_benefits = 0 AND paid_time_off_days < 15 AND maternity_leave_weeks < 14
GROUP BY industry
"""


def company_surrogate_key(companies: DataFrame) -> DataFrame:
    """Number companies 1..n by (name, id), as an insert that omits the key does.

    Names compare as binary strings. The numbering is distributed: rows are
    range-partitioned by the order and each partition adds the row count of
    the partitions before it.
    """
    numbered = row_numbers(companies.select("company_id", "company_name"),
                           [F.asc("company_name"), F.asc("company_id")], "row_key")
    return numbered.select("row_key", "company_id", "company_name")


COMPANY_SURROGATE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY company_name, company_id) AS row_key, company_id, company_name
FROM companies
"""


def fill_company_table(companies: DataFrame, table: str, path: str) -> DataFrame:
    """Declare the company table and fill it by two inserts that omit its key.

    Companies with healthcare come first, all others second. The table numbers
    each insert by name, on from the keys it has; equal names keep their order.
    """
    create_typed_table(companies.sparkSession, "companies", path, table=table)
    cared = F.col("healthcare_benefits").eqNullSafe(1)
    for batch in (companies.where(cared), companies.where(~cared)):
        insert_with_new_keys(table, batch, "company_id", ["company_name", "company_id"])
    return companies.sparkSession.table(table)


COMPANY_TABLE_INSERTS_SQL = """
SELECT * REPLACE (row_number() OVER (ORDER BY healthcare_benefits IS DISTINCT FROM 1, company_name, company_id)
                  AS company_id)
FROM companies
"""
