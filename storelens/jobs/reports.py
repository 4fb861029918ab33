"""Jobs for the retail, company, title and track reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import companies, retail, survey, titles, tracks
from storelens.session import run_folder
from storelens.sources.catalog import TableSet


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableSet(spark, base_dir)["retail_lines"]


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableSet(spark, base_dir)["retail_accounts"]


def retail_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_order_count(_lines(spark, base_dir))


def retail_product_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_product_order_count(_lines(spark, base_dir))


def retail_ordering_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_ordering_accounts(_lines(spark, base_dir), _accounts(spark, base_dir))


def retail_cheapest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_cheapest_products(_lines(spark, base_dir))


def retail_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_product_revenue(_lines(spark, base_dir))


def retail_sales_at_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_sales_at_address(_lines(spark, base_dir))


def retail_bulk_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_bulk_buyers(_lines(spark, base_dir), _accounts(spark, base_dir))


def retail_city_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_city_units(_lines(spark, base_dir))


def retail_busy_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_busy_locations(_lines(spark, base_dir))


def retail_product_family_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_product_family_units(_lines(spark, base_dir))


def retail_spend_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_spend_per_account(_lines(spark, base_dir), _accounts(spark, base_dir))


def retail_units_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_units_per_account(_lines(spark, base_dir), _accounts(spark, base_dir))


def retail_top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_top_product(_lines(spark, base_dir))


def _companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableSet(spark, base_dir)["companies"]


def industry_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.industry_headcount(_companies(spark, base_dir))


def industry_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.industry_revenue(_companies(spark, base_dir))


def leave_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.leave_bands(_companies(spark, base_dir))


def strong_benefit_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.strong_benefit_companies(_companies(spark, base_dir))


def weak_benefit_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.weak_benefit_industries(_companies(spark, base_dir))


def _titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableSet(spark, base_dir)["catalog_titles"]


def titles_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.titles_count(_titles(spark, base_dir))


def titles_latest_added(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.titles_latest_added(_titles(spark, base_dir))


def titles_alphabetical(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.titles_alphabetical(_titles(spark, base_dir))


def titles_director(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.titles_director(_titles(spark, base_dir), TableSet(spark, base_dir)["title_people"])


def titles_oldest(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.titles_oldest(_titles(spark, base_dir))


def _tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableSet(spark, base_dir)["track_features"]


def top_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.top_artists(_tracks(spark, base_dir))


def top_tracks_danceability(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.top_tracks_danceability(_tracks(spark, base_dir))


def artist_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.artist_popularity(_tracks(spark, base_dir))


def artist_hit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.artist_hit_share(_tracks(spark, base_dir))


def _survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableSet(spark, base_dir)["survey_measures"]


def survey_subgroups(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.survey_subgroups(_survey(spark, base_dir))


def survey_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.survey_recode(survey.survey_ingest(_survey(spark, base_dir)))


def survey_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per (survey start date, indicator) with the recoded cells."""
    return survey.survey_wide(survey.survey_ingest(_survey(spark, base_dir)))


def survey_published(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The whole survey pipeline: load, recode, pivot and publish the wide table.

    Returns the published table read back.
    """
    target = target or run_folder(spark, "survey_publish")
    survey.survey_publish(survey_wide_table(spark, base_dir), target)
    return spark.read.parquet(target)


def survey_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.survey_slice(survey_wide_table(spark, base_dir))


def company_surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.company_surrogate_key(TableSet(spark, base_dir)["companies"])


def survey_group_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.survey_group_trends(survey_wide_table(spark, base_dir))


def retail_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_product_pairs(TableSet(spark, base_dir)["retail_lines"])
