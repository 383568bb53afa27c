"""Queries that compute individual KPI views over an initial build or publish them all."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs.build import Build
from fundsieve.jobs.inventory import compare_snapshots, row_counts
from fundsieve.jobs.publishing import (
    STAR_SCHEMA,
    VIEW_INPUTS,
    VIEWS,
    publish_catalog,
    publish_views,
)
from fundsieve.plans.star import kpis
from fundsieve.queries.context import (
    AS_OF,
    ONE_QUARTER_AGO,
    initial_build,
    scratch_warehouse,
)
from fundsieve.sources.tables import SourceTables


def kpi_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the gold tables, publish the twelve views over them, and count each view's rows."""
    build = initial_build(spark, data_dir)
    build.store(*VIEW_INPUTS)
    return row_counts(publish_views(build.warehouse, AS_OF), "view_name")


def gold_catalog_publish(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish two builds under the same catalog names, and compare the snapshots read from separate sessions.

    The first build has dispositions up to last quarter; the second has all. `database` defaults to a new database.
    """
    database, snapshots = database or f"fundsieve_{uuid4().hex}", []
    sources = SourceTables(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    for review_filter in (f"disposition_date <= DATE '{ONE_QUARTER_AGO}'", "true"):
        build = Build(sources, warehouse, AS_OF)
        build.use("case_reviews", sources["case_reviews"].filter(review_filter))
        build.store("transactions", "alert_candidates", *STAR_SCHEMA)
        publish_views(warehouse, AS_OF)
        publish_catalog(warehouse, database)
        reader_session = spark.newSession()
        snapshots.append(
            {
                name: reader_session.table(f"{database}.{name}")
                for name in (*STAR_SCHEMA, *VIEWS)
            }
        )
    # The comparison has only one row per table or view. Collect it to move it from the reader session to the caller's.
    return spark.createDataFrame(compare_snapshots(*snapshots, VIEWS).toArrow())


def kpi_alert_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly funnel from transactions to alerts to filed SARs."""
    return kpis.alert_funnel(_fetch_facts_and_dimensions(spark, data_dir))


def kpi_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts dispositioned within the 30-day SLA, per month."""
    return kpis.sla_compliance(initial_build(spark, data_dir), AS_OF)


def kpi_disposition_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and filed SARs per rule name."""
    return kpis.disposition_breakdown(initial_build(spark, data_dir))


def kpi_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rules by false-positive rate, conversion rate, mean score and handling time."""
    return kpis.rule_performance(initial_build(spark, data_dir))


def kpi_structuring_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active accounts and how many of them are flagged for structuring."""
    return kpis.structuring_hit_rate(initial_build(spark, data_dir))


def kpi_geo_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transactions, alerts and the alert rate per counterparty country."""
    return kpis.geo_risk_summary(_fetch_facts_and_dimensions(spark, data_dir))


def kpi_geo_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize countries, transactions, alerts and the alert rate per region."""
    return kpis.geo_region_summary(_fetch_facts_and_dimensions(spark, data_dir))


def kpi_segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer segment's share of customers with its share of alerts."""
    return kpis.segment_concentration(initial_build(spark, data_dir))


def kpi_new_account_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts per 100 accounts, for new versus established accounts."""
    return kpis.new_account_alert_rate(initial_build(spark, data_dir))


def kpi_account_structuring_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each active account has any transaction flagged for structuring."""
    build = initial_build(spark, data_dir)
    build.keep("dim_account")
    return kpis.account_structuring_flag(build)


def kpi_alert_pep_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each alert's customer is a politically exposed person (PEP)."""
    return kpis.alert_pep_flag(initial_build(spark, data_dir))


def kpi_account_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of accounts with at least one alert, for new versus established accounts."""
    return kpis.account_alert_rate(initial_build(spark, data_dir))


def kpi_disposition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of alert dispositions, with the false-positive rate and the share without a SAR."""
    return kpis.disposition_mix(initial_build(spark, data_dir)["alerts"])


def kpi_alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of alerts awaiting disposition at each month end."""
    return kpis.alert_backlog(initial_build(spark, data_dir)["alerts"], AS_OF)


def _fetch_facts_and_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return initial_build(spark, data_dir).fetch(
        "fact_transactions", "fact_alerts", "dim_date", "dim_geography"
    )
