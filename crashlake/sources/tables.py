"""Readers for the landed input tables, each with an explicit schema.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a declared schema means nothing is inferred, and column pruning
and filters reach the Parquet scan.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from crashlake.schemas import (
    API_PAGES_SCHEMA,
    DASHBOARD_REQUESTS_SCHEMA,
    INTAKE_POSTS_SCHEMA,
    LANDING_SCHEMA,
    TOPIC_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk landing of raw collision records, every record field as text."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(data_dir, "crash_records"))


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of the source API poll, one row per page."""
    return spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(data_dir, "api_pages"))


def read_intake_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies POSTed to the intake endpoint."""
    return spark.read.schema(INTAKE_POSTS_SCHEMA).parquet(table_path(data_dir, "intake_posts"))


def read_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """An archived copy of the incident topic, with Kafka's record columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(data_dir, "crash_messages"))


def read_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of analytic requests made by the dashboard."""
    return spark.read.schema(DASHBOARD_REQUESTS_SCHEMA).parquet(
        table_path(data_dir, "dashboard_requests")
    )
