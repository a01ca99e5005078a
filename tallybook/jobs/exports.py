"""CSV exports of the registers. Each writes to a new directory and returns the rows read back."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallybook.operators import search, views
from tallybook.sources.text_files import CsvStyle, read_csv, write_csv


def export_incidents(
    incidents: DataFrame, output_dir: str, as_of: datetime
) -> DataFrame:
    """Export all incidents with their age at `as_of`. No file is written if there are none."""
    return _export_csv(
        views.build_incident_export(incidents, as_of),
        output_dir,
        CsvStyle(byte_order_mark=True),
    )


def export_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Export all work requests. Only the header is written if there are none."""
    style = CsvStyle(byte_order_mark=True, header_when_empty=True)
    return _export_csv(views.build_request_export(requests), output_dir, style)


def export_rules(rules: DataFrame, output_dir: str, **filters: str | None) -> DataFrame:
    """Export the rules matching `search.rule_filter`. No file is written if none match."""
    filtered_df = rules.where(search.rule_filter(**filters))
    return _export_csv(views.build_rule_export(filtered_df), output_dir, CsvStyle())


def export_users(users: DataFrame, output_dir: str, **filters: str | None) -> DataFrame:
    """Export the users matching `search.user_filter`. No file is written if none match."""
    filtered_df = users.where(search.user_filter(**filters))
    return _export_csv(
        views.build_user_export(filtered_df), output_dir, CsvStyle(quote_all=True)
    )


def _export_csv(df: DataFrame, output_dir: str, style: CsvStyle) -> DataFrame:
    write_csv(df, output_dir, style)
    return read_csv(df.sparkSession, output_dir, df.columns)
