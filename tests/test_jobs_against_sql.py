"""Each job with a SQL statement of its result: Spark and DuckDB must give the same rows."""

import pytest

from ledgerloom.jobs import checks, conversions, files, incremental, loads, profiles, reports
from ledgerloom.jobs.duckdb_sql import BY_QUERY
from tests.compare import assert_same_rows

JOBS = {
    "parse_transaction_dates": conversions.parse_transaction_dates,
    "parse_birth_dates": conversions.parse_birth_dates,
    "format_transaction_time": conversions.format_transaction_time,
    "normalize_text": conversions.normalize_text_job,
    "recode_gender": conversions.recode_gender_job,
    "cast_amounts": conversions.cast_amounts,
    "parse_currency_int": conversions.parse_currency_int_job,
    "parse_money_decimal": conversions.parse_money_decimal_job,
    "duration_in_years": conversions.duration_in_years,
    "format_dates": conversions.format_dates,
    "replace_invalid_birth_dates": conversions.replace_invalid_birth_dates,
    "combine_date_time": conversions.combine_date_time_job,
    "rename_columns": conversions.rename_columns,
    "select_columns": conversions.select_columns_job,
    "derive_optional_birth_date": conversions.derive_optional_birth_date,
    "conform_to_target_schema": conversions.conform_to_target_schema,
    "stamp_audit_columns": conversions.stamp_audit_columns,
    "check_gender_domain": checks.check_gender_domain,
    "check_time_format": checks.check_time_format,
    "check_balance_range": checks.check_balance_range,
    "check_unique_values": checks.check_unique_values,
    "check_foreign_keys": checks.check_foreign_keys,
    "check_primary_key": checks.check_primary_key,
    "check_text_lengths": checks.check_text_lengths,
    "check_customer_age": checks.check_customer_age,
    "check_future_dates": checks.check_future_dates,
    "missing_customer_fields_report": checks.missing_customer_fields_report,
    "dedup_transactions": checks.dedup_transactions,
    "transaction_id_conflicts": checks.transaction_id_conflicts,
    "customer_attribute_conflicts": checks.customer_attribute_conflicts,
    "preload_validation_quarantine": checks.preload_validation_quarantine,
    "customers_load": loads.customers_load,
    "reload_table": loads.reload_table,
    "transactions_load": loads.transactions_load,
    "education_status_load": loads.education_status_load,
    "marital_status_load": loads.marital_status_load,
    "campaign_deposit_load": loads.campaign_deposit_load,
    "full_warehouse_reload": loads.full_warehouse_reload,
    "append_rows": loads.append_rows,
    "delete_with_cascade": loads.delete_with_cascade,
    "campaign_incremental_load": incremental.campaign_incremental_load,
    "campaign_changed_rows": incremental.campaign_changed_rows,
    "campaign_upsert_merge": incremental.campaign_upsert_merge,
    "source_null_profile": profiles.source_null_profile,
    "category_distinct_values": profiles.category_distinct_values,
    "table_preview": profiles.table_preview,
    "cleaned_transaction_ranges": profiles.cleaned_transaction_ranges,
    "summary_statistics": profiles.summary_statistics,
    "quality_scorecard": checks.quality_scorecard,
    "check_source_header": files.check_source_header,
    "daily_transaction_totals": reports.daily_transaction_totals,
    "campaign_subscription_rates": reports.campaign_subscription_rates,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_small, name):
    assert_same_rows(JOBS[name](spark, sf_small), sf_small, BY_QUERY[name])


ODD_DATA_JOBS = sorted(JOBS)


@pytest.mark.parametrize("name", ODD_DATA_JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, BY_QUERY[name])
