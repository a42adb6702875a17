"""Each batch job against reference SQL computed by DuckDB over the same tables."""

import pytest

from orderflow.operators import decode, detail, enrich, fees, reports, totals
from orderflow.plans import batch
from tests.compare import duck, same_rows

CASES = {
    "decode_orders": (batch.decode_orders, decode.DECODE_ORDERS_SQL),
    "reject_bad_orders": (batch.reject_bad_orders, decode.REJECT_BAD_ORDERS_SQL),
    "decode_error_summary": (batch.decode_error_summary, decode.DECODE_ERROR_SUMMARY_SQL),
    "destination_rows": (batch.destination_rows, totals.DESTINATION_ROWS_SQL),
    "weekday_rows": (batch.weekday_rows, totals.WEEKDAY_ROWS_SQL),
    "category_rows": (batch.category_rows, totals.CATEGORY_ROWS_SQL),
    "pay_per_destination": (batch.pay_per_destination, totals.PAY_PER_DESTINATION_SQL),
    "charge_per_day": (batch.charge_per_day, totals.CHARGE_PER_DAY_SQL),
    "pay_per_category": (batch.pay_per_category, totals.PAY_PER_CATEGORY_SQL),
    "running_totals_destination": (batch.running_totals_destination, totals.RUNNING_TOTALS_DESTINATION_SQL),
    "running_totals_weekday": (batch.running_totals_weekday, totals.RUNNING_TOTALS_WEEKDAY_SQL),
    "running_totals_category": (batch.running_totals_category, totals.RUNNING_TOTALS_CATEGORY_SQL),
    "totals_consistency_check": (batch.totals_consistency_check, totals.TOTALS_CONSISTENCY_CHECK_SQL),
    "totals_revised_after_resume": (batch.totals_revised_after_resume, totals.TOTALS_REVISED_AFTER_RESUME_SQL),
    "upsert_delivery_records": (batch.upsert_delivery_records, detail.UPSERT_DELIVERY_RECORDS_SQL),
    "delivery_merge_changes": (batch.delivery_merge_changes, detail.DELIVERY_MERGE_CHANGES_SQL),
    "duplicate_delivery_report": (batch.duplicate_delivery_report, detail.DUPLICATE_DELIVERY_REPORT_SQL),
    "double_counted_totals": (batch.double_counted_totals, reports.DOUBLE_COUNTED_TOTALS_SQL),
    "late_order_report": (batch.late_order_report, reports.LATE_ORDER_REPORT_SQL),
    "consumer_lag": (batch.consumer_lag, reports.CONSUMER_LAG_SQL),
    "geocode_orders": (batch.geocode_orders, enrich.GEOCODE_ORDERS_SQL),
    "ungeocoded_addresses": (batch.ungeocoded_addresses, enrich.UNGEOCODED_ADDRESSES_SQL),
    "fee_model_fit": (batch.fee_model_fit, fees.FEE_MODEL_FIT_SQL),
    "charge_outliers": (batch.charge_outliers, fees.CHARGE_OUTLIERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    expected = duck(folder).sql(sql).fetchall()
    assert same_rows(got, expected) == []
