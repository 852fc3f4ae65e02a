"""Report, position and ranking queries against their reference SQL on DuckDB."""

import pytest

from cardstream.operators import positions, reports
from cardstream.plans import catalog
from oracle import assert_same, duck

CASES = {
    "transaction_count": (catalog.transaction_count, reports.TRANSACTION_COUNT_SQL),
    "alert_count": (catalog.alert_count, reports.ALERT_COUNT_SQL),
    "average_amount": (catalog.average_amount, reports.AVERAGE_AMOUNT_SQL),
    "ledger_span": (catalog.ledger_span, reports.LEDGER_SPAN_SQL),
    "alert_status": (catalog.alert_status, reports.ALERT_STATUS_SQL),
    "alert_share": (catalog.alert_share, reports.ALERT_SHARE_SQL),
    "dashboard_refresh": (catalog.dashboard_refresh, reports.DASHBOARD_STATS_SQL),
    "transactions_per_minute": (catalog.transactions_per_minute, reports.TRANSACTIONS_PER_MINUTE_SQL),
    "transactions_per_second": (catalog.transactions_per_second, reports.TRANSACTIONS_PER_SECOND_SQL),
    "alerts_per_minute": (catalog.alerts_per_minute, reports.ALERTS_PER_MINUTE_SQL),
    "transactions_last_hour": (catalog.transactions_last_hour, reports.TRANSACTIONS_LAST_HOUR_SQL),
    "alerts_last_hour": (catalog.alerts_last_hour, reports.ALERTS_LAST_HOUR_SQL),
    "in_time_range": (catalog.in_time_range, reports.in_time_range_sql()),
    "merchant_stats": (catalog.merchant_stats, reports.MERCHANT_STATS_SQL),
    "rank_merchants": (catalog.rank_merchants, reports.RANK_MERCHANTS_SQL),
    "merchant_share": (catalog.merchant_share, reports.MERCHANT_SHARE_SQL),
    "alert_tier_counts": (catalog.alert_tier_counts, reports.ALERT_TIER_COUNTS_SQL),
    "alert_reconciliation": (catalog.alert_reconciliation, reports.ALERT_RECONCILIATION_SQL),
    "recent_transactions": (catalog.recent_transactions, reports.RECENT_TRANSACTIONS_SQL),
    "latest_alerts": (catalog.latest_alerts, reports.LATEST_ALERTS_SQL),
    "account_transactions": (catalog.account_transactions, reports.account_transactions_sql()),
    "merchant_daily_volume": (catalog.merchant_daily_volume, reports.MERCHANT_DAILY_VOLUME_SQL),
    "feed_bounds": (catalog.feed_bounds, positions.FEED_BOUNDS_SQL),
    "committed_positions": (catalog.committed_positions, positions.COMMITTED_POSITIONS_SQL),
    "consumer_lag": (catalog.consumer_lag, positions.CONSUMER_LAG_SQL),
    "resume_feed": (catalog.resume_feed, positions.resume_feed_sql()),
    "stream_transactions_per_minute": (catalog.stream_transactions_per_minute, reports.TRANSACTIONS_EVERY_MINUTE_SQL),
    "stream_alerts_per_minute": (catalog.stream_alerts_per_minute, reports.ALERTS_EVERY_MINUTE_SQL),
    "stream_totals": (catalog.stream_totals, reports.DASHBOARD_STATS_SQL),
    "stream_recent_transactions": (catalog.stream_recent_transactions, reports.RECENT_TRANSACTIONS_SQL),
    "stream_merchant_ranking": (catalog.stream_merchant_ranking, reports.RANK_MERCHANTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables_mid, name):
    query, sql = CASES[name]
    assert_same(query(spark, tables_mid), duck(tables_mid), sql)


@pytest.mark.parametrize("name", ["average_amount", "rank_merchants", "committed_positions", "consumer_lag",
                                  "alert_reconciliation", "alert_tier_counts", "latest_alerts"])
def test_odd_tables_match_reference_sql(spark, tables_odd, name):
    if tables_odd is None:
        pytest.skip("no odd tables next to the scale folders")
    query, sql = CASES[name]
    assert_same(query(spark, tables_odd), duck(tables_odd), sql)
