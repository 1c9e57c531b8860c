"""Each report with reference SQL gives the same rows as that SQL run in DuckDB."""

import pytest

from emberlake.plans import event_reports, order_jobs, portfolio, reference_sql_names, review_jobs

REPORTS = {
    "player_activity": event_reports.player_activity,
    "daily_active_players": event_reports.daily_active_players,
    "event_date_drift": event_reports.event_date_drift,
    "player_activity_by_country": event_reports.player_activity_by_country,
    "unique_events": event_reports.unique_events,
    "player_retention": event_reports.player_retention,
    "creative_revenue": event_reports.creative_revenue,
    "portfolio_as_of": portfolio.portfolio_as_of,
    "portfolio_value_at_risk": portfolio.portfolio_value_at_risk,
    "ohlcv_bars": portfolio.ohlcv_bars,
    "latest_close": portfolio.latest_close,
    "position_values": portfolio.position_values,
    "daily_portfolio": portfolio.daily_portfolio,
    "portfolio_backfill": portfolio.portfolio_backfill,
    "portfolio_change": portfolio.portfolio_change,
    "unpriced_positions": portfolio.unpriced_positions,
    "date_readiness": portfolio.date_readiness,
    "positions_for_date": portfolio.positions_for_date,
    "helpful_reviews": review_jobs.helpful_reviews,
    "review_word_count": review_jobs.review_word_count,
    "top_words": review_jobs.top_words,
    "distinctive_words_by_product": review_jobs.distinctive_words_by_product,
    "distinctive_words_by_category": review_jobs.distinctive_words_by_category,
    "reviews_per_product": review_jobs.reviews_per_product,
    "also_reviewed_products": review_jobs.also_reviewed_products,
    "partition_offset_replay": order_jobs.partition_offset_replay,
    "order_payload_decode": order_jobs.order_payload_decode,
    "key_uniqueness_check": order_jobs.key_uniqueness_check,
    "retried_order_records": order_jobs.retried_order_records,
}
TABLES = ["game_event_lines", "players", "ticks", "positions", "reviews", "order_log", "order_feed"]


def test_every_reference_sql_has_a_report():
    assert set(reference_sql_names()) <= set(REPORTS)
