"""Every query with reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest

from marketlens.plans import journal, market, report, signals
from marketlens.plans.oracle import oracle_queries
from tests.compare import assert_same

QUERIES = {
    "turnover_report": report.turnover_report,
    "turnover_share": report.turnover_share,
    "share_change": report.share_change,
    "sign_labels": report.sign_labels,
    "segment_turnover_history": report.segment_turnover_history,
    "board_share_all": report.board_share_all,
    "recent_sessions": report.recent_sessions,
    "szse_turnover": report.szse_turnover,
    "sse_turnover": report.sse_turnover,
    "market_total": report.market_total,
    "snapshot_readiness": report.snapshot_readiness,
    "index_turnover": report.index_turnover,
    "board_turnover": report.board_turnover,
    "board_turnover_by_name": report.board_turnover_by_name,
    "top_n_turnover": report.top_n_turnover,
    "turnover_movers": report.turnover_movers,
    "turnover_reconciliation": report.turnover_reconciliation,
    "universe_filter": report.universe_filter,
    "calendar_align": report.calendar_align,
    "amount_panel": report.amount_panel,
    "sse_metric_conflicts": report.sse_metric_conflicts,
    "draft_turnover_report": report.draft_turnover_report,
    "bar_quality_audit": market.bar_quality_audit,
    "board_gap_report": market.board_gap_report,
    "board_coverage": market.board_coverage,
    "bar_range_scan": market.bar_range_scan,
    "listing_union": market.listing_union,
    "quote_to_bar": market.quote_to_bar,
    "quote_fill_progress": market.quote_fill_progress,
    "live_snapshot_today": market.live_snapshot_today,
    "snapshot_backfill": market.snapshot_backfill,
    "fill_normalize": journal.fill_normalize,
    "lot_expand": journal.lot_expand,
    "fee_summary": journal.fee_summary,
    "statement_quarantine": journal.statement_quarantine,
    "contract_activity_daily": journal.contract_activity_daily,
    "duplicate_fill_audit": journal.duplicate_fill_audit,
    "account_activity": journal.account_activity,
    "late_statement_report": journal.late_statement_report,
    "statement_total_check": journal.statement_total_check,
    "lifo_match": journal.lifo_match,
    "trade_journal": journal.trade_journal,
    "journal_equity_daily": journal.journal_equity_daily,
    "journal_by_flow": signals.journal_by_flow,
    "flow_signal_test": signals.flow_signal_test,
    "reconciled_journal": journal.reconciled_journal,
    "per_contract_journal": journal.per_contract_journal,
    "open_lots": journal.open_lots,
    "overnight_trades": journal.overnight_trades,
    "overnight_stats": journal.overnight_stats,
    "position_status": journal.position_status,
    "realized_pnl_daily": journal.realized_pnl_daily,
    "ledger_fee_net": journal.ledger_fee_net,
    "journal_drawdown": journal.journal_drawdown,
    "holding_period_stats": journal.holding_period_stats,
    "intraday_overnight_split": journal.intraday_overnight_split,
    "journal_daily_replay": journal.journal_daily_replay,
}

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_oracle(spark, data_root, name):
    assert name in QUERIES, f"{name} has SQL but no query under test"
    data_dir = f"{data_root}/sf0.01"
    assert_same(QUERIES[name](spark, data_dir), data_dir, SQL[name])
