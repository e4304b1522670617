SELECT date_trunc('month', trade_date)::DATE AS trade_month,
    coalesce(lower(risk_category), 'unknown') AS risk_category, coalesce(instrument, 'unknown') AS instrument,
    count(*) AS trade_count, count(DISTINCT client_id) AS client_count,
    count(*) FILTER (realized_pnl_usd > 0) AS winning_trades,
    round(sum(volume_lots), 2) AS volume_lots, round(sum(realized_pnl_usd), 2) AS realized_pnl_usd
FROM closed_trades
JOIN trades_with_client_state USING (trade_id, client_id, trade_date)
GROUP BY 1, 2, 3
