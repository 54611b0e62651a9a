-- uses: fills_ingest position_rows customer_names register_rows
WITH days AS (
    SELECT symbol, trade_date, account, base_symbol,
           sum(if(side = 'Buy', volume, 0))::BIGINT AS buy_volume,
           sum(if(side = 'Buy', net_value, 0))::BIGINT AS buy_value,
           sum(if(side = 'Buy', commission, 0))::BIGINT AS buy_commission,
           coalesce(buy_value // nullif(buy_volume, 0), 0) AS buy_price,
           sum(if(side = 'Sell', volume, 0))::BIGINT AS sell_volume,
           sum(if(side = 'Sell', net_value, 0))::BIGINT AS sell_value,
           sum(if(side = 'Sell', commission, 0))::BIGINT AS sell_commission,
           coalesce(sell_value // nullif(sell_volume, 0), 0) AS sell_price
    FROM fills_ingest GROUP BY 1, 2, 3, 4
), parties AS (
    SELECT symbol, report_date, repeat('0', 10 - length(national_id)) || national_id AS padded,
           sum(shares)::BIGINT AS shares, min(last_name) AS last_name
    FROM register_rows GROUP BY ALL
)
SELECT d.* EXCLUDE (base_symbol), coalesce(p.volume, 0) AS broker_balance, coalesce(r.shares, 0) AS register_balance,
       coalesce(n.customer, r.last_name, 'unknown') AS customer, d.account LIKE '7002%' AS is_firm
FROM days d
ASOF LEFT JOIN (SELECT DISTINCT symbol, report_date FROM register_rows) s
    ON s.symbol = d.base_symbol AND d.trade_date >= s.report_date
LEFT JOIN parties r ON r.symbol = s.symbol AND r.report_date = s.report_date AND padded = d.account[5:]
LEFT JOIN position_rows p ON p.account = d.account AND p.symbol = d.symbol AND position_date = trade_date AND ends_day
LEFT JOIN customer_names n ON n.account = d.account
