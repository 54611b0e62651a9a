-- uses: sided_legs register_rows
SELECT l.symbol, trade_date, l.holder, sum(bought)::BIGINT AS buy_volume, sum(sold)::BIGINT AS sell_volume,
       coalesce(sum(paid) // nullif(sum(bought), 0), 0)::BIGINT AS buy_price,
       coalesce(sum(received) // nullif(sum(sold), 0), 0)::BIGINT AS sell_price,
       coalesce(first(l.full_name ORDER BY side, ticket), '') AS full_name,
       coalesce(first(l.issue_place ORDER BY side, ticket), '') AS issue_place,
       coalesce(first(station ORDER BY side, ticket), '') AS station,
       coalesce(max(r.shares), 0) AS shares
FROM sided_legs l
LEFT JOIN register_rows r ON r.symbol = l.symbol AND r.report_date = trade_date AND r.holder = l.holder
GROUP BY l.symbol, trade_date, l.holder
