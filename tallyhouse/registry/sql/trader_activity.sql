-- uses: sided_legs session_totals
WITH days AS (
    SELECT symbol, holder, trade_date, (s.value // s.volume)::BIGINT AS market_price,
           coalesce(sum(bought), 0)::BIGINT AS buy_volume, coalesce(sum(sold), 0)::BIGINT AS sell_volume,
           coalesce(sum(paid), 0)::BIGINT AS buy_value, coalesce(sum(received), 0)::BIGINT AS sell_value
    FROM (SELECT symbol, holder, min(trade_date) AS since FROM sided_legs GROUP BY ALL)
    JOIN session_totals s USING (symbol)
    LEFT JOIN sided_legs USING (symbol, holder, trade_date)
    WHERE trade_date >= since GROUP BY 1, 2, 3, 4
)
SELECT symbol, holder, trade_date, buy_volume, sell_volume, buy_value, sell_value,
       coalesce(sum(buy_value) OVER so_far // nullif(sum(buy_volume) OVER so_far, 0), 0)::BIGINT AS running_buy_price,
       coalesce(sum(sell_value) OVER so_far // nullif(sum(sell_volume) OVER so_far, 0), 0)::BIGINT
           AS running_sell_price,
       market_price
FROM days WINDOW so_far AS (PARTITION BY symbol, holder ORDER BY trade_date)
