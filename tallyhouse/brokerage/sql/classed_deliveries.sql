-- The usable deliveries with title and asset class, flagging the first of each fill and the first within 30 days.
-- uses: market_sheet_load
WITH usable AS (
    SELECT * REPLACE (coalesce(commission, 0) AS commission), ts::DATE AS trade_date,
           regexp_replace(translate(symbol, 'يىك', 'ییک'), '\PL', '', 'g') AS base_symbol,
           loaded_at <= ts + INTERVAL 30 DAY AS in_time
    FROM fills WHERE volume IS NOT NULL AND net_value IS NOT NULL
), titles AS (
    SELECT regexp_replace(symbol, '\PL', '', 'g') AS base_symbol, first(title ORDER BY sheet_date DESC, symbol) AS title
    FROM market_sheet_load GROUP BY 1
)
SELECT *, CASE WHEN is_bond THEN 'bond' WHEN contains(title, 'صندوق') THEN 'fund' ELSE 'stock' END AS asset_class,
       row_number() OVER fill = 1 AS is_first, in_time AND count(*) FILTER (in_time) OVER fill = 1 AS is_first_in_time
FROM usable LEFT JOIN titles USING (base_symbol)
WINDOW fill AS (
    PARTITION BY account, trade_date, trade_no, symbol, side, volume, price, net_value, commission
    ORDER BY loaded_at, ts, is_bond, branch NULLS FIRST ROWS UNBOUNDED PRECEDING
)
