-- uses: trader_daily
WITH flagged AS (
    SELECT *, sell_volume > 0 AND shares <= 0 AS leaves,
           buy_volume > 0 AND row_number() OVER (PARTITION BY symbol, holder ORDER BY trade_date) = 1 AS enters
    FROM trader_daily
)
SELECT symbol, trade_date, sum(buy_volume)::BIGINT AS volume,
       count(*) FILTER (buy_volume > 0) AS buyers, count(*) FILTER (sell_volume > 0) AS sellers, count(*) AS traders,
       count(*) FILTER (enters) AS newcomers, count(*) FILTER (leaves) AS leavers,
       sum(if(enters, buy_volume, 0))::BIGINT AS newcomer_volume,
       sum(if(leaves, sell_volume, 0))::BIGINT AS leaver_volume,
       newcomers / buyers AS newcomer_ratio, leavers / sellers AS leaver_ratio,
       newcomer_volume / volume AS newcomer_volume_ratio, leaver_volume / volume AS leaver_volume_ratio,
       coalesce(list(holder ORDER BY holder) FILTER (enters), []) AS newcomer_codes,
       coalesce(list(holder ORDER BY holder) FILTER (leaves), []) AS leaver_codes
FROM flagged GROUP BY symbol, trade_date
