-- uses: fills_ingest
WITH steps AS (
    SELECT *, row_number() OVER so_far AS step, sum(if(side = 'Buy', volume, -volume)) OVER so_far = 0 AS is_flat
    FROM fills_ingest
    WINDOW so_far AS (PARTITION BY account, base_symbol
        ORDER BY ts, trade_no, side, volume, net_value ROWS UNBOUNDED PRECEDING)
), marked AS (
    SELECT *, step <= max(step) FILTER (is_flat) OVER (PARTITION BY account, base_symbol) AS in_trip FROM steps
)
SELECT account, count(*) FILTER (is_flat) AS trips,
       sum(if(in_trip AND side = 'Buy', net_value, 0))::BIGINT AS cost,
       sum(if(in_trip AND side = 'Sell', net_value, 0))::BIGINT AS proceeds,
       proceeds - cost AS profit, coalesce(profit * 100 / nullif(cost, 0), 0) AS profit_pct,
       coalesce(list(DISTINCT base_symbol ORDER BY base_symbol) FILTER (is_flat), []) AS symbols
FROM marked GROUP BY account
