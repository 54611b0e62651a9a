WITH full_sheets AS (
    SELECT * FROM (SELECT DISTINCT * FROM market_watch) QUALIFY count(*) OVER (PARTITION BY sheet_date, fetched_at) > 10
), closes AS (
    SELECT sheet_date, translate(symbol, 'يىك', 'ییک') || '1' AS symbol, close_price FROM full_sheets
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY sheet_date)
), held AS (
    SELECT DISTINCT c.symbol AS fund, taken_at, p.symbol, volume, market_value
    FROM positions p JOIN companies c USING (account) WHERE kind = 'fund'
), days AS (
    SELECT fund, value_date, coalesce(max(taken_at) FILTER (taken_at::DATE <= value_date), min(taken_at)) AS own,
           lag(own) OVER (PARTITION BY fund ORDER BY value_date) AS previous
    FROM held, (SELECT DISTINCT sheet_date AS value_date FROM closes) GROUP BY fund, value_date
), prices AS (
    SELECT symbol, value_date, sheet_date, close_price
    FROM closes, (SELECT DISTINCT value_date FROM days) WHERE close_price > 0 AND symbol IN (SELECT symbol FROM held)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, value_date ORDER BY sheet_date > value_date, abs(sheet_date - value_date)) = 1
), valued AS (
    SELECT fund, value_date, own,
           count(*) FILTER (taken_at = own AND sheet_date < value_date) AS carried,
           count(*) FILTER (taken_at = own AND sheet_date > value_date) AS backfilled,
           count(*) FILTER (taken_at = own AND sheet_date IS NULL) AS unpriced,
           (sum(coalesce(volume * close_price, market_value)) FILTER (taken_at = own))::BIGINT AS fund_value,
           coalesce(sum(coalesce(volume * close_price, market_value)) FILTER (taken_at = previous)
                    / nullif(lag(fund_value) OVER (PARTITION BY fund ORDER BY value_date), 0), 1) AS day_factor
    FROM days JOIN held USING (fund) LEFT JOIN prices USING (symbol, value_date)
    WHERE taken_at IN (own, previous) GROUP BY fund, value_date, own
)
SELECT * RENAME (own AS taken_at), product(day_factor) OVER (PARTITION BY fund ORDER BY value_date) AS growth
FROM valued
