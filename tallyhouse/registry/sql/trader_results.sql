-- Each trader's outlay and profit since each period's first session, times the volumes of the two sessions whose prices
-- they are valued at. The period of 10,000 months stands for all of the symbol's sessions.
-- uses: sided_legs session_totals register_rows
WITH windows AS (
    SELECT symbol, holder, period_months, count(*) AS sessions, min(trade_date) AS first_day,
           max(trade_date) AS last_day
    FROM (SELECT symbol, holder, min(trade_date) AS since FROM sided_legs GROUP BY ALL)
    JOIN session_totals USING (symbol), unnest([1, 2, 3, 6, 12, 10000]) AS periods(period_months)
    WHERE period_months = 10000 OR trade_date >= greatest(since, DATE '2024-04-06' - 30 * period_months)
    GROUP BY ALL
), totals AS (
    SELECT w.*, coalesce(sum(bought), 0)::BIGINT AS bought, coalesce(sum(sold), 0)::BIGINT AS sold,
           coalesce(sum(paid), 0) AS paid, coalesce(sum(received), 0) AS received
    FROM windows w LEFT JOIN sided_legs l ON l.symbol = w.symbol AND l.holder = w.holder AND trade_date >= first_day
    GROUP BY ALL
)
SELECT t.*, coalesce(r.shares, 0) AS closing_shares, closing_shares - bought + sold AS opening_shares,
       f.volume * l.volume AS scale,
       paid * scale + opening_shares * f.value * l.volume AS outlay,
       received * scale + closing_shares * l.value * f.volume - outlay AS profit
FROM totals t
JOIN session_totals f ON f.symbol = t.symbol AND f.trade_date = first_day
JOIN session_totals l ON l.symbol = t.symbol AND l.trade_date = last_day
LEFT JOIN register_rows r ON r.symbol = t.symbol AND r.holder = t.holder AND r.report_date = last_day
