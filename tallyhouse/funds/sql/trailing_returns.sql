-- uses: positive_closes
WITH spans AS (
    SELECT symbol, horizon_days, max(age) >= horizon_days - 3 AS available, nullif(max(age), 0) AS days,
           arg_max(close_price, age) AS older, arg_min(close_price, age) AS newer
    FROM positive_closes, unnest([7, 14, 30, 90, 180, 365, 730]) AS horizons(horizon_days)
    WHERE age <= horizon_days AND symbol NOT IN (SELECT symbol FROM companies WHERE pays_out) GROUP BY 1, 2
)
SELECT symbol, horizon_days, available,
       if(available, ((newer - older) * 10000 // older) / 100, 0) AS period_pct,
       if(available, trunc(round((pow(newer / older, 365 / days) - 1) * 10000, 8)) / 100, 0) AS compound_pct,
       if(available, ((newer - older) * 3650000 // (older * days)) / 100, 0) AS simple_pct,
       compound_pct - 25 AS target_gap
FROM spans
