-- uses: trade_legs register_rows
WITH old AS (
    SELECT *, as_of - 30 * period_months AS cutoff
    FROM register_rows, unnest([3, 6, 12, 18, 24]) AS periods(period_months)
    WHERE report_date < cutoff
    QUALIFY report_date = max(report_date) OVER (PARTITION BY symbol, period_months)
)
SELECT symbol, period_months, holder, as_of, report_date AS snapshot_date, full_name, shares
FROM old
WHERE NOT EXISTS (
    FROM trade_legs l WHERE l.symbol = old.symbol AND l.holder = old.holder AND trade_date BETWEEN cutoff AND as_of
)
