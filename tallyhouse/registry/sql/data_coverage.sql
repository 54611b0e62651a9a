-- uses: jalali_days
WITH loaded AS (
    SELECT 'trades' AS dataset, symbol, trade_date AS day FROM trades
    UNION SELECT 'register', symbol, report_date FROM share_register
    UNION SELECT 'fills', '', ts::DATE FROM fills
)
SELECT dataset, symbol, count(*) AS loaded_days, list(j.number ORDER BY j.number) AS jalali_days,
       min(l.day) AS first_date, max(l.day) AS last_date, max(j.slashed) AS last_jalali,
       max(w.slashed) AS week_before_jalali,
       epoch_ms(max(l.day) - INTERVAL 210 MINUTE) AS last_epoch_ms
FROM loaded l JOIN jalali_days j ON j.day = l.day JOIN jalali_days w ON w.day = l.day - 7
GROUP BY 1, 2
