-- uses: jalali_days
WITH weeks AS (
    SELECT *, 1 + count(*) FILTER (dayname(day) = 'Saturday' AND (m, d) <> (1, 1)) OVER (PARTITION BY y ORDER BY day)
               AS week
    FROM jalali_days
), span AS (
    SELECT min(trade_date) AS first_day, max(trade_date) + 365 AS last_day FROM trades
), days AS (
    SELECT *, max(day) FILTER (is_workday) OVER earlier AS previous_workday,
           min(day) FILTER (is_workday) OVER later AS next_workday
    FROM weeks JOIN span ON day BETWEEN first_day AND last_day
    WINDOW earlier AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT day AS calendar_date, number AS jalali_date, (m + 2) // 3 AS jalali_quarter, week AS jalali_week, month_days,
       (dayofweek(day) + 1) % 7 AS weekday_no, is_workday,
       if(is_workday, day - coalesce(previous_workday + 1, first_day), 0) AS closed_before,
       if(is_workday, coalesce(next_workday - 1, last_day) - day, 0) AS closed_after,
       day IN (SELECT trade_date FROM trades) AS has_trades
FROM days
