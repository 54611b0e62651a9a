-- Every day of the Jalali years 1200 to 1500, counted off from the month lengths. 1403-01-01 is 2024-03-20.
WITH months AS (
    SELECT y, m,
           CASE WHEN m <= 6 THEN 31 WHEN m <= 11 OR y % 33 IN (1, 5, 9, 13, 17, 22, 26, 30) THEN 30 ELSE 29 END
               AS month_days
    FROM range(1200, 1501) AS years(y), range(1, 13) AS months(m)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY y, m, d) AS n FROM months JOIN range(1, 32) AS days(d) ON d <= month_days
), dated AS (
    SELECT *, DATE '2024-03-20' + (n - (SELECT n FROM numbered WHERE y = 1403 AND m = 1 AND d = 1))::INT AS day
    FROM numbered
)
SELECT day, y, m, d, month_days, (y * 10000 + m * 100 + d)::INT AS number, printf('%04d/%02d/%02d', y, m, d) AS slashed,
       dayname(day) NOT IN ('Thursday', 'Friday')
           AND m * 100 + d NOT IN (101, 102, 103, 104, 112, 113, 314, 315, 1122, 1229) AS is_workday
FROM dated
