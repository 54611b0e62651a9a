-- uses: daily_bars
WITH stacked AS (
    SELECT symbol, trade_date,
           unnest(['price', 'volume', 'value', 'buyers', 'sellers', 'value_per_seller', 'volume_per_seller',
                   'value_per_buyer', 'power']) AS series,
           unnest([price, volume, value, buyers, sellers, value / sellers, volume / sellers,
                   value / buyers, sellers / buyers]) AS today
    FROM daily_bars
), framed AS (
    SELECT *, recent[-window_size:] AS frame
    FROM (SELECT *, list(today) OVER (PARTITION BY symbol, series ORDER BY trade_date ROWS 49 PRECEDING) AS recent
        FROM stacked),
         unnest([5, 10, 20, 50]) AS sizes(window_size)
), rolled AS (
    SELECT symbol, trade_date, series, window_size, today,
           if(list_min(frame) = list_max(frame), today, list_avg(frame)) AS roll_mean,
           list_min(frame) AS roll_min, list_max(frame) AS roll_max, list_median(frame) AS roll_median,
           list_stddev_samp(frame) AS roll_std, list_var_samp(frame) AS roll_var,
           len([x FOR x IN frame IF x < today]) + (len([x FOR x IN frame IF x = today]) + 1) / 2 AS roll_rank
    FROM framed
)
SELECT *, roll_mean / today AS mean_rel, roll_min / today AS min_rel, roll_max / today AS max_rel,
       roll_median / today AS median_rel, roll_std / today AS std_rel, roll_var / today AS var_rel,
       roll_rank / today AS rank_rel, roll_std / roll_mean AS std_over_mean, roll_max / roll_min AS max_over_min,
       roll_mean / roll_median AS mean_over_median, roll_mean / roll_min AS mean_over_min,
       roll_mean / roll_max AS mean_over_max
FROM rolled
