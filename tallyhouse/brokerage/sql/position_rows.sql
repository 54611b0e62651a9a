-- The positions without repeats, flagging each account's newest snapshot and its last one of every day.
SELECT *, taken_at::DATE AS position_date, taken_at = max(taken_at) OVER (PARTITION BY account) AS is_newest,
       taken_at = max(taken_at) OVER (PARTITION BY account, taken_at::DATE) AS ends_day
FROM (SELECT DISTINCT * FROM positions)
