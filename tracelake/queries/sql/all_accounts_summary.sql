SELECT account, min(event_date) AS first_date, max(event_date) AS last_date,
       sum(error_count)::BIGINT AS total_errors, count(*) AS active_days,
       avg(error_count) AS daily_mean, stddev_samp(error_count) AS daily_std,
       min(error_count) AS daily_min, quantile_cont(error_count, 0.25) AS daily_p25,
       quantile_cont(error_count, 0.5) AS daily_p50, quantile_cont(error_count, 0.75) AS daily_p75,
       max(error_count) AS daily_max
FROM account_days
GROUP BY account
