SELECT count(*) AS count, avg(error_count) AS mean, stddev_samp(error_count) AS std,
       min(error_count)::DOUBLE AS min, quantile_cont(error_count, 0.25) AS p25,
       quantile_cont(error_count, 0.5) AS p50, quantile_cont(error_count, 0.75) AS p75,
       max(error_count)::DOUBLE AS max
FROM daily_incidents
