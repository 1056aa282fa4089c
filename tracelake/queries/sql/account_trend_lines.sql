WITH calendar AS (
    SELECT account, min(event_date) AS first_date,
           unnest(range(max(event_date) - min(event_date) + 1))::INT AS day_no
    FROM account_days
    GROUP BY account
    HAVING count(*) > 1
)
SELECT calendar.account, first_date, count(*) AS span_days,
       round(regr_slope(coalesce(error_count, 0), day_no), 13) AS slope,
       round(regr_intercept(coalesce(error_count, 0), day_no), 13) AS intercept
FROM calendar
LEFT JOIN account_days ON calendar.account = account_days.account AND event_date = first_date + day_no
GROUP BY ALL
