SELECT report_id,
       CASE WHEN event_date IS NULL THEN 'bad_time'
            WHEN Error IS NULL THEN 'no_error'
            ELSE 'ok' END AS status,
       occurred_at, event_date, ip, account, table_name, error_class,
       coalesce(len(Error.StackTrace), 0)::INT AS frame_count
FROM reports
