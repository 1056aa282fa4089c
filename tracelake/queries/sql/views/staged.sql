-- Every row of the stage, with the fields that queries use.
SELECT report_id, source_file, Error, MachineName, Request, Version, UserCustomData, OccurredOn,
       make_timestamp(epoch_us(received_at)) AS received_at,
       Request.IpAddress AS ip,
       Request.QueryString['lac'] AS account,
       UserCustomData['tableName'] AS table_name,
       "User".Identifier AS user_id,
       Error.ClassName AS error_class,
       concat(Error.ClassName, '|', Error.StackTrace[1].ClassName, '|',
              Error.StackTrace[1].MethodName) AS error_group,
       event_date, occurred_at
FROM crash_reports LEFT JOIN valid_times ON OccurredOn = time_text
