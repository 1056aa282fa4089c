SELECT report_id, OccurredOn AS occurred_on, account AS lac, table_name FROM staged
