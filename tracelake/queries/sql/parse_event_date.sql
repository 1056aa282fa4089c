SELECT report_id, OccurredOn AS occurred_on, event_date FROM staged
