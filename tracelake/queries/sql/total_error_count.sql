SELECT count(*) AS total_errors FROM account_incidents
