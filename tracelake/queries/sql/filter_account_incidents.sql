SELECT * FROM account_incidents
