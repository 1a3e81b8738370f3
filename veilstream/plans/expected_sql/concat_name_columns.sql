SELECT holder_id, first_name || ' - ' || last_name AS display_name
FROM account_holders
