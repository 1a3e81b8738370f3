SELECT holder_id, rpad(first_name, CAST(greatest(length(first_name), 6) AS INTEGER), ' ') AS padded
FROM account_holders
