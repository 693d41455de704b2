SELECT *, message IS NOT NULL AS is_valid FROM parsed
