-- uses: licence_intervals
SELECT user_email, system_user_id, user_id, valid_from AS licensed_since
FROM licence_intervals WHERE DATE '2024-07-01' BETWEEN valid_from AND valid_to
