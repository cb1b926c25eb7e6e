-- uses: sessionized_events
SELECT *,
       CASE WHEN event_type_id IN (2, 3) THEN 'view' WHEN event_type_id IN (4, 5, 6) THEN 'export'
            WHEN event_type_id = 7 THEN 'subscription' END AS access_kind
FROM sessionized_events
WHERE event_type_id BETWEEN 2 AND 7
