SELECT * FROM (
    SELECT batch_no, summons_number, event_time FROM staged
    QUALIFY row_number() OVER (PARTITION BY batch_no ORDER BY event_time DESC, summons_number DESC) = 1
)
JOIN time_offers USING (batch_no, event_time)
