SELECT table_name, make_timestamp(epoch_us(landed_at))::DATE AS landed_on, count(DISTINCT id) AS events,
       count(*) - count(DISTINCT id) AS redeliveries, count(DISTINCT id) FILTER (delay > 3600000000) AS late_events,
       max(delay) / 3600000000 AS longest_delay_hours
FROM (
    SELECT 'rating_updates' AS table_name, update_id AS id, landed_at,
           epoch_us(landed_at) - epoch_us(exported_at) AS delay
    FROM updates
    UNION ALL SELECT 'title_updates', change_id, landed_at, epoch_us(landed_at) - epoch_us(changed_at) FROM changes
)
GROUP BY ALL
