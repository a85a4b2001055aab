-- Deliveries, distinct ids and redelivery rate per UTC publish date.
WITH a AS (
    SELECT CAST(timezone('UTC', publish_time) AS DATE) AS date, count(*) AS deliveries,
           count(DISTINCT message_id) AS distinct_ids
    FROM tick_messages GROUP BY date
)
SELECT date, deliveries, distinct_ids, deliveries - distinct_ids AS redeliveries,
       (deliveries - distinct_ids) / deliveries AS redelivery_rate
FROM a
