-- One row per message id with its number of deliveries.
SELECT message_id, publish_time, payload, count(*) AS deliveries
FROM tick_messages GROUP BY message_id, publish_time, payload
