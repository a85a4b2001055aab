-- Payloads published under two or more distinct message ids.
SELECT payload, count(DISTINCT message_id) AS message_ids, count(*) AS deliveries,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM tick_messages GROUP BY payload HAVING count(DISTINCT message_id) >= 2
