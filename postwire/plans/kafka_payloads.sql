-- One (ts, value) message per distinct Kafka record; landed copies count once.
SELECT timezone('UTC', any_value(ts)) AS ts, any_value(value) AS value
FROM tweet_records
GROUP BY topic, kafka_partition, record_offset
