SELECT
    if(loinc_code = '8867-4', 'Tachycardia', 'Hypoxemia') AS anomaly_type,
    metric_value AS error_value,
    count(*) AS anomalies,
    make_timestamp(min(epoch_us(event_time))) AS first_time,
    make_timestamp(max(epoch_us(event_time))) AS last_time,
    count(*) / sum(count(*)) OVER (PARTITION BY anomaly_type) AS share_of_type
FROM stored_anomalies
GROUP BY anomaly_type, error_value
QUALIFY NOT if(
    anomaly_type = 'Tachycardia', error_value BETWEEN 15 AND 250, error_value BETWEEN 1 AND 100
)
