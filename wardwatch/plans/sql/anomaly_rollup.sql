SELECT
    (3 - bit_count(grouping(anomaly_type, event_date, event_hour)))::INTEGER AS depth,
    anomaly_type, event_date, event_hour, count(*) AS anomalies,
    if(depth > 0, min(metric_value), NULL) AS min_value,
    if(depth > 0, max(metric_value), NULL) AS max_value,
    if(depth > 0, avg(metric_value), NULL) AS mean_value
FROM (
    SELECT
        if(loinc_code = '8867-4', 'Tachycardia', 'Hypoxemia') AS anomaly_type,
        make_timestamp(epoch_us(event_time))::DATE AS event_date,
        hour(make_timestamp(epoch_us(event_time)))::INTEGER AS event_hour,
        metric_value
    FROM stored_anomalies
)
GROUP BY ROLLUP (anomaly_type, event_date, event_hour)
