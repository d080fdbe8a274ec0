-- What a catch-up adds to the collection, apart from ids and vectors.
SELECT DISTINCT *
FROM stored_payloads s ANTI JOIN (SELECT payload.* FROM anomaly_points) p
    ON (s.observation_id, s.anomaly_type, s.metric_value, s.event_time)
        IS NOT DISTINCT FROM (p.observation_id, p.anomaly_type, p.metric_value, p.event_time)
