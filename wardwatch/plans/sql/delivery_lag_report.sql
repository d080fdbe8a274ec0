SELECT
    log_hour, messages, clock_ahead, within_second,
    lags[(50 * messages + 99) // 100] AS p50_lag_us,
    lags[(95 * messages + 99) // 100] AS p95_lag_us,
    lags[(99 * messages + 99) // 100] AS p99_lag_us,
    lags[messages] AS max_lag_us
FROM (
    SELECT
        date_trunc('hour', logged_at) AS log_hour, count(*) AS messages,
        count(*) FILTER (lag_us < 0) AS clock_ahead,
        count(*) FILTER (lag_us BETWEEN 0 AND 999999) AS within_second,
        list(lag_us ORDER BY lag_us) AS lags
    FROM (SELECT *, epoch_us(logged_at) - epoch_us(event_time) AS lag_us FROM decoded)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
