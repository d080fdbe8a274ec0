-- Each distinct payload of the anomaly table, with the number of its rows.
SELECT *, count(*) AS copies FROM stored_payloads GROUP BY ALL
