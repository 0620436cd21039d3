SELECT seq, ts_ms, verdict, truck_id, latitude, longitude FROM parsed_positions WHERE verdict = 'ok'
UNION ALL
SELECT seq, ts_ms, verdict, NULL, NULL, NULL FROM parsed_positions WHERE verdict <> 'ok'
