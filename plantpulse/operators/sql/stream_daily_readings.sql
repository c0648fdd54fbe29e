WITH r AS (SELECT *, coalesce(air_temp_K BETWEEN 280 AND 320 AND process_temp_K BETWEEN 290 AND 330
                              AND rotational_speed_rpm BETWEEN 500 AND 3000 AND torque_Nm BETWEEN 0 AND 100
                              AND tool_wear_min BETWEEN 0 AND 300, false) AS valid
           FROM (SELECT * FROM sensor_log QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ingested_at DESC) = 1))
SELECT asset_id, CAST(timezone('UTC', recorded_at) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE NOT valid) AS rejected, count(*) FILTER (WHERE machine_failure = 1) AS failures,
       avg(air_temp_K) FILTER (WHERE valid) AS avg_air_temp_K, max(air_temp_K) FILTER (WHERE valid) AS max_air_temp_K,
       avg(process_temp_K) FILTER (WHERE valid) AS avg_process_temp_K,
       max(process_temp_K) FILTER (WHERE valid) AS max_process_temp_K,
       avg(rotational_speed_rpm) FILTER (WHERE valid) AS avg_rotational_speed_rpm,
       max(rotational_speed_rpm) FILTER (WHERE valid) AS max_rotational_speed_rpm,
       avg(torque_Nm) FILTER (WHERE valid) AS avg_torque_Nm, max(torque_Nm) FILTER (WHERE valid) AS max_torque_Nm,
       avg(tool_wear_min) FILTER (WHERE valid) AS avg_tool_wear_min, max(tool_wear_min) FILTER (WHERE valid) AS max_tool_wear_min
FROM r GROUP BY ALL
