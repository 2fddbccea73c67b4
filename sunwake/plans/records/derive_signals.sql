SELECT seq,
    77.5 + soc::DOUBLE / 100 * 35.65 AS pack_voltage,
    mppt_current_out::DOUBLE * 105 AS mppt_power_out,
    CASE WHEN position < 3 THEN 0 WHEN position < 10 THEN 3 WHEN position < 20 THEN 6
        WHEN position < 27 THEN 4 ELSE 0 END::SMALLINT AS mcc_state,
    position BETWEEN 3 AND 26 AS mppt_mode,
    position = 26 AS foot_brake,
    position >= 28 AS park_brake
FROM sensor_records JOIN (${label_phase}) USING (seq)
