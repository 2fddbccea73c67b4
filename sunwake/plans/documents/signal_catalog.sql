WITH entries AS (${catalog_items}),
good AS (
    SELECT copy_id, signal_name, try_cast(num_bytes AS INT) AS num_bytes, data_type, unit, nominal_min, nominal_max,
        split_part(group_label, ';', 1) AS category,
        if(contains(group_label, ';'), group_label[strpos(group_label, ';') + 1:], NULL) AS subsystem
    FROM entries
    WHERE has_six AND COLUMNS(*) IS NOT NULL AND try_cast(num_bytes AS INT) = num_bytes
)
SELECT copy_id, signal_name, ordinal, good.unit IS NOT NULL AS well_formed, good.* EXCLUDE (copy_id, signal_name)
FROM entries LEFT JOIN good USING (copy_id, signal_name)
