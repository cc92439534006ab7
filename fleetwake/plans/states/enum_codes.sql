-- uses: samples
SELECT signal_name, raw_value, count(*) AS samples, state_code > 0 AS known, state_code,
       if(state_code > 0, raw_value, NULL) AS decoded_label, greatest(state_code - 1, 0) AS zero_based_code,
       state_labels[greatest(state_code, 1)] AS zero_based_label,
       if(regexp_full_match(raw_value, '[0-9]+') AND TRY_CAST(raw_value AS BIGINT) <= len(state_labels),
          TRY_CAST(raw_value AS BIGINT), state_code) AS passed_code
FROM samples
WHERE state_code IS NOT NULL
GROUP BY signal_name, raw_value, state_code, state_labels
