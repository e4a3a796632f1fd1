-- Valid log lines as typed sightings.
SELECT line_id, CASE WHEN json_valid(line) THEN json_extract_string(line, '$.mac') END AS mac,
       CASE WHEN json_valid(line) THEN TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) END AS time
FROM probe_log
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT'
      AND json_type(line, '$.mac') = 'VARCHAR'
      AND (
          (json_type(line, '$.time') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL)
          OR (json_type(line, '$.time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.time'), '-?[0-9]+')
              AND TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) IS NOT NULL)
      ) ELSE false END
