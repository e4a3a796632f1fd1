-- Every device seen.
SELECT DISTINCT mac FROM probes WHERE mac IS NOT NULL AND time IS NOT NULL
