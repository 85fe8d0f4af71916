SELECT version, committed_at FROM state_versions
WHERE version < (SELECT max(version) FROM state_versions WHERE committed_at IS NOT NULL)
  AND version NOT IN (SELECT version FROM state_reads WHERE closed_at IS NULL)
