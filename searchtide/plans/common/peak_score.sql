-- The score of the column share against the column peak.
CASE WHEN peak > 0 THEN floor(100 * coalesce(share, 0) / peak + 0.5) ELSE 0 END::SMALLINT
