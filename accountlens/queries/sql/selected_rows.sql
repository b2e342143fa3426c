-- The profile rows that each saved selection keeps.
-- uses: profile_rows
SELECT s.selection_id, p.*
FROM dashboard_selections s
JOIN profile_rows p
    ON (coalesce(len(s.regions), 0) = 0 OR list_contains(s.regions, p.region))
    AND (coalesce(len(s.value_tiers), 0) = 0 OR list_contains(s.value_tiers, p.value_tier))
    AND (s.risk_only IS NOT TRUE OR p.risk_flag)
