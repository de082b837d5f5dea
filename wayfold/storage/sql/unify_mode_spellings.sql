-- strip_accents also drops marks beyond U+036F, so this holds for modes that do not differ in those.
WITH counted AS (
    SELECT transportation_mode AS spelling, count(*) AS n_activities
    FROM activities
    WHERE transportation_mode IS NOT NULL
    GROUP BY ALL
)
SELECT spelling, first_value(spelling) OVER (mode ORDER BY n_activities DESC, spelling) AS unified_mode,
       n_activities, (sum(n_activities) OVER mode)::BIGINT AS n_mode_activities
FROM counted
WINDOW mode AS (PARTITION BY strip_accents(lower(spelling)))
