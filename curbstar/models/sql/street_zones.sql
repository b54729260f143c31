WITH RECURSIVE mentions AS (
    SELECT * FROM (
        SELECT summons_number, [street_code1, street_code2, street_code3] AS named, unnest(named) AS street_code
        FROM tickets
    )
    WHERE street_code <> 0
),
links AS (SELECT DISTINCT street_code, unnest(named) AS other FROM mentions),
reach AS (
    SELECT street_code, street_code AS reached FROM mentions
    UNION
    SELECT r.street_code, other FROM reach AS r JOIN links AS l ON l.street_code = reached WHERE other <> 0
),
zones AS (SELECT street_code, min(reached) AS zone_code, count(*) AS zone_streets FROM reach GROUP BY ALL)
SELECT street_code, zone_code, zone_streets, zone_tickets
FROM zones JOIN (
    SELECT zone_code, count(DISTINCT summons_number) AS zone_tickets
    FROM mentions JOIN zones USING (street_code) GROUP BY zone_code
) USING (zone_code)
