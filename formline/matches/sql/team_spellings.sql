-- A listed code stands for itself, and any other listed name for its greatest code.
SELECT code AS spelling, code FROM team_names
UNION ALL
SELECT name, max(code) FROM team_names WHERE name NOT IN (SELECT code FROM team_names) GROUP BY name
