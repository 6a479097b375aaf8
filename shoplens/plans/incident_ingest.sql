-- Valid incident records with a latitude/longitude map.
WITH s AS (
  SELECT line_no, regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', ['f_id', 'case_number', 'f_date', 'block', 'iucr', 'primary_type', 'description', 'location_description', 'f_arrest', 'f_domestic', 'f_lat', 'f_lon']) AS r
  FROM incident_lines WHERE regexp_matches(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$')
),
f AS (
  SELECT line_no,
         CASE WHEN r.f_id = '' THEN NULL WHEN starts_with(r.f_id, '"') THEN replace(substr(r.f_id, 2, length(r.f_id) - 2), '""', '"') ELSE r.f_id END AS f_id,
         CASE WHEN r.case_number = '' THEN NULL WHEN starts_with(r.case_number, '"') THEN replace(substr(r.case_number, 2, length(r.case_number) - 2), '""', '"') ELSE r.case_number END AS case_number,
         CASE WHEN r.f_date = '' THEN NULL WHEN starts_with(r.f_date, '"') THEN replace(substr(r.f_date, 2, length(r.f_date) - 2), '""', '"') ELSE r.f_date END AS f_date,
         CASE WHEN r.block = '' THEN NULL WHEN starts_with(r.block, '"') THEN replace(substr(r.block, 2, length(r.block) - 2), '""', '"') ELSE r.block END AS block,
         CASE WHEN r.iucr = '' THEN NULL WHEN starts_with(r.iucr, '"') THEN replace(substr(r.iucr, 2, length(r.iucr) - 2), '""', '"') ELSE r.iucr END AS iucr,
         CASE WHEN r.primary_type = '' THEN NULL WHEN starts_with(r.primary_type, '"') THEN replace(substr(r.primary_type, 2, length(r.primary_type) - 2), '""', '"') ELSE r.primary_type END AS primary_type,
         CASE WHEN r.description = '' THEN NULL WHEN starts_with(r.description, '"') THEN replace(substr(r.description, 2, length(r.description) - 2), '""', '"') ELSE r.description END AS description,
         CASE WHEN r.location_description = '' THEN NULL WHEN starts_with(r.location_description, '"') THEN replace(substr(r.location_description, 2, length(r.location_description) - 2), '""', '"') ELSE r.location_description END AS location_description,
         CASE WHEN r.f_arrest = '' THEN NULL WHEN starts_with(r.f_arrest, '"') THEN replace(substr(r.f_arrest, 2, length(r.f_arrest) - 2), '""', '"') ELSE r.f_arrest END AS f_arrest,
         CASE WHEN r.f_domestic = '' THEN NULL WHEN starts_with(r.f_domestic, '"') THEN replace(substr(r.f_domestic, 2, length(r.f_domestic) - 2), '""', '"') ELSE r.f_domestic END AS f_domestic,
         CASE WHEN r.f_lat = '' THEN NULL WHEN starts_with(r.f_lat, '"') THEN replace(substr(r.f_lat, 2, length(r.f_lat) - 2), '""', '"') ELSE r.f_lat END AS f_lat,
         CASE WHEN r.f_lon = '' THEN NULL WHEN starts_with(r.f_lon, '"') THEN replace(substr(r.f_lon, 2, length(r.f_lon) - 2), '""', '"') ELSE r.f_lon END AS f_lon
  FROM s
),
rec AS (
  SELECT line_no, TRY_CAST(f_id AS BIGINT) AS id, case_number,
         try_strptime(f_date, '%m/%d/%y %H:%M') - INTERVAL 8 HOUR AS event_time,
         block, iucr, primary_type, description, location_description,
         coalesce(lower(f_arrest) = 'true', false) AS arrest,
         coalesce(lower(f_domestic) = 'true', false) AS domestic,
         TRY_CAST(f_lat AS DOUBLE) AS lat, TRY_CAST(f_lon AS DOUBLE) AS lon
  FROM f
),
valid AS (SELECT * FROM rec WHERE id IS NOT NULL AND event_time IS NOT NULL)
SELECT id, case_number, event_time, block, iucr, primary_type, description, location_description,
       arrest, domestic, MAP {'lat': lat, 'lon': lon} AS location
FROM valid
