"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is one SELECT over the raw feed tables, registered as views under their table
names.  The tests run it in DuckDB and compare its rows with the Spark job's rows.  The SQL is
written independently of the Spark code: the grid is integer division on whole 1e-15 degree
units, parsed from the shortest decimal text of each coordinate.
"""

from __future__ import annotations

# Money text: the first digit run; commas must separate thousands, then they are dropped.
_RUN = r"regexp_extract({x}, '[0-9]+(?:,[0-9]+)*(?:\.[0-9]+(?:,[0-9]+)*)?', 0)"


def _amount(x: str) -> str:
    run = _RUN.format(x=x)
    return (
        f"CASE WHEN regexp_matches({run}, '^[0-9]+(?:,[0-9]{{3}})*(?:\\.[0-9]+(?:,[0-9]{{3}})*)?$') "
        f"THEN try_cast(replace({run}, ',', '') AS DOUBLE) END"
    )


def _pieces(x: str) -> str:
    return f"string_split(regexp_replace(regexp_extract({x}, '\\(.*?\\)', 0), '[()]', '', 'g'), ',')"


def _coord(x: str, i: int) -> str:
    return f"try_cast(trim({_pieces(x)}[{i}]) AS DOUBLE)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _in_box(lat: str, lng: str) -> str:
    return f"coalesce(({lat} BETWEEN 42.257 AND 42.453) AND ({lng} BETWEEN -83.308 AND -82.896), false)"


_S, _H = 100000000000, 50000000000


def _units(c: str) -> str:
    return f"CAST(try_cast(CAST({c} AS VARCHAR) AS DECIMAL(18,15)) * 1000000000000000 AS BIGINT)"


def _cut(x: str, floor: bool) -> str:
    if floor:
        return f"(({x}) - ((({x}) % {_S}) + {_S}) % {_S}) // {_S}"
    return f"({x}) // {_S}"


def _g0(u: str, floor: bool) -> str:
    return f"({_cut(u, floor)}) * {_S} + {_H}"


def _g1(u: str, floor: bool) -> str:
    return f"({_cut(f'{u} + {_H}', floor)}) * {_S}"


def _dec(units: str) -> str:
    return f"CAST(CAST(({units}) // 10000000000 AS DECIMAL(18,0)) * 0.00001 AS DECIMAL(9,5))"


def _keyed(src: str, lat: str, lng: str, floor: bool = False) -> str:
    """``src`` rows with building, building_lat, building_lng from (lat, lng)."""
    return f"""(
  SELECT *, '[(' || CAST(building_lat AS VARCHAR) || ',' || CAST(building_lng AS VARCHAR) || ')]' AS building
  FROM (
    SELECT *,
      CASE WHEN ula IS NOT NULL AND ulo IS NOT NULL THEN {_dec('CASE WHEN d0 <= d1 THEN g0a ELSE g1a END')} END AS building_lat,
      CASE WHEN ula IS NOT NULL AND ulo IS NOT NULL THEN {_dec('CASE WHEN d0 <= d1 THEN g0o ELSE g1o END')} END AS building_lng
    FROM (
      SELECT *, abs(g0a - ula) + abs(g0o - ulo) AS d0, abs(g1a - ula) + abs(g1o - ulo) AS d1
      FROM (
        SELECT *, {_g0('ula', floor)} AS g0a, {_g0('ulo', floor)} AS g0o, {_g1('ula', floor)} AS g1a, {_g1('ulo', floor)} AS g1o
        FROM (SELECT *, {_units(lat)} AS ula, {_units(lng)} AS ulo FROM {src})
      )
    )
  )
)"""


CLEAN_VIOLATIONS_CTE = f"""clean_violations AS (
  SELECT TicketID, ViolName, ViolationStreetNumber, ViolationCode, MailingState, MailingCity, MailingZipCode,
    {_amount('FineAmt')} AS FineAmt, {_amount('AdminFee')} AS AdminFee, {_amount('LateFee')} AS LateFee,
    {_amount('StateFee')} AS StateFee, {_amount('CleanUpCost')} AS CleanUpCost, {_amount('JudgmentAmt')} AS JudgmentAmt,
    {_coord('ViolationAddress', 1)} AS Violation_lat, {_coord('ViolationAddress', 2)} AS Violation_lng,
    {_coord('MailingAddress', 1)} AS Mailing_lat, {_coord('MailingAddress', 2)} AS Mailing_lng
  FROM blight_violations
  WHERE coalesce(ViolationAddress LIKE '%(%,%)%', false)
)"""


def _boxed_violations_cte(floor: bool = False) -> str:
    inner = f"(SELECT * FROM clean_violations WHERE {_in_box('Violation_lat', 'Violation_lng')})"
    return f"violations_in_box AS (SELECT * FROM {_keyed(inner, 'Violation_lat', 'Violation_lng', floor)})"


def _permits_cte(floor: bool = False) -> str:
    inner = f"""(SELECT * FROM (
      SELECT PERMIT_NO, {_coord('site_location', 1)} AS site_lat, {_coord('site_location', 2)} AS site_lng
      FROM demolition_permits WHERE coalesce(site_location LIKE '%(%,%)%', false))
    WHERE {_in_box('site_lat', 'site_lng')})"""
    return f"clean_permits AS (SELECT * FROM {_keyed(inner, 'site_lat', 'site_lng', floor)})"


_CALL_FIELDS = f"""SELECT ticket_id, try_cast({_strip('lat')} AS DOUBLE) AS lat, try_cast({_strip('lng')} AS DOUBLE) AS lng,
      CASE WHEN regexp_matches({_strip('rating')}, '^[+-]?[0-9]+$') THEN try_cast({_strip('rating')} AS INTEGER) END AS rating
    FROM service_calls"""


def _calls_cte(floor: bool = False) -> str:
    inner = f"""(SELECT * FROM ({_CALL_FIELDS})
    WHERE NOT (lat IS NULL AND lng IS NULL AND rating IS NULL) AND {_in_box('lat', 'lng')})"""
    return f"clean_calls AS (SELECT * FROM {_keyed(inner, 'lat', 'lng', floor)})"


def _crimes_cte(floor: bool = False) -> str:
    inner = f"(SELECT CASEID, CATEGORY, LAT, LON FROM crime_reports WHERE {_in_box('LAT', 'LON')})"
    return f"clean_crimes AS (SELECT * FROM {_keyed(inner, 'LAT', 'LON', floor)})"


def _all_feeds(floor: bool = False) -> str:
    return ",\n".join([CLEAN_VIOLATIONS_CTE, _boxed_violations_cte(floor), _permits_cte(floor), _calls_cte(floor), _crimes_cte(floor)])


_TAGGED = """tagged AS (
  SELECT building, building_lat, building_lng, 1 AS feed, FineAmt AS fine, CAST(NULL AS INTEGER) AS rating FROM violations_in_box
  UNION ALL SELECT building, building_lat, building_lng, 2, NULL, NULL FROM clean_permits
  UNION ALL SELECT building, building_lat, building_lng, 3, NULL, rating FROM clean_calls
  UNION ALL SELECT building, building_lat, building_lng, 4, NULL, NULL FROM clean_crimes
)"""


def _features(floor: bool = False) -> str:
    return f"""WITH {_all_feeds(floor)},
{_TAGGED},
measures AS (
  SELECT building, building_lat, building_lng,
    count(*) FILTER (WHERE feed = 2) AS demolition_count,
    count(*) FILTER (WHERE feed = 1) AS blights_count,
    sum(fine) AS s, avg(fine) AS a, min(fine) AS mn, max(fine) AS mx,
    count(*) FILTER (WHERE feed = 3) AS calls_count,
    avg(rating) AS ra, min(rating) AS rmn, max(rating) AS rmx,
    count(*) FILTER (WHERE feed = 4) AS crimes_count
  FROM tagged GROUP BY ALL
)
SELECT building, building_lat, building_lng,
  CASE WHEN demolition_count >= 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
  blights_count::BIGINT AS blights_count,
  coalesce(s, 0.0)::DOUBLE AS blights_sum_FineAmt, coalesce(a, 0.0)::DOUBLE AS blights_avg_FineAmt,
  coalesce(mn, 0.0)::DOUBLE AS blights_min_FineAmt, coalesce(mx, 0.0)::DOUBLE AS blights_max_FineAmt,
  calls_count::BIGINT AS calls_count, coalesce(ra, 0.0)::DOUBLE AS calls_avg_rating,
  coalesce(rmn, 0)::INTEGER AS calls_min_rating, coalesce(rmx, 0)::INTEGER AS calls_max_rating,
  crimes_count::BIGINT AS crimes_count
FROM measures WHERE demolition_count > 0 OR blights_count > 0"""


BUILDING_FEATURES = _features()
BUILDING_FEATURES_FLOOR = _features(floor=True)

EXTRACT_AMOUNTS = f"""SELECT TicketID, {_amount('FineAmt')} AS FineAmt, {_amount('AdminFee')} AS AdminFee,
  {_amount('LateFee')} AS LateFee, {_amount('StateFee')} AS StateFee, {_amount('CleanUpCost')} AS CleanUpCost,
  {_amount('JudgmentAmt')} AS JudgmentAmt
FROM blight_violations"""

EXTRACT_COORDINATES = f"""SELECT TicketID, {_coord('ViolationAddress', 1)} AS Violation_lat, {_coord('ViolationAddress', 2)} AS Violation_lng,
  {_coord('MailingAddress', 1)} AS Mailing_lat, {_coord('MailingAddress', 2)} AS Mailing_lng
FROM blight_violations"""

EXTRACT_SITE_COORDINATES = f"""SELECT PERMIT_NO, {_coord('site_location', 1)} AS site_lat, {_coord('site_location', 2)} AS site_lng
FROM demolition_permits"""

PARSE_CALL_FIELDS = _CALL_FIELDS

CLEAN_VIOLATIONS = f"WITH {CLEAN_VIOLATIONS_CTE} SELECT * FROM clean_violations"

VIOLATIONS_IN_BOX = f"""WITH {CLEAN_VIOLATIONS_CTE}, {_boxed_violations_cte()}
SELECT TicketID, ViolationStreetNumber, FineAmt, JudgmentAmt, Violation_lat, Violation_lng, building, building_lat, building_lng
FROM violations_in_box"""

ASSIGN_BUILDINGS = f"""WITH {CLEAN_VIOLATIONS_CTE}, {_boxed_violations_cte()}
SELECT TicketID, building, building_lat, building_lng FROM violations_in_box"""

ASSIGN_BUILDINGS_FLOOR = f"""WITH {CLEAN_VIOLATIONS_CTE}, {_boxed_violations_cte(floor=True)}
SELECT TicketID, building, building_lat, building_lng FROM violations_in_box"""

GRID_CELLS = f"""WITH {CLEAN_VIOLATIONS_CTE}
SELECT TicketID, {_dec(_g0('ula', False))} AS g0_lat, {_dec(_g0('ulo', False))} AS g0_lng,
  {_dec(_g1('ula', False))} AS g1_lat, {_dec(_g1('ulo', False))} AS g1_lng
FROM (SELECT *, {_units('Violation_lat')} AS ula, {_units('Violation_lng')} AS ulo
      FROM clean_violations WHERE {_in_box('Violation_lat', 'Violation_lng')})"""

CLEAN_PERMITS = f"WITH {_permits_cte()} SELECT PERMIT_NO, site_lat, site_lng, building, building_lat, building_lng FROM clean_permits"

CLEAN_CALLS = f"WITH {_calls_cte()} SELECT ticket_id, lat, lng, rating, building, building_lat, building_lng FROM clean_calls"

CLEAN_CRIMES = f"WITH {_crimes_cte()} SELECT CASEID, CATEGORY, LAT, LON, building, building_lat, building_lng FROM clean_crimes"

ROLLUP_VIOLATIONS = f"""WITH {CLEAN_VIOLATIONS_CTE}, {_boxed_violations_cte()}
SELECT building, building_lat, building_lng, count(*)::BIGINT AS blights_count, sum(FineAmt) AS blights_sum_FineAmt,
  avg(FineAmt) AS blights_avg_FineAmt, min(FineAmt) AS blights_min_FineAmt, max(FineAmt) AS blights_max_FineAmt
FROM violations_in_box GROUP BY ALL"""

ROLLUP_DEMOLITIONS = f"""WITH {_permits_cte()}
SELECT building, building_lat, building_lng, count(*)::BIGINT AS demolition_count FROM clean_permits GROUP BY ALL"""

ROLLUP_CALLS = f"""WITH {_calls_cte()}
SELECT building, building_lat, building_lng, count(*)::BIGINT AS calls_count, avg(rating)::DOUBLE AS calls_avg_rating,
  min(rating) AS calls_min_rating, max(rating) AS calls_max_rating
FROM clean_calls GROUP BY ALL"""

ROLLUP_CRIMES = f"""WITH {_crimes_cte()}
SELECT building, building_lat, building_lng, count(*)::BIGINT AS crimes_count FROM clean_crimes GROUP BY ALL"""

BUILDING_COVERAGE = f"""WITH {_all_feeds()},
{_TAGGED}
SELECT building, building_lat, building_lng,
  (count(*) FILTER (WHERE feed = 1))::BIGINT AS violations, (count(*) FILTER (WHERE feed = 2))::BIGINT AS permits,
  (count(*) FILTER (WHERE feed = 3))::BIGINT AS calls, (count(*) FILTER (WHERE feed = 4))::BIGINT AS crimes
FROM tagged GROUP BY ALL"""

POPULATION_BREAKDOWN = f"""SELECT permits > 0 AS has_permit, violations > 0 AS has_violation, calls > 0 AS has_calls,
  crimes > 0 AS has_crimes, count(*)::BIGINT AS buildings
FROM ({BUILDING_COVERAGE}) GROUP BY ALL"""

CLASS_BALANCE = f"SELECT label, count(*)::BIGINT AS count FROM ({BUILDING_FEATURES}) GROUP BY label"

INDEX_LABELS = f"""SELECT label, (row_number() OVER (ORDER BY count DESC, CAST(label AS VARCHAR)) - 1)::DOUBLE AS label_index, count
FROM ({CLASS_BALANCE})"""

CONFUSION_MATRIX = f"""WITH f AS ({BUILDING_FEATURES}),
cells AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) t(label, prediction))
SELECT c.label::DOUBLE AS label, c.prediction::DOUBLE AS prediction,
  (SELECT count(*) FROM f WHERE f.label = c.label
     AND (CASE WHEN f.blights_sum_FineAmt > 500.0 THEN 1.0 ELSE 0.0 END) = c.prediction)::BIGINT AS count
FROM cells c"""

AREA_UNDER_ROC = f"""WITH f AS ({BUILDING_FEATURES}),
ranked AS (SELECT label, rank() OVER (ORDER BY blights_sum_FineAmt) + (count(*) OVER (PARTITION BY blights_sum_FineAmt) - 1) / 2.0 AS r FROM f),
agg AS (SELECT count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n,
  sum(r) FILTER (WHERE label = 1.0) AS rs FROM ranked)
SELECT 'blights_sum_FineAmt' AS score_column,
  CASE WHEN p > 0 AND n > 0 THEN ((rs - p * (p + 1) / 2.0) / (p * n))::DOUBLE END AS auc,
  p::BIGINT AS positives, n::BIGINT AS negatives
FROM agg"""

MAILING_STATE_COUNTS = f"WITH {CLEAN_VIOLATIONS_CTE} SELECT MailingState, count(*)::BIGINT AS count FROM clean_violations GROUP BY ALL"
MAILING_CITY_COUNTS = f"WITH {CLEAN_VIOLATIONS_CTE} SELECT MailingCity, count(*)::BIGINT AS count FROM clean_violations GROUP BY ALL"
MAILING_ZIP_COUNTS = f"WITH {CLEAN_VIOLATIONS_CTE} SELECT MailingZipCode, count(*)::BIGINT AS count FROM clean_violations GROUP BY ALL"

VIOLATION_CODE_COUNTS = f"""WITH {CLEAN_VIOLATIONS_CTE}
SELECT coalesce(ViolationCode, 'unknown') AS ViolationCode, count(*)::BIGINT AS count FROM clean_violations GROUP BY ALL"""

AVG_JUDGMENT_BY_STREET_NUMBER = f"""WITH {CLEAN_VIOLATIONS_CTE}
SELECT ViolationStreetNumber, avg(JudgmentAmt) AS avg_JudgmentAmt FROM clean_violations
GROUP BY ViolationStreetNumber HAVING count(JudgmentAmt) > 5"""

RATING_HISTOGRAM = f"""WITH {_calls_cte()}
SELECT rating, count(*)::BIGINT AS count FROM clean_calls WHERE rating IS NOT NULL GROUP BY rating"""

VIOLATIONS_PER_BUILDING = f"""WITH {CLEAN_VIOLATIONS_CTE}, {_boxed_violations_cte()}
SELECT building, count(*)::BIGINT AS count FROM violations_in_box GROUP BY building"""

ROW_COUNTS = f"""WITH {_all_feeds()}
SELECT 'violations' AS feed, count(*)::BIGINT AS rows FROM clean_violations
UNION ALL SELECT 'violations_in_box', count(*) FROM violations_in_box
UNION ALL SELECT 'permits', count(*) FROM clean_permits
UNION ALL SELECT 'calls', count(*) FROM clean_calls
UNION ALL SELECT 'crimes', count(*) FROM clean_crimes"""

FEED_REJECTS = f"""SELECT 'violations' AS feed, CAST(TicketID AS VARCHAR) AS record_id,
  CASE WHEN NOT coalesce(ViolationAddress LIKE '%(%,%)%', false) OR la IS NULL OR lo IS NULL THEN 'no_coordinates'
       WHEN NOT {_in_box('la', 'lo')} THEN 'outside_box' END AS reason
FROM (SELECT *, {_coord('ViolationAddress', 1)} AS la, {_coord('ViolationAddress', 2)} AS lo FROM blight_violations)
WHERE reason IS NOT NULL
UNION ALL
SELECT 'permits', PERMIT_NO,
  CASE WHEN NOT coalesce(site_location LIKE '%(%,%)%', false) OR la IS NULL OR lo IS NULL THEN 'no_coordinates'
       WHEN NOT {_in_box('la', 'lo')} THEN 'outside_box' END AS reason
FROM (SELECT *, {_coord('site_location', 1)} AS la, {_coord('site_location', 2)} AS lo FROM demolition_permits)
WHERE reason IS NOT NULL
UNION ALL
SELECT 'calls', CAST(ticket_id AS VARCHAR),
  CASE WHEN lat IS NULL OR lng IS NULL THEN 'no_coordinates' WHEN NOT {_in_box('lat', 'lng')} THEN 'outside_box' END AS reason
FROM ({_CALL_FIELDS}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'crimes', CAST(CASEID AS VARCHAR),
  CASE WHEN LAT IS NULL OR LON IS NULL THEN 'no_coordinates' WHEN NOT {_in_box('LAT', 'LON')} THEN 'outside_box' END AS reason
FROM crime_reports WHERE reason IS NOT NULL"""

UPSERT_CALLS_LATEST = """SELECT ticket_id, ticket_status, rating, ticket_created_date_time, ticket_last_updated_date_time
FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY ticket_last_updated_date_time DESC NULLS LAST) AS rn
      FROM service_calls)
WHERE rn = 1"""

FEED_PROFILE = """SELECT feed, column_name, position::INTEGER AS position, data_type, rows::BIGINT AS rows FROM (
  SELECT 'violations' AS feed, * FROM (SELECT count(*) AS rows FROM blight_violations)
  UNION ALL SELECT 'permits', * FROM (SELECT count(*) FROM demolition_permits)
  UNION ALL SELECT 'calls', * FROM (SELECT count(*) FROM service_calls)
  UNION ALL SELECT 'crimes', * FROM (SELECT count(*) FROM crime_reports)
) c JOIN (
  SELECT CASE table_name WHEN 'blight_violations' THEN 'violations' WHEN 'demolition_permits' THEN 'permits'
              WHEN 'service_calls' THEN 'calls' ELSE 'crimes' END AS feed,
         column_name, ordinal_position AS position,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
              WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('blight_violations', 'demolition_permits', 'service_calls', 'crime_reports')
) s USING (feed)"""

FEED_REJECT_COUNTS = f"SELECT feed, reason, count(*)::BIGINT AS rows FROM ({FEED_REJECTS}) GROUP BY ALL"
