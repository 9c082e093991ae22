"""Subqueries that the DuckDB statements of several plans have in common."""

CLOCK_TIME_SQL = "'([01][0-9]|2[0-3])[0-5][0-9]|2400'"
DECIMAL_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# The fields of each non-blank line as a list "f", which DuckDB counts from 1.
SPLIT_LINES_SQL = r"""(
    SELECT file_name,
           [nullif(trim(field, ' "' || chr(9)), '') FOR field IN regexp_extract_all(
               raw_line || ',', '[ \t]*("[^"]*("[^,]*)?|[^,]*),', 1)] AS f
    FROM flight_lines
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
)"""

PARSED_LINES_SQL = f"""(
    SELECT file_name,
           CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[1] >= '0001'
                THEN try_cast(f[1] AS DATE) END AS flight_date,
           f[3] AS carrier, f[5] AS origin, f[7] AS dest,
           CASE WHEN regexp_full_match(f[9], {CLOCK_TIME_SQL}) THEN f[9] END AS dep_time,
           delays[1] AS dep_delay, delays[2] AS leg_delay, delays[3] AS arr_delay
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(d, {DECIMAL_SQL}) AND isfinite(try_cast(d AS DOUBLE))
                     THEN if(try_cast(d AS DOUBLE) = 0, 0, try_cast(d AS DOUBLE)) END
                FOR d IN [f[11], f[13], f[14]]] AS delays
        FROM {SPLIT_LINES_SQL}
    )
)"""

LINE_TRAFFIC_SQL = f"""(
    SELECT airport, count(*) AS movements
    FROM (SELECT unnest([origin, dest, if(origin IS NULL OR dest IS NULL, 'error', NULL)]) airport
          FROM {PARSED_LINES_SQL})
    WHERE airport IS NOT NULL GROUP BY airport
)"""

# Every line as earlier reports read it.
LEGACY_LINES_SQL = r"""(
    SELECT f[3] AS carrier, f[5] AS origin, f[7] AS dest, delays[1] AS dep_delay,
           delays[2] AS arr_delay
    FROM (
        SELECT [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                FOR field IN string_split(rtrim(raw_line, ','), ',')] AS f,
               [try_cast(regexp_replace(d, '([0-9.])[dDfF]$', '\1') AS DOUBLE)
                FOR d IN [f[11], f[14]]] AS delays
        FROM flight_lines
    )
)"""

LEGACY_TRAFFIC_SQL = LINE_TRAFFIC_SQL.replace(PARSED_LINES_SQL, LEGACY_LINES_SQL)

# Flights with a date and a valid time; "leaves" is the scheduled departure in epoch minutes.
SCHEDULED_FLIGHTS_SQL = f"""(
    SELECT *, (flight_date - DATE '1970-01-01') * 1440 + try_cast(dep_time[1:2] AS INTEGER) * 60
              + try_cast(dep_time[3:4] AS INTEGER) AS leaves
    FROM flights
    WHERE flight_date IS NOT NULL AND regexp_full_match(dep_time, {CLOCK_TIME_SQL})
)"""

MOVEMENTS_SQL = """(
    SELECT origin AS airport, true AS is_departure, * FROM flights WHERE origin IS NOT NULL
    UNION ALL
    SELECT dest, false, * FROM flights WHERE dest IS NOT NULL
)"""

FLIGHT_MONTH_SQL = "date_trunc('month', flight_date)::DATE"

ROUTE_DELAYS_SQL = """(
    SELECT * FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL
)"""

USABLE_LEGS_SQL = f"""(
    SELECT * FROM {SCHEDULED_FLIGHTS_SQL}
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND leg_delay IS NOT NULL
)"""

# Every first leg with every second leg: the definition that the plans avoid computing.
FLIGHT_PAIRS_SQL = f"""(
    SELECT a.origin, a.dest AS hub, b.dest, a.flight_date AS leg1_date, a.dep_time AS leg1_time,
           b.flight_date AS leg2_date, b.dep_time AS leg2_time, b.leg_delay AS delay,
           a.leg_delay AS leg1_delay, a.flight_id AS leg1_flight_id, b.flight_id AS leg2_flight_id,
           a.carrier AS leg1_carrier, b.carrier AS leg2_carrier
    FROM {USABLE_LEGS_SQL} a
    JOIN {USABLE_LEGS_SQL} b ON b.origin = a.dest AND b.flight_date = a.flight_date + 2
    WHERE a.dep_time < '1200' AND b.dep_time >= '1200'
)"""
