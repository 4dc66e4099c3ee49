"""Shared pieces of the DuckDB reference SQL that sits beside each job.

The reference SQL restates what a job returns in plain set terms (brute-force
predicates instead of the grid join, window functions over whole devices), so
comparing the two checks the Spark plan against an independent formulation.
Times are compared as epoch microseconds and returned as UTC timestamps.
"""

# Finite, in-range position.
VALID = "isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"

# Grid coordinates of a fix, in double arithmetic.
GX = "(latitude - 0.00014551273600657362e0) / 0.0002e0"
GY = "(longitude - 0.0001366446943519691e0) / 0.0002e0"

# Slide interval (150 s) in microseconds and the slot of an epoch-us value.
SLIDE_US = 150000000


def slot(us: str) -> str:
    return f"(({us}) - ((({us}) % {SLIDE_US}) + {SLIDE_US}) % {SLIDE_US}) // {SLIDE_US}"


def ts(us: str) -> str:
    """UTC timestamp from epoch microseconds."""
    return f"make_timestamp(CAST({us} AS BIGINT))"


# Current fixes: the in_gps upsert view (greatest event, then altitude, latitude, longitude).
CURRENT_FIXES = """
current_fixes AS (
  SELECT id, timestamp, latitude, longitude, altitude, event FROM (
    SELECT *, row_number() OVER (PARTITION BY id, timestamp
                                 ORDER BY event DESC, altitude DESC, latitude DESC, longitude DESC) AS rn
    FROM fix_log) WHERE rn = 1
)"""

CURRENT_VALID_FIXES = CURRENT_FIXES + f""",
valid_current AS (SELECT * FROM current_fixes WHERE {VALID})"""

# Current contacts: the out_nearby upsert view.
CURRENT_CONTACTS = """
current_contacts AS (
  SELECT id, nearby, timestamp, max(event) AS event FROM contact_log GROUP BY id, nearby, timestamp
)"""

# Segments of current valid fixes per device (gap over 301 s).
SEGMENTS = CURRENT_VALID_FIXES + """,
stepped AS (
  SELECT *, CASE WHEN epoch_us(event) - lag(epoch_us(event)) OVER (PARTITION BY id ORDER BY event, timestamp) > 301000000
            THEN 1 ELSE 0 END AS brk
  FROM valid_current
),
segments AS (
  SELECT id, timestamp, latitude, longitude, altitude, event,
         CAST(sum(brk) OVER (PARTITION BY id ORDER BY event, timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS segment
  FROM stepped
)"""
