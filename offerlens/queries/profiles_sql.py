"""DuckDB SQL reference implementations of the profiling queries, run on the raw tables."""

from offerlens.queries.cleaning_sql import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_EVENTS_SQL,
    CLEAN_OFFERS_SQL,
    FLAT_EVENTS_SQL,
)
from offerlens.queries.features_sql import (
    CUSTOMER_FEATURES_SQL,
    JOINED_RECEIPTS_SQL,
    MODEL_TABLE_NOTEBOOK_SQL,
    OFFER_FEATURES_SQL,
    TRAINING_RECEIPTS_SQL,
    log1p_select_list,
)

_CUSTOMER_STATISTICS = (
    "min_amount",
    "max_amount",
    "avg_amount",
    "view_rate_profile",
    "avg_duration_view_profile",
    "min_duration_view_profile",
    "max_duration_view_profile",
    "avg_trx_cnt",
)


def _histogram_sql(columns: str, source: str) -> str:
    return f"""(
WITH cells AS (
  UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM (SELECT {columns} FROM ({source})))
  ON COLUMNS(*) INTO NAME column_name VALUE x),
ranges AS (
  SELECT column_name, min(x) - 0.5 * (min(x) = max(x))::INT AS low,
         coalesce(nullif(max(x) - min(x), 0), 1) / 10 AS width
  FROM cells GROUP BY column_name)
SELECT ranges.column_name, bin::INT AS bin, low + bin * width AS bin_low,
       low + (bin + 1) * width AS bin_high, count(x) AS row_count
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) AS ranges
LEFT JOIN cells
  ON cells.column_name = ranges.column_name AND least(floor((x - low) / width + 1e-9), 9) = bin
GROUP BY ALL)"""


def _correlations_sql(columns: str, source: str) -> str:
    return f"""
WITH numbers AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, COLUMNS(*)::DOUBLE
  FROM (SELECT {columns} FROM ({source}))),
cells AS (
  FROM (FROM numbers UNION ALL BY NAME SELECT 0 AS row_no)
  UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_no))))),
pairs AS (
  SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count, corr(a.x, b.x) AS r
  FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.name < b.name
  GROUP BY ALL)
SELECT column_a, column_b, pair_count,
       CASE WHEN abs(r) < 1e-9 THEN 0 WHEN isfinite(r) THEN r END AS correlation
FROM pairs
"""


def column_summary_sql(measures: str, source: str) -> str:
    """Build SQL returning one row per `source` column, with `measures` computed over `COLUMNS(*)`."""
    return f"""
SELECT column_name, unnest(measures)
FROM (UNPIVOT (SELECT struct_pack({measures}) FROM ({source}))
      ON COLUMNS(*) INTO NAME column_name VALUE measures)
"""


PREVIEW_EVENTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY time, person, event, offer_id, amount))::INT AS row_no, *
FROM ({CLEAN_EVENTS_SQL})
QUALIFY row_no <= 5
"""

CATEGORY_COUNTS_SQL = """
SELECT column_name, category, count(*) AS row_count
FROM (SELECT 'offer_type' AS column_name, offer_type AS category FROM portfolio
      UNION ALL SELECT 'raw_gender', gender FROM customer_profiles
      UNION ALL SELECT 'gender', nullif(gender, 'O') FROM customer_profiles
      UNION ALL SELECT 'event', event FROM transcript
      UNION ALL SELECT 'offer_id', value['offer id'] FROM transcript)
WHERE category IS NOT NULL
GROUP BY ALL
"""

_EPOCH_DAY = "became_member_on - DATE '1970-01-01' AS became_member_on"

INPUT_HISTOGRAMS_SQL = f"""
{_histogram_sql("reward, difficulty, duration", CLEAN_OFFERS_SQL)}
UNION ALL {_histogram_sql(f"age, income, {_EPOCH_DAY}", CLEAN_CUSTOMERS_SQL)}
UNION ALL {_histogram_sql("age AS raw_age", "FROM customer_profiles")}
UNION ALL {_histogram_sql("time, amount", CLEAN_EVENTS_SQL)}
UNION ALL {_histogram_sql("amount AS raw_amount", FLAT_EVENTS_SQL)}
"""

FEATURE_HISTOGRAMS_SQL = f"""
SELECT 'offers' AS dataset, * FROM {_histogram_sql("COLUMNS('_portfolio$')", OFFER_FEATURES_SQL)}
UNION ALL
SELECT 'customers', * FROM {_histogram_sql(", ".join(_CUSTOMER_STATISTICS), CUSTOMER_FEATURES_SQL)}
UNION ALL
SELECT 'customers_log', * FROM {_histogram_sql(log1p_select_list(_CUSTOMER_STATISTICS), CUSTOMER_FEATURES_SQL)}
UNION ALL
SELECT 'receipts', * FROM {_histogram_sql("received_time, duration_view, label", TRAINING_RECEIPTS_SQL)}
UNION ALL
SELECT 'receipts_log', * FROM {_histogram_sql(log1p_select_list(("duration_view",)), TRAINING_RECEIPTS_SQL)}
"""

AMOUNT_THRESHOLD_COUNTS_SQL = f"""
SELECT count(*) FILTER (amount < 50) AS below_limit,
       count(*) FILTER (amount >= 50) AS at_or_above_limit
FROM ({FLAT_EVENTS_SQL})
"""

APPROX_HEAVY_CUSTOMERS_SQL = """
SELECT person, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM transcript
WHERE person IS NOT NULL
GROUP BY person
QUALIFY 200 * estimated_rows >= total_rows
"""

ROW_AND_NULL_COUNTS = (
    "row_count := count(*), null_count := count(*) - count(COLUMNS(*))"
)

MISSING_VALUE_COUNTS_SQL = f"""
SELECT *, null_count / nullif(row_count, 0) AS null_share
FROM ({column_summary_sql(ROW_AND_NULL_COUNTS, JOINED_RECEIPTS_SQL)})
"""

OFFER_FEATURE_CORRELATIONS_SQL = _correlations_sql(
    "* EXCLUDE (id, offer_type)", OFFER_FEATURES_SQL
)

CUSTOMER_FEATURE_CORRELATIONS_SQL = _correlations_sql(
    f"age, income, {log1p_select_list(_CUSTOMER_STATISTICS)}", CUSTOMER_FEATURES_SQL
)

MODEL_TABLE_CORRELATIONS_SQL = _correlations_sql(
    "* EXCLUDE (person, offer_id)", MODEL_TABLE_NOTEBOOK_SQL
)

_CONSTANT_COLUMN_MEASURES = "non_null_count := count(COLUMNS(*)), is_constant := count(DISTINCT COLUMNS(*)) <= 1"
_OFFERS_WITH_EMAIL = f"""
SELECT features.*, coalesce(list_contains(channels, 'email'), false)::INT AS email
FROM ({OFFER_FEATURES_SQL}) AS features JOIN portfolio USING (id)
"""

CONSTANT_COLUMNS_SQL = f"""
FROM (SELECT 'offers' AS dataset, * FROM ({column_summary_sql(_CONSTANT_COLUMN_MEASURES, _OFFERS_WITH_EMAIL)})
      UNION ALL
      SELECT 'customers', * FROM ({column_summary_sql(_CONSTANT_COLUMN_MEASURES, CUSTOMER_FEATURES_SQL)}))
WHERE column_name <> 'id'
"""
