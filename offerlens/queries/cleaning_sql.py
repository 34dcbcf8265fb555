"""DuckDB SQL reference implementations of the cleaning queries, run on the raw tables."""

CLEAN_OFFERS_SQL = """
SELECT id, reward, difficulty,
       CASE WHEN isfinite(duration) THEN duration END AS duration,
       offer_type,
       coalesce(list_contains(channels, 'web'), false)::INT AS web,
       coalesce(list_contains(channels, 'mobile'), false)::INT AS mobile,
       coalesce(list_contains(channels, 'social'), false)::INT AS social
FROM portfolio
"""

CLEAN_CUSTOMERS_SQL = """
SELECT id,
       nullif(gender, 'O') AS gender,
       CASE WHEN age <= 100 THEN age END AS age,
       CASE WHEN regexp_full_match(became_member_on, '[0-9]{8}') AND became_member_on >= '0001'
            THEN try_strptime(became_member_on, '%Y%m%d')::DATE END AS became_member_on,
       CASE WHEN isfinite(income) THEN income END AS income
FROM customer_profiles
"""

FLAT_EVENTS_SQL = r"""
SELECT person, event, time, value['offer id'] AS offer_id,
       CASE WHEN isfinite(number) THEN number END AS amount
FROM (SELECT *, try_cast(regexp_extract(
          value['amount'],
          '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1
      ) AS DOUBLE) AS number
      FROM transcript)
"""

CLEAN_EVENTS_SQL = f"""
SELECT * REPLACE (CASE WHEN amount <= 50 THEN amount END AS amount) FROM ({FLAT_EVENTS_SQL})
"""

CLEANING_IMPACT_SQL = f"""
WITH customers AS ({CLEAN_CUSTOMERS_SQL}), events AS ({FLAT_EVENTS_SQL})
SELECT 'gender_other' AS rule_name, count(gender) AS present,
       count(*) FILTER (gender = 'O') AS nulled
FROM customer_profiles
UNION ALL
SELECT 'age_above_100', count(age), count(*) FILTER (age > 100) FROM customer_profiles
UNION ALL
SELECT 'date_unreadable', count(became_member_on),
       count(became_member_on) - (SELECT count(became_member_on) FROM customers)
FROM customer_profiles
UNION ALL
SELECT 'income_not_finite', count(income), count(*) FILTER (NOT isfinite(income))
FROM customer_profiles
UNION ALL
SELECT 'amount_unreadable', count(value['amount']),
       count(value['amount']) - (SELECT count(amount) FROM events)
FROM transcript
UNION ALL
SELECT 'amount_above_50', count(value['amount']), (SELECT count(*) FROM events WHERE amount > 50)
FROM transcript
"""

PAYLOAD_KEY_COUNTS_SQL = """
SELECT event, payload_key, count(*) AS row_count,
       coalesce(payload_key IN ('offer id', 'amount'), false) AS kept
FROM (SELECT event,
             unnest(CASE WHEN cardinality(value) > 0 THEN map_keys(value) ELSE [NULL] END)
                 AS payload_key
      FROM transcript)
GROUP BY event, payload_key
"""
