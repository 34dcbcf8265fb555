"""DuckDB SQL reference implementations of the feature queries, run on the raw tables."""

from offerlens.queries.cleaning_sql import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_EVENTS_SQL,
    CLEAN_OFFERS_SQL,
)
from offerlens.queries.labels_sql import EVENTS_UNTIL_CUTOFF_SQL, SPLIT_RECEIPTS_SQL

_KEYS_AND_LABELS = "person, offer_id, received_time, label, training_label"
_STATISTIC_COLUMNS = (
    "max_duration_view_profile",
    "min_duration_view_profile",
    "view_rate_profile",
    "max_amount",
    "avg_trx_cnt",
)
_NUMERIC_COLUMNS = (
    "reward",
    "duration",
    "max_duration_view_portfolio",
    "age",
    *_STATISTIC_COLUMNS,
)
_CATEGORICAL_COLUMNS = ("offer_type", "gender", "became_member_on")


def log1p_select_list(columns: tuple[str, ...]) -> str:
    """Build a select list that applies ln(1 + x) to each column, keeping the column names."""
    return ", ".join(
        f"CASE WHEN {name} > -1 THEN ln(1 + {name}) END AS {name}" for name in columns
    )


def _offer_features_sql(training_sql: str) -> str:
    return f"""
SELECT offers.*, avg(label) AS view_rate_portfolio,
       avg(duration_view) AS avg_duration_view_portfolio,
       min(duration_view) AS min_duration_view_portfolio,
       max(duration_view) AS max_duration_view_portfolio
FROM ({CLEAN_OFFERS_SQL}) AS offers LEFT JOIN ({training_sql}) ON offer_id = id
GROUP BY ALL
"""


def _customer_features_sql(training_sql: str) -> str:
    return f"""
FROM ({CLEAN_CUSTOMERS_SQL})
LEFT JOIN (SELECT person AS id, min(amount) AS min_amount, max(amount) AS max_amount,
                  avg(amount) AS avg_amount
           FROM ({EVENTS_UNTIL_CUTOFF_SQL}) GROUP BY person) USING (id)
LEFT JOIN (SELECT person AS id, avg(label) AS view_rate_profile,
                  avg(duration_view) AS avg_duration_view_profile,
                  min(duration_view) AS min_duration_view_profile,
                  max(duration_view) AS max_duration_view_profile,
                  coalesce(100 * count(*) / nullif(max(received_time) - min(received_time), 0), 1)
                      AS avg_trx_cnt
           FROM ({training_sql}) GROUP BY person) USING (id)
"""


def _log_features_sql(training_sql: str) -> str:
    return f"""
SELECT id, gender, age, became_member_on, {log1p_select_list(_STATISTIC_COLUMNS)}
FROM ({_customer_features_sql(training_sql)})
"""


def _join_features_sql(
    training_sql: str, receipts_sql: str = SPLIT_RECEIPTS_SQL
) -> str:
    return f"""
SELECT {_KEYS_AND_LABELS}, ln(1 + duration_view) AS duration_view,
       reward, duration, offer_type, web, social, max_duration_view_portfolio,
       customers.* EXCLUDE (id)
FROM ({receipts_sql})
JOIN ({_offer_features_sql(training_sql)}) AS offers ON offers.id = offer_id
JOIN ({_log_features_sql(training_sql)}) AS customers ON customers.id = person
"""


def _mode_sql(column: str) -> str:
    return f"""(SELECT {column} FROM basis WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _impute_sql(source: str) -> str:
    """Build SQL that imputes nulls in `source` from the enclosing query's `basis` CTE."""
    fill_exprs = {
        name: f"(SELECT avg({name}) FROM basis)"
        for name in ("duration_view", *_NUMERIC_COLUMNS)
    }
    fill_exprs |= {name: _mode_sql(name) for name in _CATEGORICAL_COLUMNS}
    replacements = ", ".join(
        f"coalesce({name}, {expr}) AS {name}" for name, expr in fill_exprs.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {source}"


def _encode_sql(source: str) -> str:
    return f"""
SELECT * EXCLUDE (offer_type, gender)
         REPLACE ((became_member_on - (SELECT min(became_member_on) FROM basis))::INT
                  AS became_member_on),
       coalesce(offer_type = 'discount', false)::INT AS offer_type_discount,
       coalesce(offer_type = 'informational', false)::INT AS offer_type_informational,
       coalesce(gender = 'M', false)::INT AS gender_m
FROM ({_impute_sql(source)})
"""


def _safe_model_table_sql(receipts_sql: str) -> str:
    censored_sql = f"""
SELECT * REPLACE (CASE WHEN is_known THEN duration_view END AS duration_view,
                  is_known::INT AS label)
FROM (SELECT *, coalesce(received_time + duration_view <= cutoff, false) AS is_known
      FROM ({TRAINING_RECEIPTS_SQL}))
"""
    return _encode_and_fill_sql(
        _join_features_sql(censored_sql, TRAINING_RECEIPTS_SQL),
        _join_features_sql(censored_sql, receipts_sql),
    )


def _encode_and_fill_sql(basis_sql: str, joined_sql: str) -> str:
    zero_fills = ", ".join(
        f"coalesce({name}, 0) AS {name}"
        for name in (*_NUMERIC_COLUMNS, "became_member_on")
    )
    return f"""
WITH basis AS MATERIALIZED ({basis_sql}), joined AS ({joined_sql})
SELECT * EXCLUDE (duration_view) REPLACE ({zero_fills}) FROM ({_encode_sql("joined")})
"""


def _imputation_values_sql(basis_name: str, condition: str) -> str:
    mean_queries = [
        f"SELECT '{name}', avg({name}), NULL::VARCHAR, count({name}) FROM basis"
        for name in ("duration_view", "web", "social", *_NUMERIC_COLUMNS)
    ]
    mode_queries = [
        f"""SELECT '{name}', NULL, min({name})::VARCHAR, count(*)
            FROM basis WHERE {name} = {_mode_sql(name)}"""
        for name in _CATEGORICAL_COLUMNS
    ]
    return f"""(
WITH basis AS MATERIALIZED (FROM ({JOINED_RECEIPTS_SQL}) WHERE {condition})
SELECT '{basis_name}' AS basis, *
FROM ({" UNION ALL ".join(mean_queries + mode_queries)}) AS learned(column_name, mean_value, mode_value, support)
)"""


TRAINING_RECEIPTS_SQL = f"FROM ({SPLIT_RECEIPTS_SQL}) WHERE training_label = 1"

OFFER_FEATURES_SQL = _offer_features_sql(TRAINING_RECEIPTS_SQL)

CUSTOMER_FEATURES_SQL = _customer_features_sql(TRAINING_RECEIPTS_SQL)

CUSTOMER_LOG_FEATURES_SQL = _log_features_sql(TRAINING_RECEIPTS_SQL)

REFRESH_CUSTOMER_FEATURES_SQL = f"""
WITH both_logs AS (FROM transcript UNION ALL BY NAME FROM transcript_deltas)
SELECT *, EXISTS (FROM transcript_deltas WHERE person = id) AS refreshed
FROM (WITH transcript AS (FROM both_logs) {CUSTOMER_FEATURES_SQL})
"""

JOINED_RECEIPTS_SQL = _join_features_sql(TRAINING_RECEIPTS_SQL)

IMPUTATION_VALUES_SQL = f"""
{_imputation_values_sql("all", "true")} UNION ALL {_imputation_values_sql("training", "training_label = 1")}
"""

BUILD_COMBINED_TABLE_SQL = (
    f"WITH basis AS MATERIALIZED ({JOINED_RECEIPTS_SQL}) {_impute_sql('basis')}"
)

CATEGORY_DUMMIES_SQL = f"""
SELECT person, offer_id, received_time,
       list_filter(
           [CASE WHEN offer_type > min(offer_type) OVER () THEN 'offer_type_' || offer_type END,
            CASE WHEN gender > min(gender) OVER () THEN 'gender_' || gender END],
           lambda name: name IS NOT NULL) AS active,
       (greatest(count(DISTINCT offer_type) OVER () - 1, 0)
        + greatest(count(DISTINCT gender) OVER () - 1, 0))::INT AS width
FROM ({BUILD_COMBINED_TABLE_SQL})
"""

MODEL_TABLE_NOTEBOOK_SQL = (
    f"WITH basis AS MATERIALIZED ({JOINED_RECEIPTS_SQL}) {_encode_sql('basis')}"
)

_LOG1P_TRAINING_RECEIPTS = f"SELECT * REPLACE ({log1p_select_list(('duration_view',))}) FROM ({TRAINING_RECEIPTS_SQL})"

MODEL_TABLE_SCRIPT_SQL = f"""
WITH basis AS MATERIALIZED (
  SELECT * REPLACE (coalesce(
      became_member_on,
      DATE '1970-01-01' + floor(avg(became_member_on - DATE '1970-01-01') OVER ())::INT
  ) AS became_member_on)
  FROM ({_join_features_sql(_LOG1P_TRAINING_RECEIPTS)}))
{_encode_sql("basis")}
"""

MODEL_TABLE_SAFE_SQL = _safe_model_table_sql(SPLIT_RECEIPTS_SQL)

_POINT_IN_TIME_JOIN = f"""
WITH receipts AS MATERIALIZED (
       SELECT *, received_time + duration_view AS viewed_time FROM ({SPLIT_RECEIPTS_SQL})),
     person_times AS (SELECT DISTINCT person, received_time AS now FROM receipts),
     offer_times AS (SELECT DISTINCT offer_id, received_time AS now FROM receipts)
SELECT {_KEYS_AND_LABELS}, duration_view, reward, duration, offer_type, web, social,
       max_duration_view_portfolio, gender, age, became_member_on, {log1p_select_list(_STATISTIC_COLUMNS)}
FROM (SELECT *, received_time AS now FROM receipts)
LEFT JOIN (SELECT offer_id, now, max(duration_view) AS max_duration_view_portfolio
           FROM offer_times JOIN receipts USING (offer_id)
           WHERE viewed_time < now GROUP BY ALL) USING (offer_id, now)
LEFT JOIN (SELECT person, now, max(amount) AS max_amount
           FROM person_times JOIN ({CLEAN_EVENTS_SQL}) USING (person)
           WHERE time < now GROUP BY ALL) USING (person, now)
LEFT JOIN (SELECT person, now,
                  count(*) FILTER (viewed_time < now) / count(*) AS view_rate_profile,
                  min(duration_view) FILTER (viewed_time < now) AS min_duration_view_profile,
                  max(duration_view) FILTER (viewed_time < now) AS max_duration_view_profile,
                  coalesce(100 * count(*) / nullif(max(received_time) - min(received_time), 0), 1)
                      AS avg_trx_cnt
           FROM person_times JOIN receipts USING (person)
           WHERE received_time < now GROUP BY ALL) USING (person, now)
JOIN ({CLEAN_OFFERS_SQL}) AS offers ON offers.id = offer_id
JOIN ({CLEAN_CUSTOMERS_SQL}) AS customers ON customers.id = person
"""

MODEL_TABLE_POINT_IN_TIME_SQL = _encode_and_fill_sql(
    f"FROM ({_POINT_IN_TIME_JOIN}) WHERE training_label = 1", _POINT_IN_TIME_JOIN
)

FEATURE_VECTORS_SQL = f"""
SELECT {_KEYS_AND_LABELS},
       [age, avg_trx_cnt, became_member_on, duration, gender_m, max_amount,
        max_duration_view_portfolio, max_duration_view_profile, min_duration_view_profile,
        offer_type_discount, offer_type_informational, reward, social, view_rate_profile,
        web]::DOUBLE[] AS features
FROM ({MODEL_TABLE_SAFE_SQL})
"""

_DELIVERED_RECEIPTS = """
SELECT DISTINCT person, value['offer id'] AS offer_id, time AS received_time,
       0 AS duration_view, 0 AS label, 0 AS training_label
FROM transcript_deltas WHERE event = 'offer received'
"""

FEATURIZE_NEW_RECEIPTS_SQL = f"""
SELECT * EXCLUDE (label, training_label) FROM ({_safe_model_table_sql(_DELIVERED_RECEIPTS)})
"""
