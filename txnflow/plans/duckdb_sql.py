"""DuckDB statements that state independently what each batch job returns.

They run over views named after the stored tables (``transactions_raw`` and
so on) with the DuckDB time zone set to UTC, and are used to test the Spark
jobs.  Run-time columns (``processed_at``, ``failed_at``, ``flagged_at``) are
not fixed, so jobs that return them have no statement here.
"""

# ISO 8601 date-time with a mandatory zone (same rule as functions.times).
_ISO = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
        r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")

# Arrival order within one id: landing instant, payload, then the other columns.
_ARRIVAL_ORDER = ("arr ASC NULLS LAST, raw_payload ASC NULLS LAST, user_id ASC NULLS LAST, "
                  "user_name ASC NULLS LAST, account_number ASC NULLS LAST, bank ASC NULLS LAST, "
                  "type ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST, "
                  "event_timestamp ASC NULLS LAST, channel ASC NULLS LAST, description ASC NULLS LAST")

# Landed rows with arrival and event instants, first arrivals and clean rows.
_CLEAN_CTES = f"""
raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(ingested_at, '{_ISO}')
         THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS arr,
    CASE WHEN regexp_full_match(event_timestamp, '{_ISO}')
         THEN try_cast(event_timestamp AS TIMESTAMPTZ) END AS ev
  FROM transactions_raw),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY {_ARRIVAL_ORDER}) AS rn
  FROM raw),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
clean AS (
  SELECT * FROM firsts
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL
    AND amount IS NOT NULL AND amount > 0 AND NOT isnan(amount)
    AND type IN ('deposit', 'withdrawal', 'transfer'))"""

_DLQ_REASON = """CASE
    WHEN transaction_id IS NULL THEN 'missing_transaction_id'
    WHEN user_id IS NULL THEN 'missing_user_id'
    WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
    WHEN amount <= 0 THEN 'invalid_amount'
    WHEN type IS NOT NULL AND type NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'invalid_type'
  END"""

_STRICT_REASON = """CASE
    WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_transaction_id'
    WHEN user_id IS NULL OR user_id = '' THEN 'missing_user_id'
    WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
    WHEN amount <= 0 OR amount = 'infinity'::DOUBLE THEN 'invalid_amount'
    WHEN type IS NULL OR type NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'invalid_type'
  END"""

_INGEST_REASON = """CASE
    WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_transaction_id'
    WHEN user_id IS NULL OR user_id = '' THEN 'missing_user_id'
    WHEN amount IS NULL OR amount = 0 THEN 'missing_amount'
    WHEN amount < 0 THEN 'invalid_amount'
    WHEN type IS NULL OR type NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'invalid_type'
  END"""

_D = "CAST(amount AS DECIMAL(28,10))"

_GOLD_AGGS = f"""
    CAST(sum(CASE WHEN type = 'deposit' THEN {_D} ELSE -{_D} END) AS DOUBLE) AS balance,
    CAST(coalesce(sum(CASE WHEN type = 'deposit' THEN {_D} END), 0) AS DOUBLE) AS total_deposits,
    CAST(coalesce(sum(CASE WHEN type IN ('withdrawal', 'transfer') THEN {_D} END), 0) AS DOUBLE)
      AS total_withdrawals,
    count(transaction_id) AS transaction_count,
    max(ev) AT TIME ZONE 'UTC' AS last_updated"""

USER_BALANCES_SQL = f"""
WITH {_CLEAN_CTES}
SELECT user_id, user_name, bank, account_number, {_GOLD_AGGS}
FROM clean GROUP BY user_id, user_name, bank, account_number"""

USER_BALANCES_BY_USER_SQL = f"""
WITH {_CLEAN_CTES}
SELECT user_id, count(DISTINCT (user_name, bank, account_number)) AS profiles, {_GOLD_AGGS}
FROM clean GROUP BY user_id"""

STRICT_CLEAN_CTES = f"""
raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(ingested_at, '{_ISO}')
         THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS arr,
    CASE WHEN regexp_full_match(event_timestamp, '{_ISO}')
         THEN try_cast(event_timestamp AS TIMESTAMPTZ) END AS ev
  FROM transactions_raw),
valid AS (SELECT * FROM raw WHERE ({_STRICT_REASON}) IS NULL),
clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY {_ARRIVAL_ORDER}) AS rn
    FROM valid) WHERE rn = 1)"""

USER_BALANCES_STRICT_SQL = f"""
WITH {STRICT_CLEAN_CTES}
SELECT user_id, user_name, bank, account_number, {_GOLD_AGGS}
FROM clean GROUP BY user_id, user_name, bank, account_number"""

TOP_BALANCES_SQL = f"""
WITH {_CLEAN_CTES},
gold AS (SELECT user_id, user_name, bank, account_number, {_GOLD_AGGS}
         FROM clean GROUP BY user_id, user_name, bank, account_number),
ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY balance DESC, user_id ASC NULLS FIRST,
      user_name ASC NULLS FIRST, bank ASC NULLS FIRST, account_number ASC NULLS FIRST) AS INTEGER)
      AS rank, *
  FROM gold)
SELECT rank, user_id, user_name, bank, account_number, balance, transaction_count
FROM ordered WHERE rank <= 10"""

SPLIT_CUSTOMER_PROFILES_SQL = f"""
WITH {_CLEAN_CTES},
gold AS (SELECT user_id, user_name, bank, account_number,
                sum(CASE WHEN type = 'deposit' THEN {_D} ELSE -{_D} END) AS b
         FROM clean GROUP BY user_id, user_name, bank, account_number)
SELECT user_id, count(*) AS gold_rows, count(DISTINCT user_name) AS names,
       count(DISTINCT bank) AS banks, count(DISTINCT account_number) AS accounts,
       CAST(sum(b) AS DOUBLE) AS balance
FROM gold GROUP BY user_id HAVING count(*) >= 2"""

DAILY_USER_MOVEMENTS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT user_id, CAST(ev AT TIME ZONE 'UTC' AS DATE) AS day,
  CAST(coalesce(sum(CASE WHEN type = 'deposit' THEN {_D} END), 0) AS DOUBLE) AS deposits,
  CAST(coalesce(sum(CASE WHEN type IN ('withdrawal', 'transfer') THEN {_D} END), 0) AS DOUBLE)
    AS withdrawals,
  CAST(sum(CASE WHEN type = 'deposit' THEN {_D} ELSE -{_D} END) AS DOUBLE) AS net,
  count(*) AS transactions
FROM clean WHERE ev IS NOT NULL GROUP BY 1, 2"""

RUNNING_BALANCE_SERIES_SQL = f"""
WITH {_CLEAN_CTES}
SELECT transaction_id, user_id, ev AT TIME ZONE 'UTC' AS event_timestamp,
  CASE WHEN type = 'deposit' THEN amount ELSE -amount END AS signed_amount,
  CAST(sum(CASE WHEN type = 'deposit' THEN {_D} ELSE -{_D} END) OVER (
    PARTITION BY user_id ORDER BY ev ASC NULLS FIRST, transaction_id ASC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_balance
FROM clean"""

DUPLICATE_AUDIT_CLEAN_SQL = f"""
WITH {_CLEAN_CTES}
SELECT transaction_id, count(*) AS count FROM clean GROUP BY transaction_id HAVING count(*) > 1"""

DUPLICATE_AUDIT_BRONZE_SQL = """
SELECT transaction_id, count(*) AS count FROM transactions_raw
GROUP BY transaction_id HAVING count(*) > 1"""

DUPLICATE_RATE_SQL = """
SELECT count(*) AS bronze_rows, count(transaction_id) AS id_rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       CASE WHEN count(*) > 0
            THEN (count(transaction_id) - count(DISTINCT transaction_id)) / count(*) END
         AS duplicate_rate
FROM transactions_raw"""

PROCESSING_TOTALS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT (SELECT count(*) FROM transactions_raw) AS bronze_rows,
       (SELECT count(*) FROM transactions_raw WHERE ({_DLQ_REASON}) IS NOT NULL) AS dlq_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM clean WHERE amount > 100000 OR type = 'withdrawal') AS alert_rows"""

DLQ_BY_REASON_SQL = f"""
SELECT {_DLQ_REASON} AS error_reason, count(*) AS rows
FROM transactions_raw WHERE ({_DLQ_REASON}) IS NOT NULL GROUP BY 1"""

_ALERTS = """alerts AS (
  SELECT *, CASE WHEN amount > 100000 THEN 'large_withdrawal'
                 ELSE 'high_value_transaction' END AS fraud_reason
  FROM clean WHERE amount > 100000 OR type = 'withdrawal')"""

ALERTS_BY_REASON_SQL = f"""
WITH {_CLEAN_CTES}, {_ALERTS}
SELECT fraud_reason, count(*) AS rows, CAST(sum({_D}) AS DOUBLE) AS amount
FROM alerts GROUP BY fraud_reason"""

ALERTS_PER_USER_SQL = f"""
WITH {_CLEAN_CTES}, {_ALERTS}
SELECT user_id, fraud_reason, count(*) AS alerts, CAST(sum({_D}) AS DOUBLE) AS amount,
       max(amount) AS largest
FROM alerts GROUP BY user_id, fraud_reason"""

_OUTCOME = f"""CASE
    WHEN ({_DLQ_REASON}) IS NOT NULL THEN 'quarantined'
    WHEN rn > 1 THEN 'duplicate'
    WHEN transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
         AND amount > 0 AND NOT isnan(amount)
         AND type IN ('deposit', 'withdrawal', 'transfer') THEN 'clean'
    ELSE 'unaccounted' END"""

ROW_RECONCILIATION_SQL = f"""
WITH {_CLEAN_CTES},
outcomes(outcome) AS (VALUES ('quarantined'), ('duplicate'), ('clean'), ('unaccounted')),
tagged AS (SELECT {_OUTCOME} AS outcome FROM ranked)
SELECT o.outcome, count(t.outcome) AS rows
FROM outcomes o LEFT JOIN tagged t ON t.outcome = o.outcome GROUP BY o.outcome"""

ROW_RECONCILIATION_STRICT_SQL = f"""
WITH raw AS (
  SELECT *, CASE WHEN regexp_full_match(ingested_at, '{_ISO}')
                 THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS arr,
         {_STRICT_REASON} AS reason
  FROM transactions_raw),
ranked AS (
  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
      PARTITION BY transaction_id, reason IS NULL
      ORDER BY {_ARRIVAL_ORDER}) END AS rn
  FROM raw),
outcomes(outcome) AS (VALUES ('quarantined'), ('duplicate'), ('clean'), ('unaccounted')),
tagged AS (
  SELECT CASE WHEN reason IS NOT NULL THEN 'quarantined'
              WHEN rn > 1 THEN 'duplicate' ELSE 'clean' END AS outcome
  FROM ranked)
SELECT o.outcome, count(t.outcome) AS rows
FROM outcomes o LEFT JOIN tagged t ON t.outcome = o.outcome GROUP BY o.outcome"""

DQ_DAILY_SCORECARD_SQL = f"""
WITH {_CLEAN_CTES},
tagged AS (SELECT CAST(arr AT TIME ZONE 'UTC' AS DATE) AS day, {_DLQ_REASON} AS reason,
                  {_OUTCOME} AS outcome FROM ranked)
SELECT day, count(*) AS bronze_rows,
  count(*) FILTER (WHERE outcome = 'clean') AS clean,
  count(*) FILTER (WHERE outcome = 'duplicate') AS duplicate,
  count(*) FILTER (WHERE outcome = 'unaccounted') AS unaccounted,
  count(*) FILTER (WHERE reason = 'missing_transaction_id') AS missing_transaction_id,
  count(*) FILTER (WHERE reason = 'missing_user_id') AS missing_user_id,
  count(*) FILTER (WHERE reason = 'missing_amount') AS missing_amount,
  count(*) FILTER (WHERE reason = 'invalid_amount') AS invalid_amount,
  count(*) FILTER (WHERE reason = 'invalid_type') AS invalid_type
FROM tagged GROUP BY day"""

VALIDATOR_DISAGREEMENT_SQL = f"""
WITH r AS (SELECT coalesce({_INGEST_REASON}, 'ok') AS ingest_reason,
                  coalesce({_DLQ_REASON}, 'ok') AS dlq_reason
           FROM transactions_raw)
SELECT ingest_reason, dlq_reason, count(*) AS rows FROM r
WHERE ingest_reason <> dlq_reason GROUP BY 1, 2"""

EXPECTATION_COUNTS_SQL = f"""
WITH {_CLEAN_CTES},
f AS (SELECT
  count(*) AS checked,
  count(*) FILTER (WHERE transaction_id IS NULL) AS f1,
  count(*) FILTER (WHERE user_id IS NULL) AS f2,
  count(*) FILTER (WHERE NOT coalesce(amount IS NOT NULL AND amount > 0 AND NOT isnan(amount), false)) AS f3,
  count(*) FILTER (WHERE NOT coalesce(type IN ('deposit', 'withdrawal', 'transfer'), false)) AS f4
  FROM firsts)
SELECT 'valid_transaction_id' AS rule, checked, f1 AS failed FROM f
UNION ALL SELECT 'valid_user_id', checked, f2 FROM f
UNION ALL SELECT 'valid_amount', checked, f3 FROM f
UNION ALL SELECT 'valid_type', checked, f4 FROM f"""

TIMESTAMP_PARSE_FAILURES_SQL = f"""
WITH {_CLEAN_CTES}
SELECT event_timestamp, count(*) AS rows,
  count(*) FILTER (WHERE rn = 1 AND transaction_id IS NOT NULL AND user_id IS NOT NULL
      AND amount IS NOT NULL AND amount > 0 AND NOT isnan(amount)
      AND type IN ('deposit', 'withdrawal', 'transfer')) AS clean_rows
FROM ranked WHERE ev IS NULL GROUP BY event_timestamp"""

CONFLICTING_DUPLICATES_SQL = """
SELECT transaction_id, count(*) AS copies,
  count(DISTINCT (user_id, user_name, account_number, bank, type, amount, currency,
                  event_timestamp, channel, description)) AS versions
FROM transactions_raw WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(DISTINCT (user_id, user_name, account_number, bank, type, amount, currency,
                       event_timestamp, channel, description)) >= 2"""

LOST_CORRECTIONS_SQL = f"""
WITH {_CLEAN_CTES},
v AS (SELECT *, (user_id IS NOT NULL AND amount IS NOT NULL AND amount > 0 AND NOT isnan(amount)
                 AND type IN ('deposit', 'withdrawal', 'transfer')) IS TRUE AS valid
      FROM ranked WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS copies, count(*) FILTER (WHERE valid) AS valid_copies,
       max(arr) FILTER (WHERE rn = 1) AT TIME ZONE 'UTC' AS first_ingested_at
FROM v GROUP BY transaction_id
HAVING bool_or(rn = 1 AND NOT valid) AND count(*) FILTER (WHERE valid) > 0"""

LATE_ARRIVALS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT transaction_id, user_id, ev AT TIME ZONE 'UTC' AS event_timestamp,
       arr AT TIME ZONE 'UTC' AS ingested_at,
       (epoch_us(arr) - epoch_us(ev)) / 1e6 AS lateness_seconds
FROM clean WHERE ev IS NOT NULL AND epoch_us(arr) - epoch_us(ev) >= 3600000000"""

LATE_ARRIVAL_HISTOGRAM_SQL = f"""
WITH {_CLEAN_CTES}
SELECT CAST(floor((epoch_us(arr) - epoch_us(ev)) / 3600000000) AS BIGINT) AS lateness_hours,
       count(*) AS rows
FROM clean WHERE ev IS NOT NULL GROUP BY 1"""

ALERT_RULE_MISMATCH_SQL = f"""
WITH {_CLEAN_CTES},
r AS (SELECT transaction_id, type, amount,
        CASE WHEN amount > 100000 THEN 'large_withdrawal'
             WHEN type = 'withdrawal' THEN 'high_value_transaction' END AS coded_reason,
        CASE WHEN amount > 100000 THEN
             CASE WHEN type = 'withdrawal' THEN 'large_withdrawal'
                  ELSE 'high_value_transaction' END END AS documented_reason
      FROM clean)
SELECT * FROM r WHERE coded_reason IS DISTINCT FROM documented_reason"""

_BURSTS = f"""
hf AS (SELECT transaction_id, count(*) OVER (PARTITION BY user_id ORDER BY ev
         RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW) AS window_count
       FROM clean WHERE ev IS NOT NULL),
ra AS (SELECT transaction_id, count(*) OVER (PARTITION BY user_id, amount ORDER BY ev
         RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW) AS window_count
       FROM clean WHERE ev IS NOT NULL)"""

HIGH_FREQUENCY_ALERTS_SQL = f"""
WITH {_CLEAN_CTES}, {_BURSTS}
SELECT c.transaction_id, c.user_id, c.ev AT TIME ZONE 'UTC' AS event_timestamp, c.amount,
       hf.window_count
FROM clean c JOIN hf USING (transaction_id) WHERE hf.window_count >= 6"""

REPEATED_AMOUNT_ALERTS_SQL = f"""
WITH {_CLEAN_CTES}, {_BURSTS}
SELECT c.transaction_id, c.user_id, c.amount, c.ev AT TIME ZONE 'UTC' AS event_timestamp,
       ra.window_count
FROM clean c JOIN ra USING (transaction_id) WHERE ra.window_count >= 3"""

_HITS = f"""
hits AS (
  SELECT transaction_id, 'coded' AS rule,
         CASE WHEN amount > 100000 THEN 'large_withdrawal' ELSE 'high_value_transaction' END AS label,
         user_id, amount
  FROM clean WHERE amount > 100000 OR type = 'withdrawal'
  UNION ALL
  SELECT transaction_id, 'documented',
         CASE WHEN type = 'withdrawal' THEN 'large_withdrawal' ELSE 'high_value_transaction' END,
         user_id, amount
  FROM clean WHERE amount > 100000
  UNION ALL
  SELECT c.transaction_id, 'high_frequency', 'high_frequency', c.user_id, c.amount
  FROM clean c JOIN hf USING (transaction_id) WHERE hf.window_count >= 6
  UNION ALL
  SELECT c.transaction_id, 'repeated_amount', 'repeated_amount', c.user_id, c.amount
  FROM clean c JOIN ra USING (transaction_id) WHERE ra.window_count >= 3)"""

FRAUD_RULE_HITS_SQL = f"""
WITH {_CLEAN_CTES}, {_BURSTS}, {_HITS}
SELECT * FROM hits"""

SUSPICIOUS_USERS_SQL = f"""
WITH {_CLEAN_CTES}, {_BURSTS}, {_HITS},
per AS (SELECT user_id, count(*) FILTER (WHERE rule = 'coded') AS coded,
          count(*) FILTER (WHERE rule = 'documented') AS documented,
          count(*) FILTER (WHERE rule = 'high_frequency') AS high_frequency,
          count(*) FILTER (WHERE rule = 'repeated_amount') AS repeated_amount,
          count(DISTINCT transaction_id) AS flagged
        FROM hits GROUP BY user_id),
n AS (SELECT user_id, count(*) AS clean_rows FROM clean GROUP BY user_id)
SELECT per.user_id, n.clean_rows, coded, documented, high_frequency, repeated_amount, flagged
FROM per JOIN n ON per.user_id = n.user_id"""


CURRENCY_MIX_SQL = f"""
WITH {_CLEAN_CTES},
per AS (SELECT user_id, currency, count(*) AS transactions,
          CAST(coalesce(sum(CASE WHEN type = 'deposit' THEN {_D} END), 0) AS DOUBLE) AS deposits,
          CAST(coalesce(sum(CASE WHEN type IN ('withdrawal', 'transfer') THEN {_D} END), 0)
               AS DOUBLE) AS withdrawals
        FROM clean GROUP BY user_id, currency)
SELECT *, count(*) OVER (PARTITION BY user_id) AS currencies FROM per"""

_SIGNED = f"CASE WHEN type = 'deposit' THEN {_D} ELSE -{_D} END"

DAILY_CLOSE_RESTATEMENTS_SQL = f"""
WITH {_CLEAN_CTES},
dated AS (SELECT *, CAST(ev AT TIME ZONE 'UTC' AS DATE) AS day,
            CAST(arr AT TIME ZONE 'UTC' AS DATE) > CAST(ev AT TIME ZONE 'UTC' AS DATE) AS late
          FROM clean WHERE ev IS NOT NULL AND arr IS NOT NULL)
SELECT user_id, day, CAST(coalesce(sum({_SIGNED}) FILTER (WHERE NOT late), 0) AS DOUBLE) AS closed_net,
  CAST(sum({_SIGNED}) AS DOUBLE) AS restated_net, count(*) FILTER (WHERE late) AS late_rows,
  max(arr) FILTER (WHERE late) AT TIME ZONE 'UTC' AS last_landed_at
FROM dated GROUP BY user_id, day HAVING count(*) FILTER (WHERE late) > 0"""

CUSTOMER_PROFILE_HISTORY_SQL = f"""
WITH {_CLEAN_CTES},
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND user_name IS NOT DISTINCT FROM lag(user_name) OVER w
      AND bank IS NOT DISTINCT FROM lag(bank) OVER w
      AND account_number IS NOT DISTINCT FROM lag(account_number) OVER w THEN 0 ELSE 1 END AS begins
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY arr ASC NULLS LAST, transaction_id)),
numbered AS (
  SELECT *, CAST(sum(begins) OVER (PARTITION BY user_id ORDER BY arr ASC NULLS LAST, transaction_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS version
  FROM marked),
periods AS (
  SELECT user_id, version, user_name, bank, account_number, min(arr) AT TIME ZONE 'UTC' AS valid_from,
         count(*) AS transactions
  FROM numbered GROUP BY user_id, version, user_name, bank, account_number)
SELECT user_id, version, user_name, bank, account_number, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, transactions
FROM periods WINDOW w AS (PARTITION BY user_id ORDER BY version)"""

FRAUD_INCIDENTS_SQL = f"""
WITH {_CLEAN_CTES}, {_BURSTS}, {_HITS},
met AS (SELECT transaction_id, list(rule) AS rules FROM hits WHERE rule <> 'coded' GROUP BY 1),
marked AS (
  SELECT *, CASE WHEN ev - lag(ev) OVER (PARTITION BY user_id ORDER BY ev, transaction_id)
      <= INTERVAL 60 SECONDS THEN 0 ELSE 1 END AS begins
  FROM clean WHERE ev IS NOT NULL),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ev, transaction_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM marked)
SELECT (array_agg(transaction_id ORDER BY ev, transaction_id))[1] AS first_transaction_id, user_id,
  min(ev) AT TIME ZONE 'UTC' AS started_at, max(ev) AT TIME ZONE 'UTC' AS ended_at,
  count(*) AS transactions, count(rules) AS flagged, CAST(sum({_D}) AS DOUBLE) AS amount,
  array_to_string(list_sort(list_distinct(flatten(list(rules) FILTER (WHERE rules IS NOT NULL)))), ',') AS rules
FROM numbered LEFT JOIN met USING (transaction_id)
GROUP BY user_id, burst HAVING count(rules) > 0"""

DLQ_REPLAY_SQL = f"""
WITH {_CLEAN_CTES},
waiting AS (SELECT *, {_DLQ_REASON} AS error_reason FROM raw
            WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM clean)),
owners AS (SELECT account_number AS account, min(user_id) AS owner FROM clean
           WHERE account_number IS NOT NULL AND user_id <> ''
           GROUP BY 1 HAVING count(DISTINCT user_id) = 1),
repaired AS (SELECT *, coalesce(user_id, owner) AS customer, lower(trim(type, ' ')) AS kind
             FROM waiting LEFT JOIN owners ON account_number = account),
fixed AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_ARRIVAL_ORDER}) AS rn
          FROM repaired
          WHERE customer IS NOT NULL AND amount > 0 AND NOT isnan(amount)
            AND kind IN ('deposit', 'withdrawal', 'transfer'))
SELECT transaction_id, customer AS user_id, user_name, account_number, bank, kind AS type, amount, currency,
  ev AT TIME ZONE 'UTC' AS event_timestamp, channel, description, error_reason
FROM fixed WHERE rn = 1"""

# What was known of the customer before each clean transaction; rows of equal time are left out.
FRAUD_MODEL_FEATURES_SQL = f"""
WITH {_CLEAN_CTES}
SELECT transaction_id, user_id, ev AT TIME ZONE 'UTC' AS event_timestamp, amount,
  count(*) OVER hour AS count_1h, count(*) OVER week AS count_7d,
  coalesce(sum(amount) OVER week, 0) AS amount_7d, amount / avg(amount) OVER week AS amount_ratio,
  count(*) OVER same AS same_amount_7d,
  (epoch_us(ev) - epoch_us(max(ev) OVER history)) / 1e6 AS seconds_since_previous,
  ev = min(ev) OVER (PARTITION BY user_id, channel) AS new_channel
FROM clean WHERE ev IS NOT NULL
WINDOW
  hour AS (PARTITION BY user_id ORDER BY ev
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP),
  week AS (PARTITION BY user_id ORDER BY ev
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP),
  same AS (PARTITION BY user_id, amount ORDER BY ev
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP),
  history AS (PARTITION BY user_id ORDER BY ev
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)"""

# Job name -> statement.
BY_JOB = {
    "fraud_model_features": FRAUD_MODEL_FEATURES_SQL,
    "user_balances": USER_BALANCES_SQL,
    "user_balances_by_user": USER_BALANCES_BY_USER_SQL,
    "user_balances_strict": USER_BALANCES_STRICT_SQL,
    "top_balances": TOP_BALANCES_SQL,
    "split_customer_profiles": SPLIT_CUSTOMER_PROFILES_SQL,
    "daily_user_movements": DAILY_USER_MOVEMENTS_SQL,
    "running_balance_series": RUNNING_BALANCE_SERIES_SQL,
    "duplicate_audit_clean": DUPLICATE_AUDIT_CLEAN_SQL,
    "duplicate_audit_bronze": DUPLICATE_AUDIT_BRONZE_SQL,
    "duplicate_rate": DUPLICATE_RATE_SQL,
    "processing_totals": PROCESSING_TOTALS_SQL,
    "dlq_by_reason": DLQ_BY_REASON_SQL,
    "alerts_by_reason": ALERTS_BY_REASON_SQL,
    "alerts_per_user": ALERTS_PER_USER_SQL,
    "row_reconciliation": ROW_RECONCILIATION_SQL,
    "row_reconciliation_strict": ROW_RECONCILIATION_STRICT_SQL,
    "dq_daily_scorecard": DQ_DAILY_SCORECARD_SQL,
    "validator_disagreement": VALIDATOR_DISAGREEMENT_SQL,
    "expectation_counts": EXPECTATION_COUNTS_SQL,
    "timestamp_parse_failures": TIMESTAMP_PARSE_FAILURES_SQL,
    "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
    "lost_corrections": LOST_CORRECTIONS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "late_arrival_histogram": LATE_ARRIVAL_HISTOGRAM_SQL,
    "alert_rule_mismatch": ALERT_RULE_MISMATCH_SQL,
    "high_frequency_alerts": HIGH_FREQUENCY_ALERTS_SQL,
    "repeated_amount_alerts": REPEATED_AMOUNT_ALERTS_SQL,
    "fraud_rule_hits": FRAUD_RULE_HITS_SQL,
    "suspicious_users": SUSPICIOUS_USERS_SQL,
    "currency_mix": CURRENCY_MIX_SQL,
    "daily_close_restatements": DAILY_CLOSE_RESTATEMENTS_SQL,
    "customer_profile_history": CUSTOMER_PROFILE_HISTORY_SQL,
    "fraud_incidents": FRAUD_INCIDENTS_SQL,
    "dlq_replay": DLQ_REPLAY_SQL,
}

# Silver tables without their run-time column (failed_at, processed_at or
# flagged_at), which no statement can fix.
DLQ_TRANSACTIONS_SQL = f"""
SELECT transaction_id, user_id, user_name, bank, type, amount, currency, channel, description,
       raw_payload, {_DLQ_REASON} AS error_reason
FROM transactions_raw WHERE ({_DLQ_REASON}) IS NOT NULL"""

DLQ_TRANSACTIONS_STRICT_SQL = f"""
SELECT transaction_id, user_id, user_name, bank, type, amount, currency, channel, description,
       raw_payload, {_STRICT_REASON} AS error_reason
FROM transactions_raw WHERE ({_STRICT_REASON}) IS NOT NULL"""

_CLEAN_SELECT = """transaction_id, user_id, user_name, account_number, bank, type, amount, currency,
       ev AT TIME ZONE 'UTC' AS event_timestamp, channel, description"""

TRANSACTIONS_CLEAN_SQL = f"""
WITH {_CLEAN_CTES}
SELECT {_CLEAN_SELECT} FROM clean"""

TRANSACTIONS_CLEAN_STRICT_SQL = f"""
WITH {STRICT_CLEAN_CTES}
SELECT {_CLEAN_SELECT} FROM clean"""

FRAUD_ALERTS_SQL = f"""
WITH {_CLEAN_CTES}, {_ALERTS}
SELECT transaction_id, user_id, user_name, bank, type, amount, currency, channel, description,
       fraud_reason
FROM alerts"""

LARGE_AMOUNT_ALERTS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT transaction_id, user_id, user_name, bank, type, amount, currency, channel, description,
       CASE WHEN type = 'withdrawal' THEN 'large_withdrawal' ELSE 'high_value_transaction' END
         AS fraud_reason
FROM clean WHERE amount > 100000"""

# Job name -> (statement, run-time column it leaves out).
WITHOUT_RUN_TIME = {
    "dlq_transactions": (DLQ_TRANSACTIONS_SQL, "failed_at"),
    "dlq_transactions_strict": (DLQ_TRANSACTIONS_STRICT_SQL, "failed_at"),
    "transactions_clean": (TRANSACTIONS_CLEAN_SQL, "processed_at"),
    "transactions_clean_strict": (TRANSACTIONS_CLEAN_STRICT_SQL, "processed_at"),
    "fraud_alerts": (FRAUD_ALERTS_SQL, "flagged_at"),
    "large_amount_alerts": (LARGE_AMOUNT_ALERTS_SQL, "flagged_at"),
}
