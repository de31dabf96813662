"""The jobs' results written as plain SQL for DuckDB, as an independent statement
of what each job returns.  Tests run both and compare.

Each constant is one SELECT over the source tables, registered as views under
their own names (``bank_txn_raw``, ``campaign_deposit_src`` ...).  The small
functions below only spell out shared SQL expressions; the SQL is written the
plain way (windows, ``row_number``), not the way the Spark jobs compute it.
"""

from __future__ import annotations

LOAD_TS = "TIMESTAMP '2025-04-01 00:00:00'"
SINCE = "TIMESTAMP '2025-04-01 00:00:00'"


def to_double(x: str) -> str:
    """Decimal text to DOUBLE: spaces around, sign, exponent, nan/inf spellings."""
    return (
        f"(CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *') "
        f"THEN CAST(trim({x}) AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), ' *[+-]?nan *') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), ' *-(inf|infinity) *') THEN CAST('-Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), ' *[+]?(inf|infinity) *') THEN CAST('Infinity' AS DOUBLE) END)"
    )


def to_date(x: str) -> str:
    """d/M/yy or d/M/yyyy text to DATE, two-digit years pivoting at 25."""
    y = f"split_part({x}, '/', 3)"
    year = (
        f"(CASE WHEN length({y}) = 4 THEN CAST({y} AS INTEGER) "
        f"WHEN CAST({y} AS INTEGER) > 25 THEN 1900 + CAST({y} AS INTEGER) "
        f"ELSE 2000 + CAST({y} AS INTEGER) END)"
    )
    text = (
        f"lpad(CAST({year} AS VARCHAR), 4, '0') || '-' || lpad(split_part({x}, '/', 2), 2, '0') "
        f"|| '-' || lpad(split_part({x}, '/', 1), 2, '0')"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})') "
        f"THEN TRY_CAST({text} AS DATE) END)"
    )


def to_time(x: str) -> str:
    """1-6 digit HHMMSS text to HH:MM:SS without range checks."""
    p = f"lpad({x}, 6, '0')"
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,6}}') THEN "
        f"substr({p}, 1, 2) || ':' || substr({p}, 3, 2) || ':' || substr({p}, 5, 2) END)"
    )


def to_gender(x: str) -> str:
    n = f"lower(trim({x}))"
    return f"(CASE WHEN {n} = 'm' THEN 'Male' WHEN {n} = 'f' THEN 'Female' ELSE 'Other' END)"


def currency_int(x: str) -> str:
    """Remove '$', read a plain decimal, truncate toward zero, NULL outside int range."""
    t = f"replace({x}, '$', '')"
    whole = f"regexp_extract({t}, ' *([+-]?)([0-9]*)(\\.[0-9]*)? *', 2)"
    sign = f"regexp_extract({t}, ' *([+-]?)([0-9]*)(\\.[0-9]*)? *', 1)"
    value = f"TRY_CAST({sign} || (CASE WHEN {whole} = '' THEN '0' ELSE {whole} END) AS HUGEINT)"
    return (
        f"(CASE WHEN regexp_full_match({t}, ' *[+-]?([0-9]*)(\\.[0-9]*)? *') AND regexp_matches({t}, '[0-9]') "
        f"AND {value} BETWEEN -2147483648 AND 2147483647 THEN CAST({value} AS INTEGER) END)"
    )


def money_decimal(x: str) -> str:
    t = f"replace({x}, '$', '')"
    return (
        f"(CASE WHEN regexp_full_match({t}, ' *[+-]?([0-9]*)(\\.[0-9]*)? *') AND regexp_matches({t}, '[0-9]') "
        f"THEN TRY_CAST(round(CAST(trim({t}) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END)"
    )


def valid_time(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"


RAW_MAPPED = f"""
  SELECT transaction_id, customer_id,
         {to_date('transaction_date')} AS transaction_date,
         {to_time('transaction_time')} AS transaction_time,
         {to_double('transaction_amount_inr')} AS transaction_amount,
         customer_dob, cust_gender, cust_location, cust_account_balance, source_file
  FROM bank_txn_raw
"""

CUSTOMER_CHOICE = f"""
  SELECT * FROM (
    SELECT m.*, count(*) OVER (PARTITION BY customer_id) AS n_rows,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC NULLS LAST,
             transaction_time DESC NULLS LAST, transaction_id DESC NULLS LAST,
             transaction_date DESC NULLS LAST, customer_dob DESC NULLS LAST, cust_gender DESC NULLS LAST,
             cust_location DESC NULLS LAST, cust_account_balance DESC NULLS LAST) AS rn
    FROM ({RAW_MAPPED}) m WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

CUSTOMERS_BUILT = f"""
  SELECT customer_id, {to_date('customer_dob')} AS birth_date, {to_gender('cust_gender')} AS gender,
         cust_location AS location, {to_double('cust_account_balance')} AS account_balance, n_rows
  FROM ({CUSTOMER_CHOICE})
"""

CUSTOMERS_KEPT = f"""
  SELECT customer_id, birth_date, gender, location, account_balance FROM ({CUSTOMERS_BUILT})
  WHERE coalesce(length(rtrim(customer_id)) <= 50, true) AND coalesce(length(rtrim(location)) <= 255, true)
    AND coalesce(length(rtrim(gender)) <= 10, true)
"""

TXN_VERSIONS = f"""
  SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_amount, count(*) AS copies
  FROM ({RAW_MAPPED}) GROUP BY ALL
"""

TXN_CLASSIFIED = f"""
  SELECT v.*, CASE
      WHEN v.transaction_id IS NULL THEN 'null_key'
      WHEN count(*) OVER (PARTITION BY v.transaction_id) > 1 THEN 'repeated_key'
      WHEN v.customer_id IS NOT NULL AND v.customer_id NOT IN (SELECT customer_id FROM ({CUSTOMERS_KEPT}))
        THEN 'foreign_key' END AS rule
  FROM ({TXN_VERSIONS}) v
"""


def lookup_kept(table: str, key: str) -> str:
    return f"""
  SELECT {key}, value FROM (
    SELECT *, min({key}) OVER (PARTITION BY value) AS owner FROM {table})
  WHERE NOT coalesce(length(rtrim(value)) > 50, false) AND (value IS NULL OR {key} = owner)
"""


def campaign_mapped(table: str) -> str:
    return f"""
  SELECT CAST(loan_data_id AS BIGINT) AS loan_data_id, age, job, marital_id, education_id, "default",
         {currency_int('balance')} AS balance, housing, loan, contact, "day", "month", duration,
         CAST(round(CAST(duration AS DECIMAL(20, 0)) / 365) AS INTEGER) AS duration_in_year, campaign,
         pdays AS days_since_last_campaign, previous AS previous_campaign_contacts,
         poutcome AS previous_campaign_outcome, subscribed_deposit
  FROM {table}
"""


def campaign_rule_ok(alias: str = "") -> str:
    a = alias
    return f"""
      NOT coalesce(length(rtrim({a}job)) > 100, false) AND NOT coalesce(length(rtrim({a}contact)) > 50, false)
      AND NOT coalesce(length(rtrim({a}"month")) > 10, false)
      AND NOT coalesce(length(rtrim({a}previous_campaign_outcome)) > 50, false)
      AND ({a}marital_id IS NULL OR {a}marital_id IN (SELECT marital_id FROM ({lookup_kept('marital_status_src', 'marital_id')})))
      AND ({a}education_id IS NULL OR {a}education_id IN (SELECT education_id FROM ({lookup_kept('education_status_src', 'education_id')})))
"""


CAMPAIGN_KEPT = f"""
  SELECT * FROM ({campaign_mapped('campaign_deposit_src')}) c WHERE {campaign_rule_ok('c.')}
"""

CAMPAIGN_LATEST_CHANGES = f"""
  SELECT * EXCLUDE (n_at_time, rk) FROM (
    SELECT d.*, count(*) OVER (PARTITION BY loan_data_id, updated_at) AS n_at_time,
           rank() OVER (PARTITION BY loan_data_id ORDER BY updated_at DESC) AS rk
    FROM (SELECT DISTINCT * FROM campaign_deposit_changes WHERE updated_at >= {SINCE}) d)
  WHERE rk = 1 AND n_at_time = 1
"""

# ---------------------------------------------------------------- conversions

PARSE_TRANSACTION_DATES_SQL = f"""
SELECT transaction_date AS raw_text, {to_date('transaction_date')} AS transaction_date, count(*) AS row_count
FROM bank_txn_raw GROUP BY 1
"""

PARSE_BIRTH_DATES_SQL = f"""
SELECT customer_dob AS raw_text, {to_date('customer_dob')} AS birth_date, count(*) AS row_count
FROM bank_txn_raw GROUP BY 1
"""

FORMAT_TRANSACTION_TIME_SQL = f"""
SELECT transaction_time AS raw_text, {to_time('transaction_time')} AS transaction_time, count(*) AS row_count
FROM bank_txn_raw GROUP BY 1
"""

NORMALIZE_TEXT_SQL = """
SELECT cust_gender AS raw_text, lower(trim(cust_gender)) AS normalized, count(*) AS row_count
FROM bank_txn_raw GROUP BY 1
"""

RECODE_GENDER_SQL = f"""
SELECT cust_gender AS raw_text, {to_gender('cust_gender')} AS gender, count(*) AS row_count
FROM bank_txn_raw GROUP BY 1
"""

CAST_AMOUNTS_SQL = f"""
SELECT source_column, raw_text, {to_double('raw_text')} AS value, count(*) AS row_count FROM (
  SELECT 'transaction_amount_inr' AS source_column, transaction_amount_inr AS raw_text FROM bank_txn_raw
  UNION ALL
  SELECT 'cust_account_balance', cust_account_balance FROM bank_txn_raw)
GROUP BY 1, 2
"""

PARSE_CURRENCY_INT_SQL = f"""
SELECT balance AS balance_text, {currency_int('balance')} AS value FROM (
  SELECT balance FROM campaign_deposit_src UNION SELECT balance FROM campaign_deposit_changes)
"""

PARSE_MONEY_DECIMAL_SQL = f"""
SELECT balance AS balance_text, {money_decimal('balance')} AS value FROM (
  SELECT balance FROM campaign_deposit_src UNION SELECT balance FROM campaign_deposit_changes)
"""

DURATION_IN_YEARS_SQL = """
SELECT duration, CAST(round(CAST(duration AS DECIMAL(20, 0)) / 365) AS INTEGER) AS duration_in_year
FROM (SELECT DISTINCT duration FROM campaign_deposit_src)
"""

FORMAT_DATES_SQL = f"""
SELECT source_column, raw_text, strftime({to_date('raw_text')}, '%Y/%m/%d') AS formatted FROM (
  SELECT DISTINCT 'customer_dob' AS source_column, customer_dob AS raw_text FROM bank_txn_raw
  UNION SELECT DISTINCT 'transaction_date', transaction_date FROM bank_txn_raw)
"""

REPLACE_INVALID_BIRTH_DATES_SQL = f"""
SELECT raw_text, birth_date,
  CASE WHEN birth_date IS NULL THEN NULL
       WHEN birth_date BETWEEN DATE '1900-01-01' AND DATE '2025-12-31' THEN birth_date
       ELSE DATE '1900-01-01' END AS cleaned_birth_date
FROM (SELECT DISTINCT customer_dob AS raw_text, {to_date('customer_dob')} AS birth_date FROM bank_txn_raw)
"""

COMBINE_DATE_TIME_SQL = f"""
SELECT raw_date, raw_time,
  CASE WHEN d IS NOT NULL AND {valid_time('t')} THEN CAST(d AS TIMESTAMP) + CAST(t AS INTERVAL) END AS transaction_ts,
  row_count
FROM (SELECT transaction_date AS raw_date, transaction_time AS raw_time,
             {to_date('transaction_date')} AS d, {to_time('transaction_time')} AS t, count(*) AS row_count
      FROM bank_txn_raw GROUP BY 1, 2, 3, 4)
"""

RENAME_COLUMNS_SQL = """
SELECT transaction_id, customer_id, customer_dob AS birth_date, cust_gender AS gender, cust_location AS location,
       cust_account_balance AS account_balance, transaction_date, transaction_time,
       transaction_amount_inr AS transaction_amount, source_file
FROM bank_txn_raw
"""

SELECT_COLUMNS_SQL = """
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_amount_inr AS transaction_amount
FROM bank_txn_raw
"""

DERIVE_OPTIONAL_BIRTH_DATE_SQL = f"""
SELECT *, {to_date('customer_dob')} AS customer_birth_date FROM bank_txn_raw
"""

CONFORM_TO_TARGET_SCHEMA_SQL = """
SELECT CAST(loan_data_id AS BIGINT) AS loan_data_id, age, job, marital_id, education_id, "default",
       TRY_CAST(balance AS INTEGER) AS balance, housing, loan, contact, "day", "month", duration,
       CAST(NULL AS INTEGER) AS duration_in_year, campaign, CAST(NULL AS INTEGER) AS days_since_last_campaign,
       CAST(NULL AS INTEGER) AS previous_campaign_contacts, CAST(NULL AS VARCHAR) AS previous_campaign_outcome,
       subscribed_deposit
FROM campaign_deposit_src
"""

STAMP_AUDIT_COLUMNS_SQL = f"""
SELECT CAST(loan_data_id AS BIGINT) AS loan_data_id, {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
FROM campaign_deposit_src
"""

# --------------------------------------------------------------------- checks

CHECK_GENDER_DOMAIN_SQL = """
SELECT cust_gender AS value, count(*) AS row_count FROM bank_txn_raw
WHERE cust_gender IS NOT NULL AND cust_gender NOT IN ('M', 'F') GROUP BY 1
"""

CHECK_TIME_FORMAT_SQL = f"""
SELECT raw_text, formatted, row_count FROM (
  SELECT transaction_time AS raw_text, {to_time('transaction_time')} AS formatted, count(*) AS row_count
  FROM bank_txn_raw WHERE transaction_time IS NOT NULL GROUP BY 1, 2)
WHERE NOT {valid_time('formatted')}
"""

CHECK_BALANCE_RANGE_SQL = f"""
SELECT raw_text, problem, row_count FROM (
  SELECT raw_text, row_count, CASE WHEN v IS NULL THEN 'unparseable' WHEN isnan(v) THEN 'nan'
                                   WHEN v < 0 THEN 'negative' END AS problem
  FROM (SELECT cust_account_balance AS raw_text, {to_double('cust_account_balance')} AS v, count(*) AS row_count
        FROM bank_txn_raw WHERE cust_account_balance IS NOT NULL GROUP BY 1, 2))
WHERE problem IS NOT NULL
"""

CHECK_UNIQUE_VALUES_SQL = """
SELECT 'marital_status' AS table_name, value, list_sort(list(marital_id)) AS ids
FROM marital_status_src WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'education_status', value, list_sort(list(education_id))
FROM education_status_src WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT CAST(loan_data_id AS BIGINT) AS loan_data_id, 'marital_id' AS fk_column, marital_id AS fk_value
FROM campaign_deposit_src WHERE marital_id IS NOT NULL AND marital_id NOT IN (SELECT marital_id FROM marital_status_src)
UNION ALL
SELECT CAST(loan_data_id AS BIGINT), 'education_id', education_id
FROM campaign_deposit_src
WHERE education_id IS NOT NULL AND education_id NOT IN (SELECT education_id FROM education_status_src)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT table_name, key_value, row_count FROM (
  SELECT 'transactions' AS table_name, transaction_id AS key_value, count(*) AS row_count FROM bank_txn_raw GROUP BY 2
  UNION ALL SELECT 'customers', customer_id, count(*) FROM bank_txn_raw GROUP BY 2
  UNION ALL SELECT 'marketing_campaign_deposit', CAST(loan_data_id AS VARCHAR), count(*) FROM campaign_deposit_src GROUP BY 2
  UNION ALL SELECT 'marital_status', CAST(marital_id AS VARCHAR), count(*) FROM marital_status_src GROUP BY 2
  UNION ALL SELECT 'education_status', CAST(education_id AS VARCHAR), count(*) FROM education_status_src GROUP BY 2)
WHERE key_value IS NULL OR row_count > 1
"""

CHECK_TEXT_LENGTHS_SQL = f"""
WITH c AS ({CUSTOMERS_BUILT}), m AS ({campaign_mapped('campaign_deposit_src')})
SELECT * FROM (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_key,
         CAST(length(rtrim(customer_id)) AS INTEGER) AS length FROM c
  UNION ALL SELECT 'customers', 'gender', customer_id, length(rtrim(gender)) FROM c
  UNION ALL SELECT 'customers', 'location', customer_id, length(rtrim(location)) FROM c
  UNION ALL SELECT 'marketing_campaign_deposit', 'job', CAST(loan_data_id AS VARCHAR), length(rtrim(job)) FROM m
  UNION ALL SELECT 'marketing_campaign_deposit', 'contact', CAST(loan_data_id AS VARCHAR), length(rtrim(contact)) FROM m
  UNION ALL SELECT 'marketing_campaign_deposit', 'month', CAST(loan_data_id AS VARCHAR), length(rtrim("month")) FROM m
  UNION ALL SELECT 'marketing_campaign_deposit', 'previous_campaign_outcome', CAST(loan_data_id AS VARCHAR),
                   length(rtrim(previous_campaign_outcome)) FROM m
  UNION ALL SELECT 'marital_status', 'value', CAST(marital_id AS VARCHAR), length(rtrim(value)) FROM marital_status_src
  UNION ALL SELECT 'education_status', 'value', CAST(education_id AS VARCHAR), length(rtrim(value)) FROM education_status_src)
WHERE (column_name = 'customer_id' AND length > 50) OR (column_name = 'gender' AND length > 10)
   OR (column_name = 'location' AND length > 255) OR (column_name = 'job' AND length > 100)
   OR (column_name IN ('contact', 'previous_campaign_outcome', 'value') AND length > 50)
   OR (column_name = 'month' AND length > 10)
"""

CHECK_CUSTOMER_AGE_SQL = f"""
SELECT customer_id, birth_date, age FROM (
  SELECT customer_id, birth_date,
         CAST(2025 - year(birth_date) - CASE WHEN (12, 31) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END
              AS INTEGER) AS age
  FROM ({CUSTOMERS_KEPT}) WHERE birth_date IS NOT NULL)
WHERE age < 18 OR age > 100
"""

CHECK_FUTURE_DATES_SQL = f"""
SELECT 'transactions' AS table_name, 'transaction_date' AS column_name, transaction_id AS row_key,
       transaction_date AS value FROM ({RAW_MAPPED}) WHERE year(transaction_date) > 2025
UNION ALL
SELECT 'customers', 'birth_date', customer_id, birth_date FROM ({CUSTOMERS_KEPT}) WHERE year(birth_date) > 2025
"""

MISSING_CUSTOMER_FIELDS_REPORT_SQL = f"""
SELECT customer_id,
  list_filter([CASE WHEN location IS NULL THEN 'location' END,
               CASE WHEN account_balance IS NULL THEN 'account_balance' END], lambda x: x IS NOT NULL) AS missing_fields
FROM ({CUSTOMERS_KEPT}) WHERE location IS NULL OR account_balance IS NULL
"""

DEDUP_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_amount, copies,
  CASE WHEN transaction_id IS NULL THEN false ELSE count(*) OVER (PARTITION BY transaction_id) > 1 END AS conflict
FROM ({TXN_VERSIONS})
"""

TRANSACTION_ID_CONFLICTS_SQL = """
SELECT transaction_id, count(*) AS raw_rows,
  count(DISTINCT (customer_id, customer_dob, cust_gender, cust_location, cust_account_balance,
                  transaction_date, transaction_time, transaction_amount_inr)) AS distinct_versions,
  CASE WHEN count(DISTINCT (customer_id, customer_dob, cust_gender, cust_location, cust_account_balance,
                  transaction_date, transaction_time, transaction_amount_inr)) = 1 THEN 'repeat' ELSE 'correction' END AS kind,
  min(source_file) AS first_file, max(source_file) AS last_file
FROM bank_txn_raw WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT customer_id, count(*) AS rows,
    count(DISTINCT customer_dob) + max(CASE WHEN customer_dob IS NULL THEN 1 ELSE 0 END) AS dob_values,
    count(DISTINCT cust_gender) + max(CASE WHEN cust_gender IS NULL THEN 1 ELSE 0 END) AS gender_values,
    count(DISTINCT cust_location) + max(CASE WHEN cust_location IS NULL THEN 1 ELSE 0 END) AS location_values,
    count(DISTINCT cust_account_balance) + max(CASE WHEN cust_account_balance IS NULL THEN 1 ELSE 0 END) AS balance_values
  FROM bank_txn_raw WHERE customer_id IS NOT NULL GROUP BY 1)
WHERE dob_values > 1 OR gender_values > 1 OR location_values > 1 OR balance_values > 1
"""

PRELOAD_VALIDATION_QUARANTINE_SQL = f"""
SELECT 'education_status' AS table_name, CAST(education_id AS VARCHAR) AS row_key,
  CASE WHEN coalesce(length(rtrim(value)) > 50, false) THEN 'length' ELSE 'unique_value' END AS rule
FROM education_status_src WHERE education_id NOT IN (SELECT education_id FROM ({lookup_kept('education_status_src', 'education_id')}))
UNION ALL
SELECT 'marital_status', CAST(marital_id AS VARCHAR),
  CASE WHEN coalesce(length(rtrim(value)) > 50, false) THEN 'length' ELSE 'unique_value' END
FROM marital_status_src WHERE marital_id NOT IN (SELECT marital_id FROM ({lookup_kept('marital_status_src', 'marital_id')}))
UNION ALL
SELECT 'customers', NULL, 'null_key' FROM bank_txn_raw WHERE customer_id IS NULL
UNION ALL
SELECT 'customers', customer_id, 'length' FROM ({CUSTOMERS_BUILT})
WHERE customer_id NOT IN (SELECT customer_id FROM ({CUSTOMERS_KEPT}))
UNION ALL
SELECT 'transactions', transaction_id, rule FROM ({TXN_CLASSIFIED}) WHERE rule IS NOT NULL
UNION ALL
SELECT 'marketing_campaign_deposit', CAST(loan_data_id AS VARCHAR),
  CASE WHEN coalesce(length(rtrim(job)) > 100 OR length(rtrim(contact)) > 50 OR length(rtrim("month")) > 10
                     OR length(rtrim(previous_campaign_outcome)) > 50, false) THEN 'length' ELSE 'foreign_key' END
FROM ({campaign_mapped('campaign_deposit_src')}) WHERE loan_data_id NOT IN (SELECT loan_data_id FROM ({CAMPAIGN_KEPT}))
"""

# ---------------------------------------------------------------------- loads

CUSTOMERS_LOAD_SQL = f"""
SELECT *, {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at FROM ({CUSTOMERS_KEPT})
"""

RELOAD_TABLE_SQL = CUSTOMERS_LOAD_SQL

TRANSACTIONS_LOAD_SQL = f"""
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_amount,
       {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
FROM ({TXN_CLASSIFIED}) WHERE rule IS NULL
"""

EDUCATION_STATUS_LOAD_SQL = f"""
SELECT *, {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at FROM ({lookup_kept('education_status_src', 'education_id')})
"""

MARITAL_STATUS_LOAD_SQL = f"""
SELECT *, {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at FROM ({lookup_kept('marital_status_src', 'marital_id')})
"""

CAMPAIGN_DEPOSIT_LOAD_SQL = f"""
SELECT *, {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at FROM ({CAMPAIGN_KEPT})
"""

FULL_WAREHOUSE_RELOAD_SQL = f"""
WITH t AS ({TXN_CLASSIFIED}), c AS ({CUSTOMERS_BUILT})
SELECT 'education_status' AS table_name, (SELECT count(*) FROM education_status_src) AS rows_extracted,
  0 AS duplicates_removed,
  (SELECT count(*) FROM education_status_src) - (SELECT count(*) FROM ({lookup_kept('education_status_src', 'education_id')})) AS rows_rejected,
  (SELECT count(*) FROM ({lookup_kept('education_status_src', 'education_id')})) AS rows_loaded
UNION ALL
SELECT 'marital_status', (SELECT count(*) FROM marital_status_src), 0,
  (SELECT count(*) FROM marital_status_src) - (SELECT count(*) FROM ({lookup_kept('marital_status_src', 'marital_id')})),
  (SELECT count(*) FROM ({lookup_kept('marital_status_src', 'marital_id')}))
UNION ALL
SELECT 'customers', (SELECT count(*) FROM bank_txn_raw),
  (SELECT coalesce(sum(n_rows - 1), 0) FROM c),
  (SELECT count(*) FROM bank_txn_raw WHERE customer_id IS NULL) + (SELECT count(*) FROM c) - (SELECT count(*) FROM ({CUSTOMERS_KEPT})),
  (SELECT count(*) FROM ({CUSTOMERS_KEPT}))
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM bank_txn_raw),
  (SELECT count(*) FROM bank_txn_raw) - (SELECT count(*) FROM t),
  (SELECT count(*) FROM t WHERE rule IS NOT NULL), (SELECT count(*) FROM t WHERE rule IS NULL)
UNION ALL
SELECT 'marketing_campaign_deposit', (SELECT count(*) FROM campaign_deposit_src), 0,
  (SELECT count(*) FROM campaign_deposit_src) - (SELECT count(*) FROM ({CAMPAIGN_KEPT})),
  (SELECT count(*) FROM ({CAMPAIGN_KEPT}))
"""

APPEND_ROWS_SQL = f"""
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_amount,
       {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
FROM ({RAW_MAPPED})
"""

DELETE_WITH_CASCADE_SQL = f"""
WITH gone AS (SELECT customer_id FROM ({CUSTOMERS_KEPT}) WHERE birth_date < DATE '1900-01-01')
SELECT 'customers' AS table_name, customer_id AS row_key FROM gone
UNION ALL
SELECT 'transactions', transaction_id FROM ({TXN_CLASSIFIED})
WHERE rule IS NULL AND customer_id IN (SELECT customer_id FROM gone)
"""

CAMPAIGN_INCREMENTAL_LOAD_SQL = f"""
SELECT m.*, {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at
FROM ({campaign_mapped(f'({CAMPAIGN_LATEST_CHANGES})')}) m
WHERE m.loan_data_id NOT IN (SELECT loan_data_id FROM ({CAMPAIGN_KEPT})) AND {campaign_rule_ok('m.')}
"""

CAMPAIGN_CHANGED_ROWS_SQL = f"""
SELECT m.*, l.updated_at AS change_updated_at
FROM ({campaign_mapped(f'({CAMPAIGN_LATEST_CHANGES})')}) m
JOIN ({CAMPAIGN_LATEST_CHANGES}) l ON CAST(l.loan_data_id AS BIGINT) = m.loan_data_id
WHERE m.loan_data_id IN (SELECT loan_data_id FROM ({CAMPAIGN_KEPT}))
"""

CAMPAIGN_UPSERT_MERGE_SQL = f"""
WITH applied AS (
  SELECT m.* FROM ({campaign_mapped(f'({CAMPAIGN_LATEST_CHANGES})')}) m WHERE {campaign_rule_ok('m.')})
SELECT *, {LOAD_TS} AS created_at, {LOAD_TS} AS updated_at FROM (
  SELECT * FROM ({CAMPAIGN_KEPT}) WHERE loan_data_id NOT IN (SELECT loan_data_id FROM applied)
  UNION ALL SELECT * FROM applied)
"""

# ------------------------------------------------------------------- profiles

SOURCE_NULL_PROFILE_SQL = """
SELECT table_name, column_name, null_count, row_count FROM (
  UNPIVOT (SELECT 'bank_txn_raw' AS table_name, count(*) AS row_count,
                  count_if(transaction_id IS NULL) AS transaction_id, count_if(customer_id IS NULL) AS customer_id,
                  count_if(customer_dob IS NULL) AS customer_dob, count_if(cust_gender IS NULL) AS cust_gender,
                  count_if(cust_location IS NULL) AS cust_location,
                  count_if(cust_account_balance IS NULL) AS cust_account_balance,
                  count_if(transaction_date IS NULL) AS transaction_date,
                  count_if(transaction_time IS NULL) AS transaction_time,
                  count_if(transaction_amount_inr IS NULL) AS transaction_amount_inr,
                  count_if(source_file IS NULL) AS source_file FROM bank_txn_raw)
  ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT table_name, column_name, null_count, row_count FROM (
  UNPIVOT (SELECT 'marital_status_src' AS table_name, count(*) AS row_count,
                  count_if(marital_id IS NULL) AS marital_id, count_if(value IS NULL) AS value,
                  count_if(created_at IS NULL) AS created_at, count_if(updated_at IS NULL) AS updated_at
           FROM marital_status_src)
  ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT table_name, column_name, null_count, row_count FROM (
  UNPIVOT (SELECT 'education_status_src' AS table_name, count(*) AS row_count,
                  count_if(education_id IS NULL) AS education_id, count_if(value IS NULL) AS value,
                  count_if(created_at IS NULL) AS created_at, count_if(updated_at IS NULL) AS updated_at
           FROM education_status_src)
  ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT table_name, column_name, null_count, row_count FROM (
  UNPIVOT (SELECT 'campaign_deposit_src' AS table_name, count(*) AS row_count,
                  count_if(loan_data_id IS NULL) AS loan_data_id, count_if(age IS NULL) AS age,
                  count_if(job IS NULL) AS job, count_if(marital_id IS NULL) AS marital_id,
                  count_if(education_id IS NULL) AS education_id, count_if("default" IS NULL) AS "default",
                  count_if(balance IS NULL) AS balance, count_if(housing IS NULL) AS housing,
                  count_if(loan IS NULL) AS loan, count_if(contact IS NULL) AS contact,
                  count_if("day" IS NULL) AS "day", count_if("month" IS NULL) AS "month",
                  count_if(duration IS NULL) AS duration, count_if(campaign IS NULL) AS campaign,
                  count_if(pdays IS NULL) AS pdays, count_if(previous IS NULL) AS previous,
                  count_if(poutcome IS NULL) AS poutcome, count_if(subscribed_deposit IS NULL) AS subscribed_deposit,
                  count_if(created_at IS NULL) AS created_at, count_if(updated_at IS NULL) AS updated_at
           FROM campaign_deposit_src)
  ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count)
"""

CATEGORY_DISTINCT_VALUES_SQL = f"""
SELECT 'gender' AS column_name, {to_gender('cust_gender')} AS value, count(*) AS row_count FROM bank_txn_raw GROUP BY 2
UNION ALL
SELECT 'previous_campaign_outcome', poutcome, count(*) FROM campaign_deposit_src GROUP BY 2
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM bank_txn_raw
ORDER BY transaction_id NULLS FIRST, source_file NULLS FIRST, customer_id NULLS FIRST, customer_dob NULLS FIRST,
  cust_gender NULLS FIRST, cust_location NULLS FIRST, cust_account_balance NULLS FIRST,
  transaction_date NULLS FIRST, transaction_time NULLS FIRST, transaction_amount_inr NULLS FIRST
LIMIT 20
"""

CLEANED_TRANSACTION_RANGES_SQL = f"""
WITH m AS (SELECT transaction_date, transaction_time, transaction_amount, {to_date('customer_dob')} AS birth_date
           FROM ({RAW_MAPPED}))
SELECT 'transaction_date' AS column_name, CAST(min(transaction_date) AS VARCHAR) AS min_value,
       CAST(max(transaction_date) AS VARCHAR) AS max_value FROM m
UNION ALL SELECT 'transaction_time', min(transaction_time), max(transaction_time) FROM m
UNION ALL SELECT 'transaction_amount',
  CASE WHEN isnan(min(transaction_amount)) THEN 'NaN' ELSE CAST(min(transaction_amount) AS VARCHAR) END,
  CASE WHEN isnan(max(transaction_amount)) THEN 'NaN' ELSE CAST(max(transaction_amount) AS VARCHAR) END FROM m
UNION ALL SELECT 'birth_date', CAST(min(birth_date) AS VARCHAR), CAST(max(birth_date) AS VARCHAR) FROM m
"""

SUMMARY_STATISTICS_SQL = f"""
WITH v AS (
  SELECT 'transactions' AS table_name, 'transaction_amount' AS column_name, {to_double('transaction_amount_inr')} AS x FROM bank_txn_raw
  UNION ALL SELECT 'customers', 'account_balance', {to_double('cust_account_balance')} FROM bank_txn_raw
  UNION ALL SELECT 'marketing_campaign_deposit', 'age', CAST(age AS DOUBLE) FROM ({campaign_mapped('campaign_deposit_src')})
  UNION ALL SELECT 'marketing_campaign_deposit', 'balance', CAST(balance AS DOUBLE) FROM ({campaign_mapped('campaign_deposit_src')})
  UNION ALL SELECT 'marketing_campaign_deposit', 'duration', CAST(duration AS DOUBLE) FROM ({campaign_mapped('campaign_deposit_src')})
  UNION ALL SELECT 'marketing_campaign_deposit', 'duration_in_year', CAST(duration_in_year AS DOUBLE) FROM ({campaign_mapped('campaign_deposit_src')})
  UNION ALL SELECT 'marketing_campaign_deposit', 'campaign', CAST(campaign AS DOUBLE) FROM ({campaign_mapped('campaign_deposit_src')})
  UNION ALL SELECT 'marketing_campaign_deposit', 'days_since_last_campaign', CAST(days_since_last_campaign AS DOUBLE) FROM ({campaign_mapped('campaign_deposit_src')})
  UNION ALL SELECT 'marketing_campaign_deposit', 'previous_campaign_contacts', CAST(previous_campaign_contacts AS DOUBLE) FROM ({campaign_mapped('campaign_deposit_src')}))
SELECT table_name, column_name, count(y) AS count, avg(y) AS mean,
       CASE WHEN count(y) >= 2 THEN stddev_samp(y) END AS stddev, min(y) AS min, max(y) AS max
FROM (SELECT table_name, column_name, CASE WHEN isfinite(x) THEN x END AS y FROM v)
GROUP BY 1, 2
"""

QUALITY_SCORECARD_SQL = f"""
SELECT 'check_primary_key' AS check_name, table_name, count(*) AS findings, sum(row_count) AS affected_rows
FROM ({CHECK_PRIMARY_KEY_SQL}) GROUP BY 2
UNION ALL SELECT 'check_unique_values', table_name, count(*), count(*) FROM ({CHECK_UNIQUE_VALUES_SQL}) GROUP BY 2
UNION ALL SELECT 'check_foreign_keys', 'marketing_campaign_deposit', count(*), count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'check_gender_domain', 'bank_txn_raw', count(*), sum(row_count) FROM ({CHECK_GENDER_DOMAIN_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'check_text_lengths', table_name, count(*), count(*) FROM ({CHECK_TEXT_LENGTHS_SQL}) GROUP BY 2
UNION ALL SELECT 'check_time_format', 'bank_txn_raw', count(*), sum(row_count) FROM ({CHECK_TIME_FORMAT_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'check_balance_range', 'bank_txn_raw', count(*), sum(row_count) FROM ({CHECK_BALANCE_RANGE_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'check_customer_age', 'customers', count(*), count(*) FROM ({CHECK_CUSTOMER_AGE_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'check_future_dates', table_name, count(*), count(*) FROM ({CHECK_FUTURE_DATES_SQL}) GROUP BY 2
"""

BY_QUERY = {
    "parse_transaction_dates": PARSE_TRANSACTION_DATES_SQL,
    "parse_birth_dates": PARSE_BIRTH_DATES_SQL,
    "format_transaction_time": FORMAT_TRANSACTION_TIME_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "recode_gender": RECODE_GENDER_SQL,
    "cast_amounts": CAST_AMOUNTS_SQL,
    "parse_currency_int": PARSE_CURRENCY_INT_SQL,
    "parse_money_decimal": PARSE_MONEY_DECIMAL_SQL,
    "duration_in_years": DURATION_IN_YEARS_SQL,
    "format_dates": FORMAT_DATES_SQL,
    "replace_invalid_birth_dates": REPLACE_INVALID_BIRTH_DATES_SQL,
    "combine_date_time": COMBINE_DATE_TIME_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "select_columns": SELECT_COLUMNS_SQL,
    "derive_optional_birth_date": DERIVE_OPTIONAL_BIRTH_DATE_SQL,
    "conform_to_target_schema": CONFORM_TO_TARGET_SCHEMA_SQL,
    "stamp_audit_columns": STAMP_AUDIT_COLUMNS_SQL,
    "check_gender_domain": CHECK_GENDER_DOMAIN_SQL,
    "check_time_format": CHECK_TIME_FORMAT_SQL,
    "check_balance_range": CHECK_BALANCE_RANGE_SQL,
    "check_unique_values": CHECK_UNIQUE_VALUES_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_text_lengths": CHECK_TEXT_LENGTHS_SQL,
    "check_customer_age": CHECK_CUSTOMER_AGE_SQL,
    "check_future_dates": CHECK_FUTURE_DATES_SQL,
    "missing_customer_fields_report": MISSING_CUSTOMER_FIELDS_REPORT_SQL,
    "dedup_transactions": DEDUP_TRANSACTIONS_SQL,
    "transaction_id_conflicts": TRANSACTION_ID_CONFLICTS_SQL,
    "customer_attribute_conflicts": CUSTOMER_ATTRIBUTE_CONFLICTS_SQL,
    "preload_validation_quarantine": PRELOAD_VALIDATION_QUARANTINE_SQL,
    "customers_load": CUSTOMERS_LOAD_SQL,
    "reload_table": RELOAD_TABLE_SQL,
    "transactions_load": TRANSACTIONS_LOAD_SQL,
    "education_status_load": EDUCATION_STATUS_LOAD_SQL,
    "marital_status_load": MARITAL_STATUS_LOAD_SQL,
    "campaign_deposit_load": CAMPAIGN_DEPOSIT_LOAD_SQL,
    "full_warehouse_reload": FULL_WAREHOUSE_RELOAD_SQL,
    "append_rows": APPEND_ROWS_SQL,
    "delete_with_cascade": DELETE_WITH_CASCADE_SQL,
    "campaign_incremental_load": CAMPAIGN_INCREMENTAL_LOAD_SQL,
    "campaign_changed_rows": CAMPAIGN_CHANGED_ROWS_SQL,
    "campaign_upsert_merge": CAMPAIGN_UPSERT_MERGE_SQL,
    "source_null_profile": SOURCE_NULL_PROFILE_SQL,
    "category_distinct_values": CATEGORY_DISTINCT_VALUES_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "cleaned_transaction_ranges": CLEANED_TRANSACTION_RANGES_SQL,
    "summary_statistics": SUMMARY_STATISTICS_SQL,
    "quality_scorecard": QUALITY_SCORECARD_SQL,
}

CHECK_SOURCE_HEADER_SQL = """
WITH expected(name) AS (VALUES ('TransactionID'), ('CustomerID'), ('CustomerDOB'), ('CustGender'),
       ('CustLocation'), ('CustAccountBalance'), ('TransactionDate'), ('TransactionTime'), ('TransactionAmount (INR)')),
fields AS (
  SELECT source_file, f.pos AS pos, f.field AS field
  FROM bank_txn_lines,
       LATERAL (SELECT generate_subscripts(string_split(line, ','), 1) AS pos,
                       unnest(string_split(line, ',')) AS field) f
  WHERE line_number = 1),
names AS (
  SELECT DISTINCT source_file,
    CASE WHEN field LIKE '"%"' AND length(field) >= 2 THEN replace(field[2:-2], '""', '"') ELSE field END AS name
  FROM fields),
files AS (SELECT DISTINCT source_file FROM bank_txn_lines WHERE line_number = 1)
SELECT files.source_file, expected.name AS column_name, 'missing' AS problem
FROM files CROSS JOIN expected
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.source_file = files.source_file AND n.name = expected.name)
UNION ALL
SELECT source_file, name, 'unexpected' FROM names WHERE name NOT IN (SELECT name FROM expected)
"""

BY_QUERY["check_source_header"] = CHECK_SOURCE_HEADER_SQL

DAILY_TRANSACTION_TOTALS_SQL = f"""
SELECT transaction_date, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       sum(CASE WHEN isfinite(transaction_amount) THEN transaction_amount END) AS total_amount
FROM ({TXN_CLASSIFIED}) WHERE rule IS NULL GROUP BY 1
"""

CAMPAIGN_SUBSCRIPTION_RATES_SQL = f"""
SELECT m.value AS marital_status, e.value AS education_status, count(*) AS contacts,
       count_if(c.subscribed_deposit) AS subscribed, count_if(c.subscribed_deposit) / count(*) AS subscription_rate
FROM ({CAMPAIGN_KEPT}) c
LEFT JOIN ({lookup_kept('marital_status_src', 'marital_id')}) m ON c.marital_id = m.marital_id
LEFT JOIN ({lookup_kept('education_status_src', 'education_id')}) e ON c.education_id = e.education_id
GROUP BY 1, 2
"""

BY_QUERY["daily_transaction_totals"] = DAILY_TRANSACTION_TOTALS_SQL
BY_QUERY["campaign_subscription_rates"] = CAMPAIGN_SUBSCRIPTION_RATES_SQL
