"""Reference SQL (DuckDB dialect) restating what several queries return.

The statements read the input tables as views named after them (``provider_services``,
``code_list``, ...). They are written for clarity, not speed, and serve as independent
statements of the expected results in tests.
"""

from __future__ import annotations

import re

from carecost.schema import LOADED_COLUMNS, MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
# White space that Python's str.strip removes, as an RE2 character class.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


_STRINGS = ["Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_St1", "Rndrng_Prvdr_City",
            "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_Zip5", "HCPCS_Cd", "HCPCS_Desc"]

# Typed service rows, complete rows, rows with cleaned ZIPs, and kept (aggregated) rows.
SERVICE_ROWS_CTE = f"""
typed AS (
  SELECT src_line, Rndrng_NPI, Place_Of_Srvc, {", ".join(_nulled(c) for c in _STRINGS)},
         Tot_Benes, Tot_Srvcs, Avg_Sbmtd_Chrg, Avg_Mdcr_Alowd_Amt, Avg_Mdcr_Pymt_Amt,
         Avg_Mdcr_Alowd_Amt - Avg_Mdcr_Pymt_Amt AS Estimated_Average_Payment
  FROM provider_services),
complete AS (
  SELECT * FROM typed
  WHERE Rndrng_NPI IS NOT NULL AND Rndrng_Prvdr_Last_Org_Name IS NOT NULL
    AND Rndrng_Prvdr_St1 IS NOT NULL AND Rndrng_Prvdr_City IS NOT NULL
    AND Rndrng_Prvdr_State_Abrvtn IS NOT NULL AND Rndrng_Prvdr_Zip5 IS NOT NULL
    AND HCPCS_Cd IS NOT NULL AND HCPCS_Desc IS NOT NULL AND Tot_Benes IS NOT NULL
    AND Tot_Srvcs IS NOT NULL AND Avg_Sbmtd_Chrg IS NOT NULL
    AND Avg_Mdcr_Alowd_Amt IS NOT NULL AND Avg_Mdcr_Pymt_Amt IS NOT NULL),
stripped AS (
  SELECT * REPLACE (regexp_replace(Rndrng_Prvdr_Zip5, '^{_WS}+|{_WS}+$', '', 'g') AS Rndrng_Prvdr_Zip5),
         Rndrng_Prvdr_Zip5 AS raw_zip
  FROM complete),
located AS (
  SELECT * REPLACE (
    CASE WHEN length(Rndrng_Prvdr_Zip5) >= 5 THEN Rndrng_Prvdr_Zip5
         WHEN Rndrng_Prvdr_Zip5 LIKE '-%' OR Rndrng_Prvdr_Zip5 LIKE '+%'
           THEN left(Rndrng_Prvdr_Zip5, 1) || lpad(substr(Rndrng_Prvdr_Zip5, 2), 4, '0')
         ELSE lpad(Rndrng_Prvdr_Zip5, 5, '0') END AS Rndrng_Prvdr_Zip5)
  FROM stripped WHERE Rndrng_Prvdr_Zip5 NOT IN ('99999', '000000')),
kept AS (
  SELECT * FROM located WHERE HCPCS_Cd NOT IN (SELECT code FROM code_list WHERE code IS NOT NULL))
"""

PRICE_STATS_CTE = SERVICE_ROWS_CTE + """,
prices AS (
  SELECT Rndrng_Prvdr_St1, HCPCS_Cd,
         avg(Avg_Sbmtd_Chrg) AS Avg_Sbmtd_Chrg, avg(Avg_Mdcr_Alowd_Amt) AS Avg_Mdcr_Alowd_Amt,
         avg(Avg_Mdcr_Pymt_Amt) AS Avg_Mdcr_Pymt_Amt,
         avg(Estimated_Average_Payment) AS Estimated_Average_Payment,
         count(DISTINCT Rndrng_NPI) AS provider_count,
         arg_min(Rndrng_Prvdr_Zip5, src_line) AS Rndrng_Prvdr_Zip5,
         arg_min(Rndrng_Prvdr_City, src_line) AS Rndrng_Prvdr_City,
         arg_min(Rndrng_Prvdr_State_Abrvtn, src_line) AS Rndrng_Prvdr_State_Abrvtn,
         arg_min(Rndrng_Prvdr_Last_Org_Name, src_line) AS Rndrng_Prvdr_Last_Org_Name
  FROM kept GROUP BY Rndrng_Prvdr_St1, HCPCS_Cd)
"""

TYPED_SERVICES_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT src_line, Rndrng_NPI, Rndrng_Prvdr_Last_Org_Name, Rndrng_Prvdr_St1, Rndrng_Prvdr_City,
       Rndrng_Prvdr_State_Abrvtn, Rndrng_Prvdr_Zip5, HCPCS_Cd, HCPCS_Desc, Tot_Benes, Tot_Srvcs,
       Avg_Sbmtd_Chrg, Avg_Mdcr_Alowd_Amt, Avg_Mdcr_Pymt_Amt, Estimated_Average_Payment
FROM typed"""

PATIENT_PAYMENT_SQL = """
SELECT src_line, Avg_Mdcr_Alowd_Amt, Avg_Mdcr_Pymt_Amt,
       Avg_Mdcr_Alowd_Amt - Avg_Mdcr_Pymt_Amt AS Estimated_Average_Payment
FROM provider_services"""

COMPLETE_ROWS_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT src_line, Rndrng_NPI, Rndrng_Prvdr_Zip5, HCPCS_Cd, Avg_Sbmtd_Chrg, Avg_Mdcr_Alowd_Amt,
       Avg_Mdcr_Pymt_Amt, Estimated_Average_Payment
FROM complete"""

CLEAN_ZIPS_SQL = "WITH " + SERVICE_ROWS_CTE + "SELECT src_line, raw_zip, Rndrng_Prvdr_Zip5 FROM located"

UNLISTED_ROWS_SQL = "WITH " + SERVICE_ROWS_CTE + "SELECT src_line, HCPCS_Cd FROM kept"

LISTED_ROWS_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT src_line, HCPCS_Cd FROM located WHERE HCPCS_Cd IN (SELECT code FROM code_list)"""

_ALL_SERVICE_COLUMNS = (
    "Rndrng_NPI, Rndrng_Prvdr_Last_Org_Name, Rndrng_Prvdr_First_Name, Rndrng_Prvdr_Crdntls, "
    "Rndrng_Prvdr_Ent_Cd, Rndrng_Prvdr_St1, Rndrng_Prvdr_St2, Rndrng_Prvdr_City, "
    "Rndrng_Prvdr_State_Abrvtn, Rndrng_Prvdr_Zip5, Rndrng_Prvdr_Type, Place_Of_Srvc, HCPCS_Cd, "
    "HCPCS_Desc, HCPCS_Drug_Ind, Tot_Benes, Tot_Srvcs, Tot_Bene_Day_Srvcs, Avg_Sbmtd_Chrg, "
    "Avg_Mdcr_Alowd_Amt, Avg_Mdcr_Pymt_Amt, Avg_Mdcr_Stdzd_Amt, src_line")

DUPLICATE_ROWS_SQL = f"""
SELECT src_line, Rndrng_NPI, HCPCS_Cd, count(*) AS copies
FROM provider_services GROUP BY {_ALL_SERVICE_COLUMNS} HAVING count(*) >= 2"""


def _missing(col: str) -> str:
    return f"p.{col} IS NULL OR p.{col} IN ({_TOKENS})"


_ANY_MISSING = " OR ".join(
    [_missing(c) for c in _STRINGS]
    + [f"p.{c} IS NULL" for c in ("Rndrng_NPI", "Tot_Benes", "Tot_Srvcs", "Avg_Sbmtd_Chrg",
                                    "Avg_Mdcr_Alowd_Amt", "Avg_Mdcr_Pymt_Amt")])

REJECTED_ROWS_SQL = f"""
WITH flagged AS (
  SELECT p.src_line, p.Rndrng_NPI, p.Rndrng_Prvdr_Zip5 AS raw_zip, p.HCPCS_Cd,
         CASE WHEN {_ANY_MISSING} THEN 'missing'
              WHEN regexp_replace(p.Rndrng_Prvdr_Zip5, '^{_WS}+|{_WS}+$', '', 'g')
                   IN ('99999', '000000') THEN 'placeholder_zip'
              WHEN p.HCPCS_Cd IN (SELECT code FROM code_list) THEN 'listed_code' END AS reason
  FROM provider_services p)
SELECT src_line, reason, Rndrng_NPI, raw_zip, HCPCS_Cd FROM flagged WHERE reason IS NOT NULL"""

PROVIDER_VARIANTS_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT Rndrng_NPI, count(DISTINCT Rndrng_Prvdr_Last_Org_Name) AS n_names,
       count(DISTINCT Rndrng_Prvdr_St1) AS n_streets, count(DISTINCT Rndrng_Prvdr_Zip5) AS n_zips
FROM located GROUP BY Rndrng_NPI
HAVING count(DISTINCT Rndrng_Prvdr_Last_Org_Name) > 1 OR count(DISTINCT Rndrng_Prvdr_St1) > 1
    OR count(DISTINCT Rndrng_Prvdr_Zip5) > 1"""

STREET_CODE_PRICES_SQL = "WITH " + PRICE_STATS_CTE + "SELECT * FROM prices"

WELL_SERVED_PRICES_SQL = "WITH " + PRICE_STATS_CTE + "SELECT * FROM prices WHERE provider_count >= 3"

PREVIEW_PRICES_SQL = "WITH " + PRICE_STATS_CTE + """
SELECT * FROM prices ORDER BY Rndrng_Prvdr_St1 COLLATE "binary", HCPCS_Cd COLLATE "binary" LIMIT 5"""

ZIP_CODE_PRICES_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT Rndrng_Prvdr_Zip5, HCPCS_Cd,
       avg(Avg_Sbmtd_Chrg) AS Avg_Sbmtd_Chrg, avg(Avg_Mdcr_Alowd_Amt) AS Avg_Mdcr_Alowd_Amt,
       avg(Avg_Mdcr_Pymt_Amt) AS Avg_Mdcr_Pymt_Amt,
       avg(Estimated_Average_Payment) AS Estimated_Average_Payment,
       count(DISTINCT Rndrng_NPI) AS provider_count,
       arg_min(Rndrng_Prvdr_St1, src_line) AS Rndrng_Prvdr_St1,
       arg_min(Rndrng_Prvdr_City, src_line) AS Rndrng_Prvdr_City,
       arg_min(Rndrng_Prvdr_State_Abrvtn, src_line) AS Rndrng_Prvdr_State_Abrvtn,
       arg_min(Rndrng_Prvdr_Last_Org_Name, src_line) AS Rndrng_Prvdr_Last_Org_Name
FROM kept GROUP BY Rndrng_Prvdr_Zip5, HCPCS_Cd"""

STATE_CODE_PRICES_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT Rndrng_Prvdr_State_Abrvtn, HCPCS_Cd,
       avg(Avg_Sbmtd_Chrg) AS Avg_Sbmtd_Chrg, avg(Avg_Mdcr_Alowd_Amt) AS Avg_Mdcr_Alowd_Amt,
       avg(Avg_Mdcr_Pymt_Amt) AS Avg_Mdcr_Pymt_Amt,
       avg(Estimated_Average_Payment) AS Estimated_Average_Payment,
       count(DISTINCT Rndrng_NPI) AS provider_count, count(*) AS service_rows
FROM kept GROUP BY Rndrng_Prvdr_State_Abrvtn, HCPCS_Cd"""

CODE_SUMMARY_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT HCPCS_Cd, avg(Avg_Sbmtd_Chrg) AS Avg_Sbmtd_Chrg, avg(Avg_Mdcr_Alowd_Amt) AS Avg_Mdcr_Alowd_Amt,
       avg(Avg_Mdcr_Pymt_Amt) AS Avg_Mdcr_Pymt_Amt,
       avg(Estimated_Average_Payment) AS Estimated_Average_Payment, count(*) AS service_rows,
       count(DISTINCT Rndrng_NPI) AS n_providers, count(DISTINCT Rndrng_Prvdr_St1) AS n_streets
FROM kept GROUP BY HCPCS_Cd"""

PRICE_SPREAD_SQL = "WITH " + PRICE_STATS_CTE + """
SELECT HCPCS_Cd, count(*) AS n_locations, min(Estimated_Average_Payment) AS min_patient,
       max(Estimated_Average_Payment) AS max_patient, avg(Estimated_Average_Payment) AS avg_patient,
       CASE WHEN min(Avg_Mdcr_Alowd_Amt) > 0
            THEN max(Avg_Mdcr_Alowd_Amt) / min(Avg_Mdcr_Alowd_Amt) END AS allowed_ratio
FROM prices GROUP BY HCPCS_Cd"""

CHEAPEST_LOCATIONS_SQL = "WITH " + PRICE_STATS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY HCPCS_Cd ORDER BY Estimated_Average_Payment,
                                  Rndrng_Prvdr_St1 COLLATE "binary") AS rank
  FROM prices)
SELECT HCPCS_Cd, CAST(rank AS INTEGER) AS rank, Rndrng_Prvdr_St1, Rndrng_Prvdr_Zip5,
       Rndrng_Prvdr_City, Rndrng_Prvdr_State_Abrvtn, Estimated_Average_Payment,
       Avg_Mdcr_Alowd_Amt, provider_count
FROM ranked WHERE rank <= 5"""

MEDIAN_PATIENT_COST_SQL = "WITH " + SERVICE_ROWS_CTE + """
SELECT HCPCS_Cd, count(*) AS service_rows,
       quantile_cont(Estimated_Average_Payment, 0.5) AS median_patient,
       quantile_cont(Avg_Mdcr_Alowd_Amt, 0.5) AS median_allowed
FROM kept GROUP BY HCPCS_Cd"""

CHARGE_OUTLIERS_SQL = "WITH " + SERVICE_ROWS_CTE + """,
med AS (SELECT HCPCS_Cd, quantile_cont(Avg_Sbmtd_Chrg, 0.5) AS code_median FROM kept GROUP BY HCPCS_Cd)
SELECT k.src_line, k.Rndrng_NPI, k.HCPCS_Cd, k.Avg_Sbmtd_Chrg, m.code_median,
       k.Avg_Sbmtd_Chrg / m.code_median AS ratio
FROM kept k JOIN med m USING (HCPCS_Cd)
WHERE m.code_median > 0 AND k.Avg_Sbmtd_Chrg >= 10 * m.code_median"""

LOAD_PROFILE_SQL = "WITH " + PRICE_STATS_CTE + """
SELECT (SELECT count(*) FROM provider_services) AS raw_rows, CAST(14 AS INTEGER) AS raw_columns,
       (SELECT count(*) FROM kept) AS kept_rows, (SELECT count(*) FROM prices) AS groups,
       (SELECT count(*) FROM prices WHERE provider_count >= 3) AS well_served_groups"""

_DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM price_requests)"

LOOKUP_MANY_SQL = "WITH " + PRICE_STATS_CTE + f"""
SELECT r.request_id, p.Rndrng_Prvdr_St1, p.Avg_Sbmtd_Chrg, p.Avg_Mdcr_Alowd_Amt,
       p.Avg_Mdcr_Pymt_Amt, p.Estimated_Average_Payment
FROM {_DISTINCT_REQUESTS} r
JOIN prices p ON p.Rndrng_Prvdr_Zip5 = r.zip AND p.HCPCS_Cd = r.code"""

UNANSWERED_REQUESTS_SQL = "WITH " + PRICE_STATS_CTE + f"""
SELECT r.request_id, r.zip, r.code,
       CASE WHEN r.zip IS NULL OR r.code IS NULL THEN 'null input'
            WHEN r.zip NOT IN (SELECT Rndrng_Prvdr_Zip5 FROM prices) THEN 'unknown zip'
            ELSE 'code not priced at zip' END AS reason
FROM {_DISTINCT_REQUESTS} r
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.Rndrng_Prvdr_Zip5 = r.zip AND p.HCPCS_Cd = r.code)"""

POPULAR_CODES_SQL = f"""
WITH counted AS (
  SELECT zip, code, count(*) AS n_requests FROM {_DISTINCT_REQUESTS} r
  WHERE zip IS NOT NULL AND code IS NOT NULL GROUP BY zip, code),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zip ORDER BY n_requests DESC, code COLLATE "binary") AS rank
  FROM counted)
SELECT zip, code, n_requests, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3"""

LATE_REQUESTS_SQL = f"""
SELECT request_id, requested_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM {_DISTINCT_REQUESTS} r
WHERE epoch_us(received_at) > (epoch_us(requested_at) // 3600000000 + 3) * 3600000000"""

CODES_IN_USE_SQL = "WITH " + PRICE_STATS_CTE + """
SELECT DISTINCT HCPCS_Cd AS code FROM prices WHERE HCPCS_Cd IS NOT NULL"""

MISSING_CODES_SQL = "WITH " + PRICE_STATS_CTE + """
SELECT DISTINCT HCPCS_Cd AS code FROM prices
WHERE HCPCS_Cd IS NOT NULL AND HCPCS_Cd NOT IN (SELECT HCPC FROM code_catalog WHERE HCPC IS NOT NULL)"""

UNUSED_CODES_SQL = "WITH " + PRICE_STATS_CTE + """
SELECT DISTINCT HCPC AS code FROM code_catalog
WHERE HCPC IS NOT NULL AND HCPC NOT IN (SELECT HCPCS_Cd FROM prices)"""

CODE_COVERAGE_SQL = "WITH " + PRICE_STATS_CTE + """,
used AS (SELECT DISTINCT HCPCS_Cd AS code FROM prices),
missing AS (SELECT code FROM used WHERE code NOT IN (SELECT HCPC FROM code_catalog WHERE HCPC IS NOT NULL))
SELECT (SELECT count(*) FROM used) AS codes_used, (SELECT count(*) FROM missing) AS missing,
       (SELECT count(*) FROM used) - (SELECT count(*) FROM missing) AS described"""

CODE_LIST_MAP_SQL = """
SELECT code, arg_max(description, line_no) AS description FROM code_list GROUP BY code"""

LOAD_CATALOG_SQL = "SELECT HCPC, long_description, short_description FROM code_catalog"

SPLIT_CODE_LINES_SQL = """
SELECT line_no, split_part(value, chr(9), 1) AS code, split_part(value, chr(9), 2) AS description
FROM code_lines WHERE strpos(value, chr(9)) > 0"""

DESCRIPTION_LINES_SQL = """
SELECT line_no, split_part(value, chr(9), 2) AS description
FROM code_lines WHERE strpos(value, chr(9)) > 0"""

CODE_LINE_REPEATS_SQL = f"""
WITH s AS ({SPLIT_CODE_LINES_SQL})
SELECT code, count(*) AS n_lines, max(line_no) AS winning_line,
       count(DISTINCT description) > 1 AS differs
FROM s GROUP BY code HAVING count(*) >= 2"""

_EXPANDED_LINES = f"""
s AS ({SPLIT_CODE_LINES_SQL}),
words AS (
  SELECT line_no, code, unnest(string_split(description, ' ')) AS word,
         generate_subscripts(string_split(description, ' '), 1) AS pos
  FROM s),
swapped AS (
  SELECT w.line_no, w.code, w.pos, coalesce(a.expansion, w.word) AS word
  FROM words w LEFT JOIN abbreviations a ON a.abbr = w.word),
expanded AS (
  SELECT line_no, any_value(code) AS code, ' ' || string_agg(word, ' ' ORDER BY pos) AS expanded
  FROM swapped GROUP BY line_no)"""

EXPANDED_LINES_SQL = "WITH " + _EXPANDED_LINES + "\nSELECT line_no, code, expanded FROM expanded"

CODE_MAPPING_SQL = "WITH " + _EXPANDED_LINES + """
SELECT code, arg_max(expanded, line_no) AS description FROM expanded GROUP BY code"""

UNKNOWN_WORDS_SQL = f"""
WITH s AS ({SPLIT_CODE_LINES_SQL}),
pieces AS (SELECT line_no, unnest(string_split(description, ' ')) AS word FROM s),
words AS (SELECT line_no, lower(word) AS word FROM pieces WHERE word <> '')
SELECT word, count(DISTINCT line_no) AS n_lines, count(*) AS n_words
FROM words WHERE word NOT IN (SELECT abbr FROM abbreviations)
GROUP BY word"""

PROVIDER_DIRECTORY_CTE = SERVICE_ROWS_CTE + """,
directory AS (
  SELECT Rndrng_NPI, arg_min(Rndrng_Prvdr_Last_Org_Name, src_line) AS name,
         arg_min(Rndrng_Prvdr_St1, src_line) AS street, arg_min(Rndrng_Prvdr_City, src_line) AS city,
         arg_min(Rndrng_Prvdr_State_Abrvtn, src_line) AS state,
         arg_min(Rndrng_Prvdr_Zip5, src_line) AS zip
  FROM located GROUP BY Rndrng_NPI),
addressed AS (
  SELECT Rndrng_NPI, zip,
         concat_ws(', ', nullif(street, ''), nullif(city, ''), nullif(state, ''), nullif(zip, '')) AS address
  FROM directory),
placed AS (
  SELECT a.Rndrng_NPI, a.address,
         CASE WHEN p.address IS NOT NULL THEN p.latitude ELSE z.latitude END AS latitude,
         CASE WHEN p.address IS NOT NULL THEN p.longitude ELSE z.longitude END AS longitude,
         CASE WHEN p.address IS NOT NULL THEN 'address' WHEN z.zip IS NOT NULL THEN 'zip' END AS matched_by,
         CASE WHEN p.address IS NULL AND z.zip IS NULL THEN 'Unable to geocode' END AS error
  FROM addressed a
  LEFT JOIN (SELECT DISTINCT address, latitude, longitude FROM address_points) p ON p.address = a.address
  LEFT JOIN zip_centroids z ON z.zip = a.zip)
"""

PROVIDER_DIRECTORY_SQL = "WITH " + PROVIDER_DIRECTORY_CTE + "SELECT * FROM directory"

PROVIDER_ADDRESSES_SQL = "WITH " + PROVIDER_DIRECTORY_CTE + "SELECT Rndrng_NPI, address FROM addressed"

GEOCODED_PROVIDERS_SQL = "WITH " + PROVIDER_DIRECTORY_CTE + "SELECT * FROM placed"

GEOCODE_SUMMARY_SQL = "WITH " + PROVIDER_DIRECTORY_CTE + """
SELECT count(*) AS providers, count(*) FILTER (WHERE matched_by = 'address') AS by_address,
       count(*) FILTER (WHERE matched_by = 'zip') AS by_zip,
       count(*) FILTER (WHERE error = 'Unable to geocode') AS failed
FROM placed"""

STATE_PRICE_INDEX_SQL = "WITH " + SERVICE_ROWS_CTE + """,
s AS (SELECT Rndrng_Prvdr_State_Abrvtn AS st, HCPCS_Cd, avg(Avg_Mdcr_Alowd_Amt) AS a,
             avg(Estimated_Average_Payment) AS p, count(*) AS n FROM kept GROUP BY ALL),
nat AS (SELECT HCPCS_Cd, avg(Avg_Mdcr_Alowd_Amt) AS na, avg(Estimated_Average_Payment) AS np
        FROM kept GROUP BY ALL)
SELECT st AS Rndrng_Prvdr_State_Abrvtn, count(*) AS n_codes, sum(n) AS service_rows,
       sum(n * a / na) FILTER (WHERE na > 0) / sum(n) FILTER (WHERE na > 0) AS allowed_index,
       sum(n * p / np) FILTER (WHERE np > 0) / sum(n) FILTER (WHERE np > 0) AS patient_index
FROM s JOIN nat USING (HCPCS_Cd) GROUP BY st"""

PROVIDER_PRICE_RANK_SQL = "WITH " + SERVICE_ROWS_CTE + """,
per AS (SELECT Rndrng_Prvdr_State_Abrvtn, HCPCS_Cd, Rndrng_NPI,
               CAST(sum(CAST(Estimated_Average_Payment AS DECIMAL(20, 9))) AS DOUBLE) / count(*) AS patient_cost,
               count(*) AS service_rows
        FROM kept GROUP BY ALL)
SELECT *, CAST(rank() OVER w AS INTEGER) AS rank, percent_rank() OVER w AS percent_rank,
       count(*) OVER (PARTITION BY Rndrng_Prvdr_State_Abrvtn, HCPCS_Cd) AS group_size
FROM per WINDOW w AS (PARTITION BY Rndrng_Prvdr_State_Abrvtn, HCPCS_Cd ORDER BY patient_cost)"""



def _last_year(ctes: str) -> str:
    """The same named row sets over last year's extract, each with the prefix ``old_``."""
    for name in ("typed", "complete", "stripped", "located", "kept", "prices", "directory", "addressed", "placed"):
        ctes = re.sub(rf"(^|FROM ){name}\b", rf"\1old_{name}", ctes, flags=re.MULTILINE)
    return ctes.replace("FROM provider_services", "FROM provider_services_prior")


PRICE_VERSIONS_SQL = "WITH " + PRICE_STATS_CTE + "," + _last_year(PRICE_STATS_CTE) + """,
versions AS (SELECT 1::INTEGER AS version, * FROM old_prices UNION ALL BY NAME SELECT 2::INTEGER AS version, * FROM prices)
SELECT v.version, count(HCPCS_Cd) AS n_prices, count(DISTINCT HCPCS_Cd) AS n_codes,
       coalesce(sum(provider_count), 0)::BIGINT AS n_offers, avg(Estimated_Average_Payment) AS mean_patient,
       v.version = 2 AS is_current
FROM (VALUES (1), (2)) v (version) LEFT JOIN versions USING (version) GROUP BY v.version"""

PRICE_DRIFT_SQL = "WITH " + PRICE_STATS_CTE + "," + _last_year(PRICE_STATS_CTE) + """
SELECT Rndrng_Prvdr_St1, HCPCS_Cd,
       CASE WHEN o.provider_count IS NULL THEN 'new' WHEN n.provider_count IS NULL THEN 'gone' ELSE 'both' END AS status,
       o.Avg_Sbmtd_Chrg AS prior_charge, n.Avg_Sbmtd_Chrg AS current_charge,
       o.Avg_Mdcr_Alowd_Amt AS prior_allowed, n.Avg_Mdcr_Alowd_Amt AS current_allowed,
       o.Avg_Mdcr_Pymt_Amt AS prior_payment, n.Avg_Mdcr_Pymt_Amt AS current_payment,
       o.Estimated_Average_Payment AS prior_patient, n.Estimated_Average_Payment AS current_patient,
       o.provider_count AS prior_providers, n.provider_count AS current_providers,
       CASE WHEN o.Avg_Sbmtd_Chrg > 0 THEN n.Avg_Sbmtd_Chrg / o.Avg_Sbmtd_Chrg END AS charge_ratio,
       CASE WHEN o.Avg_Mdcr_Alowd_Amt > 0 THEN n.Avg_Mdcr_Alowd_Amt / o.Avg_Mdcr_Alowd_Amt END AS allowed_ratio,
       CASE WHEN o.Avg_Mdcr_Pymt_Amt > 0 THEN n.Avg_Mdcr_Pymt_Amt / o.Avg_Mdcr_Pymt_Amt END AS payment_ratio,
       n.Estimated_Average_Payment - o.Estimated_Average_Payment AS patient_change
FROM old_prices o FULL JOIN prices n USING (Rndrng_Prvdr_St1, HCPCS_Cd)"""

LIKE_FOR_LIKE_SQL = "WITH " + SERVICE_ROWS_CTE + "," + _last_year(SERVICE_ROWS_CTE) + """,
n AS (SELECT Rndrng_NPI, HCPCS_Cd, Place_Of_Srvc, avg(Avg_Mdcr_Alowd_Amt) AS a, avg(Estimated_Average_Payment) AS p,
             arg_min(Rndrng_Prvdr_State_Abrvtn, src_line) AS state
      FROM (SELECT DISTINCT * FROM kept) GROUP BY ALL),
o AS (SELECT Rndrng_NPI, HCPCS_Cd, Place_Of_Srvc, avg(Avg_Mdcr_Alowd_Amt) AS a, avg(Estimated_Average_Payment) AS p,
             sum(Tot_Srvcs) AS w
      FROM (SELECT DISTINCT * FROM old_kept) GROUP BY ALL)
SELECT state, CASE WHEN sum(w * o.a) > 0 THEN sum(w * n.a) / sum(w * o.a) END AS allowed_index,
       CASE WHEN sum(w * o.p) > 0 THEN sum(w * n.p) / sum(w * o.p) END AS patient_index,
       count(*) AS n_services, count(DISTINCT Rndrng_NPI) AS n_providers
FROM n JOIN o USING (Rndrng_NPI, HCPCS_Cd, Place_Of_Srvc) GROUP BY ROLLUP (state)"""

_DIFFERS = " OR ".join(f"lower(trim(o.{c})) <> lower(trim(n.{c}))" for c in ("street", "city", "state"))
PROVIDER_CHANGES_SQL = "WITH " + PROVIDER_DIRECTORY_CTE + "," + _last_year(PROVIDER_DIRECTORY_CTE) + f"""
SELECT Rndrng_NPI,
       CASE WHEN o.name IS NULL THEN 'new' WHEN n.name IS NULL THEN 'gone'
            WHEN {_DIFFERS} OR left(o.zip, 5) <> left(n.zip, 5) THEN 'moved'
            WHEN lower(trim(o.name)) <> lower(trim(n.name)) THEN 'renamed' ELSE 'same' END AS change,
       o.name AS prior_name, o.street AS prior_street, o.city AS prior_city, o.state AS prior_state, o.zip AS prior_zip,
       n.name AS current_name, n.street AS current_street, n.city AS current_city, n.state AS current_state,
       n.zip AS current_zip
FROM old_directory o FULL JOIN directory n USING (Rndrng_NPI)"""

CHECK_EXTRACT_SQL = "WITH " + SERVICE_ROWS_CTE + "," + _last_year(SERVICE_ROWS_CTE) + " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name,
       (SELECT count(*) FROM typed WHERE {c} IS NULL) AS new_missing,
       (SELECT count(*) FROM old_typed WHERE {c} IS NULL) AS prior_missing,
       (SELECT count(DISTINCT {c}) FROM typed) AS new_distinct,
       (SELECT count(DISTINCT {c}) FROM old_typed) AS prior_distinct,
       (SELECT count(*) FROM typed WHERE {c} NOT IN (SELECT {c} FROM old_typed WHERE {c} IS NOT NULL)) AS unseen_rows"""
    for c in LOADED_COLUMNS)

PATIENT_SPENDING_SQL = "WITH " + SERVICE_ROWS_CTE + """,
t AS (SELECT HCPCS_Cd, sum(Tot_Srvcs) AS total_services, sum(Tot_Srvcs * Estimated_Average_Payment) AS total_patient
      FROM (SELECT DISTINCT * FROM located) GROUP BY ALL),
s AS (SELECT *, CASE WHEN sum(total_patient) OVER () > 0 THEN total_patient / sum(total_patient) OVER () END AS share
      FROM t)
SELECT HCPCS_Cd, row_number() OVER w AS rank, total_services, total_patient, share, sum(share) OVER w AS running_share
FROM s WINDOW w AS (ORDER BY total_patient DESC, HCPCS_Cd)"""

RELATED_PROCEDURES_SQL = "WITH " + SERVICE_ROWS_CTE + """,
f AS (SELECT DISTINCT Rndrng_NPI AS npi, HCPCS_Cd AS code FROM kept),
c AS (SELECT code, count(*) AS n FROM f GROUP BY ALL),
p AS (SELECT a.code AS a, b.code AS b, count(*) AS n_shared FROM f a JOIN f b ON a.npi = b.npi AND a.code <> b.code
      GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT a, b, n_shared, n_shared / (ca.n + cb.n - n_shared) AS similarity
      FROM p JOIN c ca ON ca.code = a JOIN c cb ON cb.code = b)
SELECT a AS HCPCS_Cd, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
       b AS related_code, n_shared, similarity
FROM s QUALIFY rank <= 10"""

_DISTANCE = """2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""
BEST_OFFERS_SQL = "WITH " + PRICE_STATS_CTE + f""",
near AS (SELECT a.zip, b.zip AS near_zip, {_DISTANCE} AS distance_km FROM zip_centroids a, zip_centroids b),
offers AS (
  SELECT r.request_id, p.*, distance_km
  FROM {_DISTINCT_REQUESTS} r JOIN near n ON n.zip = r.zip AND distance_km <= 50
  JOIN prices p ON p.Rndrng_Prvdr_Zip5 = n.near_zip AND p.HCPCS_Cd = r.code)
SELECT request_id, Rndrng_Prvdr_St1, Rndrng_Prvdr_Zip5, Estimated_Average_Payment AS best_patient, distance_km,
       avg(Estimated_Average_Payment) OVER (PARTITION BY request_id) AS area_patient,
       count(*) OVER (PARTITION BY request_id) AS n_offers
FROM offers
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY Estimated_Average_Payment, Rndrng_Prvdr_St1) = 1"""

PRICE_MAP_SQL = "WITH " + PROVIDER_DIRECTORY_CTE + """
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(latitude / (8 / pow(2, zoom))) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / (8 / pow(2, zoom))) AS BIGINT) AS cell_lon, HCPCS_Cd,
       avg(Estimated_Average_Payment) AS avg_patient, avg(Avg_Mdcr_Alowd_Amt) AS avg_allowed,
       count(DISTINCT Rndrng_NPI) AS n_providers, count(*) AS service_rows
FROM kept JOIN placed USING (Rndrng_NPI), range(5) z(zoom) WHERE latitude IS NOT NULL GROUP BY ALL"""

SUGGESTED_ADDRESSES_SQL = "WITH " + PROVIDER_DIRECTORY_CTE + r""",
known AS (SELECT DISTINCT address AS suggested, latitude, longitude,
                 lower(regexp_extract(address, '^(.*),([^,]*)$', 1, 's')) AS front,
                 left(trim(regexp_extract(address, '^(.*),([^,]*)$', 2, 's')), 5) AS zip
          FROM address_points WHERE address LIKE '%,%'),
own AS (SELECT Rndrng_NPI, address, lower(regexp_extract(address, '^(.*),([^,]*)$', 1, 's')) AS front,
               left(trim(regexp_extract(address, '^(.*),([^,]*)$', 2, 's')), 5) AS zip
        FROM placed WHERE matched_by IS DISTINCT FROM 'address' AND address LIKE '%,%')
SELECT Rndrng_NPI, o.address, suggested, CAST(levenshtein(o.front, k.front) AS INTEGER) AS edits, latitude, longitude
FROM own o JOIN known k ON o.zip = k.zip AND split_part(o.front, ' ', 1) = split_part(k.front, ' ', 1)
WHERE levenshtein(o.front, k.front) <= 4
QUALIFY row_number() OVER (PARTITION BY Rndrng_NPI ORDER BY edits, suggested) = 1"""
