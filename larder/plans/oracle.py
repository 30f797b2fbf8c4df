"""DuckDB statements that state what the warehouse queries return.

They are independent restatements of the rules, used by the tests to check
the Spark plans on real tables.  Each runs over views named after the input
tables (``products_raw``, ``product_history``, ``member_history``, ...).
DuckDB differs from Spark in a few places, handled here: ``trim`` is given
the space character explicitly, regular expressions spell out whitespace as
U+0009-U+000D and U+0020 and replace globally, and NULL ordering is explicit.
"""

from __future__ import annotations

# Lower-case Vietnamese letters and the ASCII letters they fold to, aligned.
FOLD_FROM = "áàảãạăắằẳẵặâấầẩẫậéèẻẽẹêếềểễệíìỉĩịóòỏõọôốồổỗộơớờởỡợúùủũụưứừửữựýỳỷỹỵđ"
FOLD_TO = "aaaaaaaaaaaaaaaaaeeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyyd"

RUN_TS_SQL = "TIMESTAMPTZ '2025-07-21 00:00:00+00'"
WS = r"\t\n\x0b\f\r "


def fold(x: str) -> str:
    return f"translate({x}, '{FOLD_FROM}', '{FOLD_TO}')"


def _clean_columns() -> str:
    return f"""
    coalesce(trim(id, ' '), '') AS id,
    coalesce(trim(lower(code), ' '), '') AS code,
    coalesce(trim(regexp_replace(regexp_replace({fold('product_name')}, '[^a-zA-Z0-9{WS}\\-]', '', 'g'), '[{WS}]+', ' ', 'g'), ' '), '') AS product_name,
    coalesce(trim(regexp_replace({fold('lower(brands)')}, '[^a-z0-9,{WS}\\-]', '', 'g'), ' '), '') AS brands,
    coalesce(trim(regexp_replace(upper(countries), '[^A-Z0-9,{WS}\\-]', '', 'g'), ' '), '') AS countries,
    coalesce(trim(regexp_replace({fold('lower(categories)')}, '[^a-z0-9,{WS}\\-]', '', 'g'), ' '), '') AS categories,
    coalesce(trim(regexp_replace({fold('lower(ingredients_text)')}, '[{WS}]+', ' ', 'g'), ' '), '') AS ingredients_text,
    CASE WHEN trim(upper(nutriscore_grade), ' ') IN ('A','B','C','D','E') THEN trim(upper(nutriscore_grade), ' ') END AS nutriscore_grade,
    CASE WHEN energy_100g > 0 THEN energy_100g END AS energy_100g,
    CASE WHEN sugars_100g >= 0 THEN sugars_100g END AS sugars_100g"""


CLEAN_RAW_PRODUCTS = f"""
SELECT {_clean_columns()}, _batch_id, _source_file, _ingest_seq
FROM products_raw
"""

SILVER_PRODUCTS = f"""
SELECT id, code, product_name, brands, countries, categories, ingredients_text,
       nutriscore_grade, energy_100g, sugars_100g, {RUN_TS_SQL} AS loaded_at
FROM (
  SELECT {_clean_columns()}, _batch_id, _source_file, _ingest_seq
  FROM products_raw
  WHERE product_name IS NOT NULL AND trim(product_name, ' ') <> ''
) c
WHERE product_name <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _batch_id DESC, _source_file DESC, _ingest_seq DESC) = 1
"""


def _staged(list_col: str, out_col: str) -> str:
    return f"""
SELECT product_id, product_code, {out_col}, loaded_at FROM (
  SELECT id AS product_id, code AS product_code, trim(e, ' ') AS {out_col}, loaded_at
  FROM silver, unnest(string_split({list_col}, ',')) AS t(e)
  WHERE trim({list_col}, ' ') <> ''
) s WHERE {out_col} <> ''
"""


STAGED = {
    "brand": _staged("brands", "brand_name"),
    "category": _staged("categories", "category_name"),
    "country": _staged("countries", "country_code"),
}

WAREHOUSE_CTES = f"""
WITH silver AS ({SILVER_PRODUCTS}),
stg_brands AS ({STAGED['brand']}),
stg_categories AS ({STAGED['category']}),
stg_countries AS ({STAGED['country']}),
bridge_brand AS (SELECT DISTINCT product_id, brand_name FROM stg_brands),
bridge_category AS (SELECT DISTINCT product_id, category_name FROM stg_categories),
bridge_country AS (SELECT DISTINCT product_id, country_code FROM stg_countries),
members AS (
  SELECT DISTINCT 'brand' AS kind, brand_name AS member FROM stg_brands
  UNION SELECT DISTINCT 'category', category_name FROM stg_categories
  UNION SELECT DISTINCT 'country', country_code FROM stg_countries),
snap_members AS (
  SELECT kind, member, loaded_at, valid_from, valid_to FROM member_history
  UNION ALL
  SELECT kind, member, {RUN_TS_SQL}, {RUN_TS_SQL}, NULL::TIMESTAMPTZ FROM members m
  WHERE NOT EXISTS (SELECT 1 FROM member_history h WHERE h.kind = m.kind AND h.member = m.member)),
open_rows AS (SELECT * FROM product_history WHERE valid_to IS NULL),
snap_products AS (
  SELECT * FROM product_history WHERE valid_to IS NOT NULL
  UNION ALL
  SELECT h.id, h.code, h.product_name, h.brands, h.countries, h.categories, h.ingredients_text,
         h.nutriscore_grade, h.energy_100g, h.sugars_100g, h.loaded_at, h.valid_from,
         CASE WHEN s.id IS NOT NULL AND NOT (h.code IS NOT DISTINCT FROM s.code
              AND h.product_name IS NOT DISTINCT FROM s.product_name
              AND h.ingredients_text IS NOT DISTINCT FROM s.ingredients_text
              AND h.nutriscore_grade IS NOT DISTINCT FROM s.nutriscore_grade)
              THEN {RUN_TS_SQL} ELSE h.valid_to END
  FROM open_rows h LEFT JOIN silver s ON h.id = s.id
  UNION ALL
  SELECT s.id, s.code, s.product_name, s.brands, s.countries, s.categories, s.ingredients_text,
         s.nutriscore_grade, s.energy_100g, s.sugars_100g, s.loaded_at, {RUN_TS_SQL}, NULL::TIMESTAMPTZ
  FROM silver s WHERE NOT EXISTS (
    SELECT 1 FROM open_rows h WHERE h.id = s.id
      AND h.code IS NOT DISTINCT FROM s.code AND h.product_name IS NOT DISTINCT FROM s.product_name
      AND h.ingredients_text IS NOT DISTINCT FROM s.ingredients_text
      AND h.nutriscore_grade IS NOT DISTINCT FROM s.nutriscore_grade)),
dim_product AS (
  SELECT md5(id) AS product_sk, id AS product_id, code, product_name, ingredients_text,
         nutriscore_grade, valid_from, valid_to, valid_to IS NULL AS is_current
  FROM snap_products),
dim_brand AS (SELECT md5(member) AS brand_sk, member AS brand_name, valid_from, valid_to,
              valid_to IS NULL AS is_current FROM snap_members WHERE kind = 'brand'),
dim_category AS (SELECT md5(member) AS category_sk, member AS category_name, valid_from, valid_to,
                 valid_to IS NULL AS is_current FROM snap_members WHERE kind = 'category'),
dim_country AS (SELECT md5(member) AS country_sk, member AS country_code, valid_from, valid_to,
                valid_to IS NULL AS is_current FROM snap_members WHERE kind = 'country'),
fact_rows AS (
  SELECT s.id, p.product_sk, db.brand_sk, dc.category_sk, dk.country_sk,
         s.energy_100g, s.sugars_100g, s.nutriscore_grade, s.loaded_at AS load_time
  FROM silver s
  LEFT JOIN dim_product p ON p.product_id = s.id AND p.is_current
  LEFT JOIN bridge_brand bb ON bb.product_id = s.id
  LEFT JOIN dim_brand db ON db.brand_name = bb.brand_name AND db.is_current
  LEFT JOIN bridge_category bc ON bc.product_id = s.id
  LEFT JOIN dim_category dc ON dc.category_name = bc.category_name AND dc.is_current
  LEFT JOIN bridge_country bk ON bk.product_id = s.id
  LEFT JOIN dim_country dk ON dk.country_code = bk.country_code AND dk.is_current),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY product_sk NULLS LAST, brand_sk NULLS LAST,
         category_sk NULLS LAST, country_sk NULLS LAST, id) AS fact_id
  FROM fact_rows),
fact AS (
  SELECT fact_id, product_sk, brand_sk, category_sk, country_sk, energy_100g, sugars_100g,
         nutriscore_grade, load_time
  FROM numbered
  QUALIFY row_number() OVER (PARTITION BY product_sk, brand_sk, category_sk, country_sk
                             ORDER BY fact_id) = 1)
"""

# Page and crawl statements.

FLATTEN_API_PAGES = """SELECT crawl_id, page, fetched_at, (pos - 1)::INT AS position,
  json_extract_string(e, '$.id') id, json_extract_string(e, '$.code') code, json_extract_string(e, '$.product_name') product_name,
  json_extract_string(e, '$.brands') brands, json_extract_string(e, '$.countries') countries, json_extract_string(e, '$.categories') categories,
  json_extract_string(e, '$.ingredients_text') ingredients_text, json_extract_string(e, '$.nutriscore_grade') nutriscore_grade,
  json_extract_string(e, '$.nutriments.energy_100g') energy_100g, json_extract_string(e, '$.nutriments.sugars_100g') sugars_100g
FROM (SELECT crawl_id, page, fetched_at, unnest(json_extract(body, '$.products[*]')) AS e, generate_subscripts(json_extract(body, '$.products[*]'), 1) AS pos
      FROM api_pages
      WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY' ELSE false END)
"""

FETCH_RETRY_SCHEDULE = """SELECT crawl_id, page, started_at, attempt, http_status, error,
 (CASE WHEN http_status = 429 THEN 10 WHEN http_status IS NOT NULL THEN 5
       WHEN error IN ('TimeoutError','ClientConnectorError') THEN 15 ELSE 5 END * (2 ** attempt))::BIGINT AS wait_s
FROM fetch_attempts WHERE (http_status IS NULL OR http_status <> 200) AND attempt <= 6
"""

CLASSIFY_PAGE_BODIES = """SELECT crawl_id, page, fetched_at, http_status,
 CASE WHEN body IS NULL THEN 'failed' WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
      WHEN json_type(body, '$.products') IS DISTINCT FROM 'ARRAY' THEN 'no_products'
      WHEN json_array_length(body, '$.products') = 0 THEN 'empty' ELSE 'ok' END AS outcome,
 CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY' THEN json_array_length(body, '$.products') ELSE 0 END::INT AS product_count
FROM api_pages
"""

RESUME_PENDING_PAGES = """SELECT DISTINCT crawl_id, page FROM api_pages a WHERE NOT EXISTS (SELECT 1 FROM crawl_manifest m WHERE m.crawl_id = a.crawl_id AND m.page = a.page)
"""

CRAWL_PAGES_TO_LANDING = """WITH p AS (SELECT DISTINCT crawl_id, page FROM api_pages a WHERE NOT EXISTS (SELECT 1 FROM crawl_manifest m WHERE m.crawl_id=a.crawl_id AND m.page=a.page)),
l AS (SELECT crawl_id, page, body FROM api_pages QUALIFY row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC)=1),
b AS (SELECT p.crawl_id, p.page, l.body FROM p JOIN l USING (crawl_id, page) WHERE CASE WHEN json_valid(l.body) THEN json_type(l.body)='OBJECT' AND json_type(l.body,'$.products')='ARRAY' ELSE false END),
e AS (SELECT crawl_id, page, unnest(json_extract(body, '$.products[*]')) AS e, generate_subscripts(json_extract(body, '$.products[*]'), 1) AS pos FROM b)
SELECT crawl_id, page, (pos-1)::INT AS position,
  nullif(json_extract_string(e, '$.id'),'') id, nullif(json_extract_string(e, '$.code'),'') code, nullif(json_extract_string(e, '$.product_name'),'') product_name,
  nullif(json_extract_string(e, '$.brands'),'') brands, nullif(json_extract_string(e, '$.countries'),'') countries, nullif(json_extract_string(e, '$.categories'),'') categories,
  nullif(json_extract_string(e, '$.ingredients_text'),'') ingredients_text, nullif(json_extract_string(e, '$.nutriscore_grade'),'') nutriscore_grade,
  nullif(json_extract_string(e, '$.nutriments.energy_100g'),'') energy_100g, nullif(json_extract_string(e, '$.nutriments.sugars_100g'),'') sugars_100g
FROM e
"""

LIST_STAGED_FILES = r"""SELECT path, length, modified_at FROM landed_files WHERE regexp_full_match(path, '.*product_part_.*\.csv')
"""

# Raw, silver and history statements.

SILVER_CANDIDATES = f"""
SELECT *, coalesce(trim(id, ' '), '') AS key_id FROM products_raw
WHERE product_name IS NOT NULL AND trim(product_name, ' ') <> ''
  AND coalesce(trim(regexp_replace(regexp_replace({fold('product_name')}, '[^a-zA-Z0-9{WS}\\-]', '', 'g'), '[{WS}]+', ' ', 'g'), ' '), '') <> ''
"""

SILVER_LINEAGE = f"""
SELECT key_id AS id, arg_max(_batch_id, (_batch_id, _source_file, _ingest_seq)) AS _batch_id,
       arg_max(_source_file, (_batch_id, _source_file, _ingest_seq)) AS _source_file,
       arg_max(_ingest_seq, (_batch_id, _source_file, _ingest_seq)) AS _ingest_seq,
       count(*) AS candidate_rows
FROM ({SILVER_CANDIDATES}) c GROUP BY key_id
"""

MEASURE_VALIDATION_SUMMARY = f"""
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE r.product_name IS NULL OR trim(r.product_name, ' ') = '') AS blank_names,
  count(*) FILTER (WHERE NOT (r.product_name IS NULL OR trim(r.product_name, ' ') = '') AND c.product_name = '') AS emptied_names,
  count(*) FILTER (WHERE r.nutriscore_grade IS NOT NULL AND c.nutriscore_grade IS NULL) AS invalid_grades,
  count(*) FILTER (WHERE r.energy_100g IS NOT NULL AND r.energy_100g <= 0) AS energy_nulled,
  count(*) FILTER (WHERE r.sugars_100g IS NOT NULL AND r.sugars_100g < 0) AS sugars_nulled,
  count(*) FILTER (WHERE r.energy_100g IS NULL) AS missing_energy,
  count(*) FILTER (WHERE r.sugars_100g IS NULL) AS missing_sugars
FROM (SELECT *, row_number() OVER () AS rn FROM products_raw) r
JOIN (SELECT {_clean_columns()}, row_number() OVER () AS rn FROM products_raw) c USING (rn)
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       {"count(*) FILTER (WHERE trim(" + c + ", ' ') = '')" if c not in ('energy_100g', 'sugars_100g') else "0::BIGINT"} AS blanks,
       count(DISTINCT {c}) AS distinct_values FROM products_raw"""
    for c in ["id", "code", "product_name", "brands", "countries", "categories", "ingredients_text",
              "nutriscore_grade", "energy_100g", "sugars_100g"])

LATEST_RAW_PER_PRODUCT = """
SELECT coalesce(trim(id, ' '), '') AS product_key, * FROM products_raw
QUALIFY row_number() OVER (PARTITION BY coalesce(trim(id, ' '), '')
                           ORDER BY _batch_id DESC, _source_file DESC, _ingest_seq DESC) = 1
"""

RAW_DUPLICATE_ROWS = """
SELECT _batch_id, _source_file, _ingest_seq, count(*) AS copies FROM products_raw
GROUP BY ALL HAVING count(*) > 1
"""

PRODUCT_CHANGE_LOG = """
SELECT id, valid_from AS changed_at,
       code IS DISTINCT FROM p_code AS code_changed, product_name IS DISTINCT FROM p_name AS name_changed,
       ingredients_text IS DISTINCT FROM p_ing AS ingredients_changed,
       nutriscore_grade IS DISTINCT FROM p_grade AS grade_changed
FROM (SELECT *, lag(code) OVER w AS p_code, lag(product_name) OVER w AS p_name,
             lag(ingredients_text) OVER w AS p_ing, lag(nutriscore_grade) OVER w AS p_grade,
             row_number() OVER w AS rn
      FROM product_history WINDOW w AS (PARTITION BY id ORDER BY valid_from)) t
WHERE rn > 1
"""

HISTORY_INTEGRITY_CHECK = """
WITH h AS (SELECT *, row_number() OVER () AS rid FROM product_history),
pairs AS (
  SELECT a.id, count(*) AS n_overlaps FROM h a JOIN h b ON a.id = b.id AND a.rid < b.rid
  WHERE (a.valid_to IS NULL OR a.valid_to > a.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
    AND (b.valid_to IS NULL OR a.valid_from < b.valid_to) AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
  GROUP BY a.id),
per AS (SELECT id, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
               count(*) FILTER (WHERE valid_to <= valid_from) AS empty_intervals FROM h GROUP BY id)
SELECT per.id, open_versions, coalesce(n_overlaps, 0) AS "overlaps", empty_intervals
FROM per LEFT JOIN pairs USING (id)
WHERE open_versions <> 1 OR coalesce(n_overlaps, 0) > 0 OR empty_intervals > 0
"""

MEMBER_SPELLING_VARIANTS = " UNION ALL ".join(
    f"""SELECT kind, member, spelling, count(*) AS occurrences FROM (
      SELECT '{kind}' AS kind, trim(e, ' ') AS spelling,
             {member} AS member
      FROM products_raw, unnest(string_split({col}, ',')) AS t(e)
      WHERE {col} IS NOT NULL AND trim(e, ' ') <> '') s
    WHERE member <> '' GROUP BY ALL"""
    for kind, col, member in [
        ("brand", "brands", f"trim(regexp_replace({fold('lower(trim(e, chr(32)))')}, '[^a-z0-9,{WS}\\-]', '', 'g'), ' ')"),
        ("category", "categories", f"trim(regexp_replace({fold('lower(trim(e, chr(32)))')}, '[^a-z0-9,{WS}\\-]', '', 'g'), ' ')"),
        ("country", "countries", f"trim(regexp_replace(upper(trim(e, chr(32))), '[^A-Z0-9,{WS}\\-]', '', 'g'), ' ')"),
    ])

# Crawl and load monitoring statements.

CRAWL_COVERAGE = """
WITH p AS (SELECT crawl_id, page, count(*) AS fetches, bool_or(body IS NOT NULL) AS ok FROM api_pages GROUP BY ALL),
m AS (SELECT DISTINCT crawl_id, page FROM crawl_manifest)
SELECT crawl_id, sum(fetches)::BIGINT AS fetches, count(*) AS pages_attempted,
       count(*) FILTER (WHERE NOT ok) AS pages_failed, count(m.page) AS pages_committed,
       count(*) - count(m.page) AS pages_pending
FROM p LEFT JOIN m USING (crawl_id, page) GROUP BY crawl_id
"""

PAGE_FETCH_SUMMARY = """
WITH p AS (SELECT crawl_id, page, count(*) AS fetches, bool_or(body IS NOT NULL) AS succeeded FROM api_pages GROUP BY ALL),
a AS (SELECT crawl_id, page, count(*) AS attempts, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
             count(*) FILTER (WHERE http_status >= 500) AS server_errors,
             count(*) FILTER (WHERE http_status IS NULL) AS network_errors,
             sum(CASE WHEN (http_status IS NULL OR http_status <> 200) AND attempt <= 6 THEN
                 (CASE WHEN http_status = 429 THEN 10 WHEN http_status IS NOT NULL THEN 5
                       WHEN error IN ('TimeoutError','ClientConnectorError') THEN 15 ELSE 5 END * (2 ** attempt))::BIGINT
                 ELSE 0 END)::BIGINT AS backoff_s
      FROM fetch_attempts GROUP BY ALL)
SELECT crawl_id, page, fetches, coalesce(attempts, 0) AS attempts, coalesce(rate_limited, 0) AS rate_limited,
       coalesce(server_errors, 0) AS server_errors, coalesce(network_errors, 0) AS network_errors,
       succeeded, coalesce(backoff_s, 0)::BIGINT AS backoff_s
FROM p LEFT JOIN a USING (crawl_id, page)
"""

FETCH_LATENCY_BY_CRAWL = """
SELECT crawl_id, count(*) AS attempts, count(*) FILTER (WHERE http_status = 200) AS ok_attempts,
       avg(elapsed_ms) FILTER (WHERE http_status = 200) AS mean_ok_ms, max(elapsed_ms) AS max_ms,
       count(*) FILTER (WHERE error = 'TimeoutError') AS timeouts, min(started_at) AS first_start,
       max(started_at) AS last_start
FROM fetch_attempts GROUP BY crawl_id
"""

LOAD_RECONCILIATION = """
WITH l AS (SELECT path, batch_id, max(rows_loaded) AS logged_rows FROM load_log GROUP BY ALL),
r AS (SELECT _source_file AS path, _batch_id AS batch_id, count(*) AS raw_rows FROM products_raw GROUP BY ALL)
SELECT coalesce(l.path, r.path) AS path, coalesce(l.batch_id, r.batch_id) AS batch_id, l.logged_rows,
       coalesce(r.raw_rows, 0) AS raw_rows,
       CASE WHEN l.path IS NULL THEN 'unlogged' WHEN l.logged_rows IS NULL THEN 'unknown'
            WHEN l.logged_rows = coalesce(r.raw_rows, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM l FULL OUTER JOIN r ON l.path = r.path AND l.batch_id = r.batch_id
"""

PAGE_SCHEMA_DRIFT = """
WITH objs AS (
  SELECT row_number() OVER () AS oid, e FROM (
    SELECT unnest(json_extract(body, '$.products[*]')) AS e FROM api_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY' ELSE false END)),
paths AS (
  SELECT oid, unnest(json_keys(e)) AS key_path FROM objs WHERE json_type(e) = 'OBJECT'
  UNION
  SELECT oid, 'nutriments.' || unnest(json_keys(e, '$.nutriments')) FROM objs
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.nutriments') = 'OBJECT')
SELECT key_path, count(DISTINCT oid) AS objects FROM paths
WHERE key_path NOT IN ('id','code','product_name','brands','countries','categories','ingredients_text',
                       'nutriscore_grade','nutriments','nutriments.energy_100g','nutriments.sugars_100g')
GROUP BY key_path
"""

# Per id of silver or open history: the change a snapshot makes (one row per id).
CHANGE_KINDS = """
, pairs AS (
  SELECT coalesce(s.id, o.id) AS id, o.id IS NOT NULL AS has_old, s.id IS NOT NULL AS has_new,
         coalesce(o.id IS NOT NULL AND s.id IS NOT NULL AND o.code IS NOT DISTINCT FROM s.code
           AND o.product_name IS NOT DISTINCT FROM s.product_name
           AND o.ingredients_text IS NOT DISTINCT FROM s.ingredients_text
           AND o.nutriscore_grade IS NOT DISTINCT FROM s.nutriscore_grade, false) AS same,
         o.nutriscore_grade AS og, o.valid_from AS ovf, s.nutriscore_grade AS ng
  FROM open_rows o FULL OUTER JOIN silver s ON o.id = s.id),
kinds AS (
  SELECT id, CASE WHEN NOT bool_or(has_old) THEN 'new' WHEN NOT bool_or(has_new) THEN 'absent'
                  WHEN bool_or(same) THEN 'unchanged' ELSE 'changed' END AS k,
         (list(og ORDER BY same DESC, ovf DESC NULLS LAST))[1] AS old_grade, max(ng) AS new_grade
  FROM pairs GROUP BY id)
"""

# Current products.

STALE_SILVER_PRODUCTS = f"""
WITH c AS (SELECT * EXCLUDE (id), key_id AS id, nullif(regexp_extract(_source_file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2), '') AS day FROM ({SILVER_CANDIDATES})),
kept AS (SELECT id, day AS kept_day FROM c
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY _batch_id DESC, _source_file DESC, _ingest_seq DESC) = 1)
SELECT id, kept_day, max(day) AS newest_day, count(*) AS newer_rows
FROM c JOIN kept USING (id) WHERE day > kept_day GROUP BY id, kept_day"""

HEALTHIER_ALTERNATIVES = f"""
WITH silver AS ({SILVER_PRODUCTS}),
category AS (SELECT DISTINCT product_id, category_name AS name FROM ({STAGED['category']})),
country AS (SELECT DISTINCT product_id, country_code AS name FROM ({STAGED['country']})),
pairs AS (
  SELECT DISTINCT a.id AS product_id, b.id AS alternative_id, b.nutriscore_grade AS alternative_grade,
         b.sugars_100g, b.energy_100g
  FROM silver a JOIN category ca ON ca.product_id = a.id JOIN category cb ON cb.name = ca.name
  JOIN silver b ON b.id = cb.product_id AND b.nutriscore_grade < a.nutriscore_grade
  WHERE a.nutriscore_grade >= 'C' AND EXISTS (
    SELECT 1 FROM country ka JOIN country kb ON ka.name = kb.name WHERE ka.product_id = a.id AND kb.product_id = b.id))
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY alternative_grade, sugars_100g NULLS LAST,
       energy_100g NULLS LAST, alternative_id))::INT AS rank, alternative_id, alternative_grade
FROM pairs QUALIFY rank <= 3"""

# Replays, retractions, facts of all loads and spelling variants.

_SAME = " AND ".join(f"{{0}}.{c} IS NOT DISTINCT FROM {{1}}.{c}" for c in ("code", "product_name", "ingredients_text", "nutriscore_grade"))
_ALL_SAME = _SAME + " AND " + " AND ".join(f"{{0}}.{c} IS NOT DISTINCT FROM {{1}}.{c}" for c in (
    "brands", "countries", "categories", "energy_100g", "sugars_100g"))
_CLEANED = f"SELECT * FROM ({CLEAN_RAW_PRODUCTS} WHERE trim(product_name, ' ') <> '') WHERE product_name <> ''"
_NEWEST = "row_number() OVER (PARTITION BY {} ORDER BY _batch_id DESC, _source_file DESC, _ingest_seq DESC) = 1"

REBUILD_PRODUCT_HISTORY = f"""
WITH c AS ({_CLEANED}), b AS (SELECT DISTINCT _batch_id AS batch FROM products_raw),
silver AS (SELECT * FROM b JOIN c ON c._batch_id <= b.batch QUALIFY {_NEWEST.format('batch, id')}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch) AS n FROM silver),
opened AS (SELECT s.* FROM numbered s LEFT JOIN numbered p ON p.id = s.id AND p.n = s.n - 1
           WHERE p.id IS NULL OR NOT ({_SAME.format('s', 'p')}))
SELECT id, code, product_name, ingredients_text, nutriscore_grade, batch AS from_batch,
       lead(batch) OVER (PARTITION BY id ORDER BY batch) AS to_batch FROM opened"""

RETRACT_LOAD_BATCH = f"""
WITH c AS ({_CLEANED}),
was AS (SELECT * FROM c QUALIFY {_NEWEST.format('id')}),
now AS (SELECT * FROM c WHERE _batch_id <> 16 QUALIFY {_NEWEST.format('id')})
SELECT was.id, CASE WHEN now.id IS NULL THEN 'removed' WHEN {_ALL_SAME.format('was', 'now')} THEN 'unchanged'
       ELSE 'reverted' END AS effect, now._batch_id AS fallback_batch
FROM was LEFT JOIN now ON was.id = now.id WHERE was._batch_id = 16"""

_ALL_LOADS = WAREHOUSE_CTES + f""", loads AS (
  SELECT load_time, fact_id, product_sk, brand_sk, category_sk, country_sk, energy_100g, sugars_100g FROM fact
  UNION ALL
  SELECT load_time, fact_id, product_sk, brand_sk, category_sk, country_sk, energy_100g, sugars_100g
  FROM fact_archive WHERE load_time <> {RUN_TS_SQL})"""

FACT_BY_PRODUCT_VERSION = _ALL_LOADS + """
SELECT f.load_time, f.fact_id, p.product_id, p.product_name, p.nutriscore_grade, p.valid_from AS version_from,
       f.energy_100g, f.sugars_100g
FROM loads f LEFT JOIN dim_product p ON p.product_sk = f.product_sk AND p.valid_from <= f.load_time
     AND (p.valid_to IS NULL OR f.load_time < p.valid_to)
QUALIFY row_number() OVER (PARTITION BY f.load_time, f.fact_id ORDER BY p.valid_from DESC NULLS LAST) = 1"""

FACT_REFERENCE_CHECK = _ALL_LOADS + ", checked AS (" + " UNION ALL ".join(f"""
SELECT load_time, '{kind}_sk' AS key_column, {kind}_sk AS key,
       {kind}_sk IN (SELECT {kind}_sk FROM dim_{kind}) AS known,
       EXISTS (SELECT 1 FROM dim_{kind} d WHERE d.{kind}_sk = f.{kind}_sk AND d.valid_from <= f.load_time
               AND (d.valid_to IS NULL OR f.load_time < d.valid_to)) AS timely FROM loads f"""
    for kind in ("product", "brand", "category", "country")) + """)
SELECT load_time, key_column, count(*) AS fact_rows, count(*) FILTER (key IS NULL) AS null_keys,
       count(*) FILTER (key IS NOT NULL AND NOT known) AS unknown_keys,
       count(*) FILTER (key IS NOT NULL AND known AND NOT timely) AS untimely_keys,
       count(*) FILTER (key IS NOT NULL AND NOT (known AND timely)) = 0 AS passed
FROM checked GROUP BY ALL"""


def _clean_member(x: str) -> str:
    country = f"trim(regexp_replace(upper({x}), '[^A-Z0-9,{WS}\\-]', '', 'g'), ' ')"
    label = f"trim(regexp_replace({fold(f'lower({x})')}, '[^a-z0-9,{WS}\\-]', '', 'g'), ' ')"
    return f"CASE WHEN kind = 'country' THEN {country} ELSE {label} END"


MEMBER_ALIAS_CANDIDATES = "WITH listed AS (" + " UNION ALL ".join(f"""
SELECT trim(id, ' ') AS product, '{kind}' AS kind, _batch_id, _source_file, _ingest_seq, trim(e, ' ') AS spelling
FROM products_raw, unnest(string_split({column}, ',')) AS t(e)"""
    for kind, column in (("brand", "brands"), ("category", "categories"), ("country", "countries"))) + f"""),
m AS (SELECT DISTINCT * EXCLUDE (spelling), {_clean_member('spelling')} AS member FROM listed WHERE product <> ''),
named AS (SELECT DISTINCT product, kind, member FROM m WHERE member <> '')
SELECT a.kind, a.member AS member_a, b.member AS member_b, count(*) AS products
FROM named a JOIN named b ON a.product = b.product AND a.kind = b.kind AND a.member < b.member
WHERE NOT EXISTS (SELECT 1 FROM m x JOIN m y USING (product, kind, _batch_id, _source_file, _ingest_seq)
                  WHERE x.product = a.product AND x.kind = a.kind AND x.member = a.member AND y.member = b.member)
GROUP BY ALL"""

MEMBER_ALIASES = WAREHOUSE_CTES + f""", aliases AS (
  SELECT * FROM (SELECT kind, {_clean_member("trim(spelling, ' ')")} AS spelling,
                        {_clean_member("trim(member, ' ')")} AS member, decided_at FROM curated_aliases)
  WHERE spelling <> '' AND member <> ''
  QUALIFY row_number() OVER (PARTITION BY kind, spelling ORDER BY decided_at DESC, member) = 1),
pairs AS (SELECT 'brand' AS kind, product_id, brand_name AS name FROM bridge_brand
          UNION ALL SELECT 'category', product_id, category_name FROM bridge_category
          UNION ALL SELECT 'country', product_id, country_code FROM bridge_country),
merged AS (SELECT DISTINCT p.kind, product_id, coalesce(a.member, p.name) AS member
           FROM pairs p LEFT JOIN aliases a ON a.kind = p.kind AND a.spelling = p.name),
counted AS (SELECT kind, member, count(*) AS products FROM merged GROUP BY ALL)
SELECT kind, member, coalesce(h.loaded_at, {RUN_TS_SQL}) AS loaded_at, coalesce(h.valid_from, {RUN_TS_SQL}) AS valid_from,
       h.valid_to, coalesce(products, 0) AS products
FROM member_history h FULL JOIN counted USING (kind, member)"""

ORACLE = {
    "stale_silver_products": STALE_SILVER_PRODUCTS,
    "healthier_alternatives": HEALTHIER_ALTERNATIVES,
    "rebuild_product_history": REBUILD_PRODUCT_HISTORY,
    "retract_load_batch": RETRACT_LOAD_BATCH,
    "fact_by_product_version": FACT_BY_PRODUCT_VERSION,
    "fact_reference_check": FACT_REFERENCE_CHECK,
    "member_alias_candidates": MEMBER_ALIAS_CANDIDATES,
    "member_aliases": MEMBER_ALIASES,
    "clean_raw_products": CLEAN_RAW_PRODUCTS,
    "build_silver_products": SILVER_PRODUCTS,
    "explode_brands": WAREHOUSE_CTES + "SELECT * FROM stg_brands",
    "explode_categories": WAREHOUSE_CTES + "SELECT * FROM stg_categories",
    "explode_countries": WAREHOUSE_CTES + "SELECT * FROM stg_countries",
    "bridge_product_brand": WAREHOUSE_CTES + "SELECT * FROM bridge_brand",
    "bridge_product_category": WAREHOUSE_CTES + "SELECT * FROM bridge_category",
    "bridge_product_country": WAREHOUSE_CTES + "SELECT * FROM bridge_country",
    "distinct_members": WAREHOUSE_CTES + f"SELECT kind, member, {RUN_TS_SQL} AS loaded_at FROM members",
    "snapshot_members": WAREHOUSE_CTES + "SELECT * FROM snap_members",
    "snapshot_products": WAREHOUSE_CTES + "SELECT * FROM snap_products",
    "dim_product": WAREHOUSE_CTES + "SELECT * FROM dim_product",
    "dim_brand": WAREHOUSE_CTES + "SELECT * FROM dim_brand",
    "dim_category": WAREHOUSE_CTES + "SELECT * FROM dim_category",
    "dim_country": WAREHOUSE_CTES + "SELECT * FROM dim_country",
    "fact_nutrition": WAREHOUSE_CTES + "SELECT * FROM fact",
    "products_by_grade": WAREHOUSE_CTES + """
SELECT d.product_name, d.nutriscore_grade, count(*) AS brand_count
FROM fact f JOIN dim_product d ON f.product_sk = d.product_sk AND d.is_current
GROUP BY d.product_name, d.nutriscore_grade ORDER BY d.nutriscore_grade NULLS LAST""",
    "nutrition_by_brand": WAREHOUSE_CTES + """
SELECT d.brand_name, avg(f.energy_100g) AS avg_energy, avg(f.sugars_100g) AS avg_sugars
FROM fact f JOIN dim_brand d ON f.brand_sk = d.brand_sk AND d.is_current
GROUP BY d.brand_name ORDER BY avg_energy DESC NULLS FIRST""",
    "nutrition_by_category": WAREHOUSE_CTES + """
SELECT d.category_name, count(*) AS fact_rows, avg(f.energy_100g) AS avg_energy, avg(f.sugars_100g) AS avg_sugars
FROM fact f JOIN dim_category d ON f.category_sk = d.category_sk AND d.is_current
GROUP BY d.category_name""",
    "nutrition_by_country": WAREHOUSE_CTES + """
SELECT d.country_code, count(*) AS fact_rows, avg(f.energy_100g) AS avg_energy, avg(f.sugars_100g) AS avg_sugars
FROM fact f JOIN dim_country d ON f.country_sk = d.country_sk AND d.is_current
GROUP BY d.country_code""",
    "nutrition_by_grade": WAREHOUSE_CTES + """
SELECT nutriscore_grade, count(*) AS products, count(energy_100g) AS energy_values,
       avg(energy_100g) AS avg_energy, avg(sugars_100g) AS avg_sugars
FROM silver GROUP BY nutriscore_grade""",
    "layer_row_counts": WAREHOUSE_CTES + """
SELECT 'RAW' AS layer, count(*) AS row_count FROM products_raw
UNION ALL SELECT 'SILVER - Products', count(*) FROM silver
UNION ALL SELECT 'GOLD - Fact', count(*) FROM fact
UNION ALL SELECT 'GOLD - Dim Product', count(*) FROM dim_product""",
    "duplicate_check_report": WAREHOUSE_CTES + """
SELECT * FROM (
  SELECT 'RAW - By ID' AS check_type, id AS key_value, count(*) AS occurrence_count, count(*) - 1 AS duplicate_count
  FROM products_raw GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'RAW - By Code', code, count(*), count(*) - 1 FROM products_raw
  WHERE code IS NOT NULL AND code <> '' GROUP BY code HAVING count(*) > 1
  UNION ALL
  SELECT 'SILVER - By ID', id, count(*), count(*) - 1 FROM silver GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'GOLD - By Product SK', product_sk, count(*), count(*) - 1 FROM dim_product
  WHERE is_current GROUP BY product_sk HAVING count(*) > 1
) r ORDER BY duplicate_count DESC""",
    "brand_country_products": WAREHOUSE_CTES + """
SELECT b.brand_name, c.country_code, count(DISTINCT b.product_id) AS products
FROM bridge_brand b JOIN bridge_country c ON b.product_id = c.product_id
GROUP BY b.brand_name, c.country_code""",
    "fact_grain_check": WAREHOUSE_CTES + """
SELECT s.id AS product_id,
       coalesce(b.n, 0) AS brands, coalesce(c.n, 0) AS categories, coalesce(k.n, 0) AS countries,
       greatest(coalesce(b.n, 0), 1) * greatest(coalesce(c.n, 0), 1) * greatest(coalesce(k.n, 0), 1) AS expected_rows,
       coalesce(f.n, 0) AS fact_rows,
       greatest(coalesce(b.n, 0), 1) * greatest(coalesce(c.n, 0), 1) * greatest(coalesce(k.n, 0), 1) = coalesce(f.n, 0) AS ok
FROM silver s
LEFT JOIN (SELECT product_id, count(*) n FROM bridge_brand GROUP BY 1) b ON b.product_id = s.id
LEFT JOIN (SELECT product_id, count(*) n FROM bridge_category GROUP BY 1) c ON c.product_id = s.id
LEFT JOIN (SELECT product_id, count(*) n FROM bridge_country GROUP BY 1) k ON k.product_id = s.id
LEFT JOIN (SELECT product_sk, count(*) n FROM fact GROUP BY 1) f ON f.product_sk = md5(s.id)""",
    "batch_profile": """
SELECT _batch_id, count(*) AS rows, count(DISTINCT _source_file) AS files, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_ids, min(_ingest_seq) AS min_seq, max(_ingest_seq) AS max_seq
FROM products_raw GROUP BY _batch_id""",
    "id_spelling_collisions": """
SELECT coalesce(trim(id, ' '), '') AS product_key,
       count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS spellings,
       count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_rows
FROM products_raw GROUP BY 1 HAVING spellings > 1""",
    "product_as_of": """
SELECT id, code, product_name, ingredients_text, nutriscore_grade, valid_from, valid_to
FROM product_history
WHERE valid_from <= TIMESTAMPTZ '2025-01-20 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-01-20 00:00:00+00' < valid_to)""",
    "grade_transitions": """
SELECT from_grade, to_grade, count(*) AS transitions FROM (
  SELECT lag(nutriscore_grade) OVER w AS from_grade, nutriscore_grade AS to_grade,
         row_number() OVER w AS rn
  FROM product_history WINDOW w AS (PARTITION BY id ORDER BY valid_from)
) t WHERE rn > 1 GROUP BY from_grade, to_grade""",
    "crawl_pages_to_landing": CRAWL_PAGES_TO_LANDING,
    "list_staged_files": LIST_STAGED_FILES,
    "energy_unit_suspects": WAREHOUSE_CTES + """
SELECT id AS product_id, product_name, energy_100g, round(energy_100g / 4.184, 1) AS kcal_if_kj,
       energy_100g / 4.184 <= 900 AS plausible_as_kj
FROM silver WHERE energy_100g > 900""",
    "silver_lineage": SILVER_LINEAGE,
    "measure_validation_summary": MEASURE_VALIDATION_SUMMARY,
    "raw_column_profile": RAW_COLUMN_PROFILE,
    "latest_raw_per_product": LATEST_RAW_PER_PRODUCT,
    "raw_duplicate_rows": RAW_DUPLICATE_ROWS,
    "product_change_log": PRODUCT_CHANGE_LOG,
    "history_integrity_check": HISTORY_INTEGRITY_CHECK,
    "member_spelling_variants": MEMBER_SPELLING_VARIANTS,
    "load_reconciliation": LOAD_RECONCILIATION,
    "same_name_brand_groups": WAREHOUSE_CTES + """
SELECT product_name, brands, count(*) AS products, min(id) AS first_id FROM silver
GROUP BY product_name, brands HAVING count(*) >= 2""",
    "nutrition_completeness_by_country": WAREHOUSE_CTES + """
SELECT b.country_code, count(DISTINCT s.id) AS products,
       count(DISTINCT s.id) FILTER (WHERE s.energy_100g IS NULL) AS missing_energy,
       count(DISTINCT s.id) FILTER (WHERE s.sugars_100g IS NULL) AS missing_sugars,
       count(DISTINCT s.id) FILTER (WHERE s.nutriscore_grade IS NULL) AS missing_grade
FROM silver s LEFT JOIN bridge_country b ON s.id = b.product_id GROUP BY b.country_code""",
    "brand_portfolio": WAREHOUSE_CTES + """
SELECT b.brand_name, count(DISTINCT b.product_id) AS products,
       (SELECT count(DISTINCT c.category_name) FROM bridge_brand b2 JOIN bridge_category c USING (product_id) WHERE b2.brand_name = b.brand_name) AS categories,
       (SELECT count(DISTINCT k.country_code) FROM bridge_brand b3 JOIN bridge_country k USING (product_id) WHERE b3.brand_name = b.brand_name) AS countries,
       count(DISTINCT b.product_id) FILTER (WHERE s.nutriscore_grade IS NOT NULL) AS graded_products,
       avg(s.energy_100g) AS avg_energy
FROM bridge_brand b JOIN silver s ON s.id = b.product_id GROUP BY b.brand_name""",
    "fact_denormalized": WAREHOUSE_CTES + """
SELECT f.fact_id, p.product_id, p.product_name, b.brand_name, c.category_name, k.country_code,
       f.energy_100g, f.sugars_100g, f.nutriscore_grade
FROM fact f
LEFT JOIN dim_product p ON p.product_sk = f.product_sk AND p.is_current
LEFT JOIN dim_brand b ON b.brand_sk = f.brand_sk AND b.is_current
LEFT JOIN dim_category c ON c.category_sk = f.category_sk AND c.is_current
LEFT JOIN dim_country k ON k.country_sk = f.country_sk AND k.is_current""",
    "snapshot_product_changes": WAREHOUSE_CTES + CHANGE_KINDS + """
SELECT id, k AS change_kind, old_grade, new_grade FROM kinds""",
    "snapshot_change_summary": WAREHOUSE_CTES + CHANGE_KINDS + """
SELECT count(*) FILTER (WHERE k = 'new') AS new_products, count(*) FILTER (WHERE k = 'changed') AS changed_products,
       count(*) FILTER (WHERE k = 'unchanged') AS unchanged_products, count(*) FILTER (WHERE k = 'absent') AS absent_products,
       (SELECT count(*) FROM product_history) AS history_rows_before, (SELECT count(*) FROM snap_products) AS history_rows_after
FROM kinds""",
    "fact_fanout_profile": WAREHOUSE_CTES + """
, f AS (
  SELECT greatest(coalesce(b.n, 0), 1) * greatest(coalesce(c.n, 0), 1) * greatest(coalesce(k.n, 0), 1) AS fanout
  FROM silver s
  LEFT JOIN (SELECT product_id, count(*) n FROM bridge_brand GROUP BY 1) b ON b.product_id = s.id
  LEFT JOIN (SELECT product_id, count(*) n FROM bridge_category GROUP BY 1) c ON c.product_id = s.id
  LEFT JOIN (SELECT product_id, count(*) n FROM bridge_country GROUP BY 1) k ON k.product_id = s.id)
SELECT CASE WHEN fanout <= 1 THEN '1' WHEN fanout <= 4 THEN '2-4' WHEN fanout <= 16 THEN '5-16'
            WHEN fanout <= 64 THEN '17-64' WHEN fanout <= 256 THEN '65-256' WHEN fanout <= 1024 THEN '257-1024'
            ELSE '>1024' END AS fanout_band,
       count(*) AS products, sum(fanout)::BIGINT AS fact_rows, max(fanout)::BIGINT AS max_fanout
FROM f GROUP BY 1""",
    "warehouse_refresh": WAREHOUSE_CTES + """
SELECT 'silver_products' AS table_name, count(*) AS rows FROM silver
UNION ALL SELECT 'stg_brands', count(*) FROM stg_brands
UNION ALL SELECT 'stg_categories', count(*) FROM stg_categories
UNION ALL SELECT 'stg_countries', count(*) FROM stg_countries
UNION ALL SELECT 'snap_products', count(*) FROM snap_products
UNION ALL SELECT 'snap_members', count(*) FROM snap_members
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_brand', count(*) FROM dim_brand
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'bridge_product_brand', count(*) FROM bridge_brand
UNION ALL SELECT 'bridge_product_category', count(*) FROM bridge_category
UNION ALL SELECT 'bridge_product_country', count(*) FROM bridge_country
UNION ALL SELECT 'fact_nutrition', count(*) FROM fact""",
    "column_checks": WAREHOUSE_CTES + """
, checks AS (
  SELECT 'silver_products' t, 'id' c, 'unique' k, (SELECT count(*) FROM (SELECT id FROM silver WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) f
  UNION ALL SELECT 'silver_products', 'id', 'not_null', (SELECT count(*) FROM silver WHERE id IS NULL)
  UNION ALL SELECT 'stg_brands', 'brand_name', 'not_null', (SELECT count(*) FROM stg_brands WHERE brand_name IS NULL)
  UNION ALL SELECT 'stg_categories', 'category_name', 'not_null', (SELECT count(*) FROM stg_categories WHERE category_name IS NULL)
  UNION ALL SELECT 'stg_countries', 'country_code', 'not_null', (SELECT count(*) FROM stg_countries WHERE country_code IS NULL)
  UNION ALL SELECT 'dim_product', 'product_sk', 'unique', (SELECT count(*) FROM (SELECT product_sk FROM dim_product WHERE is_current AND product_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_product', 'product_sk', 'not_null', (SELECT count(*) FROM dim_product WHERE product_sk IS NULL)
  UNION ALL SELECT 'dim_brand', 'brand_sk', 'unique', (SELECT count(*) FROM (SELECT brand_sk FROM dim_brand WHERE brand_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_category', 'category_sk', 'unique', (SELECT count(*) FROM (SELECT category_sk FROM dim_category WHERE category_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_country', 'country_sk', 'unique', (SELECT count(*) FROM (SELECT country_sk FROM dim_country WHERE country_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_nutrition', 'fact_id', 'unique', (SELECT count(*) FROM (SELECT fact_id FROM fact WHERE fact_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_nutrition', 'fact_id', 'not_null', (SELECT count(*) FROM fact WHERE fact_id IS NULL))
SELECT t AS table_name, c AS column_name, k AS check_name, f AS failures, f = 0 AS passed FROM checks""",
    "product_identity_clusters": """
WITH RECURSIVE keyed AS (
  SELECT DISTINCT coalesce(trim(id, ' '), '') AS k, coalesce(trim(lower(code), ' '), '') AS c FROM products_raw),
nodes AS (SELECT DISTINCT k FROM keyed WHERE k <> ''),
edges AS (SELECT DISTINCT a.k AS a, b.k AS b FROM keyed a JOIN keyed b ON a.c = b.c
          WHERE a.c <> '' AND a.k <> '' AND b.k <> ''),
reach(k, r) AS (SELECT k, k FROM nodes UNION SELECT reach.k, edges.b FROM reach JOIN edges ON reach.r = edges.a),
comp AS (SELECT k, min(r) AS cluster_key FROM reach GROUP BY k)
SELECT k AS product_key, cluster_key, count(*) OVER (PARTITION BY cluster_key) AS cluster_size FROM comp""",
}
