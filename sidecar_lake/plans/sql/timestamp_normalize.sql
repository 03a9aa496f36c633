-- Each distinct capture-time text with its UTC instant and date under the strict ISO 8601 rule.
WITH t AS (
  SELECT DISTINCT timestamp AS text FROM edge_detections WHERE timestamp IS NOT NULL
), p AS (
  SELECT text,
         regexp_full_match(text, '\d{8}T\d{6}') AS compact,
         regexp_full_match(text, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?') AS ext
  FROM t
), n AS (
  SELECT text, compact, ext,
         CASE WHEN compact THEN substr(text, 1, 4) || '-' || substr(text, 5, 2) || '-' || substr(text, 7, 2)
                               || 'T' || substr(text, 10, 2) || ':' || substr(text, 12, 2) || ':' || substr(text, 14, 2)
              ELSE text END AS x
  FROM p
), g AS (
  SELECT text, compact OR ext AS shape_ok,
         TRY_CAST(regexp_extract(x, '^(\d{4})-(\d{2})-(\d{2})', 1) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(x, '^(\d{4})-(\d{2})-(\d{2})', 2) AS INTEGER) AS mo,
         TRY_CAST(regexp_extract(x, '^(\d{4})-(\d{2})-(\d{2})', 3) AS INTEGER) AS d,
         coalesce(TRY_CAST(regexp_extract(x, '^.{10}[T ](\d{2}):(\d{2})', 1) AS INTEGER), 0) AS h,
         coalesce(TRY_CAST(regexp_extract(x, '^.{10}[T ](\d{2}):(\d{2})', 2) AS INTEGER), 0) AS mi,
         coalesce(TRY_CAST(regexp_extract(x, '^.{10}[T ]\d{2}:\d{2}:(\d{2})', 1) AS INTEGER), 0) AS s,
         rpad(left(regexp_extract(x, '^.{10}[T ]\d{2}:\d{2}:\d{2}[.,](\d+)', 1), 6), 6, '0') AS frac,
         regexp_extract(x, '([+-]\d{2}):(\d{2})$', 1) AS oh,
         regexp_extract(x, '([+-]\d{2}):(\d{2})$', 2) AS om
  FROM n
), v AS (
  SELECT text,
         shape_ok AND y >= 1 AND s <= 59
           AND (oh = '' OR (abs(TRY_CAST(oh AS INTEGER)) <= 23 AND TRY_CAST(om AS INTEGER) <= 59))
           AND TRY(make_date(y, mo, d)) IS NOT NULL AND h <= 23 AND mi <= 59 AS valid,
         y, mo, d, h, mi, s, frac, oh, om
  FROM g
)
SELECT text, coalesce(valid, false) AS valid,
       CASE WHEN valid THEN make_timestamp(
         epoch_us(TRY(make_timestamp(y, mo, d, h, mi, s))) + TRY_CAST(frac AS BIGINT)
         - CASE WHEN oh = '' THEN 0
                ELSE (CASE WHEN starts_with(oh, '-') THEN -1 ELSE 1 END)
                     * (abs(TRY_CAST(oh AS BIGINT)) * 60 + TRY_CAST(om AS BIGINT)) * 60000000 END)
       END AS ts_utc,
       CASE WHEN valid THEN CAST(make_timestamp(
         epoch_us(TRY(make_timestamp(y, mo, d, h, mi, s))) + TRY_CAST(frac AS BIGINT)
         - CASE WHEN oh = '' THEN 0
                ELSE (CASE WHEN starts_with(oh, '-') THEN -1 ELSE 1 END)
                     * (abs(TRY_CAST(oh AS BIGINT)) * 60 + TRY_CAST(om AS BIGINT)) * 60000000 END) AS DATE)
       END AS date
FROM v
