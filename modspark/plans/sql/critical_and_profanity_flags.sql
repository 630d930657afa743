-- Critical threat patterns and whole-word profanity, with word boundaries
-- spelled out as letters of any script, digits and underscore.
WITH c AS (SELECT * FROM {{content}}), t AS (
  SELECT content_id, coalesce(text_content, '') AS x FROM c
), m AS (
  SELECT content_id,
    regexp_matches(x, '(?i)(^|[^\pL\pN_])(kill[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(you|myself|yourself)|bomb[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+threat)([^\pL\pN_]|$)') AS a,
    regexp_matches(x, '(?i)(^|[^\pL\pN_])(child[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+porn|cp[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+links)([^\pL\pN_]|$)') AS b,
    regexp_matches(x, '(?i)(^|[^\pL\pN_])(fuck|shit|damn|ass|bitch)([^\pL\pN_]|$)') AS p
  FROM t
)
SELECT content_id, CAST(a AS INTEGER) + CAST(b AS INTEGER) AS critical_count, a OR b AS is_critical, p AS has_profanity FROM m
