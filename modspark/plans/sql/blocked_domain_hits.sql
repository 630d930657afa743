-- Hosts of http(s) links (leading www. dropped, lower-cased) and whether one
-- equals a blocked domain exactly.
WITH c AS (SELECT * FROM {{content}}), h AS (
  SELECT content_id,
    list_transform(regexp_extract_all(coalesce(text_content, ''),
      'https?://(?:www\.)?([^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}/]+)', 1),
      lambda s: lower(s)) AS hosts
  FROM c
)
SELECT content_id, hosts,
  list_has_any(hosts, ['malware-site.com', 'phishing-example.com', 'spam-domain.net']) AS is_blocked
FROM h
