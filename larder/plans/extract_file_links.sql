WITH v AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?:^|[^\w:.-])(?:src|href)="([^"]*)"', 1)
                         || regexp_extract_all(html, '(?:^|[^\w:.-])(?:src|href)=''([^'']*)''', 1)) AS value FROM pages),
l AS (SELECT DISTINCT page_id, split_part(value, '?', 1) AS link FROM v)
SELECT link, if(starts_with(link, '/private/'), 'private', 'public') AS visibility, count(page_id) AS pages
FROM l WHERE contains(link, '/') GROUP BY link
