-- Page downloads per host.
WITH p AS (
  SELECT CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host,
         url, status, html
  FROM article_pages
), u AS (
  SELECT host, url, count(*) AS n FROM p GROUP BY host, url
)
SELECT p.host,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 200 AND length(html) > 0) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       count(*) FILTER (WHERE status = 200 AND (html IS NULL OR html = '')) AS empty,
       (SELECT count(*) FROM u WHERE u.host IS NOT DISTINCT FROM p.host AND u.n > 1) AS refetched_urls
FROM p
GROUP BY p.host
