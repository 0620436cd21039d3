WITH conflicts AS (
    SELECT s.city, s.country AS reported_country,
           CASE WHEN c.city IS NULL THEN 'unknown_city' WHEN s.country IS NULL THEN 'no_country'
                WHEN s.country <> c.country THEN 'wrong_country' END AS problem,
           count(*) AS messages
    FROM statuses s
    LEFT JOIN cities c ON s.city = c.city
    WHERE s.city IS NOT NULL AND problem IS NOT NULL
    GROUP BY ALL
)
SELECT k.*, min(c.city) AS likely_city, arg_min(c.country, c.city) AS likely_country
FROM conflicts k
LEFT JOIN cities c ON nfc_normalize(upper(trim(k.city, ' '))) = nfc_normalize(upper(trim(c.city, ' ')))
GROUP BY ALL
