WITH searches AS (
    SELECT request_id, received_at, if(json_exists(doc, '$.company'), doc ->> 'company', 'Amazon') AS company,
           'https://news.example/search?q=' || coalesce(company, 'None') AS url
    FROM ${parsed_requests} WHERE route = 'analyze' AND doc IS NOT NULL
)
SELECT request_id, company, searches.url, page_id, fetched_at
FROM searches LEFT JOIN news_pages ON news_pages.url = searches.url AND fetched_at <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, page_id DESC) = 1
