WITH RECURSIVE seen AS (SELECT url, headline FROM ${company_headline_catalog}),
links AS (SELECT DISTINCT one.url, other.url AS neighbour FROM seen AS one JOIN seen AS other USING (headline)),
reached(url, member) AS (
    SELECT url, url FROM news_pages
    UNION
    SELECT reached.url, neighbour FROM reached JOIN links ON links.url = reached.member
)
SELECT url, min(member) AS group_url, count(DISTINCT member) AS group_size FROM reached GROUP BY url
