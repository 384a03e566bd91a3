-- Each page's distinct headlines. SQL cannot parse HTML, so the caller supplies the view page_elements.
SELECT *, (SELECT sum(contains(lower(headline), term)::INT * polarity) FROM ${lexicon_terms})::INT AS score,
       row_number() OVER (PARTITION BY page_id ORDER BY pos)::INT AS slot
FROM (
    SELECT page_id, element_text AS headline, min(pos) AS pos
    FROM page_elements WHERE length(element_text) > 20 GROUP BY ALL
)
