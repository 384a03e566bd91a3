-- Each request once; doc is its body if that is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
FROM (SELECT DISTINCT * FROM api_requests)
